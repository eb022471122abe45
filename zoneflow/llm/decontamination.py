"""Benchmark items inside documents, found by edit distance over words.

An item that may have k edits is cut into k + 1 pieces.  An edit touches one piece at
most, so every near copy holds at least one piece word for word.  The pieces are looked
up at every word of every document, and the places found are verified by the exact edit
distance; no copy within the allowed edits is missed, wherever its edits lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.rows import keep_rows
from zoneflow.llm.words import Words, word_blocks

#: Of a longer piece, the first so many words are looked up.
PIECE_WORDS = 8
ITEMS_PER_PASS = 20_000
#: Places looked at together, and cells of their distance tables held at once.
PLACES = 1 << 18
CELLS = 1 << 18
#: Rows of the distance tables between two looks at which places can still match.
ROWS_BETWEEN = 4


def _piece_keys(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, the keys of so many words from each word on."""
    key = np.zeros(len(hashes), np.uint64)
    for length in range(1, min(longest, len(hashes)) + 1):
        key = key[: len(hashes) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + hashes[length - 1 :]
        yield length, key


class _Items:
    """The benchmark's words and the keys of its items' pieces."""

    def __init__(self, texts: pa.Array, edits_percent: int):
        words = [w.hashes[w.first[i] : w.first[i + 1]] for a, b, w in word_blocks(texts) for i in range(b - a)]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.first = np.append(0, np.cumsum(self.lengths))
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.allowed = self.lengths * edits_percent // 100
        pieces = np.where(self.lengths > 0, self.allowed + 1, 0)
        item = np.repeat(np.arange(len(words)), pieces)
        number = np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = number * self.lengths[item] // pieces[item]
        length = np.minimum((number + 1) * self.lengths[item] // pieces[item] - begin, PIECE_WORDS)
        keys = np.zeros(len(item), np.uint64)
        for n, every in _piece_keys(self.words, PIECE_WORDS):
            keys[length == n] = every[(self.first[item] + begin)[length == n]]
        order = np.argsort(keys, kind="stable")
        self.piece_lengths = set(length.tolist())
        self.keys, self.item, self.begin = keys[order], item[order], begin[order]
        self.shift = np.uint64(64 - max(16, 5 + len(keys).bit_length()))
        self.present = np.zeros(1 << (64 - int(self.shift)), bool)
        self.present[keys >> self.shift] = True

    def places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word position, item, where the item would begin) of every piece found, about PLACES at a time."""
        found = [np.zeros((3, 0), np.int64)]
        for length, keys in _piece_keys(hashes, max(self.piece_lengths, default=0)):
            if length in self.piece_lengths:
                at = np.flatnonzero(self.present[keys >> self.shift])
                low = np.searchsorted(self.keys, keys[at], "left")
                number = np.searchsorted(self.keys, keys[at], "right") - low
                found.append(np.stack([at, low, number])[:, number > 0])
        at, low, number = np.concatenate(found, axis=1)
        order = np.argsort(at, kind="stable")
        at, low, number = at[order], low[order], number[order]
        group = np.cumsum(number) // PLACES
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(group)) + 1):
            n = number[part]
            which = np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)
            position = np.repeat(at[part], n)
            yield position, self.item[which], position - self.begin[which]


def _regions(items: _Items, words: Words) -> Iterator[np.ndarray]:
    """Rows (text, item, from, to): the words where a near copy of the item may lie, overlapping ones as one."""
    for position, item, start in items.places(words.hashes):
        text = np.searchsorted(words.first, position, "right") - 1
        order = np.lexsort([start, item, text])
        text, item, start = text[order], item[order], start[order]
        slack = items.allowed[item]
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > slack[1:])
        last = np.append(new[1:], True)[: len(new)]
        text, item, slack = text[new], item[new], slack[new]
        low = np.maximum(start[new] - slack, words.first[text])
        high = np.minimum(start[last] + items.lengths[item] + slack, words.first[text + 1])
        yield np.stack([text, item, low, high], 1)[high - low >= items.lengths[item] - slack]


def fitting_distances(items: _Items, hashes: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Rows (region, edits, start) of the regions with a stretch within the item's allowed edits.

    ``edits`` is the least edit distance between the item and any stretch of the region,
    ``start`` the first word position where such a stretch begins.
    """
    _, item, low, high = regions.T
    width = int((high - low).max()) + 1
    one = 1 << width.bit_length()
    # A cell holds edits * one + start, less one for each column, so that a row is a running minimum.
    ramp = np.arange(width) * one
    order = np.argsort(items.lengths[item], kind="stable")
    item, low, high = item[order], low[order], high[order]
    at = low[:, None] + np.arange(width - 1)
    region = np.where(at < high[:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    cells = np.tile(np.arange(width) - ramp, (len(item), 1))
    begins, lengths, limit = items.first[item], items.lengths[item], (items.allowed[item] + 1) * one
    out = [np.zeros((0, 3), np.int64)]
    row = 0
    while len(order):
        same = region == items.words[begins + row][:, None]
        step = cells + one
        np.minimum(step[:, 1:], cells[:, :-1] - same * one, out=step[:, 1:])
        cells = np.minimum.accumulate(step, axis=1)
        row += 1
        done = int(np.searchsorted(lengths, row, "right"))
        if done or row % ROWS_BETWEEN == 0:
            least = (cells + ramp).min(1)
            match = np.flatnonzero(least[:done] < limit[:done])
            out.append(np.stack([order[match], least[match] // one, low[match] + least[match] % one], 1))
            left = least < limit
            left[:done] = False
            order, low, begins, lengths, limit, region, cells = (x[left] for x in (order, low, begins, lengths, limit, region, cells))
    return np.concatenate(out)


def find_items(items: _Items, texts: pa.Array) -> np.ndarray:
    """Rows (text, item, word position, edits), the best place of each item in each text."""
    rows = [np.zeros((0, 4), np.int64)]
    for a, _, words in word_blocks(texts):
        for regions in _regions(items, words):
            regions = regions[np.argsort(regions[:, 3] - regions[:, 2], kind="stable")]
            at = 0
            while at < len(regions):
                widths = regions[at:, 3] - regions[at:, 2] + 1
                to = at + max(1, int(np.count_nonzero(widths * np.arange(1, len(widths) + 1) <= CELLS)))
                region, edits, start = fitting_distances(items, words.hashes, regions[at:to]).T
                text, item = regions[at:to][region, :2].T
                rows.append(np.stack([a + text, item, start - words.first[text], edits], 1))
                at = to
    found = np.concatenate(rows)
    found = found[np.lexsort(found.T[[2, 3, 1, 0]])]
    return found[np.append(True, np.any(np.diff(found[:, :2], axis=0), axis=1))[: len(found)]]


def _match_rows(items: _Items, ids: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, item, position, edits = find_items(items, batch.column(1)).T
            columns = [batch.column(0).take(pa.array(text)), ids.take(pa.array(item)), pa.array(position), pa.array(edits)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "item", "word_position", "edits"])

    return run


def _passes(benchmark: DataFrame, item_col: str, text_col: str, edits_percent: int) -> Iterator[tuple[_Items, pa.Array]]:
    """The items in groups of about ITEMS_PER_PASS, with their ids."""
    if not 0 <= edits_percent < 100:
        raise ValueError(f"edits_percent must be from 0 to 99, not {edits_percent}")
    asked = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    passes = max(1, -(-asked.count() // ITEMS_PER_PASS))
    for k in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        yield _Items(part["text"].combine_chunks(), edits_percent), part["item"].combine_chunks()


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edits_percent: int = 20,
) -> DataFrame:
    """Which documents hold which benchmark items: (id_col, item_col, word_position, edits).

    An item is held when some stretch of the document is within ``edits_percent`` of the
    item's words in edit distance (words inserted, left out or exchanged; A-Z in either
    case).  All of them are found.  One row per document row and item, with the fewest edits
    and the first word position where such a stretch begins.  ``edits_percent`` is below 100.

    Null and empty texts, and items without words, match nothing; repeated rows match each
    for itself; a null id is carried as null; other columns are not read.  Documents are
    never moved.  The benchmark is taken in passes of ITEMS_PER_PASS items over the documents.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_kind = benchmark.schema[item_col].dataType.simpleString()
    kinds = f"id {source.schema['id'].dataType.simpleString()}, item {item_kind}, word_position long, edits long"
    parts = [source.mapInArrow(_match_rows(items, ids), kinds) for items, ids in _passes(benchmark, item_col, item_text_col, edits_percent)]
    return reduce(DataFrame.union, parts).withColumnRenamed("id", id_col).withColumnRenamed("item", item_col)


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edits_percent: int = 20,
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see benchmark_matches."""
    for items, _ in _passes(benchmark, item_col, item_text_col, edits_percent):

        def clean(texts: pa.Array, items: _Items = items) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[find_items(items, texts)[:, 0]] = False
            return keep

        docs = keep_rows(docs, text_col, clean)
    return docs
