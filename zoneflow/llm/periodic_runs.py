"""Stretches of text that repeat themselves: a passage of q words again and again.

A run of period q is found where a block of words returns q words later.  Blocks of 8, 16,
32, ... words are looked up in the words that follow them.  At every distance the sum of
squared differences between the block and the text tells whether they match; convolutions in
whole numbers modulo a prime (number-theoretic transforms) give the sums for all distances at
once.  Distances with sum zero are extended to both sides and checked word by word.

Within a text, words count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import Words, mix, word_blocks

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Smallest block. A run of 24 words holds a whole aligned block of 8 and its return after up to 9 words.
BLOCK = 8
#: A prime with roots of unity for rows of up to 2^27 numbers, and a generator.
PRIME, ROOT = 15 * 2**27 + 1, 31
#: Numbers transformed together.
BATCH = 1 << 18
_P = np.uint64(PRIME)
_STEP = np.uint64(0xD1342543DE82EF95)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))

_roots: dict[tuple[int, bool], np.ndarray] = {}


def _powers(half: int, back: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half, or of its inverse."""
    table = _roots.get((half, back))
    if table is None:
        root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
        root = pow(root, -1, PRIME) if back else root
        table = np.ones(1, np.uint64)
        while len(table) < half:
            table = np.concatenate([table, table * np.uint64(pow(root, len(table), PRIME)) % _P])
        _roots[half, back] = table
    return table


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row (a power of two long), its places in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P * _powers(half, False) % _P], 2).reshape(count, size)
        half //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undoes :func:`transform`."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], 2).reshape(count, size)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % _P


def matching_distances(codes: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the distances from ``low`` to below ``high`` at which they return: (start, distance).

    Sums are zero modulo a prime, so one in two billion may be no match.  ``codes`` must go on
    for ``high + block`` places behind the last block.
    """
    width = high - low + block - 1
    size = 1 << (width - 1).bit_length()
    found = []
    for at in range(0, len(starts), max(1, BATCH // size)):
        own = starts[at : at + max(1, BATCH // size)]
        pattern = np.zeros((len(own), size), np.uint64)
        values = codes[own[:, None] + np.arange(block)]
        pattern[:, -np.arange(block)] = values
        window = np.zeros((len(own), size), np.uint64)
        window[:, :width] = codes[own[:, None] + low + np.arange(width)]
        products = transform_back(transform(pattern) * transform(window) % _P)[:, : high - low]
        squares = np.zeros((len(own), width + 1), np.uint64)
        np.cumsum(window[:, :width] ** 2 % _P, 1, out=squares[:, 1:])
        there = (squares[:, block:] - squares[:, : high - low]) % _P
        here = (values**2 % _P).sum(1, keepdims=True)
        which, distance = np.nonzero((there + here) % _P == products * np.uint64(2) % _P)
        found.append((own[which], distance + low))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


class _Stretches:
    """How far two places of a sequence agree, by bisection over hashes of its parts."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        up = np.full(n, _STEP)
        self.down = np.full(n + 1, _STEP_BACK)
        up[0] = self.down[0] = 1
        self.down = np.multiply.accumulate(self.down)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(words) * np.multiply.accumulate(up), out=self.sums[1:])

    def _part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def agree(self, a: np.ndarray, b: np.ndarray, side: int) -> np.ndarray:
        """Words that agree from places ``a`` < ``b`` on (side 1), or before them (side -1)."""
        length = np.zeros(len(a), np.int64)
        most = len(self.sums) - 1 - b if side > 0 else a
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            to = length + step
            fits = to <= most
            to = np.where(fits, to, 0)
            same = self._part(a, a + to) == self._part(b, b + to) if side > 0 else self._part(a - to, a) == self._part(b - to, b)
            length = np.where(fits & same, to, length)
            step //= 2
        return length


def _exact_run(words: np.ndarray, start: int, end: int, period: int, inside: int) -> tuple[int, int]:
    """The run of a period around a place, checked word by word; the given bounds are usually right."""
    reach = slice(max(start - 1, 0), min(end + 1, len(words)))
    part = words[reach]
    apart = np.flatnonzero(part[:-period] != part[period:]) + reach.start
    left, right = apart[apart < inside], apart[apart >= inside]
    return (int(left[-1]) + 1 if len(left) else reach.start), (int(right[0]) if len(right) else reach.stop - period) + period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word hashes, as rows (start, length, period) by start and period.

    ``longest`` is the length of the longest text in it; texts are kept apart by values that occur once.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    returns = np.full(-(-n // BLOCK) * BLOCK, n, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    returns[order[:-1][same]] = (order[1:] - order[:-1])[same]
    slowest = returns.reshape(-1, BLOCK).max(1)
    block, low, high = BLOCK, 1, 2 * BLOCK
    hits = []
    codes = None
    while low * LEAST_PERIODS <= longest:
        # A block can only return within a distance if each of its words does.
        starts = np.flatnonzero(slowest < high) * block
        if len(starts):
            if codes is None:
                codes = words % _P
            padded = np.concatenate([codes, np.arange(1, high + block + 1, dtype=np.uint64)])
            places, distances = matching_distances(padded, starts, block, low, high)
            hits.append((places, distances, np.full(len(places), block)))
        block, low, high = 2 * block, high, 2 * high
        slowest = np.append(slowest, [n] * (len(slowest) % 2)).reshape(-1, 2).max(1)
    if not hits:
        return np.zeros((0, 3), np.int64)
    places, distances, blocks = (np.concatenate(part) for part in zip(*hits))
    inside = places + distances + blocks <= n
    places, distances, blocks = places[inside], distances[inside], blocks[inside]
    # Of blocks side by side that return at one distance, the first stands for all.
    key = distances * np.int64(n + 1) + places
    first = ~np.isin(key - blocks, key)
    places, distances = places[first], distances[first]
    stretches = _Stretches(words)
    starts = places - stretches.agree(places, places + distances, -1)
    ends = places + distances + stretches.agree(places, places + distances, 1)
    wide = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distances)
    runs: dict[tuple[int, int], int] = {}
    for start, end, period, place in zip(*(x[wide].tolist() for x in (starts, ends, distances, places))):
        known = runs.get((start, end))
        if known is None or period < known:
            bounds = _exact_run(words, start, end, period, place)
            if bounds[1] - bounds[0] >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs[bounds] = min(period, runs.get(bounds, period))
    return np.array(sorted((s, e - s, q) for (s, e), q in runs.items()), np.int64).reshape(-1, 3)


def _runs_of_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The runs of every text, starts counted within it, and the text that each belongs to."""
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    # A value of its own behind every text keeps runs from crossing.
    apart = mix(np.arange(len(words.hashes) + len(counts), dtype=np.uint64) + np.uint64(1 << 40))
    apart[np.arange(len(text)) + text] = words.hashes
    runs = find_runs(apart, int(counts.max(initial=0)))
    begins = words.first[:-1] + np.arange(len(counts))
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[owner]
    return runs, owner


def _collapsed(words: Words, runs: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The texts' words joined by one space, each run cut down to its first period."""
    n = len(words.hashes)
    cut = np.zeros(n + 1, np.int64)
    begin = words.first[:-1][owner] + runs[:, 0]
    np.add.at(cut, begin + runs[:, 2], 1)
    np.add.at(cut, begin + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(cut[:-1]) == 0)
    text = np.repeat(np.arange(len(words.counts)), words.counts)[kept]
    followed = np.append(text[1:] == text[:-1], False) if len(kept) else np.zeros(0, bool)
    ends = words.ends[kept]
    marks = np.zeros(len(words.data) + 2, np.int8)
    marks[words.starts[kept]] += 1
    marks[ends + followed] -= 1
    data = words.data.copy()
    data[ends[followed]] = 0x20
    lengths = np.bincount(text, ends - words.starts[kept] + followed, len(words.counts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = data[np.cumsum(marks[: len(data)], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text with its periodic runs.

    A run is a stretch of words of smallest period q, at least 24 words and three periods long,
    that no neighbouring word extends.  Columns: id_col, runs (start, length and period in words,
    by start and period) and collapsed, the text's words joined by one space without those that
    follow the first q words of a run.

    Null and empty texts have no runs and collapse to an empty text.  One row comes out for each
    row, repeated or not, also with a null id; other columns are not read.  Texts of any length
    are searched as a whole.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    fields = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in word_blocks(batch.column(1), lower=False):
                runs, owner = _runs_of_texts(words)
                offsets = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=fields)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(offsets), spans), _collapsed(words, runs, owner)],
                    names=["id", "runs", "collapsed"],
                )

    found = source.mapInArrow(run, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.select(F.col("id").alias(id_col), "runs", "collapsed")


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: the number of runs, the one repeated most often, and digests of all runs and of the collapsed text.

    Ties go to the earliest start, then to the shortest period; texts without runs have nulls.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda top, r: F.when(more(r, top), r).otherwise(top))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_best", best).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
