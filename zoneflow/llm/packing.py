"""Packing documents into training sequences of a fixed number of tokens.

The number of sequences depends only on how many pieces there are of each length,
and there are at most ``capacity`` lengths.  So Spark counts lengths, the plan is made
from the counts, and every piece looks up its own place: nothing that grows with the
data passes through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tokens import text_encoder
from zoneflow.sinks.interim import saved

#: Pieces of one length that are numbered in one group.
GROUP_ROWS = 20_000


class _Plan:
    """Places for pieces: rows of (length, first rank, first sequence, pieces per sequence, offset)."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64).copy()
        self.rank = np.zeros(len(counts), np.int64)
        self.capacity = capacity
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int, number: int, sequence: int, each: int, offset: int) -> None:
        self.rows.append((length, int(self.rank[length]), sequence, each, offset))
        self.rank[length] += number
        self.left[length] -= number

    def new_sequences(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def reduce(self) -> None:
        """Fix every set that provably dominates what else its longest piece could share a sequence with.

        For the longest piece: alone, if nothing fits beside it; with a piece that
        fills the sequence exactly; or with the longest that fits, if no two others do.
        """
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = self.capacity - length
                self.left[length] -= 1
                smaller = np.flatnonzero(self.left[: room + 1])
                self.left[length] += 1
                if not len(smaller):
                    number = int(self.left[length]) if room < length else 1
                    self.place(length, number, self.new_sequences(number), 1, 0)
                    continue
                mate, least = int(smaller[-1]), int(smaller[0])
                second = least if self.left[least] - (least == length) > 1 else int(smaller[1]) if len(smaller) > 1 else room + 1
                if mate != room and least + second <= room:
                    break
                number = int(self.left[length] // 2 if mate == length else min(self.left[length], self.left[mate]))
                first = self.new_sequences(number)
                self.place(length, number, first, 1, 0)
                self.place(mate, number, first, 1, length)

    def best_fit(self) -> None:
        """The rest, longest first, each into the fullest sequence that has room."""
        for length in range(self.capacity, 0, -1):
            while number := int(self.left[length]):
                room = next((r for r in range(length, self.capacity + 1) if self.open[r]), 0)
                if room:
                    first, count = self.open[room].pop()
                else:
                    room = self.capacity
                    count = -(-number // (room // length))
                    first = self.new_sequences(count)
                each = min(room // length, number)
                full = min(count, number // each)
                self.place(length, full * each, first, each, self.capacity - room)
                self.open[room - each * length].append((first, full))
                if full < count:
                    self.open[room].append((first + full, count - full))

    def table(self) -> np.ndarray:
        return np.array(sorted(self.rows), np.int64).reshape(-1, 5)


def plan_packing(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences.

    Work and result depend on ``capacity`` alone, not on the counts.
    """
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.table(), plan.sequences


def _cut(tokenizer: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for a, b, ids, first in encoder.encode(batch.column(1)):
                rows: list[tuple[int, int, int, int, int]] = []
                parts = []
                for i in range(a, b):
                    own = np.append(ids[first[i - a] : first[i - a + 1]], np.uint32(end_id))
                    start, to = 0, len(own) % capacity or capacity
                    piece = 0
                    while start < len(own):
                        part = own[start:to]
                        rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
                        if keep_ids:
                            parts.append(part)
                        start, to, piece = to, to + capacity, piece + 1
                columns = list(np.array(rows, np.int64).T)
                out = [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    out.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names=names)

    return run


def _look_up(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 48
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length * span + rank, "right") - 1
            _, first_rank, sequence, each, offset = table[at].T
            sequence = sequence + (rank - first_rank) // each
            offset = offset + (rank - first_rank) % each * length
            yield (
                batch.drop_columns(["rank"])
                .append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset))
            )

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """A place in a training sequence for every token of every document.

    A document is its token ids and ``end_id``.  Only one longer than ``capacity`` is
    cut: into pieces of ``capacity`` ids, the first of which may be shorter.  Returns
    per piece: id_col, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), sequence_id and offset
    (its place there, without gaps from 0); with ``keep_ids`` also the ids.

    Sequences are as few as dominance reduction followed by best-fit can make them.
    Null and empty texts hold the end id alone.  Repeated rows, also with a null id,
    are packed each for itself.  Other columns of ``docs`` are not read; no rows give no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    kinds += ", ids array<int>" * keep_ids
    pieces = saved(source.mapInArrow(_cut(tokenizer, capacity, end_id, keep_ids), kinds), "pieces")

    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        counts[length] = number
    table, _ = plan_packing(counts, capacity)

    groups = F.array(*[F.lit(int(n)) for n in -(-counts // GROUP_ROWS)])
    group = F.pmod(F.xxhash64("id", "piece"), F.greatest(F.element_at(groups, F.col("length").cast("int") + 1), F.lit(1)))
    dealt = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    inside = Window.partitionBy("length", "group").orderBy("id", "piece", "start", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(inside) - 1).join(bases, ["length", "group"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("base")).alias("rank"))
    placed = ranked.mapInArrow(_look_up(table), f"{kinds}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): each sequence's token ids in order, from pieces packed with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
