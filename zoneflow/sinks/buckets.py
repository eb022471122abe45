"""Keyed tables that are changed in place, a few buckets at a time.

Every row belongs to a bucket, a whole number worked out from its columns: a hash of the
key, or a period of time.  An update reads and writes only the buckets that its changes
can affect, so its cost follows the changes, not the table.

Each bucket has two places.  An update writes to the place not in use, and one small
manifest then switches all its buckets over at once: a run stopped part way leaves the
table as it was, and no more than two states of a bucket are ever stored.  The manifest
also holds the number of the last batch, so a batch given again is not applied twice.

A DataFrame read from the table stays good during the next update, but not beyond it.
One writer at a time may update a table.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.schemas import SUMMARY_KEYS
from zoneflow.sources import fs

_WRITE = "_write"
_OWN = ["_place", "_bucket"]


def hashed(keys: list[str], buckets: int = 64) -> Column:
    """A bucket from the hash of the key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


@dataclass
class _Manifest:
    """``buckets`` maps a bucket that has rows to its place and the last bucket that its rows reach."""

    version: int = -1
    batch: int | None = None
    schema: str | None = None
    buckets: dict[int, tuple[int, int]] = field(default_factory=dict)

    @staticmethod
    def parse(text: str) -> _Manifest | None:
        """The manifest in a text; none if the text was cut off while it was written."""
        try:
            raw = json.loads(text)
        except ValueError:
            return None
        return _Manifest(raw["version"], raw["batch"], raw["schema"], {int(b): tuple(v) for b, v in raw["buckets"].items()})


class BucketTable:
    """A table below ``path`` whose rows lie in the buckets that ``bucket`` gives.

    Rows may concern later buckets too, such as a span of time that starts in one hour and
    ends in another: ``until`` gives the last one, and an update then reads all buckets that
    reach to within ``margin`` of a changed one.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: Column, until: Column | None = None, margin: int = 0):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket = bucket.cast("bigint")
        self.until = self.bucket if until is None else until.cast("bigint")
        self.margin = margin

    def _manifest(self) -> _Manifest:
        found = [_Manifest.parse(fs.read_text(self.spark, f"{self.path}/manifest-{i}")) for i in (0, 1)]
        return max((m for m in found if m), key=lambda m: m.version, default=_Manifest())

    def batch(self) -> int | None:
        """The number of the last batch that was applied."""
        return self._manifest().batch

    def _rows(self, schema: T.StructType, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], schema)
        own = [T.StructField(n, T.LongType()) for n in (_WRITE, *_OWN)]
        reader = self.spark.read.schema(T.StructType([*schema.fields, *own])).option("basePath", f"{self.path}/rows")
        return reader.parquet(*[f"{self.path}/rows/_place={place}/_bucket={b}" for b, place in sorted(places.items())])

    def read(self, only: set[int] | None = None) -> DataFrame | None:
        """The rows of the table, or those of some buckets; none before the first update."""
        m = self._manifest()
        if m.schema is None:
            return None
        schema = T.StructType.fromJson(json.loads(m.schema))
        places = {b: place for b, (place, _) in m.buckets.items() if only is None or b in only}
        return self._rows(schema, places).select(*schema.fieldNames())

    def _affected(self, m: _Manifest, changed: set[int]) -> set[int]:
        marks = sorted(changed)
        near = set(changed)
        for b, (_, until) in m.buckets.items():
            at = bisect_left(marks, b - self.margin)
            if at < len(marks) and marks[at] <= until + self.margin:
                near.add(b)
        return near

    def _changed(self, changes: DataFrame) -> set[int]:
        return {r[0] for r in changes.select(self.bucket).distinct().collect()}

    def around(self, changes: DataFrame) -> DataFrame | None:
        """The rows in all buckets that ``changes`` can affect; they hold the bucket's columns."""
        m = self._manifest()
        return None if m.schema is None else self.read(self._affected(m, self._changed(changes)))

    def update(self, changes: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], batch: int | None = None) -> bool:
        """Replace the affected buckets by ``combine(their rows, changes)``.

        The rows are none before the first update.  Nothing happens if ``batch`` is not above
        the last one.  Returns whether the update was applied.
        """
        m = self._manifest()
        if batch is not None and m.batch is not None and batch <= m.batch:
            return False
        own = not changes.is_cached
        if own:
            changes.persist()
        try:
            affected = self._affected(m, self._changed(changes))
            rows = combine(None if m.schema is None else self.read(affected), changes)
            schema = rows.schema
            places = {b: 1 - m.buckets[b][0] if b in m.buckets else 0 for b in affected}
            written = self._write(rows, [b for b, place in places.items() if place], sorted(affected))
        finally:
            if own:
                changes.unpersist()
        kept = {b: v for b, v in m.buckets.items() if b not in affected}
        new = {"version": m.version + 1, "batch": m.batch if batch is None else batch, "schema": schema.json()}
        new["buckets"] = kept | {b: (places[b], until) for b, until in written.items()}
        fs.write_text(self.spark, f"{self.path}/manifest-{new['version'] % 2}", json.dumps(new))
        return True

    def _write(self, rows: DataFrame, second: list[int], affected: list[int]) -> dict[int, int]:
        """Write whole buckets, those in ``second`` to their second place; the buckets that got rows, and how far they reach."""
        # Tells this attempt's rows from older ones left in the place of a bucket that is now empty.
        mark = uuid.uuid4().int >> 65
        placed = rows.withColumn(_WRITE, F.lit(mark).cast("bigint")).withColumn("_bucket", self.bucket)
        placed = placed.withColumn("_place", F.col("_bucket").isin(second).cast("bigint"))
        writer = placed.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*_OWN).parquet(f"{self.path}/rows")
        own = [T.StructField(n, T.LongType()) for n in (_WRITE, *_OWN)]
        back = self.spark.read.schema(T.StructType([*rows.schema.fields, *own])).parquet(f"{self.path}/rows")
        back = back.filter((F.col(_WRITE) == mark) & F.col("_bucket").isin(affected))
        return {r[0]: r[1] for r in back.groupBy("_bucket").agg(F.max(self.until)).collect()}

    def upsert(self, rows: DataFrame, keys: list[str], batch: int | None = None) -> bool:
        """Rows replace the rows with equal keys (null parts matching null parts) or are inserted."""

        def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
            if old is None:
                return new
            same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new[k]) for k in keys])
            return old.join(new, same, "left_anti").unionByName(new)

        return self.update(rows, combine, batch)

    def merge_latest(self, rows: DataFrame, keys: list[str], order: list[str], batch: int | None = None) -> bool:
        """Keep, per key, the row with the greatest ``order``; any order of merges gives one table."""
        return self.update(rows, lambda old, new: latest(new if old is None else old.unionByName(new), keys, order), batch)

    def add(self, rows: DataFrame, keys: list[str], count: str, batch: int | None = None) -> bool:
        """Add signed counts to those of equal keys; keys whose count comes to nothing disappear."""

        def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
            every = new if old is None else old.unionByName(new)
            return every.groupBy(*keys).agg(F.sum(count).alias(count)).filter(F.col(count) != 0)

        return self.update(rows, combine, batch)


def summary_table(spark: SparkSession, path: str, buckets: int = 16) -> BucketTable:
    """A table with one current row per summary group."""
    return BucketTable(spark, path, hashed(SUMMARY_KEYS, buckets))


def latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` of each key."""
    others = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return last.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns])
