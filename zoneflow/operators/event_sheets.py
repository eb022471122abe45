"""Result sheets: everything known about one event, gathered from its single results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.sinks.buckets import BucketTable, hashed
from zoneflow.sources.topic import decoded_results

ENTRY = ["place", "athlete_id", "athlete", "country_noc", "pos", "medal"]


def place(pos: Column) -> Column:
    """The number in a place such as 5 or =5 (a tie); null for any other text, such as DNF."""
    return F.regexp_extract(F.trim(pos), r"^=?([0-9]{1,18})\z", 1).try_cast("bigint")


def event_sheets(results: DataFrame) -> DataFrame:
    """One row per result_id: edition_id, sport and event as most rows name them, and the sorted entries.

    ``results`` holds each distinct row once.  Of equally frequent names the smallest counts.
    Entries are sorted by their fields in order, nulls last.
    """
    named = results.withColumn("place", place(F.col("pos")))
    # Nulls sort first by themselves; a flag before each field puts them last.
    flagged = F.struct(*[c for name in ENTRY for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    plain = lambda e: F.struct(*[e[name].alias(name) for name in ENTRY])
    return named.groupBy("result_id").agg(
        *[F.mode(name, True).alias(name) for name in ("edition_id", "sport", "event")],
        F.transform(F.sort_array(F.collect_set(flagged)), plain).alias("entries"),
    )


class RunningSheets:
    """The sheets of all messages so far; each micro-batch hands on those that it adds or changes.

    The table below ``path`` holds each distinct result once, so copies of a message change
    nothing.  It takes a batch in last: one that is repeated after a failed write finds the
    table as it was and hands on the same sheets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.results = BucketTable(spark, path, hashed(["result_id"], buckets))

    def batches(self, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """Micro-batch function that gives ``write`` the new and changed sheets."""

        def run(batch: DataFrame, batch_id: int) -> None:
            last = self.results.batch()
            if last is not None and batch_id <= last:
                return
            new = decoded_results(batch, keep=[]).filter("result_id is not null").distinct().persist()
            try:
                write(self._changed(new), batch_id)
                self.results.update(new, lambda old, rows: rows if old is None else old.unionByName(rows).distinct(), batch_id)
            finally:
                new.unpersist()

        return run

    def _changed(self, new: DataFrame) -> DataFrame:
        old = self.results.around(new)
        if old is None:
            return event_sheets(new)
        old = old.join(new.select("result_id").distinct(), "result_id", "left_semi")
        after = event_sheets(old.unionByName(new).distinct())
        whole = F.struct(*[c for c in after.columns if c != "result_id"])
        before = event_sheets(old).select("result_id", whole.alias("_before"))
        return after.join(before, "result_id", "left").filter(~whole.eqNullSafe(F.col("_before"))).drop("_before")
