"""Dropping redelivered topic messages: equal values within one hour of broker time.

Copies of one value are walked in broker-time order (ties by partition, then
offset); a copy is kept when no kept copy lies within the hour before it.
The walk is rebuilt as joins, windows and aggregates so that no value, however
many copies it has, is handled by a single task:

* Copies are reduced to points, one per distinct (value, broker time), each
  represented by its first copy.  Later copies at the same time always lie
  within the hour of a kept copy.
* A value whose points all lie within one hour of its first keeps only that
  first point.
* Otherwise each point moves the walk to its next point: the first point more
  than an hour later.
* A value with fewer distinct broker times than ``WALK_IN_TASK_BELOW`` is
  walked in order by a pandas function over partitions sorted by value and
  time; one value's share of a task is bounded by that count, whatever the
  number of copies.
* For a larger value, next points are looked up per second, then per hour,
  then per value, so each window holds at most a second's worth of distinct
  microsecond times, an hour's worth of seconds, or one row per hour the
  value spans.  The kept points are the chain of next points from the first
  point, found by pointer doubling: level k holds each point's 2^k-th
  successor, built by joining level k-1 with itself, and the chain is then
  marked from the highest level down.  A value spanning h hours needs about
  log2(h) levels, each checkpointed to the shared folder.

As a stream, each micro-batch is walked together with the last kept copy of
every value seen in the last two hours of broker time, the only state kept.
Such a carried copy counts as kept where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.json import value_text
from zoneflow.session import shared_root

WINDOW_MICROS = 3600 * 1_000_000
SECOND_MICROS = 1_000_000

OUT_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]
_ENVELOPE_TYPES = [("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp"), ("value", "string")]
# Values whose last kept copy is this far behind the newest broker time leave the state.
STATE_HORIZON_MICROS = 2 * WINDOW_MICROS
# A value with fewer distinct broker times than this is walked by one task;
# larger values are walked by pointer doubling across the cluster.
WALK_IN_TASK_BELOW = 1_000_000

V, T = "_bytes", "_t"


def _second(c: str) -> F.Column:
    return F.floor(F.col(c) / SECOND_MICROS)


def _hour(c: str) -> F.Column:
    return F.floor(F.col(c) / WINDOW_MICROS)


def _nearest_after(rows: DataFrame, part: list, at: str, found: str) -> DataFrame:
    """Probe rows (``_probe`` true) with the smallest ``found`` of point rows strictly after ``at`` in ``part``.

    Rows are scanned from the latest ``at`` backwards with a running minimum,
    probes ahead of points at the same ``at``, so each window is one pass.
    """
    w = Window.partitionBy(*part).orderBy(F.col(at).desc(), F.col("_probe").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumn("_next", F.min(found).over(w)).filter("_probe")


def successor(points: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe (_bytes, _at): the smallest point time _t of the same value after _at, or null.

    ``points`` holds distinct (_bytes, _t); ``probes`` holds distinct
    (_bytes, _at).  Returns (_bytes, _at, _next).
    """
    p = points.select(V, T)
    in_second = _nearest_after(
        p.select(V, F.col(T).alias("_at"), F.col(T).alias("_found"), F.lit(False).alias("_probe")).unionByName(
            probes.select(V, "_at", F.lit(None).cast("bigint").alias("_found"), F.lit(True).alias("_probe"))
        ),
        [V, _second("_at")],
        "_at",
        "_found",
    ).select(V, "_at", F.col("_next").alias("_in_second"), _second("_at").alias("_sec"))

    open_seconds = in_second.filter(F.col("_in_second").isNull()).select(V, "_sec").distinct()
    seconds = p.groupBy(V, _second(T).alias("_sec")).agg(F.min(T).alias("_found"))
    in_hour = _nearest_after(
        seconds.withColumn("_probe", F.lit(False)).unionByName(
            open_seconds.select(V, "_sec", F.lit(None).cast("bigint").alias("_found"), F.lit(True).alias("_probe"))
        ),
        [V, F.floor(F.col("_sec") / 3600)],
        "_sec",
        "_found",
    ).select(V, "_sec", F.col("_next").alias("_in_hour"), F.floor(F.col("_sec") / 3600).alias("_hr"))

    open_hours = in_hour.filter(F.col("_in_hour").isNull()).select(V, "_hr").distinct()
    hours = p.groupBy(V, _hour(T).alias("_hr")).agg(F.min(T).alias("_found"))
    later = _nearest_after(
        hours.withColumn("_probe", F.lit(False)).unionByName(
            open_hours.select(V, "_hr", F.lit(None).cast("bigint").alias("_found"), F.lit(True).alias("_probe"))
        ),
        [V],
        "_hr",
        "_found",
    ).select(V, "_hr", F.col("_next").alias("_later"))

    per_second = in_hour.join(later, [V, "_hr"], "left").select(
        V, "_sec", F.coalesce("_in_hour", "_later").alias("_beyond")
    )
    return in_second.join(per_second, [V, "_sec"], "left").select(
        V, "_at", F.coalesce("_in_second", "_beyond").alias("_next")
    )


_POINT_COLUMNS = ["_rank", "partition", "offset", "topic", "timestamp", "value"]
_POINT_SCHEMA = (
    "_bytes binary, _t bigint, _rank int, partition int, offset bigint, topic string, timestamp timestamp, value string"
)


def _points(rows: DataFrame) -> DataFrame:
    """One row per distinct (_bytes, _t): its first copy (carried copies first, _rank 0) and whether one was carried."""
    first = F.min(F.struct(F.when(F.col("_carried"), 0).otherwise(1).alias("_rank"), *_POINT_COLUMNS[1:]))
    return rows.groupBy(V, T).agg(first.alias("_first"), F.max(F.col("_carried").cast("int")).alias("_forced")).select(
        V, T, "_first.*", "_forced"
    )


def _walk_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The walk over points sorted by value, then time; a value may continue into the next batch."""
    value, last = None, None
    for pdf in batches:
        values, times, forced = pdf[V].to_numpy(), pdf[T].to_numpy(), pdf["_forced"].to_numpy()
        keep = np.zeros(len(pdf), dtype=bool)
        for i in range(len(pdf)):
            if values[i] != value:
                value, last = values[i], None
            if forced[i] or last is None or times[i] - last > WINDOW_MICROS:
                keep[i] = True
                last = times[i]
        yield pdf.loc[keep, [V, T, *_POINT_COLUMNS]]


def _chain(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Points reached from ``starts`` (_bytes, _t) by following ``steps`` (_bytes, _t, _to) any number of times."""
    levels = [steps.checkpoint()]
    while True:
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        nxt = a.join(b, (F.col(f"a.{V}") == F.col(f"b.{V}")) & (F.col("a._to") == F.col(f"b.{T}"))).select(
            F.col(f"a.{V}").alias(V), F.col(f"a.{T}").alias(T), F.col("b._to").alias("_to")
        ).checkpoint()
        if nxt.isEmpty():
            break
        levels.append(nxt)
    reached = starts.select(V, T)
    for level in reversed(levels):
        reached = reached.join(level, [V, T], "left").select(
            V, F.explode(F.array(F.col(T), F.col("_to"))).alias(T)
        ).filter(F.col(T).isNotNull())
    return reached


def _doubled_walk(points: DataFrame, values: DataFrame, has_carried: bool) -> DataFrame:
    """Kept points of ``values`` (_bytes, _t0) found by pointer doubling over next points."""
    walked = points.join(values.select(V), V, "left_semi").select(V, T)
    step = successor(walked, walked.select(V, (F.col(T) + WINDOW_MICROS).alias("_at"))).select(
        V, (F.col("_at") - WINDOW_MICROS).alias(T), F.col("_next").alias("_to")
    )
    if has_carried:
        # A carried copy is kept wherever it stands, so the walk also stops at it.
        forced = points.filter(F.col("_forced") == 1).select(V, T)
        to_forced = successor(forced, walked.select(V, F.col(T).alias("_at"))).select(
            V, F.col("_at").alias(T), F.col("_next").alias("_forced_to")
        )
        step = step.join(to_forced, [V, T], "left").select(V, T, F.least("_to", "_forced_to").alias("_to"))
    chained = _chain(values.select(V, F.col("_t0").alias(T)), step.filter(F.col("_to").isNotNull()))
    return chained.join(points, [V, T]).select(V, T, *_POINT_COLUMNS)


def _kept_points(rows: DataFrame, has_carried: bool, walk_in_task_below: int) -> tuple[DataFrame, int | None]:
    """Every kept point of ``rows`` (_bytes, _t and the first copy's columns) and the newest broker time.

    Carried points may repeat.  One aggregate over the per-value spans finds
    both the newest time and whether any value needs pointer doubling.
    """
    shared_root(rows.sparkSession)
    points = _points(rows)
    spans = points.groupBy(V).agg(
        F.min(T).alias("_t0"),
        F.max(T).alias("_t1"),
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(T, *_POINT_COLUMNS)).alias("_start"),
    )
    long_span = F.col("_t1") - F.col("_t0") > WINDOW_MICROS
    is_large = long_span & (F.col("_n") >= walk_in_task_below)
    kept = spans.filter(~long_span).select(V, "_start.*")
    if has_carried:
        kept = kept.unionByName(points.filter(F.col("_forced") == 1).select(V, T, *_POINT_COLUMNS))

    in_task = points.join(spans.filter(long_span & ~is_large).select(V), V, "left_semi")
    walked = in_task.repartition(V).sortWithinPartitions(V, T).mapInPandas(_walk_sorted, schema=_POINT_SCHEMA)
    kept = kept.unionByName(walked)
    newest, any_large = spans.agg(F.max("_t1"), F.max(is_large.cast("int"))).first()
    if any_large:
        kept = kept.unionByName(_doubled_walk(points, spans.filter(is_large).select(V, "_t0"), has_carried))
    return kept, newest


def value_key(c: str) -> F.Column:
    """A message value as a grouping and join key that is never null.

    A leading byte tells a missing value (0) from any bytes (1), so copies
    without a value are walked together like any other value.
    """
    return F.when(F.col(c).isNull(), F.lit(bytearray(b"\x00"))).otherwise(
        F.concat(F.lit(bytearray(b"\x01")), F.col(c))
    )


def _message_rows(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        value_text("value").alias("value"),
        value_key("value").alias(V),
        F.unix_micros("timestamp").alias(T),
        F.lit(False).alias("_carried"),
    )


def _envelopes(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("_rank") == 1).select(*OUT_COLUMNS)


def drop_redelivered(messages: DataFrame, walk_in_task_below: int = WALK_IN_TASK_BELOW) -> DataFrame:
    """One row per kept message: topic, partition, offset, timestamp and the value as text."""
    return _envelopes(_kept_points(_message_rows(messages), False, walk_in_task_below)[0])


@contextmanager
def drop_redelivered_batch(
    batch: DataFrame, carried: DataFrame | None, walk_in_task_below: int = WALK_IN_TASK_BELOW
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """One micro-batch of the redelivery rule with carried state.

    ``carried`` holds (_bytes, _t): every kept copy (its value as ``value_key``)
    of the last two hours of broker time, so a copy that arrives late meets the
    same neighbours as in one batch.  Yields the kept messages of the batch
    and the new state, which drops copies more than two hours behind the newest
    broker time seen.  Both come from one walk,
    held in executor storage until the block ends; used later, they are
    recomputed from the batch.
    """
    rows = _message_rows(batch)
    if carried is not None:
        rows = rows.unionByName(
            carried.select(
                *[F.lit(None).cast(t).alias(c) for c, t in _ENVELOPE_TYPES], V, T, F.lit(True).alias("_carried")
            )
        )
    kept, newest = _kept_points(rows, carried is not None, walk_in_task_below)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = kept.select(V, T).distinct().filter(F.col(T) >= F.lit(newest) - STATE_HORIZON_MICROS)
        yield _envelopes(kept), state
    finally:
        kept.unpersist()
