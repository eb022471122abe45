"""Redelivered messages brought together into deliveries, in whatever order they arrive.

Messages of one topic with equal values belong to one delivery as long as no gap in broker
time between them exceeds an hour.  A late message can join a delivery, move its beginning
or close the gap between two, so rows already written are corrected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.json import value_text
from zoneflow.sinks.buckets import BucketTable

GAP_MICROS = HOUR = 3600 * 1_000_000
#: Hours of broker time per bucket of the table of deliveries: an hour at least, so that only neighbours can touch.
BUCKET_HOURS = 6
VALUE = ["topic", "value"]


def _joined(spans: DataFrame, keys: list[str]) -> DataFrame:
    """One span for the rows of each key: the position of the earliest message, the latest time, all copies."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return spans.groupBy(*keys).agg(
        first.alias("_first"), F.max("last_timestamp").alias("last_timestamp"), F.sum("copies").alias("copies")
    ).select(*VALUE, "_first.partition", "_first.offset", "_first.timestamp", "last_timestamp", "copies")


def hourly_spans(messages: DataFrame) -> DataFrame:
    """Messages reduced to one span per value and hour of broker time.

    Within an hour no gap can exceed one, so a value has as many rows as the hours it was
    sent in, however often it was sent.
    """
    hour = F.floor(F.unix_micros("timestamp") / HOUR)
    single = messages.select(
        *VALUE, "partition", "offset", "timestamp", F.col("timestamp").alias("last_timestamp"), F.lit(1).cast("bigint").alias("copies"), hour.alias("_hour")
    )
    return _joined(single, [*VALUE, "_hour"])


def merge_spans(spans: DataFrame) -> DataFrame:
    """Spans of equal values that lie an hour apart at most become one delivery."""
    in_time = Window.partitionBy(*VALUE).orderBy("timestamp", "last_timestamp", "partition", "offset")
    reached = F.max("last_timestamp").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.unix_micros("timestamp") - F.unix_micros(reached) > GAP_MICROS)
    number = F.sum(F.col("_begins").cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return _joined(spans.withColumn("_begins", begins).withColumn("_delivery", number), [*VALUE, "_delivery"])


def delivery_table(spark: SparkSession, path: str) -> BucketTable:
    """Deliveries in buckets of broker time; an update touches those near its messages only."""
    bucket = lambda name: F.floor(F.unix_micros(name) / (BUCKET_HOURS * HOUR))
    return BucketTable(spark, path, bucket("timestamp"), until=bucket("last_timestamp"), margin=1)


def deliveries_batch(table: BucketTable) -> Callable[[DataFrame, int], None]:
    """Micro-batch function: bring the table up to date with new messages; a repeated batch changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.update(hourly_spans(batch), lambda old, new: merge_spans(new if old is None else old.unionByName(new)), batch_id)

    return write


def read_deliveries(table: BucketTable) -> DataFrame:
    """topic, partition, offset, timestamp, value as text, last_timestamp and copies of every delivery."""
    return table.read().select("topic", "partition", "offset", "timestamp", value_text("value").alias("value"), "last_timestamp", "copies")
