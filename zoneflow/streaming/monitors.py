"""Streaming views of the results topic: bronze landing, dead letters and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.json import value_text
from zoneflow.functions.numbers import utc_hour
from zoneflow.functions.text import clean_text
from zoneflow.operators.redelivery import drop_redelivered_batch
from zoneflow.sinks.tables import BatchTable, VersionedTable
from zoneflow.sources import topic as topic_source

ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def bronze_messages(messages: DataFrame) -> DataFrame:
    """Every message with its position, broker time, raw text and decoded fields."""
    with_text = messages.select(*ENVELOPE, value_text("value").alias("value_text"), "value")
    decoded = topic_source.decoded_results(with_text, keep=[*ENVELOPE, "value_text"])
    return decoded.withColumnRenamed("value_text", "value")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages whose value is present but decodes to no event-result field at all."""
    decoded = topic_source.decoded_results(
        messages.select(*ENVELOPE, "value", value_text("value").alias("raw")),
        keep=[*ENVELOPE, "raw"],
    )
    return decoded.filter(F.col("raw").isNotNull() & topic_source.all_fields_null()).select(
        "topic", "partition", "offset", "raw", "timestamp"
    )


def hourly_sport_activity(messages: DataFrame) -> DataFrame:
    """Decoded results per sport in whole UTC hours of broker time (a running count)."""
    decoded = topic_source.decoded_results(messages, keep=["timestamp"], fields=["sport"]).filter(
        F.col("sport").isNotNull()
    )
    counts = decoded.groupBy(F.window("timestamp", "1 hour").alias("w"), "sport").agg(
        F.count(F.lit(1)).alias("results")
    )
    return counts.select(F.col("w.start").alias("window_start"), "sport", "results")


def quality_counts(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages read, decoded and rejected, and the highest offset read."""
    ok, _ = topic_source.message_status(messages)
    flagged = messages.select("topic", "partition", "offset", ok.alias("_ok"))
    return flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_ok"), 1)).alias("decoded"),
        F.count(F.when(~F.col("_ok"), 1)).alias("rejected"),
        F.max("offset").alias("max_offset"),
    )


def clean_distinct_results(messages: DataFrame) -> DataFrame:
    """Accepted messages, decoded, text fields cleaned, each distinct row once over the stream."""
    ok, _ = topic_source.message_status(messages)
    decoded = topic_source.decoded_results(messages.filter(ok), keep=[])
    cleaned = decoded.select(
        [
            clean_text(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in schemas.RESULTS_MESSAGE.fields
        ]
    )
    return cleaned.dropDuplicates()


LATE_AFTER = "INTERVAL 2 HOURS"
OFFSET_CHUNK = 1 << 16


def flag_late(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
    """Mark messages more than two hours behind the newest broker time of lower offsets in their partition.

    ``carried`` holds (topic, partition, max_ts) from earlier batches.  The
    running maximum is a prefix scan in offset order; it runs in two levels
    (per chunk of offsets, then within a chunk) so no task holds a whole
    topic partition.
    """
    part = ["topic", "partition"]
    rows = batch.select(*part, "offset", "timestamp").withColumn("_chunk", F.floor(F.col("offset") / OFFSET_CHUNK))
    chunk_max = rows.groupBy(*part, "_chunk").agg(F.max("timestamp").alias("_cmax"))
    before_chunk = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunk_max.withColumn("_prev_chunks", F.max("_cmax").over(before_chunk)).drop("_cmax")
    within = Window.partitionBy(*part, "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    flagged = rows.join(chunk_max, [*part, "_chunk"]).withColumn("_within", F.max("timestamp").over(within))
    prior = [F.col("_prev_chunks"), F.col("_within")]
    if carried is not None:
        flagged = flagged.join(carried, part, "left")
        prior.append(F.col("max_ts"))
    newest_before = F.greatest(*prior)
    late = F.coalesce(F.col("timestamp") < newest_before - F.expr(LATE_AFTER), F.lit(False))
    return flagged.select(*part, "offset", "timestamp", late.alias("late"))


def late_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(
        utc_hour("timestamp").alias("hour"),
        F.when(F.col("late"), "late").otherwise("counted").alias("status"),
    ).agg(F.count(F.lit(1)).alias("n"))


def late_arrivals_batch(spark: SparkSession, counts: VersionedTable, newest: VersionedTable):
    """Micro-batch function: count counted and late messages per hour.

    Only one small row per topic partition (its newest broker time) is kept
    between batches; per-hour counts are added to the ``counts`` table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = newest.read_before(batch_id)
        flagged = flag_late(batch, carried).persist()
        try:
            counts.add_counts(late_counts(flagged), ["hour", "status"], ["n"], version=batch_id)
            seen = flagged.groupBy("topic", "partition").agg(F.max("timestamp").alias("max_ts"))
            if carried is not None:
                seen = seen.unionByName(carried).groupBy("topic", "partition").agg(F.max("max_ts").alias("max_ts"))
            newest.upsert(seen, ["topic", "partition"], version=batch_id)
        finally:
            flagged.unpersist()

    return write


def redelivery_batch(kept: BatchTable, state: VersionedTable):
    """Micro-batch function: keep one copy per value within the hour, state bounded to two hours."""

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = state.read_before(batch_id)
        with drop_redelivered_batch(batch, carried) as (rows, new_state):
            kept.write(rows, batch_id)
            state.replace(new_state, version=batch_id)

    return write
