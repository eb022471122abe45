"""Streaming jobs over the results topic of a data set folder.

The topic is read from ``result_messages`` as a file-backed topic (the same
record layout a Kafka source gives).  Each job runs its query until the
available input is processed, keeps offsets and state in a checkpoint below
the session's shared checkpoint folder, and returns its sink table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import deliveries, event_sheets
from zoneflow.session import work_dir
from zoneflow.sinks.buckets import BucketTable, hashed, latest, summary_table
from zoneflow.sinks.tables import BatchTable, VersionedTable
from zoneflow.sources import tables
from zoneflow.sources import topic as topic_source
from zoneflow.streaming import late_bios, monitors, runner, service, summary

OUTPUT_TOPIC = "athlete_enriched_summary"
SHEET_TOPIC = "event_sheets"


def message_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = runner.stream_source_path(spark, tables.table_path(root, "result_messages"))
    return topic_source.read_file_topic_stream(spark, path, max_files_per_trigger)


def run_summary(spark: SparkSession, source: DataFrame, bio: DataFrame, out: str, write: runner.BatchFn, changed_only: bool = False) -> None:
    """Run the streaming summary to the end of its input; each micro-batch hands its summary to ``write``."""
    running = summary.RunningSummary(spark, f"{out}/counts", lambda: bio)
    runner.run_to_end(source.writeStream.foreachBatch(running.batches(write, changed_only)), f"{out}/checkpoint")


def run_summary_history(spark: SparkSession, source: DataFrame, bio: DataFrame, out: str, changed_only: bool = False) -> BatchTable:
    """Run the streaming summary; each micro-batch's output becomes its own slice of a batch table."""
    table = BatchTable(spark, f"{out}/summary")
    run_summary(spark, source, bio, out, runner.to_batch_table(table), changed_only)
    return table


def stream_summary_complete(spark: SparkSession, root: str) -> DataFrame:
    """The whole running summary after the last micro-batch."""
    table = run_summary_history(spark, message_stream(spark, root), tables.bios(spark, root), work_dir(spark, "stream_complete"))
    return table.read_latest().drop("batch_id")


def stream_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Every micro-batch's full summary, stamped with its batch id."""
    table = run_summary_history(spark, message_stream(spark, root), tables.bios(spark, root), work_dir(spark, "stream_history"))
    return table.read_all().select("batch_id", *schemas.SUMMARY.fieldNames())


def stream_summary_update(spark: SparkSession, root: str) -> DataFrame:
    """Only changed groups per micro-batch; the last emitted row of each group."""
    table = run_summary_history(
        spark, message_stream(spark, root), tables.bios(spark, root), work_dir(spark, "stream_update"), changed_only=True
    )
    return latest(table.read_all(), schemas.SUMMARY_KEYS, ["batch_id"]).select(*schemas.SUMMARY.fieldNames())


def stream_summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Changed groups merged per micro-batch into a table holding one current row per group."""
    out = work_dir(spark, "stream_upsert")
    table = summary_table(spark, f"{out}/summary")
    run_summary(spark, message_stream(spark, root), tables.bios(spark, root), out, runner.to_upsert_table(table, schemas.SUMMARY_KEYS), changed_only=True)
    return table.read()


def _fanned_out(spark: SparkSession, root: str) -> tuple[BatchTable, str]:
    """The summary after each micro-batch, sent to the output topic and kept in a table; the table and the topic's folder."""
    out = work_dir(spark, "stream_fanout")
    table = BatchTable(spark, f"{out}/summary")
    run_summary(spark, message_stream(spark, root), tables.bios(spark, root), out, runner.fan_out(f"{out}/topic", OUTPUT_TOPIC, table))
    return table, f"{out}/topic"


def stream_fanout_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-batch written as JSON messages to the output topic and to the summary table."""
    return _fanned_out(spark, root)[0].read_latest().drop("batch_id")


def summary_as_json_messages(spark: SparkSession, root: str) -> DataFrame:
    """The final streaming summary as JSON message values, read from the output topic."""
    table, topic = _fanned_out(spark, root)
    return topic_source.read_file_topic(spark, topic, batch=max(table.batch_ids())).select(F.decode("value", "UTF-8").alias("value"))


def stream_console_debug(spark: SparkSession, root: str) -> DataFrame:
    """Print every group of the running summary after each micro-batch, full width; returns the last one."""
    out = work_dir(spark, "stream_console")
    table = BatchTable(spark, f"{out}/summary")
    write = runner.fan_out_to(runner.to_console, runner.to_batch_table(table))
    run_summary(spark, message_stream(spark, root), tables.bios(spark, root), out, write)
    return table.read_latest().drop("batch_id")


def streaming_app_entry(spark: SparkSession, root: str) -> DataFrame:
    """The console query and the two-sink query started together; the application ends when either does.

    Over finite input that is when the two-sink query has read everything.
    """
    out = work_dir(spark, "stream_app")
    table = BatchTable(spark, f"{out}/summary")
    app = service.EnrichmentService(
        message_stream(spark, root), lambda: tables.bios(spark, root), [runner.to_topic(f"{out}/topic", OUTPUT_TOPIC), runner.to_batch_table(table)],
        out, changed_only=False,
    )
    app.run(available_now=True)
    return table.read_latest().drop("batch_id")


def stream_dedupe_late_copies(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery of a message, corrected when a late copy changes it."""
    out = work_dir(spark, "stream_deliveries")
    table = deliveries.delivery_table(spark, f"{out}/deliveries")
    runner.run_to_end(message_stream(spark, root).writeStream.foreachBatch(deliveries.deliveries_batch(table)), f"{out}/checkpoint")
    return deliveries.read_deliveries(table)


def run_event_sheets(spark: SparkSession, source: DataFrame, out: str) -> BucketTable:
    """Keep one sheet per event in a table and publish each new or changed one below ``out``."""
    sheets = BucketTable(spark, f"{out}/sheets", hashed(["result_id"]))
    write = runner.fan_out_to(runner.to_topic(f"{out}/topic", SHEET_TOPIC), runner.to_upsert_table(sheets, ["result_id"]))
    running = event_sheets.RunningSheets(spark, f"{out}/results")
    runner.run_to_end(source.writeStream.foreachBatch(running.batches(write)), f"{out}/checkpoint")
    return sheets


def stream_event_sheets(spark: SparkSession, root: str) -> DataFrame:
    """One complete result sheet per event, corrected and published again as results arrive."""
    return run_event_sheets(spark, message_stream(spark, root), work_dir(spark, "stream_sheets")).read()


def run_late_biographies(spark: SparkSession, messages: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """The summary after all available results and landing lines, with what it keeps below ``out``."""
    running = late_bios.LateBiographies(spark, out)
    runner.run_to_end(late_bios.both_streams(messages, lines).writeStream.foreachBatch(running.take_in), f"{out}/checkpoint")
    return running.summary()


def stream_late_biographies(spark: SparkSession, root: str) -> DataFrame:
    """The running summary over biographies that arrive as landing files while results stream in."""
    path = runner.stream_source_path(spark, tables.table_path(root, "landing_files"))
    lines = spark.readStream.schema(schemas.LANDING_LINE).parquet(path)
    return run_late_biographies(spark, message_stream(spark, root), lines, work_dir(spark, "stream_late_bios"))


def stream_static_bio_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Running summary whose biography side is re-read for every micro-batch."""
    out = work_dir(spark, "stream_refresh")
    state = VersionedTable(spark, f"{out}/sums")
    bio_path = tables.table_path(root, "athlete_bio")
    runner.run_to_end(
        message_stream(spark, root).writeStream.foreachBatch(summary.refreshing_summary_batch(spark, bio_path, state)),
        f"{out}/checkpoint",
    )
    return summary.averages_from_sums(state.read())


def stream_messages_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every message landed once in bronze with its position, raw text and decoded fields."""
    out = work_dir(spark, "stream_bronze")
    frame = monitors.bronze_messages(message_stream(spark, root))
    runner.run_to_end(frame.writeStream.format("parquet").option("path", f"{out}/bronze"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/bronze")


def stream_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose present value decodes to no field, kept with position and raw text."""
    out = work_dir(spark, "stream_dead_letter")
    frame = monitors.dead_letters(message_stream(spark, root))
    runner.run_to_end(frame.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/quarantine")


def stream_clean_dedupe_results(spark: SparkSession, root: str) -> DataFrame:
    """Streaming silver results: cleaned, each distinct row appended once."""
    out = work_dir(spark, "stream_silver")
    frame = monitors.clean_distinct_results(message_stream(spark, root))
    runner.run_to_end(frame.writeStream.format("parquet").option("path", f"{out}/silver"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/silver")


def _complete_snapshot(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    out = work_dir(spark, purpose)
    table = BatchTable(spark, f"{out}/counts")
    runner.run_to_end(frame.writeStream.outputMode("complete").foreachBatch(runner.to_batch_table(table)), f"{out}/checkpoint")
    return table.read_latest().drop("batch_id")


def stream_hourly_sport_activity(spark: SparkSession, root: str) -> DataFrame:
    return _complete_snapshot(spark, monitors.hourly_sport_activity(message_stream(spark, root)), "stream_hourly")


def stream_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return _complete_snapshot(spark, monitors.quality_counts(message_stream(spark, root)), "stream_quality")


def stream_dedupe_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered copies dropped as the topic streams in; state covers the last two hours only."""
    out = work_dir(spark, "stream_redelivery")
    kept = BatchTable(spark, f"{out}/kept")
    state = VersionedTable(spark, f"{out}/state")
    runner.run_to_end(
        message_stream(spark, root).writeStream.foreachBatch(monitors.redelivery_batch(kept, state)),
        f"{out}/checkpoint",
    )
    return kept.read_all().drop("batch_id")


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Messages per hour of broker time, counted or too late, as the topic streams in."""
    out = work_dir(spark, "stream_late")
    counts = VersionedTable(spark, f"{out}/counts")
    newest = VersionedTable(spark, f"{out}/newest")
    runner.run_to_end(
        message_stream(spark, root).writeStream.foreachBatch(monitors.late_arrivals_batch(spark, counts, newest)),
        f"{out}/checkpoint",
    )
    return counts.read().select("hour", "status", F.col("n").cast("bigint"))
