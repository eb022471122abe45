"""Running streaming queries to the end of the available input, and their sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zoneflow.sinks import topic as topic_sink
from zoneflow.sinks.buckets import BucketTable
from zoneflow.sinks.tables import BatchTable
from zoneflow.sources import fs, jdbc
from zoneflow.functions.json import encode_row

BatchFn = Callable[[DataFrame, int], None]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can watch: a folder as is, a single file through a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fsys = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fsys.exists(p) and fsys.getFileStatus(p).isFile():
        return path + "*"
    return path


def start(
    writer: DataStreamWriter, checkpoint: str, available_now: bool = True, name: str | None = None, every: str = "10 seconds"
) -> StreamingQuery:
    """Start a query with a checkpoint; it ends once the available input is processed, or else looks for more ``every`` so often."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)).start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process all available input, then stop; errors of the query are raised here."""
    q = start(writer, checkpoint, available_now=True, name=name)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def to_batch_table(table: BatchTable) -> BatchFn:
    """Each micro-batch replaces its own slice of a batch table (replays never double it)."""

    def write(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)

    return write


def to_upsert_table(table: BucketTable, keys: list[str]) -> BatchFn:
    """Each micro-batch is merged by key into a table; one given again is skipped."""

    def write(df: DataFrame, batch_id: int) -> None:
        table.upsert(df, keys, batch=batch_id)

    return write


def fan_out(topic_path: str, topic: str, table: BatchTable) -> BatchFn:
    """Write each micro-batch as JSON messages to a topic and to a batch table.

    The micro-batch is computed once and cached for both writes; both writes
    replace the slice of their batch id, so a replayed batch is not doubled.
    """
    return fan_out_to(to_topic(topic_path, topic), to_batch_table(table))


def to_console(df: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch as JSON, holding one partition at a time."""
    print(f"-- micro-batch {batch_id}")
    for row in df.select(encode_row(df.columns)).toLocalIterator():
        print(row[0])


def to_jdbc(url: str, table: str, properties: dict[str, str]) -> BatchFn:
    """Append each micro-batch, stamped with its batch id, to a database table.

    Rows that an earlier attempt at the same batch left there are deleted first.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        jdbc.delete_batch(df.sparkSession, url, table, batch_id, properties)
        jdbc.write_jdbc(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), url, table, properties)

    return write


def to_topic(topic_path: str, topic: str) -> BatchFn:
    """Publish each micro-batch as JSON messages to a file-backed topic, replacing a replayed batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        topic_sink.publish_files(df.select(encode_row(df.columns).alias("value")), topic_path, topic, batch=batch_id)

    return write


def fan_out_to(*writers: BatchFn) -> BatchFn:
    """Compute each micro-batch once (cached) and hand it to every writer in turn."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()

    return write
