"""Publishing JSON messages to a topic: Kafka, or a file-backed topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.sources import fs


def publish_kafka(values: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Append one message per row of a ``value`` column to a Kafka topic (no key)."""
    writer = values.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_files(
    values: DataFrame, path: str, topic: str, partitions: int = 2, batch: int | None = None
) -> str:
    """Append one record per row of ``value`` to a file-backed topic.

    Records get the topic record layout: a null key, the value as UTF-8
    bytes, a topic partition taken from the writing task (as a keyless
    producer spreads messages), an offset that grows with arrival and the
    publish time.  Offsets continue above every earlier offset of the topic
    and may have gaps, as Kafka offsets may; numbering them needs no extra
    pass over ``values``.  Each call writes a new folder ``batch=N`` below
    ``path``, so a rerun appends a second copy; giving ``batch`` replaces
    that folder instead (a replayed micro-batch).  Returns the folder
    written.
    """
    spark: SparkSession = values.sparkSession
    earlier = sorted(n for n in fs.list_names(spark, path) if n.startswith("batch="))
    if batch is not None:
        earlier = [n for n in earlier if int(n[len("batch="):]) < batch]
    else:
        batch = len(earlier)
    base = 0
    for name in reversed(earlier):
        # Offsets grow from batch to batch, so the newest one with messages has the last offset.
        last = spark.read.parquet(f"{path.rstrip('/')}/{name}").agg(F.max("offset")).first()[0]
        if last is not None:
            base = last + 1
            break
    records = values.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        (F.spark_partition_id() % partitions).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out = f"{path.rstrip('/')}/batch={batch:09d}"
    records.write.mode("overwrite").parquet(out)
    return out
