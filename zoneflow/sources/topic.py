"""Reading result messages from a topic, in batch or as a stream.

Two transports share one record layout (key, value, topic, partition,
offset, timestamp, timestampType): a Kafka topic through Spark's ``kafka``
data source, and a file-backed topic, a folder of Parquet files holding the
same records, which stands in where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas
from zoneflow.functions.json import decode_status, decode_value, value_text

POSITION = ["topic", "partition", "offset"]


def read_kafka(spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """All records of a Kafka topic from the earliest to the latest offset."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None
) -> DataFrame:
    """A Kafka topic as a stream from the earliest offset."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_file_topic(spark: SparkSession, path: str, batch: int | None = None) -> DataFrame:
    """Every record that a file-backed topic holds now, or those of one publication; later ones are left out."""
    path = path if batch is None else f"{path}/batch={batch:09d}"
    return spark.read.parquet(path).select(*schemas.MESSAGE.fieldNames())


def read_file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed topic as a stream; new files are new records."""
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decoded_results(
    messages: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Position columns (or ``keep``) followed by the decoded event-result fields.

    Every message gives one row; undecodable text gives all fields null.
    ``fields`` limits decoding to the fields a job uses, so the JSON parser
    builds only those values.
    """
    keep = POSITION if keep is None else keep
    schema = schemas.RESULTS_MESSAGE
    if fields is not None:
        schema = T.StructType([f for f in schema.fields if f.name in fields])
    text = value_text("value")
    d = messages.select(*keep, decode_value(text, schema).alias("_d"))
    return d.select(*keep, *[F.col(f"_d.{f.name}").alias(f.name) for f in schema.fields])


def message_status(messages: DataFrame) -> tuple[Column, Column]:
    """``(ok, reason)`` of each message value against the event-result fields."""
    return decode_status(value_text("value"), schemas.RESULTS_MESSAGE)


def all_fields_null() -> Column:
    """True when every decoded event-result field of a row is null."""
    return ~F.greatest(*[F.col(f.name).isNotNull() for f in schemas.RESULTS_MESSAGE.fields])
