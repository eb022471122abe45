"""Reading the source tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data set folder, e.g. ``event_results``."""
    return spark.read.parquet(table_path(root, name))


def results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_results")


def bios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "athlete_bio")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_messages")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")
