"""Database tables, read in parallel key ranges.

A plain JDBC read runs in one task.  Reading by ranges of a numeric key lets
every executor read a slice; the first slice also takes keys below the lower
bound and null keys, the last one keys above the upper bound, so every row is
read exactly once whatever bounds are chosen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """SQL predicates that split ``column`` into ``parts`` slices covering every row once."""
    if parts <= 1 or upper <= lower:
        return ["1 = 1"]
    parts = min(parts, upper - lower)
    stride = (upper - lower) / parts
    edges = [lower + int(round(i * stride)) for i in range(1, parts)]
    preds = [f"{column} < {edges[0]} OR {column} IS NULL"]
    for lo, hi in zip(edges, edges[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {edges[-1]}")
    return preds


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    parts: int | None = None,
) -> DataFrame:
    """A database table; with a range column it is read in ``parts`` parallel slices.

    Connection options (user, password, driver, fetchsize, ...) come from the
    caller, never from this library.
    """
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    preds = range_predicates(column, lower, upper, parts or 1)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def read_in_ranges(table: DataFrame, column: str, lower: int, upper: int, parts: int) -> DataFrame:
    """Any table read as the union of its range slices, as a partitioned database read does.

    Each slice is a filter that Parquet and JDBC sources push down to the scan.
    """
    slices = [table.filter(F.expr(p)) for p in range_predicates(column, lower, upper, parts)]
    return reduce(DataFrame.unionAll, slices)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write rows to a database table."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def delete_batch(spark: SparkSession, url: str, table: str, batch_id: int, properties: dict[str, str]) -> None:
    """Delete the rows of one micro-batch from a database table, in one statement run by the driver."""
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    options = jvm.java.util.Properties()
    for name, value in properties.items():
        options.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, options)
    try:
        connection.createStatement().executeUpdate(f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}")
    finally:
        connection.close()
