"""Zone writes: Parquet and CSV folders, always replacing earlier content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.sources import fs


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the zone at ``path`` with the rows of ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the zone at ``path`` with CSV files: header row, quotes inside values doubled.

    Edge spaces of values are kept (Spark's CSV writer trims them by default).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV zone written by :func:`write_csv`.

    With ``multi_line`` a quoted value may hold line breaks, but then every
    file is read by a single task; zones whose values cannot hold line breaks
    (cleaned silver text) pass ``False`` and files are split across tasks.
    Empty text comes back as null, whether it was written quoted or not.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(
        [
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def export_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as exactly one CSV file with a header row below ``path``.

    Only for small results such as a summary: ``df`` is worked out by many tasks
    and its rows then meet in one.  Returns the path of the single data file.
    """
    write_csv(df.repartition(1), path)
    spark = df.sparkSession
    parts = [n for n in fs.list_names(spark, path) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {len(parts)}")
    return f"{path}/{parts[0]}"
