"""Intermediate tables of a running job in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zoneflow.session import work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    The result has no lineage to recompute: a lost executor costs only its own
    running tasks.  The folder stays until the shared folder is cleared.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
