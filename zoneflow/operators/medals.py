"""Medal tables: per athlete and per games edition and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.text import normalize_code

MEDALS = ["gold", "silver", "bronze"]


def medal_kind(col: Column | str = "medal") -> Column:
    """gold, silver or bronze after trimming and lower-casing; null for anything else."""
    m = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(m.isin(*MEDALS), m)


def _count_by_kind(distinct: DataFrame, keys: list[str]) -> DataFrame:
    counts = [F.count(F.when(F.col("_kind") == k, 1)).alias(k) for k in MEDALS]
    out = distinct.groupBy(*keys).agg(*counts)
    return out.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def athlete_medal_counts(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze per athlete, each distinct result counted once."""
    medals = results.filter(F.col("athlete_id").isNotNull()).select(
        "athlete_id", "result_id", medal_kind().alias("_kind")
    ).filter(F.col("_kind").isNotNull())
    return _count_by_kind(medals.distinct(), ["athlete_id"])


def country_medal_table(results: DataFrame) -> DataFrame:
    """Medals per edition and country; a team medal counts once per event result."""
    medals = results.filter(F.col("edition_id").isNotNull()).select(
        "edition_id", normalize_code("country_noc").alias("country_noc"), "result_id", medal_kind().alias("_kind")
    ).filter(F.col("_kind").isNotNull())
    return _count_by_kind(medals.distinct(), ["edition_id", "country_noc"])
