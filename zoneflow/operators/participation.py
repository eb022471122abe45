"""Participation views: body-mass index per sport, editions per country, athlete careers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.numbers import is_finite, to_number
from zoneflow.functions.text import normalize_code
from zoneflow.operators.enrich import KEY, pair_count, pair_groups, usable_bios
from zoneflow.operators.medals import medal_kind


def bmi_by_sport(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Mean body-mass index (kg / m^2) per sport and sex over result and biography pairs.

    Only biography rows with finite, positive height and finite weight count.
    The BMI of each biography row is computed once; results are reduced to
    one row per athlete and sport before the join, as in every summary.
    """
    h, w = to_number("height"), to_number("weight")
    usable = usable_bios(bio).filter(is_finite(h) & is_finite(w) & (h > 0))
    pairs = pair_groups(results, usable, ["sport"], ["sex"])
    bmi = F.col("weight_num") / ((F.col("height_num") / 100) * (F.col("height_num") / 100))
    weighted = F.sum(bmi * F.col("_pairs")) / F.sum("_pairs")
    return pairs.groupBy("sport", "sex").agg(pair_count("results"), weighted.alias("avg_bmi"))


def edition_participation(results: DataFrame) -> DataFrame:
    """Per games edition and competing country: results, distinct athletes, events and medals."""
    rows = results.select(
        "edition_id", normalize_code("country_noc").alias("country_noc"), KEY, "result_id", medal_kind().alias("_kind")
    )
    return rows.groupBy("edition_id", "country_noc").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct(KEY).alias("athletes"),
        F.count_distinct("result_id").alias("events"),
        F.count("_kind").alias("medals"),
    )


def athlete_career_span(results: DataFrame) -> DataFrame:
    """Per athlete: first and last edition, number of distinct editions and of results."""
    per_edition = (
        results.filter(F.col(KEY).isNotNull())
        .groupBy(KEY, "edition_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_edition.groupBy(KEY).agg(
        F.min("edition_id").alias("first_edition_id"),
        F.max("edition_id").alias("last_edition_id"),
        F.count("edition_id").alias("editions"),
        F.sum("_n").cast("bigint").alias("results"),
    )
