"""Further views of the enrichment summary: roll-ups, team flag, editions, top sports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.flags import parse_flag
from zoneflow.functions.numbers import is_finite, to_number
from zoneflow.operators.enrich import grouped_means, mean_measures, pair_count, pair_groups, usable_bios

_ROLLUP_KEYS = ["sport", "medal", "sex", "country_noc"]

# grouping_id() of each grouping set over (sport, medal, sex, country_noc)
# mapped to the number of keys the level keeps.
_LEVEL_OF_GROUPING_ID = {0: 4, 1: 3, 7: 1, 15: 0}


def summary_rollup_levels(results: DataFrame, bio: DataFrame) -> DataFrame:
    """The results-country summary at four levels in one pass over the pairs.

    level 4: sport, medal, sex, country; level 3: without country; level 1:
    sport alone; level 0: overall.  A null key value inside a level is a group
    of its own; the level column tells it apart from a rolled-up key.
    """
    pairs = pair_groups(results, usable_bios(bio), ["sport", "medal", "country_noc"], ["sex"])
    sets = [
        ["sport", "medal", "sex", "country_noc"],
        ["sport", "medal", "sex"],
        ["sport"],
        [],
    ]
    grouped = pairs.groupingSets(sets, *_ROLLUP_KEYS).agg(
        F.grouping_id().alias("_gid"), pair_count("pairs"), *mean_measures()
    )
    level = F.lit(None).cast("int")
    for gid, lvl in _LEVEL_OF_GROUPING_ID.items():
        level = F.when(F.col("_gid") == gid, F.lit(lvl)).otherwise(level)
    return grouped.select(level.alias("level"), *_ROLLUP_KEYS, "pairs", "avg_height", "avg_weight")


def team_sport_summary(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Averages per sport, parsed team flag and sex; ``results`` counts the pairs."""
    return grouped_means(
        results,
        usable_bios(bio),
        ["sport", parse_flag("isTeamSport").alias("team")],
        ["sex"],
        order=["sport", "team", "sex"],
        with_pairs="results",
    )


def summary_by_edition(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Averages per games edition, sport and sex; ``results`` counts the pairs."""
    return grouped_means(
        results, usable_bios(bio), ["edition_id", "sport"], ["sex"], with_pairs="results"
    )


def top_sports_by_height(results: DataFrame, bio: DataFrame, top: int = 10) -> DataFrame:
    """For each sex the ``top`` sports with the tallest competitors on average.

    Pairs come from usable biographies whose height is finite; ties in the
    average are ordered by sport text so ranks are unique.  The ranking runs
    over one row per (sex, sport), never over the pairs themselves.
    """
    usable = usable_bios(bio).filter(is_finite(to_number("height")))
    means = grouped_means(results, usable, ["sport"], ["sex"]).select("sex", "sport", "avg_height")
    w = Window.partitionBy("sex").orderBy(F.col("avg_height").desc(), F.col("sport").asc())
    return (
        means.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("sex", "rank", "sport", "avg_height")
    )
