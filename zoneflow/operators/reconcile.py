"""Comparing sources that should agree, and finding partners for rows that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.text import normalize_code, normalize_name


def compare_sources(database: DataFrame, landing: DataFrame, key: str = "athlete_id") -> DataFrame:
    """Keys that one source lacks or whose landing values the database does not hold.

    The database may have several rows for a key and ``landing`` has one.  A column differs if
    none of the database's rows has the landing value; null and empty text are equal.
    Returns the key, status (only_database, only_landing, different) and columns_differing.
    """
    values = sorted(c for c in landing.columns if c != key)
    text = lambda side, c: F.coalesce(F.col(f"{side}.{c}").cast("string"), F.lit(""))
    pairs = database.alias("d").join(landing.withColumn("_there", F.lit(True)).alias("l"), key, "left")
    checked = pairs.groupBy(key).agg(
        F.max("_there").alias("_there"), *[F.bool_or(text("d", c) == text("l", c)).alias(c) for c in values]
    )
    differing = F.filter(F.array(*[F.when(~F.col(c), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    found = checked.select(
        key, F.when(F.col("_there").isNull(), "only_database").otherwise("different").alias("status"),
        F.when(F.col("_there"), differing).alias("columns_differing"),
    ).filter("columns_differing is null or size(columns_differing) > 0")
    only = landing.join(database.select(key), key, "left_anti")
    return found.unionByName(
        only.select(key, F.lit("only_landing").alias("status"), F.lit(None).cast("array<string>").alias("columns_differing"))
    )


def propose_biographies(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results without a biography, grouped by athlete, with the biographies of equal name and country.

    Returns athlete_id, name and country_noc (normalized), the number of results and of candidates,
    and matched_id, the candidate's id if there is one only.  A null or empty name or country
    matches nothing.
    """
    reduced = results.groupBy("athlete_id", "athlete", "country_noc").agg(F.count(F.lit(1)).alias("results"))
    orphans = reduced.join(bio.select("athlete_id").distinct(), "athlete_id", "left_anti")
    names = orphans.groupBy("athlete_id", normalize_name("athlete").alias("name"), normalize_code("country_noc").alias("country_noc"))
    names = names.agg(F.sum("results").alias("results"))
    people = bio.select(normalize_name("name").alias("name"), normalize_code("country_noc").alias("country_noc"), "athlete_id")
    known = people.filter("name != '' and country_noc != ''").distinct()
    known = known.groupBy("name", "country_noc").agg(F.count("athlete_id").alias("candidates"), F.min("athlete_id").alias("_id"))
    return names.join(known, ["name", "country_noc"], "left").select(
        "athlete_id", "name", "country_noc", "results", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_id")).alias("matched_id"),
    )
