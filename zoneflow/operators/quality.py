"""Source quality: filters, deduplication, profiles and consistency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zoneflow.functions.numbers import to_number
from zoneflow.functions.text import clean_columns, normalize_code
from zoneflow.operators.enrich import KEY


def filter_usable_bios(bio: DataFrame, name: str = "bio_quality") -> tuple[DataFrame, Observation]:
    """Keep biography rows whose height and weight read as numbers.

    Returns the kept rows unchanged and an Observation that holds the row
    counts before (``rows_in``) and after (``rows_out``) the filter once an
    action has run over the result, so counting costs no extra pass.
    """
    obs = Observation(name)
    h, w = to_number("height"), to_number("weight")
    kept = F.when(h.isNotNull() & w.isNotNull(), 1).otherwise(0)
    observed = bio.withColumn("_kept", kept).observe(
        obs, F.count(F.lit(1)).alias("rows_in"), F.sum("_kept").alias("rows_out")
    )
    return observed.filter(F.col("_kept") == 1).drop("_kept"), obs


def _equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition.

    Rows move before they are compared.  Otherwise every reading task would first keep the
    distinct rows of its whole input in memory, and compressed files hold very many.
    """
    return df.repartition(*df.columns)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal to nulls."""
    return _equal_rows_together(df).dropDuplicates()


def dedupe_with_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row with the number of input rows behind it."""
    return _equal_rows_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def dedupe_after_clean(df: DataFrame) -> DataFrame:
    """Clean every text column, then count how many rows merge into each distinct row."""
    return dedupe_with_copies(clean_columns(df))


def conflicting_records(bio: DataFrame) -> DataFrame:
    """Athletes with more than one distinct biography record.

    Rows are first made distinct (keeping their multiplicity), so the per
    athlete step compares distinct records only: a column differs when its
    non-null values are not all equal or when null and non-null values mix.
    """
    columns = [c for c in bio.columns if c != KEY]
    distinct = bio.filter(F.col(KEY).isNotNull()).groupBy(*bio.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("records"), F.count(F.lit(1)).alias("distinct_records")]
    for c in columns:
        aggs.append(
            (
                (F.min(c) != F.max(c))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_d_{c}")
        )
    grouped = distinct.groupBy(KEY).agg(*aggs).filter(F.col("distinct_records") >= 2)
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(columns)]), lambda x: x.isNotNull()
    )
    return grouped.select(
        KEY,
        F.col("records").cast("bigint"),
        F.col("distinct_records").cast("bigint"),
        differing.alias("columns_differing"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty or blank values, distinct values and numeric values.

    The table is unpivoted to (column, value) so one aggregation profiles
    every column; non-text columns are profiled on their decimal text.
    """
    as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    long = as_text.unpivot([], as_text.columns, "column", "value")
    v = F.col("value")
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v.rlike(r"^\s*$"), 1)).alias("empty"),
        F.count_distinct(v).alias("distinct"),
        F.count(to_number(v)).alias("numeric"),
    )


def orphan_results(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results whose athlete id is null or has no biography, one row per such id.

    Results are reduced to (athlete_id, athlete) with a count before the anti
    join, so the join moves one row per distinct name rather than every result.
    """
    reduced = results.groupBy(KEY, "athlete").agg(F.count(F.lit(1)).alias("_n"))
    known = bio.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    orphans = reduced.join(known, KEY, "left_anti")
    return orphans.groupBy(KEY).agg(
        F.sum("_n").cast("bigint").alias("results"), F.count("athlete").cast("bigint").alias("names")
    )


def country_mismatches(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Pairs whose result country differs from the biography country, after normalizing both."""
    r = results.filter(F.col(KEY).isNotNull()).groupBy(
        KEY, normalize_code("country_noc").alias("result_country")
    ).agg(F.count(F.lit(1)).alias("_rn"))
    b = bio.filter(F.col(KEY).isNotNull()).groupBy(
        KEY, normalize_code("country_noc").alias("bio_country")
    ).agg(F.count(F.lit(1)).alias("_bn"))
    pairs = r.join(b, KEY, "inner").filter(~F.col("result_country").eqNullSafe(F.col("bio_country")))
    return pairs.groupBy("result_country", "bio_country").agg(
        F.sum(F.col("_rn") * F.col("_bn")).cast("bigint").alias("pairs"),
        F.count_distinct(KEY).alias("athletes"),
    )
