"""Joining event results to biographies and averaging body measures per group.

Every summary here has the same shape: result rows pair with every biography
row of the same athlete, and height and weight from the biography are averaged
per group.  Result rows are first reduced to one row per athlete and group key
with a multiplicity, so the join sees each athlete's results once per group and
a hot athlete holding a large share of all results no longer skews the join;
the averages weight each biography value by that multiplicity, which equals
averaging over every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.numbers import is_finite, to_number
from zoneflow.schemas import SUMMARY_KEYS

KEY = "athlete_id"
MEASURES = ["height", "weight"]
#: What running summaries count pairs by; whole counts add up alike in any order, sums of doubles would not.
COUNTED = [*SUMMARY_KEYS, *MEASURES]
_N = "_pairs"


def usable_bios(bio: DataFrame, finite: bool = False) -> DataFrame:
    """Biography rows whose height and weight both read as numbers (NaN passes unless ``finite``)."""
    h, w = to_number("height"), to_number("weight")
    cond = h.isNotNull() & w.isNotNull()
    if finite:
        cond = cond & is_finite(h) & is_finite(w)
    return bio.filter(cond)


def join_expression(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Inner join on athlete id keeping both id columns and both country codes."""
    r, b = results.alias("r"), bio.alias("b")
    return r.join(b, F.col("r.athlete_id") == F.col("b.athlete_id"), "inner").select(
        F.col("r.result_id"),
        F.col("r.athlete_id"),
        F.col("b.athlete_id").alias("bio_athlete_id"),
        F.col("r.sport"),
        F.col("r.medal"),
        F.col("r.country_noc"),
        F.col("b.country_noc").alias("bio_country_noc"),
        F.col("b.sex"),
        F.col("b.height"),
        F.col("b.weight"),
    )


def join_using(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Inner join by column name: one athlete id column, the bio country renamed."""
    return results.join(bio.withColumnRenamed("country_noc", "bio_country_noc"), KEY, "inner").select(
        *results.columns, *[c if c != "country_noc" else "bio_country_noc" for c in bio.columns if c != KEY]
    )


def _weighted_mean(value: Column) -> Column:
    """Mean of the non-null values over pairs, each row standing for ``_pairs`` pairs."""
    present = value.isNotNull()
    return F.sum(F.when(present, value * F.col(_N))) / F.sum(F.when(present, F.col(_N)))


def pair_groups(
    results: DataFrame,
    bio: DataFrame,
    result_keys: Sequence[Column | str],
    bio_keys: Sequence[Column | str],
) -> DataFrame:
    """Pairs of results and biographies, reduced before the join.

    Returns one row per (athlete, result key values, biography row) with the
    columns of both key lists, ``height_num``, ``weight_num`` and ``_pairs``,
    the number of result rows standing behind the row.
    """
    rk = [F.col(k) if isinstance(k, str) else k for k in result_keys]
    bk = [F.col(k) if isinstance(k, str) else k for k in bio_keys]
    facts = results.filter(F.col(KEY).isNotNull()).groupBy(F.col(KEY), *rk).agg(F.count(F.lit(1)).alias(_N))
    dims = bio.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY), *bk, to_number("height").alias("height_num"), to_number("weight").alias("weight_num")
    )
    return facts.join(dims, KEY, "inner")


def mean_measures(prefix: str = "avg_") -> list[Column]:
    return [
        _weighted_mean(F.col("height_num")).alias(f"{prefix}height"),
        _weighted_mean(F.col("weight_num")).alias(f"{prefix}weight"),
    ]


def pair_count(name: str = "pairs") -> Column:
    return F.sum(_N).cast("bigint").alias(name)


def grouped_means(
    results: DataFrame,
    bio: DataFrame,
    result_keys: Sequence[str],
    bio_keys: Sequence[str],
    order: Sequence[str] | None = None,
    with_pairs: str | None = None,
) -> DataFrame:
    """Average height and weight per result keys and biography keys.

    ``order`` gives the output key order (default: result keys, then bio keys);
    ``with_pairs`` names an extra column with the number of pairs per group.
    """
    pairs = pair_groups(results, bio, result_keys, bio_keys)
    keys = list(order) if order else [*result_keys, *bio_keys]
    aggs = mean_measures()
    if with_pairs:
        aggs = [pair_count(with_pairs), *aggs]
    return pairs.groupBy(*keys).agg(*aggs)


def summary_by_result_country(results: DataFrame, bio: DataFrame, finite: bool = False) -> DataFrame:
    """Averages per sport, medal, sex and the country the athlete competed for (usable bios only)."""
    return grouped_means(
        results,
        usable_bios(bio, finite=finite),
        ["sport", "medal", "country_noc"],
        ["sex"],
        order=["sport", "medal", "sex", "country_noc"],
    )


def summary_by_bio_country(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Averages per sport, medal, sex and the biography's country, every bio row counted."""
    return grouped_means(results, bio, ["sport", "medal"], ["sex", "country_noc"])


def with_timestamp(df: DataFrame) -> DataFrame:
    """Stamp every row with the job's run time, one value per query."""
    return df.withColumn("calculation_timestamp", F.current_timestamp())


def pair_counts(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Pairs of results and biographies per summary group (biography country) and pair of measures."""
    pairs = pair_groups(results, bio, ["sport", "medal"], ["sex", "country_noc"])
    measures = [F.col(f"{m}_num").alias(m) for m in MEASURES]
    return pairs.groupBy(*SUMMARY_KEYS, *measures).agg(F.sum(_N).alias("pairs"))


def averages(counts: DataFrame, *others: Column) -> DataFrame:
    """One row per group from :func:`pair_counts`: ``others``, then the averages over its pairs, nulls left out."""

    def mean(name: str) -> Column:
        n = F.when(F.col(name).isNotNull(), F.col("pairs"))
        return (F.sum(F.col(name) * n) / F.sum(n)).alias(f"avg_{name}")

    return counts.groupBy(*SUMMARY_KEYS).agg(*others, *map(mean, MEASURES))
