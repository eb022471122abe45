"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.sinks.interim import saved


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them; rows never get more."""
    by_size = Window.partitionBy("u").orderBy("v")
    ranked = edges.select("u", "v", F.first("v").over(by_size).alias("m"), F.row_number().over(by_size).alias("rank"))
    return ranked.select(F.when(F.col("rank") == 1, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).filter("u != v")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest one; the minima are reduced before the join."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "v")
    return edges.join(least, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most and those have none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up = 1 and down = 1").isEmpty()


def smallest_reachable(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns (node, label): the smallest reachable id for every id that reaches a smaller one.

    Alternates two steps until every component is a star: every node links its smaller
    neighbours and itself to the smallest of them, then its larger neighbours likewise.
    Chains shorten by a constant factor each time, so the number of steps grows with the
    logarithm of the longest chain.  The result can stand for ``edges`` when more are added:
    edges between its stars then mostly take a single round.
    """
    ends = edges.filter(F.col(left) != F.col(right))
    stars = ends.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    while True:
        stars = saved(_large_star(_small_star(stars)), "links")
        if _all_stars(stars):
            return stars.select(F.col("u").alias("node"), F.col("v").alias("label"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns (node, label): the smallest reachable id for every id named in ``edges``.

    Ids may be any ordered type; edges with a null end are left out.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a is not null and b is not null")
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    return nodes.join(smallest_reachable(ends, "a", "b"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
