"""Grouping athlete ids that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.text import normalize_name
from zoneflow.operators.components import connected_components
from zoneflow.operators.enrich import KEY


def identity_links(bio: DataFrame) -> DataFrame:
    """Edges (athlete_id, anchor): every id linked to the smallest id sharing its name and birth.

    Each link group becomes a star around its smallest id, so a large group of
    equal names adds one edge per member instead of one per pair.
    """
    keyed = bio.filter(F.col(KEY).isNotNull()).select(
        KEY, normalize_name("name").alias("_name"), F.trim("born").alias("_born")
    ).filter(F.col("_born").isNotNull() & (F.col("_born") != "") & F.col("_name").isNotNull())
    anchors = keyed.groupBy("_name", "_born").agg(F.min(KEY).alias("anchor"))
    return keyed.join(anchors, ["_name", "_born"]).select(KEY, "anchor").filter(
        F.col(KEY) != F.col("anchor")
    ).distinct()


def identity_clusters(bio: DataFrame) -> DataFrame:
    """One row per distinct athlete id: its cluster (smallest id of the component) and the cluster size."""
    ids = bio.filter(F.col(KEY).isNotNull()).select(KEY).distinct()
    labels = connected_components(identity_links(bio), KEY, "anchor").select(
        F.col("node").alias(KEY), F.col("label").alias("cluster_id")
    )
    assigned = ids.join(labels, KEY, "left").select(KEY, F.coalesce("cluster_id", KEY).alias("cluster_id"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select(KEY, "cluster_id", "cluster_size")
