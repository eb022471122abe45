"""The daily file pipeline: landing -> bronze -> silver -> gold.

Each stage reads the zone before it and replaces the zone after it, so a rerun
is a full refresh and a restart after a failed stage simply runs that stage and
the later ones again.  Bronze is typed Parquet, silver is cleaned and
de-duplicated CSV (header row, inner quotes doubled), gold is one CSV file with
the athlete summary.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas
from zoneflow.functions.text import clean_columns
from zoneflow.operators.enrich import grouped_means, with_timestamp
from zoneflow.operators.quality import dedupe_rows
from zoneflow.sinks import zones
from zoneflow.sources import fs, landing

log = logging.getLogger(__name__)

ENTITIES = ("athlete_bio", "athlete_event_results")


def silver_schema(bronze: T.StructType) -> T.StructType:
    """Silver keeps bronze's layout: ids stay numbers, all other columns are cleaned text."""
    return T.StructType(
        [f if isinstance(f.dataType, T.LongType) else T.StructField(f.name, T.StringType()) for f in bronze.fields]
    )


@dataclass
class Zones:
    """Folder layout of one pipeline deployment."""

    root: str

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def gold(self) -> str:
        return f"{self.root}/gold/athlete_summary"

    def marker(self, run: str, stage: str) -> str:
        return f"{self.root}/_runs/{run}/{stage}"


def landing_to_bronze(spark: SparkSession, lines: DataFrame, zones_: Zones, entity: str) -> DataFrame:
    """Parse every landing file of ``entity`` and replace its bronze table; returns the bronze rows."""
    rows = landing.parse_entity(lines, entity, schemas.ENTITIES[entity])
    zones.write_parquet(rows, zones_.bronze(entity))
    return spark.read.parquet(zones_.bronze(entity))


def clean_and_dedupe(df: DataFrame, name: str) -> tuple[DataFrame, Observation, Observation]:
    """Clean every text column and keep one copy of each distinct row, counting both sides."""
    before, after = Observation(f"{name}_before"), Observation(f"{name}_after")
    cleaned = clean_columns(df).observe(before, F.count(F.lit(1)).alias("rows"))
    distinct = dedupe_rows(cleaned).observe(after, F.count(F.lit(1)).alias("rows"))
    return distinct, before, after


def bronze_to_silver_table(
    spark: SparkSession, bronze: DataFrame, silver_path: str, name: str
) -> tuple[DataFrame, Observation, Observation]:
    """Clean, de-duplicate and write one silver CSV table; the counts fill in during the write."""
    distinct, before, after = clean_and_dedupe(bronze, name)
    zones.write_csv(distinct, silver_path)
    log.info("%s: %s rows before and %s after duplicate removal", name, before.get["rows"], after.get["rows"])
    return zones.read_csv(spark, silver_path, silver_schema(bronze.schema), multi_line=False), before, after


def bronze_to_silver(spark: SparkSession, zones_: Zones, entity: str) -> DataFrame:
    bronze = spark.read.parquet(zones_.bronze(entity))
    silver, _, _ = bronze_to_silver_table(spark, bronze, zones_.silver(entity), entity)
    return silver


def read_silver(spark: SparkSession, zones_: Zones, entity: str) -> DataFrame:
    """A silver table; cleaned text holds no line breaks, so files are read in splits."""
    return zones.read_csv(spark, zones_.silver(entity), silver_schema(schemas.ENTITIES[entity]), multi_line=False)


def gold_summary(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Averages per sport and medal of the result, sex and country of the biography."""
    return with_timestamp(grouped_means(results, bio, ["sport", "medal"], ["sex", "country_noc"]))


def silver_to_gold(spark: SparkSession, zones_: Zones) -> DataFrame:
    """Join the silver tables, average per group and replace the single-file gold export."""
    summary = gold_summary(
        read_silver(spark, zones_, "athlete_event_results"), read_silver(spark, zones_, "athlete_bio")
    )
    zones.export_single_csv(summary, zones_.gold())
    return zones.read_csv(spark, zones_.gold(), schemas.SUMMARY)


def for_each_entity(stage: Callable[[str], object]) -> None:
    """Run one stage for every entity at once; their jobs share the cluster and their zones are separate.

    Waits for all entities and raises the first failure, so the stage marker
    is only written when every entity finished.
    """
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        for future in [pool.submit(stage, entity) for entity in ENTITIES]:
            future.result()


def run_daily(spark: SparkSession, lines: DataFrame, zones_: Zones, run: str = "daily") -> DataFrame:
    """Run the three stages in order, replacing every zone; a failing stage stops the later ones.

    A marker per finished stage lets a restart after a failure continue at the
    failed stage.  Once all stages are through, the markers are emptied, so the
    next call of the same ``run`` does every stage again.
    """
    stages = {
        "landing_to_bronze": lambda: for_each_entity(lambda entity: landing_to_bronze(spark, lines, zones_, entity)),
        "bronze_to_silver": lambda: for_each_entity(lambda entity: bronze_to_silver(spark, zones_, entity)),
        "silver_to_gold": lambda: silver_to_gold(spark, zones_),
    }
    behind = False
    for name, stage in stages.items():
        behind = behind or not fs.size(spark, zones_.marker(run, name))
        if behind:
            stage()
            fs.write_text(spark, zones_.marker(run, name), name)
    for name in stages:
        fs.write_text(spark, zones_.marker(run, name), "")
    return zones.read_csv(spark, zones_.gold(), schemas.SUMMARY)
