"""The daily chain: stage order, reruns and restarts leave one run's rows in every zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zoneflow.plans import medallion
from zoneflow.sources import fs

GOLD = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


@pytest.fixture(scope="module")
def lines(spark, sf):
    return spark.read.parquet(f"{sf}/landing_files.parquet")


def test_rerun_and_restart_keep_one_run(spark, lines, scratch):
    zones_ = medallion.Zones(scratch)
    first = rows(medallion.run_daily(spark, lines, zones_, run="a"), GOLD)
    bronze = spark.read.parquet(zones_.bronze("athlete_bio")).count()
    silver = medallion.read_silver(spark, zones_, "athlete_event_results").count()
    second = rows(medallion.run_daily(spark, lines, zones_, run="b"), GOLD)
    assert_same_rows(second, first)
    assert spark.read.parquet(zones_.bronze("athlete_bio")).count() == bronze
    assert medallion.read_silver(spark, zones_, "athlete_event_results").count() == silver
    # A run that stopped after bronze continues with silver and gold.
    fs.write_text(spark, zones_.marker("c", "landing_to_bronze"), "done")
    assert_same_rows(rows(medallion.run_daily(spark, lines, zones_, run="c"), GOLD), first)


def test_failed_stage_stops_the_chain(spark, lines, scratch):
    zones_ = medallion.Zones(scratch)
    only_bio = lines.filter(F.col("file_name").startswith("landing/athlete_bio/"))
    with pytest.raises(FileNotFoundError):
        medallion.run_daily(spark, only_bio, zones_)
    assert not fs.exists(spark, zones_.silver("athlete_bio"))
    assert not fs.exists(spark, zones_.marker("daily", "landing_to_bronze"))


def test_silver_csv_keeps_quotes_and_backslashes(spark, scratch):
    # Made-up values with every character cleaning keeps.
    df = spark.createDataFrame([(1, 'a"b', "c\\d", "e,f", "'g'")], "athlete_id bigint, a string, b string, c string, d string")
    silver, before, after = medallion.bronze_to_silver_table(spark, df, f"{scratch}/s", "t")
    assert rows(silver) == [(1, 'a"b', "c\\d", "e,f", "'g'")]
    assert before.get["rows"] == 1 and after.get["rows"] == 1
