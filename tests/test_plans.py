"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from zoneflow.operators import quality
from zoneflow.plans import jobs
from zoneflow.plans import medallion
from zoneflow.sources import fs, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, sf):
    p = plan(jobs.clean_all_text_columns(spark, sf))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_summary_prunes_columns_and_pushes_filters(spark, sf):
    df = jobs.summary_by_result_country(spark, sf)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(athlete_id)]" in text
    assert "ReadSchema: struct<country_noc:string,sport:string,athlete_id:bigint,medal:string>" in text
    assert "ReadSchema: struct<athlete_id:bigint,sex:string,height:string,weight:string>" in text


def test_results_are_reduced_before_the_join(spark, sf):
    p = plan(jobs.summary_by_bio_country(spark, sf))
    # Partial counts of the results, and partial sums of the groups, below their exchanges.
    assert p.count("partial_count") >= 1 and p.count("partial_sum") >= 1


def test_no_forced_broadcast(spark, sf):
    # Biographies grow with the data: the planner may broadcast by measured size, never by a hint.
    for df in (jobs.summary_by_result_country(spark, sf), jobs.enrich_using_join(spark, sf)):
        assert "broadcast" not in df._jdf.queryExecution().analyzed().toString().lower()


def test_silver_is_read_in_splits(spark, sf, scratch):
    z = medallion.Zones(scratch)
    bio = tables.bios(spark, sf).coalesce(1)
    medallion.bronze_to_silver_table(spark, bio, z.silver("athlete_bio"), "athlete_bio")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        files = [n for n in fs.list_names(spark, z.silver("athlete_bio")) if n.startswith("part-")]
        assert medallion.read_silver(spark, z, "athlete_bio").rdd.getNumPartitions() > len(files)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_redelivery_walk_never_gathers_one_partition(spark, sf):
    from zoneflow.operators.redelivery import drop_redelivered

    messages = tables.messages(spark, sf)
    # 0 sends every value through pointer doubling, the default walks values over sorted partitions.
    for in_task_below in (0, 1_000_000):
        p = plan(drop_redelivered(messages, in_task_below))
        assert "SinglePartition" not in p
    # Copies are reduced per (value, time) before their first exchange.
    assert "partial_min" in plan(drop_redelivered(messages))


def test_equal_rows_meet_before_they_are_compared(spark, sf):
    results = tables.results(spark, sf)
    silver = [medallion.clean_and_dedupe(rows, name)[0] for rows, name in ((results, "results"), (tables.bios(spark, sf), "bios"))]
    for df in (quality.dedupe_rows(results), quality.dedupe_after_clean(results), *silver):
        before_exchange = plan(df).rpartition("Exchange")[2]
        assert "Scan parquet" in before_exchange and "Aggregate" not in before_exchange
