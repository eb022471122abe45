"""Streaming jobs: any micro-batch split and restarts give the batch answer."""

from __future__ import annotations

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zoneflow import schemas
from zoneflow.operators.enrich import pair_counts
from zoneflow.sinks.buckets import latest, summary_table
from zoneflow.sources import fs
from zoneflow.sources import topic as topic_source
from zoneflow.streaming import jobs as stream_jobs
from zoneflow.streaming import monitors, runner, service

SUMMARY_COLUMNS = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]


@pytest.fixture(scope="module")
def split_topic(spark, sf):
    """The messages laid out as several files, so a stream reads them in several micro-batches."""
    from zoneflow.session import work_dir

    path = work_dir(spark, "split_topic")
    spark.read.parquet(f"{sf}/result_messages.parquet").repartition(4).write.parquet(path)
    return path


def _expected(spark, sf):
    from zoneflow.operators.enrich import grouped_means, usable_bios

    decoded = topic_source.decoded_results(spark.read.parquet(f"{sf}/result_messages.parquet"), keep=[])
    bio = usable_bios(spark.read.parquet(f"{sf}/athlete_bio.parquet"))
    return grouped_means(decoded, bio, ["sport", "medal"], ["sex", "country_noc"])


def rows(df, cols=SUMMARY_COLUMNS):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_complete_summary_over_many_batches(spark, sf, split_topic, scratch):
    stream = topic_source.read_file_topic_stream(spark, split_topic, max_files_per_trigger=1)
    table = stream_jobs.run_summary_history(spark, stream, spark.read.parquet(f"{sf}/athlete_bio.parquet"), scratch)
    assert len(table.batch_ids()) == 4
    assert_same_rows(rows(table.read_latest()), rows(_expected(spark, sf)))
    history = table.read_all()
    # A group present after one batch is present after every later one.
    counts = [r["count"] for r in history.groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert counts == sorted(counts)


def test_update_mode_upsert_equals_complete(spark, sf, split_topic, scratch):
    stream = topic_source.read_file_topic_stream(spark, split_topic, max_files_per_trigger=1)
    table = summary_table(spark, f"{scratch}/summary")
    write = runner.to_upsert_table(table, schemas.SUMMARY_KEYS)
    stream_jobs.run_summary(spark, stream, spark.read.parquet(f"{sf}/athlete_bio.parquet"), scratch, write, changed_only=True)
    assert_same_rows(rows(table.read()), rows(_expected(spark, sf)))


def test_restart_from_checkpoint(spark, sf, scratch):
    msgs = spark.read.parquet(f"{sf}/result_messages.parquet")
    source = f"{scratch}/source"
    bio = spark.read.parquet(f"{sf}/athlete_bio.parquet")
    msgs.filter(F.col("offset") < 2000).repartition(2).write.parquet(source)
    stream_jobs.run_summary_history(spark, topic_source.read_file_topic_stream(spark, source, 1), bio, f"{scratch}/out")
    msgs.filter(F.col("offset") >= 2000).repartition(2).write.mode("append").parquet(source)
    table = stream_jobs.run_summary_history(spark, topic_source.read_file_topic_stream(spark, source, 1), bio, f"{scratch}/out")
    assert len(table.batch_ids()) == 4
    assert_same_rows(rows(table.read_latest()), rows(_expected(spark, sf)))


def test_bronze_exactly_once_over_batches(spark, sf, split_topic, scratch):
    stream = topic_source.read_file_topic_stream(spark, split_topic, max_files_per_trigger=1)
    runner.run_to_end(
        monitors.bronze_messages(stream).writeStream.format("parquet").option("path", f"{scratch}/bronze"),
        f"{scratch}/checkpoint",
    )
    got = spark.read.parquet(f"{scratch}/bronze")
    assert got.count() == spark.read.parquet(f"{sf}/result_messages.parquet").count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_service_takes_up_new_messages_stops_and_resumes(spark, sf, scratch):
    msgs = spark.read.parquet(f"{sf}/result_messages.parquet")
    bio = spark.read.parquet(f"{sf}/athlete_bio.parquet")
    source, table = f"{scratch}/source", summary_table(spark, f"{scratch}/summary")
    part = lambda i: msgs.filter(F.col("offset") % 3 == i).coalesce(1).write.mode("append").parquet(source)
    printed, failures = [], []

    def upsert_failing_once(df, batch_id):
        runner.to_upsert_table(table, schemas.SUMMARY_KEYS)(df, batch_id)
        if batch_id == 2 and not failures:
            failures.append(batch_id)
            raise RuntimeError("made up: the second sink was away")

    def run(stop):
        stream = topic_source.read_file_topic_stream(spark, source)
        app = service.EnrichmentService(
            stream, lambda: bio, [runner.to_topic(f"{scratch}/topic", "out"), upsert_failing_once], f"{scratch}/app", console=lambda df, i: printed.append(df.count())
        )
        app.run(stop, every="0 seconds", poll=0.2)

    def wait_for(batches):
        deadline = time.time() + 120
        while (table.batch() is None or table.batch() < batches) and time.time() < deadline:
            time.sleep(0.2)

    part(0)
    asked = threading.Event()
    lasting = threading.Thread(target=run, args=(asked.is_set,))
    lasting.start()
    wait_for(0)
    part(1)
    wait_for(1)
    assert lasting.is_alive()
    asked.set()
    lasting.join(60)
    assert not lasting.is_alive() and printed
    part(2)
    # The failure of one query ends the application; the repeated batch leaves no second copy.
    with pytest.raises(Exception, match="made up"):
        run(lambda: False)
    run(lambda: (table.batch() or 0) >= 2 and len(fs.list_names(spark, f"{scratch}/app/sinks/checkpoint/commits")) >= 3)
    assert_same_rows(rows(table.read()), rows(_expected(spark, sf)))
    sent = spark.read.parquet(f"{scratch}/topic").select("offset", F.from_json(F.decode("value", "UTF-8"), schemas.SUMMARY).alias("r")).select("offset", "r.*")
    assert_same_rows(rows(latest(sent, schemas.SUMMARY_KEYS, ["offset"])), rows(_expected(spark, sf)))


def test_messages_are_reduced_before_they_meet_biographies(spark, sf):
    decoded = topic_source.decoded_results(spark.read.parquet(f"{sf}/result_messages.parquet"), keep=[], fields=["athlete_id", "sport", "medal"])
    plan = pair_counts(decoded, spark.read.parquet(f"{sf}/athlete_bio.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join Inner")
    assert "Aggregate [athlete_id" in plan[join:] and "explode" not in plan
