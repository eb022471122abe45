"""Registered jobs that write zones, tables or topics return the rows of the plain queries behind them."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zoneflow.functions.text import clean_text
from zoneflow.operators.enrich import grouped_means, summary_by_result_country, usable_bios
from zoneflow.plans import jobs
from zoneflow.sources import tables
from zoneflow.sources import topic as topic_source
from zoneflow.streaming import jobs as stream_jobs

SUMMARY = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]


def rows(df, columns=SUMMARY):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture(scope="module")
def decoded(spark, sf):
    return topic_source.decoded_results(tables.messages(spark, sf)).persist()


@pytest.fixture(scope="module")
def live(spark, sf, decoded):
    """The streaming summary worked out as one batch."""
    return rows(grouped_means(decoded, usable_bios(tables.bios(spark, sf)), ["sport", "medal"], ["sex", "country_noc"]))


@pytest.mark.parametrize("job", [stream_jobs.stream_console_debug, stream_jobs.streaming_app_entry, stream_jobs.stream_fanout_sinks])
def test_streaming_summaries(spark, sf, live, job):
    assert_same_rows(rows(job(spark, sf)), live)


def test_summary_messages(spark, sf, live):
    number = lambda v: None if v is None else float(v)
    sent = [json.loads(r["value"]) for r in stream_jobs.summary_as_json_messages(spark, sf).collect()]
    assert_same_rows([(*[m.get(k) for k in SUMMARY[:4]], number(m.get("avg_height")), number(m.get("avg_weight"))) for m in sent], live)


@pytest.mark.parametrize("job", [jobs.batch_enrichment_summary, jobs.batch_summary_to_table])
def test_batch_summaries(spark, sf, job):
    assert_same_rows(rows(job(spark, sf)), rows(summary_by_result_country(tables.results(spark, sf), tables.bios(spark, sf))))


def test_topic_summary(spark, sf, decoded):
    assert_same_rows(rows(jobs.topic_batch_enrichment(spark, sf)), rows(summary_by_result_country(decoded, tables.bios(spark, sf))))


def test_exported_gold_summary(spark, sf):
    assert_same_rows(rows(jobs.gold_single_file_export(spark, sf)), rows(jobs.silver_to_gold_summary(spark, sf)))


def test_cleaned_results_once_each(spark, sf):
    got = stream_jobs.stream_clean_dedupe_results(spark, sf)
    ok, _ = topic_source.message_status(tables.messages(spark, sf))
    plain = topic_source.decoded_results(tables.messages(spark, sf).filter(ok), keep=[])
    texts = {f.name for f in plain.schema.fields if f.dataType.typeName() == "string"}
    expected = plain.select([clean_text(c).alias(c) if c in texts else F.col(c) for c in plain.columns]).distinct()
    assert_same_rows(rows(got, plain.columns), rows(expected, plain.columns))


def test_hourly_activity(spark, sf):
    counts = {}
    for r in topic_source.decoded_results(tables.messages(spark, sf), keep=["timestamp"]).filter("sport is not null").select(F.unix_timestamp("timestamp").alias("t"), "sport").collect():
        key = (r["t"] // 3600 * 3600, r["sport"])
        counts[key] = counts.get(key, 0) + 1
    got = stream_jobs.stream_hourly_sport_activity(spark, sf).select(F.unix_timestamp("window_start"), "sport", "results")
    assert {(r[0], r[1]): r[2] for r in got.collect()} == counts
