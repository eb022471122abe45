"""Topic messages: decoding, rejection reasons and encoding against Python's json module."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zoneflow import schemas
from zoneflow.functions.json import encode_row
from zoneflow.plans import jobs
from zoneflow.plans.enrichment import results_as_messages
from zoneflow.sources import topic as topic_source

KINDS = {"string": str, "long": int, "boolean": bool}
FIELDS = [(f.name, KINDS[f.dataType.typeName()]) for f in schemas.RESULTS_MESSAGE.fields]


def parse(text):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def brute_decode(raw: bytes | None):
    obj = parse(raw.decode("utf-8", errors="replace")) if raw is not None else None
    out = []
    for name, kind in FIELDS:
        v = obj.get(name) if obj else None
        if kind is int:
            v = v if type(v) is int and -(2**63) <= v < 2**63 else None
        elif kind is bool:
            v = v if type(v) is bool else None
        else:
            v = v if isinstance(v, str) else None
        out.append(v)
    return out


def brute_reason(raw: bytes | None):
    text = raw.decode("utf-8", errors="replace") if raw is not None else ""
    if text.strip() == "":
        return "empty"
    if parse(text) is None:
        return "not_json"
    if all(v is None for v in brute_decode(raw)):
        return "no_fields"
    return None


@pytest.fixture(scope="module")
def messages_pd(any_sf):
    return pd.read_parquet(f"{any_sf}/result_messages.parquet")


def test_permissive_decode_matches_json(spark, any_sf, messages_pd):
    got = [tuple(r) for r in jobs.results_json_decode_permissive(spark, any_sf).collect()]
    expected = [
        (r.topic, r.partition, r.offset, *brute_decode(r.value)) for r in messages_pd.itertuples(index=False)
    ]
    assert_same_rows(got, expected)


def test_strict_reasons_match_json(spark, any_sf, messages_pd):
    got = [tuple(r) for r in jobs.results_json_decode_strict(spark, any_sf).collect()]
    expected = []
    for r in messages_pd.itertuples(index=False):
        reason = brute_reason(r.value)
        expected.append((r.topic, r.partition, r.offset, reason is None, reason))
    assert_same_rows(got, expected)


def test_dead_letters_are_all_null_decodes(spark, any_sf, messages_pd):
    from zoneflow.streaming import jobs as stream_jobs

    got = [(r.topic, r.partition, r.offset, r.raw) for r in stream_jobs.stream_dead_letter(spark, any_sf).collect()]
    expected = [
        (r.topic, r.partition, r.offset, r.value.decode("utf-8", errors="replace"))
        for r in messages_pd.itertuples(index=False)
        if r.value is not None and all(v is None for v in brute_decode(r.value))
    ]
    assert_same_rows(got, expected)


# Made-up message texts covering each decoding rule.
ODD_VALUES = [
    '{"sport":"Luge","edition_id":"44","Athlete_ID":5}',
    '{"edition_id":44.0,"athlete_id":7,"isTeamSport":true,"ingest_note":"x"}',
    '[{"sport":"Luge"}]',
    '{"sport":"Lu',
    "",
    "   ",
    "plain prose",
    '{"zz":1}',
    '{"athlete_id":99999999999999999999}',
]


def test_odd_values(spark):
    df = spark.createDataFrame([(v.encode(),) for v in ODD_VALUES], "value binary")
    decoded = topic_source.decoded_results(df, keep=[]).collect()
    assert decoded[0].sport == "Luge" and decoded[0].edition_id is None and decoded[0].athlete_id is None
    assert decoded[1].edition_id is None and decoded[1].athlete_id == 7 and decoded[1].isTeamSport is True
    assert all(all(v is None for v in r) for r in decoded[2:])
    ok, reason = topic_source.message_status(df)
    got = [r.reason for r in df.select(reason.alias("reason")).collect()]
    assert got == [None, None, "not_json", "not_json", "empty", "empty", "not_json", "no_fields", "no_fields"]


def test_encode_then_decode_round_trip(spark, sf):
    results = spark.read.parquet(f"{sf}/event_results.parquet")
    typed = results.withColumn("isTeamSport", F.lower(F.trim("isTeamSport")) == "true")
    msgs = typed.select(encode_row(typed.columns).alias("value")).withColumn("value", F.encode("value", "UTF-8"))
    back = topic_source.decoded_results(msgs, keep=[])
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in typed.collect()])


def test_encode_drops_null_fields(spark, sf):
    rows = jobs.results_json_encode(spark, sf).limit(2000).collect()
    for r in rows:
        obj = json.loads(r.value)
        assert all(v is not None for v in obj.values())
    empty = spark.createDataFrame([(None, None)], "a string, b bigint")
    assert empty.select(encode_row().alias("v")).first().v == "{}"


def canonical(obj) -> str:
    return json.dumps(obj, sort_keys=True)


def test_published_messages_decode_to_parsed_results(spark, sf):
    values = [json.loads(r.value) for r in jobs.publish_results_to_topic(spark, sf).collect()]
    expected = [json.loads(r.value) for r in results_as_messages(spark.read.parquet(f"{sf}/event_results.parquet")).collect()]
    assert sorted(map(canonical, values)) == sorted(map(canonical, expected))


def test_republishing_appends_a_second_copy_with_new_offsets(spark, sf, scratch):
    from zoneflow.sinks.topic import publish_files

    values = results_as_messages(spark.read.parquet(f"{sf}/event_results.parquet"))
    publish_files(values, scratch, "results")
    publish_files(values, scratch, "results")
    topic = topic_source.read_file_topic(spark, scratch)
    n = values.count()
    assert topic.count() == 2 * n
    assert topic.select("topic", "partition", "offset").distinct().count() == 2 * n
