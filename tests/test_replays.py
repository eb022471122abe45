"""Repeated batches, repeated daily runs and odd messages, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.json import decode_status, decode_value, value_text
from zoneflow.functions.text import normalize_name

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def messages(spark, copies):
    """Copies of one value, as (offset, minutes after noon)."""
    noon = dt.datetime(2026, 3, 1, 12)
    return spark.createDataFrame([("t", 0, o, noon + dt.timedelta(minutes=m), bytearray(b"{}")) for o, m in copies], MESSAGE)


def test_invalid_bytes_become_replacement_characters(spark):
    df = spark.createDataFrame([(bytearray(b'{"sport":"a\xffb"}'),)], "value binary")
    assert df.select(decode_value(value_text("value"), schemas.RESULTS_MESSAGE)["sport"]).first()[0] == "a�b"


@pytest.mark.parametrize(
    "text, sport, reason",
    [
        ('{"sport":"x"}', "x", None),
        ('{"sport":"x"} trailing', None, "not_json"),
        ('{"sport":"x"} {"sport":"y"}', None, "not_json"),
        ('{"sport":"x"},{"sport":"y"}', None, "not_json"),
        ("{'sport':'x'}", None, "not_json"),
        ('{"sport":"x"}}', None, "not_json"),
        ('{"sport":"x"},"more":{"a":2}', None, "not_json"),
        ('[{"sport":"x"}]', None, "not_json"),
        ('{"sport":5}', "5", None),
        ('{"sport":"x","edition_id":"abc"}', "x", None),
        ('{"sport":"x"', None, "not_json"),
        ("5", None, "not_json"),
        ("{}", None, "no_fields"),
        (" ", None, "empty"),
    ],
)
def test_messages_hold_exactly_one_object(spark, text, sport, reason):
    df = spark.createDataFrame([(text,)], "t string")
    decoded = decode_value(F.col("t"), schemas.RESULTS_MESSAGE)
    ok, why = decode_status(F.col("t"), schemas.RESULTS_MESSAGE)
    assert tuple(df.select(decoded["sport"], ok, why).first()) == (sport, reason is None, reason)


def landing_lines(spark, height):
    texts = {
        "athlete_bio": ["athlete_id,name,sex,height,weight,country_noc", f"1,Ann,Female,{height},70,AAA"],
        "athlete_event_results": ["athlete_id,sport,medal,country_noc", "1,Rowing,Gold,AAA"],
    }
    table = [(f"landing/{e}/upload-00001.csv", i + 1, line) for e, own in texts.items() for i, line in enumerate(own)]
    return spark.createDataFrame(table, "file_name string, line_no long, line string")


def test_names_lose_every_edge_space(spark):
    assert spark.createDataFrame([("\t Ann \n Lee\t",)], "n string").select(normalize_name("n")).first()[0] == "ann lee"
