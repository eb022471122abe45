"""Column functions: number and flag reading, cleaning (property-tested against Python's re)."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zoneflow.functions import clean_text, parse_flag, to_integer, to_number
from zoneflow.functions.text import normalize_name


def column(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_number_reading(spark):
    cases = {
        " 80 ": 80.0, "80.5": 80.5, "1.80e2": 180.0, "1e2": 100.0, "NaN": math.nan, "Infinity": math.inf,
        "-Infinity": -math.inf, "178-180": None, "60, 62": None, "80kg": None, "n/a": None, "": None,
        None: None, "80d": None, "80f": None, ".5": 0.5, "+5": 5.0,
    }
    got = {r.t: r.n for r in column(spark, list(cases)).select("t", to_number("t").alias("n")).collect()}
    for text, want in cases.items():
        have = got[text]
        assert (have is None and want is None) or (
            have is not None and want is not None and (have == want or (math.isnan(have) and math.isnan(want)))
        ), (text, have, want)


def test_integer_reading(spark):
    cases = {"12": 12, " 12 ": 12, "-3": -3, "44.0": None, "x7": None, "": None, None: None, "99999999999999999999": None}
    got = {r.t: r.n for r in column(spark, list(cases)).select("t", to_integer("t").alias("n")).collect()}
    assert got == cases


def test_flag_parsing(spark):
    cases = {" True ": True, "FALSE": False, "False ": False, "true": True, "1": None, "yes": None, "": None,
             None: None, "\tTrue": None}
    got = {r.t: r.f for r in column(spark, list(cases)).select("t", parse_flag("t").alias("f")).collect()}
    assert got == cases


def test_clean_examples(spark):
    cases = {
        "1,500 metres, Men": "1,500metres,Men",
        "Ski-Jumping (Normal Hill)": "SkiJumpingNormalHill",
        None: "None",
        "": "",
        "a\\b \"c\" 'd', e.f-g_h": "a\\b\"c\"'d',e.fgh",
        "Zoë\n\tX\u0000😀": "ZoX",
    }
    got = {r.t: r.c for r in column(spark, list(cases)).select("t", clean_text("t").alias("c")).collect()}
    assert got == cases
    kept = column(spark, [None, "--", "a b"]).select(clean_text("t", null_token=None).alias("c")).collect()
    assert [r.c for r in kept] == [None, None, "ab"]


PYTHON_CLEAN = re.compile(r"[^a-zA-Z0-9,.\\\"']")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=60))
def test_clean_equals_python_regex(spark, texts):
    got = [r.c for r in column(spark, texts).select(clean_text("t").alias("c")).collect()]
    assert got == [PYTHON_CLEAN.sub("", t) for t in texts]
    twice = column(spark, got).select(clean_text("t").alias("c")).collect()
    assert [r.c for r in twice] == got


def test_normalize_name(spark):
    got = column(spark, ["  Jane \t  DOE ", "ÉLODIE  x"]).select(normalize_name("t").alias("n")).collect()
    assert [r.n for r in got] == ["jane doe", "élodie x"]
    assert column(spark, [None]).select(normalize_name(F.col("t")).alias("n")).first().n is None


def test_utc_hour_ignores_session_time_zone(spark):
    from zoneflow.functions.numbers import utc_hour

    df = spark.createDataFrame([("2026-03-01 10:47:12",)], "t string").select(F.to_timestamp("t").alias("ts"))
    want = df.select(utc_hour("ts").alias("h")).first().h
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert df.select(utc_hour("ts").alias("h")).first().h == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
