"""Column layouts of the entities the pipelines move between zones."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw event results as the database holds them: the team flag is still text.
RESULTS_RAW = T.StructType(
    [
        T.StructField("edition", T.StringType()),
        T.StructField("edition_id", T.LongType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("result_id", T.LongType()),
        T.StructField("athlete", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("pos", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("isTeamSport", T.StringType()),
    ]
)

# Event results as published on the topic: the team flag is a JSON boolean.
RESULTS_MESSAGE = T.StructType(
    [
        f if f.name != "isTeamSport" else T.StructField("isTeamSport", T.BooleanType())
        for f in RESULTS_RAW.fields
    ]
)

RESULT_COLUMNS = [f.name for f in RESULTS_RAW.fields]

BIO = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("born", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("special_notes", T.StringType()),
    ]
)

BIO_COLUMNS = [f.name for f in BIO.fields]

# Envelope of a topic record, as a topic source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One text line of a landing CSV file.
LANDING_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SUMMARY_KEYS = ["sport", "medal", "sex", "country_noc"]

SUMMARY = T.StructType(
    [
        T.StructField("sport", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("country_noc", T.StringType()),
        T.StructField("avg_height", T.DoubleType()),
        T.StructField("avg_weight", T.DoubleType()),
        T.StructField("calculation_timestamp", T.TimestampType()),
    ]
)

# Landing folder name of each entity and its bronze column layout.
ENTITIES = {
    "athlete_bio": BIO,
    "athlete_event_results": RESULTS_RAW,
}
