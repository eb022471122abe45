"""Event sheets and late biographies: rows of small batches in any order against plain Python."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.test_messages import FIELDS, brute_decode
from zoneflow import schemas
from zoneflow.operators.event_sheets import RunningSheets
from zoneflow.sources import topic as topic_source
from zoneflow.streaming import jobs as stream_jobs
from zoneflow.streaming import late_bios

NAMES = [name for name, _ in FIELDS]


@pytest.fixture(scope="module")
def decoded(any_sf):
    values = pd.read_parquet(f"{any_sf}/result_messages.parquet")["value"]
    return [dict(zip(NAMES, brute_decode(v))) for v in values]


def split_stream(spark, table, schema, path, key):
    """A table as a stream of three files, rows of one key together."""
    table.repartition(3, key).write.parquet(path)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def binary(value):
    return value.encode() if isinstance(value, str) else value


def plain_sheets(decoded):
    events = defaultdict(set)
    for row in decoded:
        if row["result_id"] is not None:
            events[row["result_id"]].add(tuple(row[n] for n in NAMES))
    for result_id, rows in events.items():
        rows = [dict(zip(NAMES, r)) for r in rows]
        named = []
        for name in ("edition_id", "sport", "event"):
            counts = Counter(r[name] for r in rows if r[name] is not None)
            named.append(min(counts, key=lambda v: (-counts[v], binary(v)), default=None))
        entries = set()
        for r in rows:
            found = re.fullmatch("=?([0-9]{1,18})", (r["pos"] or "").strip(" "))
            entries.add((int(found[1]) if found else None, *[r[n] for n in ("athlete_id", "athlete", "country_noc", "pos", "medal")]))
        ordered = sorted(entries, key=lambda e: [(v is None, 0 if v is None else binary(v)) for v in e])
        yield (result_id, *named, str(ordered))


def sheet_rows(df):
    return [(r["result_id"], r["edition_id"], r["sport"], r["event"], str([tuple(e) for e in r["entries"]])) for r in df.collect()]


def test_event_sheets_equal_plain_ones(spark, any_sf, decoded, scratch):
    messages = spark.read.parquet(f"{any_sf}/result_messages.parquet")
    source = split_stream(spark, messages, schemas.MESSAGE, f"{scratch}/in", F.rand(5))
    table = stream_jobs.run_event_sheets(spark, source, f"{scratch}/out")
    expected = list(plain_sheets(decoded))
    assert sorted(sheet_rows(table.read())) == sorted(expected)
    # The newest message about each event is its sheet.
    newest = {}
    for r in sorted(topic_source.read_file_topic(spark, f"{scratch}/out/topic").collect(), key=lambda r: r["offset"]):
        sheet = json.loads(r["value"])
        newest[sheet["result_id"]] = len(sheet["entries"])
    assert newest == {r["result_id"]: len(r["entries"]) for r in table.read().collect()}


def test_repeated_batches_hand_on_the_same_sheets(spark, scratch):
    """The results are made up for the test."""
    message = lambda i, pos: (json.dumps({"result_id": i, "athlete_id": 7, "pos": pos}).encode(),)
    batch = lambda *rows: spark.createDataFrame(list(rows), "value binary")
    running = RunningSheets(spark, f"{scratch}/results", buckets=2)
    handed = []
    write = running.batches(lambda df, i: handed.append((i, sorted(r["result_id"] for r in df.collect()))))

    def broken(df, i):
        handed.append((i, sorted(r["result_id"] for r in df.collect())))
        raise OSError

    write(batch(message(1, "1"), message(2, "=2")), 0)
    second = batch(message(1, "1"), message(2, "3"), message(3, "DNF"))
    with pytest.raises(OSError):
        running.batches(broken)(second, 1)
    write(second, 1)
    write(second, 1)
    write(second, 2)
    assert handed == [(0, [1, 2]), (1, [2, 3]), (1, [2, 3]), (2, [])]


def plain_number(text):
    try:
        return float(text) if "_" not in text else None
    except (TypeError, ValueError):
        return None


def plain_biographies(lines):
    """The last record of each athlete, by Python's CSV reader."""
    last = {}
    own = lines[lines["file_name"].str.startswith("landing/athlete_bio/", na=False)]
    for _, part in sorted(own.groupby("file_name")):
        text = "\n".join(line.rstrip("\r") for line in part.sort_values("line_no")["line"].fillna(""))
        for row in csv.DictReader(io.StringIO(text)):
            if (row["athlete_id"] or "").strip():
                last[int(row["athlete_id"])] = {k: v or None for k, v in row.items()}
    return last


def test_late_biographies_equal_plain_summary(spark, sf, scratch):
    values = pd.read_parquet(f"{sf}/result_messages.parquet")["value"]
    bios = plain_biographies(pd.read_parquet(f"{sf}/landing_files.parquet"))
    groups = defaultdict(list)
    for value in values:
        row = dict(zip(NAMES, brute_decode(value)))
        bio = bios.get(row["athlete_id"])
        measures = bio and (plain_number(bio["height"]), plain_number(bio["weight"]))
        if bio and None not in measures:
            groups[row["sport"], row["medal"], bio["sex"], bio["country_noc"]].append(measures)
    expected = [(*k, len(v), sum(h for h, _ in v) / len(v), sum(w for _, w in v) / len(v)) for k, v in groups.items()]
    messages = split_stream(spark, spark.read.parquet(f"{sf}/result_messages.parquet"), schemas.MESSAGE, f"{scratch}/messages", F.rand(6))
    lines = split_stream(spark, spark.read.parquet(f"{sf}/landing_files.parquet"), schemas.LANDING_LINE, f"{scratch}/lines", "file_name")
    found = stream_jobs.run_late_biographies(spark, messages, lines, f"{scratch}/out")
    assert found.columns == [*schemas.SUMMARY_KEYS, "results", "avg_height", "avg_weight"]
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_corrections_move_results_between_groups(spark, scratch):
    """The biography and the results are made up for the test."""
    result = (True, json.dumps({"athlete_id": 7, "sport": "Luge"}).encode(), None, None, None)

    def upload(number, sex, height):
        name = f"landing/athlete_bio/upload-{number:05d}.csv"
        return [(False, None, name, 1, "athlete_id,sex,height,weight"), (False, None, name, 2, f"7,{sex},{height},70")]

    running = late_bios.LateBiographies(spark, scratch, buckets=2)
    kinds = "is_message boolean, value binary, file_name string, line_no long, line string"
    state = lambda: [(r["sex"], r["results"], r["avg_height"]) for r in running.summary().collect()]
    steps = [
        ([result, result], []),
        (upload(2, "F", 170), [("F", 2, 170.0)]),
        ([result, *upload(1, "M", 180)], [("F", 3, 170.0)]),
        (upload(3, "M", 181), [("M", 3, 181.0)]),
        (upload(4, "M", "n/a"), []),
    ]
    for number, (rows, expected) in enumerate(steps):
        # Every other batch is given twice.
        for _ in range(1 + number % 2):
            running.take_in(spark.createDataFrame(rows, kinds), number)
            assert state() == expected
