"""Tables changed in place, and the jobs built on them, against plain versions on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from zoneflow.operators import deliveries
from zoneflow.sinks.buckets import BucketTable, hashed
from zoneflow.sources import fs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_an_update_writes_affected_buckets_only(spark, scratch):
    table = BucketTable(spark, scratch, F.col("k") % 4)
    table.upsert(spark.createDataFrame([(k, "old") for k in range(8)], "k long, v string"), ["k"])
    kept = lambda: {n: fs.list_names(spark, f"{scratch}/rows/_place=0/{n}") for n in ("_bucket=0", "_bucket=2", "_bucket=3")}
    before = kept()
    for i in range(3):
        table.upsert(spark.createDataFrame([(1, f"new{i}")], "k long, v string"), ["k"])
    assert kept() == before
    assert rows(table.read()) == sorted([(1, "new2"), *[(k, "old") for k in range(8) if k != 1]])
    # Two states of the changed bucket at most, whatever the number of updates.
    assert fs.list_names(spark, f"{scratch}/rows/_place=1") == ["_bucket=1"]


def test_emptied_buckets_and_repeated_batches(spark, scratch):
    table = BucketTable(spark, scratch, hashed(["k"], 4))
    change = lambda n: spark.createDataFrame([("a", n), (None, 1)], "k string, n long")
    for batch, n in enumerate((5, 1, -6)):
        assert table.add(change(n), ["k"], "n", batch=batch)
        assert not table.add(change(n), ["k"], "n", batch=batch)
    assert rows(table.read()) == [(None, 3)]
    table.add(change(2), ["k"], "n", batch=3)
    assert rows(table.read()) == sorted([("a", 2), (None, 4)], key=repr)


def test_an_update_that_fails_changes_nothing(spark, scratch):
    table = BucketTable(spark, scratch, hashed(["k"], 2))
    table.upsert(spark.createDataFrame([(1, "a")], "k long, v string"), ["k"], batch=0)
    bad = spark.createDataFrame([(1, "b")], "k long, v string").withColumn("v", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        table.upsert(bad, ["k"], batch=1)
    assert rows(table.read()) == [(1, "a")] and table.batch() == 0


# --- the gold summary -------------------------------------------------------


def upload(number, bios, results):
    """Landing lines of one upload: biographies (id, sex, height) and results (id, athlete, sport)."""
    files = {
        "athlete_bio": ["athlete_id,name,sex,height,weight,country_noc", *[f"{i},A,{s},{h},70,N-{i % 2}" for i, s, h in bios]],
        "athlete_event_results": ["result_id,athlete_id,sport,medal", *[f"{r},{a},{s}," for r, a, s in results]],
    }
    return [(f"landing/{e}/upload-{number:05d}.csv", i + 1, line) for e, own in files.items() for i, line in enumerate(own)]


def landing_table(spark, *uploads):
    return spark.createDataFrame([line for u in uploads for line in u], "file_name string, line_no long, line string")


def gold(df):
    return df.drop("calculation_timestamp").collect()


# --- biography versions -----------------------------------------------------


# --- deliveries ---------------------------------------------------------------


def plain_deliveries(messages):
    """(offset of the earliest, copies, last minute) for (value, offset, minute)."""
    out = []
    for value in {m[0] for m in messages}:
        own = sorted((minute, offset) for v, offset, minute in messages if v == value)
        run = [own[0]]
        for m in own[1:]:
            if m[0] - run[-1][0] > 60:
                out.append((run[0][1], len(run), run[-1][0]))
                run = []
            run.append(m)
        out.append((run[0][1], len(run), run[-1][0]))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_arrival_order_never_changes_deliveries(spark, scratch, seed):
    r = random.Random(seed)
    made_up = [(f"v{r.randrange(3)}", offset, r.randrange(0, 3000, 20)) for offset in range(150)]
    start = dt.datetime(2026, 3, 1)
    table = deliveries.delivery_table(spark, scratch)
    write = deliveries.deliveries_batch(table)
    r.shuffle(made_up)
    for batch in range(4):
        part = [("t", 0, o, start + dt.timedelta(minutes=m), v.encode()) for v, o, m in made_up[batch * 40 : (batch + 1) * 40]]
        df = spark.createDataFrame(part, "topic string, partition int, offset long, timestamp timestamp, value binary")
        write(df, batch)
        write(df, batch)
    minutes = (F.unix_timestamp("last_timestamp") - int(start.replace(tzinfo=dt.timezone.utc).timestamp())) / 60
    got = deliveries.read_deliveries(table).select("offset", "copies", minutes.cast("long"))
    assert rows(got) == sorted(map(tuple, plain_deliveries(made_up)), key=repr)
