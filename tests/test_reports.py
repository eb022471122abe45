"""Reports without stating SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zoneflow.operators.model import medal_model
from zoneflow.plans import jobs
from zoneflow.streaming import jobs as stream_jobs
from zoneflow.operators.redelivery import drop_redelivered

NUMBER = re.compile(
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$"
)


def num(t):
    return float(t.strip()) if isinstance(t, str) and NUMBER.match(t) else None


@pytest.fixture(scope="module")
def bio_pd(sf):
    return pd.read_parquet(f"{sf}/athlete_bio.parquet")


@pytest.fixture(scope="module")
def results_pd(sf):
    return pd.read_parquet(f"{sf}/event_results.parquet")


def brute_redelivery(msgs: pd.DataFrame):
    kept = []
    msgs = msgs.assign(t=(msgs.timestamp - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1))
    for _, g in msgs.groupby(msgs.value.map(bytes)):
        last = None
        for r in g.sort_values(["t", "partition", "offset"]).itertuples():
            if last is None or r.t - last > 3600 * 1_000_000:
                kept.append((r.topic, r.partition, r.offset))
                last = r.t
    return kept


def test_redelivery_matches_walk(spark, any_sf):
    expected = brute_redelivery(pd.read_parquet(f"{any_sf}/result_messages.parquet"))
    got = [(r.topic, r.partition, r.offset) for r in jobs.dedupe_redelivered(spark, any_sf).collect()]
    assert_same_rows(got, expected)
    streamed = stream_jobs.stream_dedupe_redelivered(spark, any_sf).collect()
    assert_same_rows([(r.topic, r.partition, r.offset) for r in streamed], expected)


def test_redelivery_long_chain(spark):
    # Made-up copies of one value every 40 minutes: kept at 0, 80, 160 minutes.
    rows = [("t", 0, i, pd.Timestamp("2026-03-01", tz="UTC") + pd.Timedelta(minutes=40 * i), b"same") for i in range(5)]
    rows.append(("t", 1, 0, pd.Timestamp("2026-03-01", tz="UTC"), b"other"))
    df = spark.createDataFrame(
        [(a, b, c, d.to_pydatetime(), e) for a, b, c, d, e in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    got = sorted((r.partition, r.offset) for r in drop_redelivered(df).collect())
    assert got == [(0, 0), (0, 2), (0, 4), (1, 0)]


def union_find_clusters(bio: pd.DataFrame):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    bio = bio[bio.athlete_id.notna()]
    for i in bio.athlete_id.unique():
        parent[int(i)] = int(i)
    key_owner = {}
    for r in bio.itertuples():
        born = r.born.strip() if isinstance(r.born, str) else None
        if not born or not isinstance(r.name, str):
            continue
        key = (re.sub(r"\s+", " ", r.name.strip()).lower(), born)
        if key in key_owner:
            union(key_owner[key], int(r.athlete_id))
        else:
            key_owner[key] = int(r.athlete_id)
    roots = {i: find(i) for i in parent}
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    return [(i, c, sizes[c]) for i, c in roots.items()]


def test_identity_clusters_match_union_find(spark, any_sf):
    got = [tuple(r) for r in jobs.athlete_identity_clusters(spark, any_sf).collect()]
    assert_same_rows(got, union_find_clusters(pd.read_parquet(f"{any_sf}/athlete_bio.parquet")))


def test_identity_chain_needs_several_rounds(spark):
    # Made-up biographies: 5-4 share one birth text, 4-3 another, 3-1 a third.
    rows = [
        (5, "A B", "x"), (4, "a  b", "x"), (4, "C", "y"), (3, "c", "y "), (3, "D", "z"), (1, "d", "z"), (2, "E", None),
    ]
    df = spark.createDataFrame(rows, "athlete_id bigint, name string, born string")
    from zoneflow.operators.identity import identity_clusters

    got = sorted(tuple(r) for r in identity_clusters(df).collect())
    assert got == [(1, 1, 4), (2, 2, 1), (3, 1, 4), (4, 1, 4), (5, 1, 4)]


def test_approx_distinct_within_five_percent(spark, sf, results_pd):
    got = {(r.edition_id, r.sport): r.athletes for r in jobs.athletes_per_sport_approx(spark, sf).collect()}
    exact = results_pd.groupby(["edition_id", "sport"], dropna=False).athlete_id.nunique()
    assert len(got) == len(exact)
    for (e, s), n in exact.items():
        key = (None if pd.isna(e) else int(e), s)
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf, results_pd, bio_pd):
    got = {(r.sport, r.sex): r for r in jobs.height_quantiles_approx(spark, sf).collect()}
    pairs = results_pd[results_pd.athlete_id.notna()][["athlete_id", "sport"]].drop_duplicates()
    b = bio_pd[bio_pd.athlete_id.notna()].drop_duplicates().assign(h=lambda d: d.height.map(num))
    b = b[b.h.notna() & np.isfinite(b.h.astype(float))]
    pop = pairs.merge(b[["athlete_id", "sex", "h"]], on="athlete_id")
    groups = pop.groupby(["sport", "sex"], dropna=False)
    assert len(got) == groups.ngroups
    for (sport, sex), g in groups:
        r = got[(sport, None if pd.isna(sex) else sex)]
        values = np.sort(g.h.to_numpy())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - max(1, int(0.01 * n))), min(n, target + max(1, int(0.01 * n)))
            assert values[lo - 1] * 0.99 <= v <= values[hi - 1] * 1.01


def test_medal_model_scores_every_result(spark, sf, results_pd):
    scored = jobs.medal_body_model(spark, sf)
    assert scored.count() == len(results_pd)
    probs = [r.medal_probability for r in scored.select("medal_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_medal_model_reads_each_biography_once(spark, scratch):
    # Made up for this test.
    bios = spark.range(20).selectExpr("id as athlete_id", "if(id % 2 = 0, 'Male', 'Female') as sex", "string(160 + id) as height", "string(60 + id) as weight")
    results = spark.range(60).selectExpr("id as result_id", "id % 20 as athlete_id", "'Judo' as sport", "if(id % 3 = 0, 'Gold', null) as medal")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(height):
        reads.add(1)
        return height

    scored = medal_model(results, bios.withColumn("height", counted("height")), scratch)
    assert len(scored.collect()) == 60
    assert reads.value == 20


def test_sample_rows_are_input_rows(spark, sf):
    sample = [tuple(r) for r in jobs.sample_rows(spark, sf).collect()]
    assert len(sample) == 5
    full = {tuple(r) for r in spark.read.parquet(f"{sf}/event_results.parquet").collect()}
    assert all(r in full for r in sample)


def test_streamed_redelivery_in_time_order_equals_walk(spark, sf):
    from pyspark.sql import functions as F

    from zoneflow.operators.redelivery import drop_redelivered_batch

    msgs = spark.read.parquet(f"{sf}/result_messages.parquet")
    t = F.unix_micros("timestamp")
    bounds = msgs.select(F.percentile_approx(t, [0.33, 0.66], 10000).alias("q")).first().q
    parts = [msgs.filter(t < bounds[0]), msgs.filter((t >= bounds[0]) & (t < bounds[1])), msgs.filter(t >= bounds[1])]
    state, kept = None, []
    for p in parts:
        with drop_redelivered_batch(p, state) as (rows, state):
            state = state.checkpoint()
            kept += [(r.topic, r.partition, r.offset) for r in rows.collect()]
    # Batches cut by broker time give exactly the whole-table walk.
    assert_same_rows(kept, brute_redelivery(pd.read_parquet(f"{sf}/result_messages.parquet")))


def brute_walk_with_carried(rows, carried):
    """Kept (partition, offset) per value; carried (value, t) copies count as kept where they stand."""
    out, by_value = [], {}
    for p, o, t, v in rows:
        by_value.setdefault(v, []).append((t, 1, p, o))
    for v, t in carried:
        by_value.setdefault(v, []).append((t, 0, None, None))
    for items in by_value.values():
        last = None
        for t, rank, p, o in sorted(items, key=lambda x: (x[0], x[1], x[2] if x[2] is not None else -1, x[3] or 0)):
            if rank == 0 or last is None or t - last > 3600 * 1_000_000:
                if rank == 1:
                    out.append((p, o))
                last = t
    return sorted(out)


def test_redelivery_walk_at_every_time_scale(spark):
    from zoneflow.operators.redelivery import drop_redelivered_batch, value_key

    # Made-up copies: steps from microseconds to hours, so successors fall in the same second,
    # a later second of the hour, or a later hour; equal times and a hot value included.
    rng = np.random.default_rng(7)
    base = int(pd.Timestamp("2026-03-01", tz="UTC").value // 1000)
    rows, offset = [], 0
    for v, n in [(b"hot", 400), (b"a", 40), (b"b", 25), (b"", 30), (None, 20)]:
        t = base
        for _ in range(n):
            step = int(rng.choice([0, 1, 999_999, 1_000_000, 3_599_999_999, 3_600_000_000, 3_600_000_001, 1_234_567, 600_000_000, 5_000_000_000]))
            t += step
            rows.append((int(rng.integers(0, 3)), offset, t, v))
            offset += 1
    carried = [(b"hot", base + 2 * 3_600_000_000 + 17), (b"a", base - 5)]
    df = spark.createDataFrame(
        [("t", p, o, pd.Timestamp(t * 1000, tz="UTC").to_pydatetime(), v) for p, o, t, v in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    state = spark.createDataFrame(carried, "_bytes binary, _t bigint").select(value_key("_bytes").alias("_bytes"), "_t")
    # 0 sends every value through pointer doubling; the default walks each value in one task.
    for in_task_below in (0, 1_000_000):
        got = sorted((r.partition, r.offset) for r in drop_redelivered(df, in_task_below).collect())
        assert got == brute_walk_with_carried(rows, [])
        with drop_redelivered_batch(df, state, in_task_below) as (kept, _):
            assert sorted((r.partition, r.offset) for r in kept.collect()) == brute_walk_with_carried(rows, carried)
