"""Mixes reach their targets, repeat as little as they can and agree from run to run."""

import itertools

import pytest
from pyspark.sql import functions as F

from tests.llm.plain import words
from zoneflow.llm.source_mix import cheapest_flow, mix_sources, targets


def test_targets_stop_at_the_limit_and_share_the_rest():
    found = {s.name: s.target for s in targets({"a": 100, "b": 10, "c": 1000, None: 50}, [3, 1, 2], 1200, 2)}
    assert found == pytest.approx({"a": 200, "b": 20, "c": 880, None: 100})
    assert sum(found.values()) == pytest.approx(1200)


def best_repetition(supplies, quotas, links, copies):
    """The most words that can flow and the least repetition for them, trying every flow over small whole numbers."""
    best = (0, 0)
    for amounts in itertools.product(*[range(copies * supplies[i] + 1) for i, _ in links]):
        out = [sum(a for a, (i, _) in zip(amounts, links) if i == k) for k in range(len(supplies))]
        into = [sum(a for a, (_, j) in zip(amounts, links) if j == k) for k in range(len(quotas))]
        if all(o <= copies * s for o, s in zip(out, supplies)) and all(a <= q for a, q in zip(into, quotas)):
            cost = sum(sum(max(0, min(o - k * s, s)) * k for k in range(copies)) for o, s in zip(out, supplies))
            best = max(best, (sum(amounts), -cost))
    return best


@pytest.mark.parametrize("supplies, quotas, links, copies", [
    ([3, 2], [4, 3], [(0, 0), (1, 0), (1, 1)], 2),
    ([2, 2, 1], [3, 4], [(0, 0), (1, 0), (1, 1), (2, 1)], 2),
    ([1, 2], [5, 1], [(0, 0), (1, 0), (1, 1)], 3),
    ([2, 0], [0, 3], [(0, 0), (0, 1), (1, 1)], 2),
])
def test_flow_is_largest_and_cheapest(supplies, quotas, links, copies):
    flow = cheapest_flow(supplies, quotas, links, copies)
    out = [sum(f for (i, _), f in flow.items() if i == k) for k in range(len(supplies))]
    cost = sum(sum(max(0, min(o - k * s, s)) * k for k in range(copies)) for o, s in zip(out, supplies))
    assert (sum(flow.values()), -cost) == best_repetition(supplies, quotas, links, copies)


def test_every_source_gets_its_words(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    mix = mix_sources(docs, [3, 1, 2], share=1.5)
    rows = mix.select("doc_id", "size", "taken", F.col("sources")[0].alias("s")).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert all(r["size"] == len(words(texts[r["doc_id"]])) and 0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for name in {r["s"]["name"] for r in rows}:
        own = [r for r in rows if r["s"]["name"] == name]
        assert sum(r["size"] for r in own) == own[0]["s"]["size"]
        assert sum(r["taken"] for r in own) == round(own[0]["s"]["target"])
        # Whole documents but for the one where the quota ends.
        assert sum(r["size"] > 0 and r["taken"] % r["size"] > 0 for r in own) <= 1
    again = mix_sources(docs.repartition(7), [3, 1, 2], share=1.5)
    assert sorted(map(tuple, again.select("doc_id", "taken").collect())) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_overlapping_sources_share_documents(spark):
    rows = [(i, "w " * 10, ["a"] if i < 10 else ["b", "a"] if i < 30 else ["b"]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    mix = mix_sources(docs, [1, 1], share=1.0).select("doc_id", "taken", F.explode("sources").alias("s"))
    taken = {r["name"]: r["n"] for r in mix.groupBy("s.name").agg(F.sum("s.taken").alias("n")).collect()}
    assert taken == {"a": 200, "b": 200}
    assert {r["taken"] for r in mix.collect()} == {10}


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") > 4, F.lit("x")).when(F.col("doc_id") == 4, F.lit("y")))
    mix = mix_sources(docs, [3, 1], share=1.5)
    assert mix.count() == docs.count()
    assert mix.filter("taken > 2 * size or taken < 0").count() == 0
    assert mix_sources(docs.limit(0), [1]).count() == 0
    assert mix_sources(docs.filter("text is null"), [1]).agg(F.sum("taken")).first()[0] == 0
