import random

import pytest

from tests.llm import plain
from zoneflow.llm.decontamination import benchmark_matches, without_benchmark


@pytest.fixture(scope="module")
def planted(spark):
    """Items of 3 to 60 words, each inside one text unchanged and in another with about a tenth of its words edited."""
    rng = random.Random(3)
    some = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    items = [some(n) for n in [3, 5, 8, 9, 12, 16, 20, 30, 45, 60] * 6]
    docs = []
    for item in items:
        edited = list(item)
        for _ in range(len(item) // 10):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([[], ["new"], [edited[at], "more"]])
        docs += [some(40) + item + some(40), some(10) + edited + some(70), some(90)]
    docs = [(i, " ".join(d).upper() if i % 2 else " ".join(d)) for i, d in enumerate(docs)]
    items = [(f"b{i}", " ".join(item)) for i, item in enumerate(items)]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")


def test_matches_equal_brute_force(planted):
    docs, items, docs_df, items_df = planted
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_matches(docs_df, items_df).collect()}
    expected = {}
    for i, text in docs:
        own = plain.lower_words(text)
        for name, item in items:
            item = plain.lower_words(item)
            if len(set(item) & set(own)) >= len(set(item)) * 0.5:
                edits = plain.fitting_distance(item, own)
                if edits <= len(item) * 20 // 100:
                    expected[i, name] = edits
    assert found == expected


@pytest.mark.parametrize("fifth", [0, 2, 4])
def test_copies_with_a_changed_fifth_are_found(spark, fifth):
    rng = random.Random(fifth)
    some = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    items = [some(n) for n in [5, 10, 20, 60, 200] * 4]
    changed = [some(30) + item[: fifth * len(item) // 5] + ["new"] * (len(item) // 5) + item[(fifth + 1) * len(item) // 5 :] + some(30) for item in items]
    rows = lambda texts: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = benchmark_matches(rows(changed), rows(items).withColumnRenamed("doc_id", "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}
    assert all(r["edits"] == len(items[r["item_id"]]) // 5 for r in found)


def test_copies_with_all_allowed_edits_are_found(spark):
    rng = random.Random(5)
    some = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    items = [some(n) for n in [5, 10, 20, 45, 100, 200] * 10]
    texts = []
    for item in items:
        edited = list(item)
        for at in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            edited[at : at + 1] = rng.choice([[], ["new"], [edited[at], "more"]])
        texts.append(some(30) + edited + some(30))
    rows = lambda texts: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = benchmark_matches(rows(texts), rows(items).withColumnRenamed("doc_id", "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}


def test_documents_without_items_stay(planted):
    docs, _, docs_df, items_df = planted
    held = {r["doc_id"] for r in benchmark_matches(docs_df, items_df).collect()}
    left = {r["doc_id"] for r in without_benchmark(docs_df, items_df).collect()}
    assert left == {i for i, _ in docs} - held
    assert left >= {i for i, _ in docs if i % 3 == 2}


def test_odd_rows(spark, odd_docs):
    items = [("x", "four five SIX"), ("x", "four five SIX"), ("y", None), ("z", " "), (None, "same id with another")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_matches(odd_docs, benchmark).select("doc_id", "item_id", "edits").distinct().collect()
    assert {tuple(r) for r in found} == {(4, "x", 0), (5, "x", 0), (None, "x", 0), (5, None, 0)}
    left = without_benchmark(odd_docs, benchmark)
    assert left.schema == odd_docs.schema and left.count() == odd_docs.count() - 5


def test_no_rows(odd_docs, planted):
    assert benchmark_matches(odd_docs.limit(0), planted[3]).collect() == []
    assert benchmark_matches(odd_docs, planted[3].limit(0)).collect() == []
    assert without_benchmark(odd_docs, planted[3].limit(0)).count() == odd_docs.count()
