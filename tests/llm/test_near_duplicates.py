import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.conftest import ODD_ROWS
from zoneflow.llm import near_duplicates as nd


def family(rng, n, changes):
    """A text and copies of it with some words exchanged."""
    base = [f"v{rng.randrange(5000)}" for _ in range(80)]
    out = []
    for _ in range(n):
        own = list(base)
        for _ in range(rng.randrange(changes + 1)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(5000)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_odd_rows_equal_brute_force(odd_docs, size):
    found = nd.near_duplicates(odd_docs, shingle=size).collect()
    assert_same_rows(found, plain.components(ODD_ROWS, size, 80))


def test_families_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [t for _ in range(12) for t in family(rng, 12, 5)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert_same_rows(found, plain.components(rows, 2, 80))


def test_pairs_at_the_threshold_share_a_bucket():
    pairs = 20_000
    values = np.random.default_rng(6).integers(0, 2**64, (pairs, 10), dtype=np.uint64)
    begins = np.arange(pairs + 1) * 9
    # Sets of 9 with 8 in common: 80 percent of their union.
    left, right = (nd._half_keys(np.ascontiguousarray(part).ravel(), begins, nd.HALF_KEYS, nd.HASHES_PER_HALF) for part in (values[:, :9], values[:, 1:]))
    same = left == right
    met = same[:, : nd.HALF_KEYS].any(axis=1) & same[:, nd.HALF_KEYS :].any(axis=1)
    assert np.count_nonzero(~met) <= pairs // 2000


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_NODES", 7)
    rng = random.Random(2)
    rows = list(enumerate(family(rng, 90, 9)))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert_same_rows(found, plain.components(rows, 2, 80))


def on_one_template(rng, families, copies):
    """Families of near copies; all texts share half of their words, in one piece."""
    template = [f"t{i}" for i in range(60)]
    texts = []
    for _ in range(families):
        own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for _ in range(copies):
            changed = list(own)
            changed[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(template + changed))
    return texts


def test_families_on_one_template_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_NODES", 10)
    rng = random.Random(3)
    rows = list(enumerate(on_one_template(rng, 25, 4)))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert_same_rows(found, plain.components(rows, 2, 80))


def test_unlike_nodes_of_a_large_group_are_not_compared(spark):
    texts = spark.createDataFrame(list(enumerate(on_one_template(random.Random(4), 400, 1))), "node long, text string")
    group = texts.selectExpr("node", "119L as n", "0L as hub", "node as label", "2 as parts")
    assert nd._split(group, texts, 2, 80).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    left = nd.without_near_duplicates(odd_docs, shingle=2)
    assert left.columns == odd_docs.columns
    kept = [(r["doc_id"], r["text"]) for r in left.collect()]
    expected = {row for row, found in zip(ODD_ROWS, plain.components(ODD_ROWS, 2, 80)) if found[3]}
    assert_same_rows(kept, expected)


def test_no_rows(odd_docs):
    assert nd.near_duplicates(odd_docs.limit(0)).collect() == []
    assert nd.without_near_duplicates(odd_docs.limit(0)).collect() == []


def test_near_copies_join_few_groups(spark):
    texts = family(random.Random(5), 400, 4)
    signs = nd._signatures(2, nd.HALF_KEYS, nd.HASHES_PER_HALF)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, text_key long")
    columns = "id long, text_key long, n long, node long, left_keys array<long>, right_keys array<long>"
    nodes = nd._with_common_keys(docs.mapInArrow(signs, columns).dropDuplicates(["node"])).cache()
    labels = nodes.select("node", F.lit(nodes.agg(F.min("node")).first()[0]).alias("label"))
    assert nd._open_groups(nodes, labels).count() == 0
    # The node still apart makes one group with all others.
    apart = nodes.agg(F.max("node")).first()[0]
    labels = labels.filter(F.col("node") != apart)
    assert nd._open_groups(nodes, labels).count() == nodes.count()


def test_copies_with_own_changes_part_by_rare_shingles(spark):
    rng = random.Random(6)
    base = [f"v{i}" for i in range(100)]
    texts = [" ".join(f"x{rng.randrange(10**9)}" if i % 7 == k % 7 else w for i, w in enumerate(base)) for k in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    group = table.selectExpr("node", "99L as n", "0L as hub", "node as label", "2 as parts")
    assert nd._split(group, table, 2, 80).count() == 0
