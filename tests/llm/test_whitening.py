"""Whitened embeddings against a plain eigendecomposition of the whole covariance."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm.whitening import leading_components, whiten_embeddings


def plain(vectors):
    """n, sums, eigenvalues (falling), eigenvectors and trace of the distinct vectors' covariance."""
    x = np.unique(np.array(vectors), axis=0)
    values, found = np.linalg.eigh(np.cov(x.T, bias=True))
    return len(x), x.sum(0), values[::-1], found[:, ::-1], values.sum()


def check(df, usable, components):
    got = df.orderBy("vec_id", "component").collect()
    n, sums, values, found, trace = plain(list(usable.values()))
    assert len(got) == len(usable) * components
    signs = {}
    for r in got:
        x, k = np.array(usable[r["vec_id"]]), r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        expected = (x - sums / n) @ found[:, k] / math.sqrt(values[k])
        if abs(expected) > 1e-3:
            signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(expected * signs.get(k, 1), abs=1e-7)
        assert r["explained"] == pytest.approx(values[k] / trace, rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_every_vector_of_the_table(spark, sf):
    df = spark.read.parquet(f"{sf}/embeddings.parquet")
    usable = {r["vec_id"]: [math.floor(256 * c) for c in r["embedding"]] for r in df.collect()}
    check(whiten_embeddings(df), usable, 4)


def test_unusable_repeated_and_few_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [0.5, 0.5]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [-0.001, 2.0]), (10, [1.0, 0.0])]
    table = lambda own: spark.createDataFrame(own, "vec_id long, embedding array<float>").withColumn("x", F.lit("x")).withColumn("id", F.lit(0))
    usable = {i: [math.floor(256 * np.float32(c)) for c in v] for i, v in rows if i in (1, 2, 3, 9, 10)}
    check(whiten_embeddings(table(rows)), usable, 2)
    again = whiten_embeddings(table([*rows, (None, [1.0, 0.0]), (1, [1.0, 0.0])]))
    assert again.count() == 14 and again.filter("vec_id is null").count() == 2
    assert whiten_embeddings(table([])).count() == whiten_embeddings(table(rows[3:8])).count() == 0
    assert whiten_embeddings(table([rows[0], rows[9]])).count() == 0


@pytest.mark.parametrize("spectrum", [np.linspace(1, 1.2, 90), np.r_[np.full(80, 1.0), np.full(10, 1.5)], 0.8 ** np.arange(90)])
def test_close_equal_and_falling_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    passes = []
    values, found = leading_components(lambda q: passes.append(1) or matrix @ q, 90, 4)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:4], rel=1e-12)
    assert np.abs(matrix @ found - found * values).max() < 1e-11
    assert len(passes) < 100
