import random

import pytest

from zoneflow.operators import components


def by_search(edges):
    """The smallest reachable id of every id, by a plain search."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    labels = {}
    for start in sorted(near):
        open_ = [] if start in labels else [start]
        while open_:
            node = open_.pop()
            if node not in labels:
                labels[node] = start
                open_ += near[node]
    return labels


def random_edges():
    rng = random.Random(1)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]


@pytest.mark.parametrize("edges", [random_edges(), [(i, i + 1) for i in range(40)], [(99, i) for i in range(30)] * 2, [(5, 5)]])
def test_labels_equal_a_plain_search(spark, edges):
    rows = spark.createDataFrame([*edges, (None, 1000), (1000, None)], "a long, b long")
    found = components.connected_components(rows, "a", "b").collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {r["node"]: r["label"] for r in found} == by_search(edges)


def test_links_between_stars_take_one_round(spark, monkeypatch):
    stars = [(node, node % 10) for node in range(10, 200)]
    links = [(180 + i, 0) for i in range(1, 10)]
    written = []
    monkeypatch.setattr(components, "saved", lambda df, purpose, save=components.saved: written.append(purpose) or save(df, purpose))
    found = components.smallest_reachable(spark.createDataFrame(stars + links, "a long, b long"), "a", "b")
    assert {r["node"]: r["label"] for r in found.collect()} == dict.fromkeys(range(1, 200), 0)
    assert len(written) == 1
