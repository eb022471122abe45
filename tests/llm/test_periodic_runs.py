"""Periodic runs against a plain search over every period."""

import hashlib
import random

import numpy as np

from tests.llm.plain import words
from zoneflow.llm.periodic_runs import collapse_runs, find_runs, run_summary, transform, transform_back


def plain_runs(own):
    n, found = len(own), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if own[i] != own[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and own[j] == own[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_row(text):
    own = words(text)
    runs = plain_runs(own)
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return (
        len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
        digest("".join("%d,%d,%d\n" % r for r in runs)), digest(" ".join(w for i, w in enumerate(own) if i not in dropped)),
    )


def made_up_texts():
    """Texts with runs of many periods, next to and inside one another, broken and cut short."""
    r = random.Random(4)
    letters = lambda n, k=4: [r.choice("abcdefgh"[:k]) for _ in range(n)]
    texts = []
    for q in [1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100]:
        for length in (max(24, 3 * q) - 1, max(24, 3 * q), 5 * q + 30):
            cycle = letters(q, 8)
            texts.append(letters(r.randrange(40)) + [cycle[i % q] for i in range(length)] + letters(r.randrange(40)))
    texts += [letters(r.randrange(400), r.choice([1, 2, 3])) for _ in range(60)]
    inner = (["a"] * 26 + ["b"]) * 4
    texts += [inner, inner[:-1] + ["c"] + inner, ["x"] * 500, ["x", "y"] * 12, ["x", "y"] * 11 + ["x"]]
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    texts.append([f"w{s}" for s in signs] * 3 + ["end"])
    return [r.choice([" ", "\n", " \t "]).join(t) for t in texts]


def test_transform_undoes_itself():
    rows = np.random.default_rng(0).integers(0, 15 * 2**27, (3, 64)).astype(np.uint64)
    assert (transform_back(transform(rows)) == rows).all()


def test_every_run_is_found(spark):
    texts = made_up_texts() + [None, "", " \n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r[0]: tuple(r[1:]) for r in run_summary(collapse_runs(df)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain_row(text), i


def test_long_texts_side_by_side():
    r = np.random.default_rng(1)
    cycle = r.integers(0, 2**63, 9000).astype(np.uint64)
    sequence = np.concatenate([r.integers(0, 2**63, 5000).astype(np.uint64), np.tile(cycle, 4)[:-5], r.integers(0, 2**63, 77).astype(np.uint64)])
    assert find_runs(sequence, len(sequence)).tolist() == [[5000, 35995, 9000]]


def test_odd_rows(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = [tuple(r) for r in run_summary(collapse_runs(odd_docs)).collect()]
    short = lambda text: plain_row(text) if len(text or "") < 10_000 else None
    expected = [(r["doc_id"], *(short(r["text"]) or ())) for r in rows]
    assert sorted(map(repr, (g for g in got if g[0] not in (6, 7)))) == sorted(map(repr, (e for e in expected if e[0] not in (6, 7))))
    assert {g[0]: g[1:4] for g in got if g[0] in (6, 7)} == {6: (1, 0, 20_000), 7: (1, 0, 20_000)}
