import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import ODD_ROWS
from tests.llm.plain import lower_words
from zoneflow.llm import markov_model as mm
from zoneflow.sources.tables import read_table


def random_model(rng):
    draw = lambda *shape: (x := rng.random(shape) + 0.01) / x.sum(-1, keepdims=True)
    return mm.MarkovModel(draw(mm.STATES), draw(mm.STATES, mm.STATES), draw(mm.STATES, 50))


def test_likelihood_equals_one_long_recursion():
    rng = np.random.default_rng(8)
    model = random_model(rng)
    lengths = [1, 2, mm.STRETCH - 1, mm.STRETCH, mm.STRETCH + 1, 3 * mm.STRETCH + 7]
    tokens = rng.integers(0, 50, sum(lengths))
    first = np.concatenate([[0], np.cumsum(lengths)])
    expected = []
    for a, b in zip(first, first[1:]):
        state, total = model.start, 0.0
        for i, token in enumerate(tokens[a:b]):
            state = (state @ model.move if i else state) * model.emit[:, token]
            total += math.log10(state.sum())
            state = state / state.sum()
        expected.append(total)
    assert np.allclose(model.log_likelihood(tokens, first), expected, rtol=1e-9)


def base_scores(rows):
    """(id, held out, tokens, known tokens, training tokens, base score) of each text."""
    held = [own is not None and zlib.crc32(str(own).encode()) % 7 == 2 for own, _ in rows]
    texts = [[*lower_words(text), None] for _, text in rows]
    counts = Counter(w for h, t in zip(held, texts) if not h for w in t)
    n, v = sum(counts.values()), len(counts)
    return [
        (str(own), h, len(t), sum(w in counts for w in t), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 4))
        for (own, _), h, t in zip(rows, held, texts)
    ]


def test_odd_rows(odd_docs):
    rows = mm.score_texts(odd_docs, rounds=2).collect()
    found = [(str(r[0]), *r[1:5], round(r["base_score"], 4)) for r in rows]
    assert sorted(found) == sorted(base_scores(ODD_ROWS))
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)


def test_texts_without_words(spark):
    rows = mm.score_texts(spark.createDataFrame([(i, None if i % 2 else "") for i in range(20)], "doc_id long, text string")).collect()
    assert len(rows) == 20 and all(-1 < r["score"] < 0 for r in rows)


@pytest.mark.parametrize("rows", [0, 1])
def test_few_rows(odd_docs, rows):
    assert len(mm.score_texts(odd_docs.limit(rows)).collect()) == rows


def test_held_out_texts_are_likelier_than_by_word_counts(spark, sf):
    rows = mm.score_texts(read_table(spark, sf, "documents")).filter("held_out").collect()
    per_token = lambda column: sum(r[column] for r in rows) / sum(r["n_tokens"] for r in rows)
    assert per_token("score") > per_token("base_score") + 0.1
