"""Held-out accuracy and odd rows of the toxicity network and the quality grades."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import graded_quality, toxicity
from zoneflow.sources.tables import read_table


def rank_share(scores, positive):
    """The chance that a positive row scores above a negative one."""
    order = np.argsort(np.argsort(scores))
    n = positive.sum()
    return (order[positive].sum() - n * (n - 1) / 2) / (n * (len(scores) - n))


@pytest.fixture(scope="module")
def few_labels(spark):
    rows = [(4, 1, 2), (5, 0, 0), (9, 0, 1), (6, None, None), (None, 1, 2), (999, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, toxic int, quality int")


def test_toxicity_of_texts_never_learnt_from(spark, data_dir):
    """The largest data set: the others have too few toxic texts to learn from."""
    labels = read_table(spark, f"{data_dir}/sf0.1", "labels")
    scored = toxicity.score_toxicity(read_table(spark, f"{data_dir}/sf0.1", "documents"), labels).filter("held_out")
    rows = scored.join(labels.select("doc_id", "toxic").filter("toxic is not null"), "doc_id").collect()
    toxic = np.array([r["toxic"] == 1 for r in rows])
    assert rank_share(np.array([r["score"] for r in rows]), toxic) > 0.9
    assert np.mean([(r["predicted"] == 1) == t for r, t in zip(rows, toxic)]) > 0.9


def test_gradient_is_the_slope_of_the_loss():
    windows = toxicity.text_windows(*toxicity.string_buffers(pa.array(["one two three two", "four", " ".join("abcdefg" * 8)])))
    model = toxicity.ToxicityModel(np.unique(windows.words), np.unique(windows.characters))
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    logits, kept = model.forward(windows, keep=True)
    slopes = np.linspace(-1, 1, len(logits))
    gradient = model.backward(windows, kept, slopes)
    for name in ("out", "attend", "recur_0", "recur_1", "input", "bias"):
        at = np.unravel_index(np.abs(gradient[name]).argmax(), gradient[name].shape)
        value = model.weights[name][at]
        ends = []
        for step in (1e-2, -1e-2):
            model.weights[name][at] = value + step
            ends.append(model.forward(windows).astype(np.float64) @ slopes)
        model.weights[name][at] = value
        assert gradient[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=0.02), name


def test_toxicity_of_odd_rows(odd_docs, few_labels):
    rows = toxicity.score_toxicity(odd_docs, few_labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    left = toxicity.without_toxic(odd_docs, few_labels)
    assert left.schema == odd_docs.schema and left.count() == sum(r["predicted"] == 0 for r in rows)
    assert toxicity.score_toxicity(odd_docs.limit(0), few_labels).collect() == []
    assert toxicity.score_toxicity(odd_docs, few_labels.limit(0)).count() == len(rows)


def test_grades_of_texts_never_learnt_from(spark, sf):
    labels = read_table(spark, sf, "labels").filter("quality is not null")
    known = F.crc32(F.col("doc_id").cast("string")) % 3 != 0
    graded = graded_quality.grade_documents(read_table(spark, sf, "documents"), labels.filter(known))
    rows = graded.join(labels.filter(~known).select("doc_id", "quality"), "doc_id").collect()
    expected = np.array([r["expected_grade"] for r in rows])
    grade = np.array([float(r["quality"]) for r in rows])
    assert np.corrcoef(expected, grade)[0, 1] > 0.5
    assert np.mean([r["selected"] == (r["quality"] >= 1) for r in rows]) > 0.75


def test_grades_share_weights_and_have_ordered_thresholds():
    texts = pa.array(["good fine words"] * 20 + ["middling plain words"] * 20 + ["bad foul words"] * 20 + [None, ""])
    model = graded_quality.fit_grades(texts, np.array([5.0] * 20 + [3.0] * 20 + [1.0] * 20 + [1.0, 5.0]))
    assert (np.diff(model.thresholds) > 0).all() and model.grades.tolist() == [1, 3, 5]
    chances = model.probabilities(model.scores(pa.array(["good fine", "middling plain", "bad foul", "", None])))
    assert np.allclose(chances.sum(1), 1) and chances[:3].argmax(1).tolist() == [2, 1, 0]


def test_grades_of_odd_rows(odd_docs, few_labels):
    rows = graded_quality.grade_documents(odd_docs, few_labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["expected_grade"] <= 2 and 0 <= r["tail_probability"] <= 1 for r in rows)
    left = graded_quality.without_poor(odd_docs, few_labels)
    assert left.schema == odd_docs.schema and left.count() == sum(r["selected"] for r in rows)
    assert graded_quality.grade_documents(odd_docs.limit(0), few_labels).collect() == []
    assert {r["expected_grade"] for r in graded_quality.grade_documents(odd_docs, few_labels.limit(0)).collect()} == {0.0}
