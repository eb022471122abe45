"""Quality grades of whole texts by ordinal regression.

One weight per hashed text feature gives a text a single score; ordered thresholds on
that score separate the grades (a cumulative-link model with the logistic link).  The
grades share the weights, so few ratings of a grade suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.rows import keep_rows
from zoneflow.llm.words import RangeHasher, blocks, mix, split_words, string_buffers

SLOTS = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def text_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots, a row for each word, and where each text's words begin.

    A word counts by itself, by its first and last two bytes (capitals kept), and by
    whether it repeats the word before it.
    """
    words = split_words(offsets, data)
    raw = RangeHasher(data, lower=False)
    same = np.zeros(len(words.hashes), np.uint64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    kinds = [
        words.hashes,
        raw(words.starts, np.minimum(words.starts + 2, words.ends)),
        raw(np.maximum(words.ends - 2, words.starts), words.ends),
        same,
    ]
    slots = [(mix(h + np.uint64(k + 1)) % np.uint64(SLOTS)).astype(np.int32) for k, h in enumerate(kinds)]
    return np.stack(slots, 1), words.first


def _means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)


@dataclass
class GradeModel:
    """``thresholds[k]`` separates grades[k] from grades[k + 1]."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        offsets, data = string_buffers(texts)
        out = [np.zeros(0)]
        for a, b in blocks(offsets):
            slots, first = text_features(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
            out.append(_means(self.weights[slots].sum(1), first))
        return np.concatenate(out)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """The chance of every grade, a row for each score."""
        below = _sigmoid(self.thresholds[None, :] - scores[:, None])
        return np.diff(np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1))), axis=1)

    def tail(self, chances: np.ndarray, good_from: float) -> np.ndarray:
        """The chance of a grade of ``good_from`` or more."""
        return chances[:, self.grades >= good_from].sum(1)


def fit_grades(texts: pa.Array, ratings: np.ndarray, rounds: int = 150, rate: float = 0.1, shrink: float = 1e-4) -> GradeModel:
    """Maximum likelihood with Adam over all given texts; any number of grades, one included."""
    grades, level = np.unique(ratings, return_inverse=True)
    shares = np.cumsum(np.bincount(level))[:-1] / max(len(level), 1)
    cuts = np.log(shares / (1 - shares)) if len(shares) else np.zeros(0)
    weights = np.zeros(SLOTS)
    if len(grades) < 2:
        return GradeModel(weights, cuts, grades if len(grades) else np.zeros(1))
    length, counted = np.zeros(len(texts), np.int64), []
    offsets, data = string_buffers(texts)
    for a, b in blocks(offsets, 1 << 18):
        slots, first = text_features(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
        length[a:b] = np.diff(first)
        owner = np.repeat(np.arange(a, b), length[a:b])
        counted.append(np.unique(owner[:, None] * np.int64(SLOTS) + slots, return_counts=True))
    pairs, number = (np.concatenate(part) for part in zip(*counted))
    owner, slot = pairs // SLOTS, pairs % SLOTS
    value = number / np.maximum(length[owner], 1)
    first = np.searchsorted(owner, np.arange(len(length) + 1))
    # Thresholds are the first one and the logarithms of the steps between them, so they stay in order.
    free = np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    state = np.concatenate([weights, free])
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, free = state[:SLOTS], state[SLOTS:]
        cuts = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        sums = np.concatenate([[0.0], np.cumsum(weights[slot] * value)])
        scores = sums[first[1:]] - sums[first[:-1]]
        below = np.pad(_sigmoid(cuts[None, :] - scores[:, None]), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        rows = np.arange(len(level))
        low, high = below[rows, level], below[rows, level + 1]
        d_score = 1 - low - high
        chance = np.maximum(high - low, 1e-9)
        d_cut = np.bincount(level + 1, -high * (1 - high) / chance, len(grades) + 1)
        d_cut += np.bincount(level, low * (1 - low) / chance, len(grades) + 1)
        d_cut = d_cut[1:-1]
        after = np.cumsum(d_cut[::-1])[::-1]
        d_free = np.concatenate([after[:1], after[1:] * np.exp(free[1:])])
        d_weights = np.bincount(slot, d_score[owner] * value, SLOTS)
        gradient = np.concatenate([d_weights, d_free]) / len(level)
        gradient[:SLOTS] += shrink * weights
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    free = state[SLOTS:]
    return GradeModel(state[:SLOTS], np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])), grades)


def grade_documents(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rating_col: str = "quality",
    good_from: float = 1,
    min_chance: float = 0.5,
    sample: int = 4000,
) -> DataFrame:
    """Expected grade of every whole text, and whether it is good enough.

    Returns id_col, expected_grade, tail_probability (of a grade of ``good_from`` or
    more) and selected (that it is ``min_chance`` at least).  The model is fit to at most
    ``sample`` rated rows, drawn by a hash of the id; null ratings are left out.

    Null and empty texts have no features and get the grades' shares in the sample.  One
    row comes out for each row, repeated or not, also with a null id; other columns are
    not read.  Without any rating every expected grade is 0.
    """
    model = learn_grades(docs, ratings, id_col, text_col, rating_col, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.probabilities(model.scores(batch.column(1)))
            columns = [batch.column(0), pa.array(chances @ model.grades), pa.array(model.tail(chances, good_from))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "expected_grade", "tail_probability"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    graded = source.mapInArrow(run, f"id {kind}, expected_grade double, tail_probability double")
    return graded.withColumnRenamed("id", id_col).withColumn("selected", F.col("tail_probability") >= min_chance)


def without_poor(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rating_col: str = "quality",
    good_from: float = 1,
    min_chance: float = 0.5,
    sample: int = 4000,
) -> DataFrame:
    """The documents that grade_documents selects, with all their columns."""
    model = learn_grades(docs, ratings, id_col, text_col, rating_col, sample)
    return keep_rows(docs, text_col, lambda texts: model.tail(model.probabilities(model.scores(texts)), good_from) >= min_chance)


def learn_grades(docs: DataFrame, ratings: DataFrame, id_col: str, text_col: str, rating_col: str, sample: int) -> GradeModel:
    """Fit to at most ``sample`` rated rows."""
    rated = ratings.filter(F.col(rating_col).isNotNull()).select(id_col, F.col(rating_col).cast("double").alias("_rating"))
    drawn = rated.orderBy(F.xxhash64(id_col), id_col, "_rating").limit(sample)
    rows = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(drawn), id_col)
    # One text stands for all rows of a repeated id, so the driver never gets more than the sample.
    rows = rows.groupBy(id_col, "_rating").agg(F.min("_text").alias("_text")).orderBy(id_col, "_rating").select("_text", "_rating").toArrow()
    return fit_grades(rows["_text"].combine_chunks(), rows["_rating"].to_numpy())
