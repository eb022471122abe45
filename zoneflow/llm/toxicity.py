"""Toxicity of whole texts by a small bidirectional gated recurrent network.

Every word enters as two vectors: one looked up by the word, one summed over its
first and last characters, so that unseen forms of a known stem are recognized.  The
network reads overlapping windows of words in both directions; attention weighs the
words of a window, and the most toxic window decides the text.  Training is numpy on
a bounded sample; Spark scores all texts in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.rows import keep_rows
from zoneflow.llm.words import RangeHasher, Words, blocks, split_words, string_buffers

WINDOW, STRIDE = 32, 16
#: Words, and beginnings and endings of words, count only if so many texts of the sample have them.
LEAST_TEXTS = 3
#: Beginnings and ends of words, in bytes, that make up the character input.
BEGINNINGS, ENDINGS = (3, 4, 5, 6), (4,)
SIZE, HIDDEN = 8, 8


@dataclass
class Windows:
    """Distinct words, and windows of them; the number of words marks places past a text's end.

    ``words`` holds a hash for each distinct word, ``characters`` those of its beginnings and endings.
    """

    words: np.ndarray
    characters: np.ndarray
    members: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray) -> Windows:
        """Some of the windows, with the words they hold."""
        held, members = np.unique(np.append(self.members[rows], len(self.words)), return_inverse=True)
        shape = (len(rows), self.members.shape[1])
        return Windows(self.words[held[:-1]], self.characters[held[:-1]], members[:-1].reshape(shape), self.text[rows])


def _spans(words: Words, some: np.ndarray) -> np.ndarray:
    """Hashes of the beginnings and endings of some of the words, a row each."""
    starts, ends = words.starts[some], words.ends[some]
    hasher = RangeHasher(words.data, lower=True)
    spans = [hasher(starts, np.minimum(starts + k, ends)) for k in BEGINNINGS]
    spans += [hasher(np.maximum(ends - k, starts), ends) + np.uint64(1) for k in ENDINGS]
    return np.stack(spans, 1)


def text_windows(offsets: np.ndarray, data: np.ndarray) -> Windows:
    """All windows of the texts: WINDOW words long, one every STRIDE words, one for a text without words."""
    words = split_words(offsets, data)
    _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    counts = words.counts
    number = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    first = np.concatenate([[0], np.cumsum(number)])
    text = np.repeat(np.arange(len(counts)), number)
    begin = (np.arange(first[-1]) - first[text]) * STRIDE + words.first[text]
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < words.first[text + 1][:, None]
    members = np.full(at.shape, len(example), np.int32)
    members[inside] = which[at[inside]]
    return Windows(words.hashes[example], _spans(words, example), members, text)


def _common(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and of beginnings and endings, that ``least`` texts have; counted block by block."""
    found: tuple[list, list] = ([], [])
    offsets, data = string_buffers(texts)
    for a, b in blocks(offsets, 1 << 18):
        words = split_words(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
        text = np.repeat(np.arange(b - a), words.counts)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        pairs = np.unique(text * np.int64(len(first)) + which)
        word, text = pairs % max(len(first), 1), pairs // max(len(first), 1)
        found[0].append(np.unique(words.hashes[first][word], return_counts=True))
        spans = _spans(words, first)[word]
        known, place = np.unique(spans, return_inverse=True)
        each = np.unique(np.repeat(text, spans.shape[1]) * np.int64(max(len(known), 1)) + place.ravel())
        found[1].append((known, np.bincount(each % max(len(known), 1), minlength=len(known))))

    def total(parts: list) -> np.ndarray:
        if not parts:
            return np.zeros(0, np.uint64)
        hashes, place = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
        return hashes[np.bincount(place, np.concatenate([n for _, n in parts]), len(hashes)) >= least]

    return total(found[0]), total(found[1])


def _rows_of(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Table rows of the hashes; those not known share the last row."""
    if not len(known):
        return np.zeros(hashes.shape, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ToxicityModel:
    """The network's weights; ``forward`` keeps what ``backward`` needs.

    Words and characters have a vector each if they are known, and else a vector of zeros.
    """

    def __init__(self, words: np.ndarray, characters: np.ndarray, seed: int = 5):
        self.words, self.characters = words, characters
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        small = lambda *shape: (r.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "words": small(len(words) + 1, SIZE) / 3, "characters": small(len(characters) + 1, SIZE) / 3,
            "input": draw(2 * SIZE, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
            "recur_0": draw(HIDDEN, 3 * HIDDEN), "recur_1": draw(HIDDEN, 3 * HIDDEN),
            "attend": small(2 * HIDDEN, 1), "out": draw(2 * HIDDEN, 1), "out_bias": np.full(1, -1, np.float32),
        }

        self.weights["words"][-1] = self.weights["characters"][-1] = 0

    def _vectors(self, w: Windows) -> np.ndarray:
        words, characters = _rows_of(w.words, self.words), _rows_of(w.characters, self.characters)
        return np.concatenate([self.weights["words"][words], self.weights["characters"][characters].sum(1)], 1)

    def forward(self, w: Windows, keep: bool = False):
        """A logit for each window."""
        p = self.weights
        vectors = self._vectors(w)
        table = np.concatenate([vectors @ p["input"] + p["bias"], np.zeros((1, 6 * HIDDEN), np.float32)])
        n, h = len(w.members), HIDDEN
        real = (w.members < len(vectors)).astype(np.float32)
        states = np.zeros((WINDOW, n, 2 * h), np.float32)
        steps = []
        for side in (0, 1):
            state = np.zeros((n, h), np.float32)
            recur = p[f"recur_{side}"]
            for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                x = table[w.members[:, t], 3 * h * side : 3 * h * (side + 1)]
                u = state @ recur
                gates = _sigmoid(x[:, : 2 * h] + u[:, : 2 * h])
                new = np.tanh(x[:, 2 * h :] + gates[:, :h] * u[:, 2 * h :])
                update = gates[:, h:] * real[:, t : t + 1]
                if keep:
                    steps.append((side, t, state, gates, new, u[:, 2 * h :]))
                state = state + update * (new - state)
                states[t, :, h * side : h * (side + 1)] = state
        attention = np.exp(np.clip(states @ p["attend"][:, 0], -30, 30)) * real.T
        attention /= np.maximum(attention.sum(0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        logits = (pooled @ p["out"])[:, 0] + p["out_bias"][0]
        return (logits, (vectors, real, states, steps, attention, pooled)) if keep else logits

    def backward(self, w: Windows, kept: tuple, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        p, h = self.weights, HIDDEN
        vectors, real, states, steps, attention, pooled = kept
        grad = {"out": pooled.T @ d_logits[:, None], "out_bias": np.array([d_logits.sum()], np.float32)}
        d_pooled = d_logits[:, None] * p["out"][:, 0]
        d_states = attention[:, :, None] * d_pooled
        d_score = attention * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(1))
        grad["attend"] = np.einsum("tn,tnh->h", d_score, states)[:, None]
        d_states += d_score[:, :, None] * p["attend"][:, 0]
        d_table = np.zeros((WINDOW, len(w.members), 6 * h), np.float32)
        carry = np.zeros((len(w.members), h), np.float32)
        side_before = 1
        grad |= {f"recur_{s}": np.zeros_like(p[f"recur_{s}"]) for s in (0, 1)}
        for side, t, state, gates, new, u in reversed(steps):
            if side != side_before:
                carry, side_before = np.zeros_like(carry), side
            d = carry + d_states[t, :, h * side : h * (side + 1)]
            update = gates[:, h:] * real[:, t : t + 1]
            d_new = d * update * (1 - new * new)
            d_update = d * (new - state) * real[:, t : t + 1] * gates[:, h:] * (1 - gates[:, h:])
            d_reset = d_new * u * gates[:, :h] * (1 - gates[:, :h])
            d_u = np.concatenate([d_reset, d_update, d_new * gates[:, :h]], 1)
            d_table[t, :, 3 * h * side : 3 * h * (side + 1)] = np.concatenate([d_reset, d_update, d_new], 1)
            grad[f"recur_{side}"] += state.T @ d_u
            carry = d * (1 - update) + d_u @ p[f"recur_{side}"].T
        flat = w.members.T.ravel()
        order = np.argsort(flat, kind="stable")
        begins = np.searchsorted(flat[order], np.arange(len(vectors)))
        d_words = np.add.reduceat(d_table.reshape(-1, 6 * h)[order], begins, 0)
        grad["input"], grad["bias"] = vectors.T @ d_words, d_words.sum(0)
        d_vectors = d_words @ p["input"].T
        rows = {"words": _rows_of(w.words, self.words)[:, None], "characters": _rows_of(w.characters, self.characters)}
        for name, part in (("words", d_vectors[:, :SIZE]), ("characters", d_vectors[:, SIZE:])):
            grad[name] = np.zeros_like(p[name])
            for k in range(rows[name].shape[1]):
                np.add.at(grad[name], rows[name][:, k], part)
            grad[name][-1] = 0
        return grad


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.01, least: int = LEAST_TEXTS) -> ToxicityModel:
    """Fit to texts marked toxic or not; each text teaches by its most toxic window."""
    model = ToxicityModel(*_common(texts, least))
    rng = np.random.default_rng(11)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            w = text_windows(*string_buffers(texts.take(pa.array(chosen))))
            begins = np.searchsorted(w.text, np.arange(len(chosen) + 1))
            logits = model.forward(w)
            w = w.take(np.array([a + logits[a:b].argmax() for a, b in zip(begins, begins[1:])]))
            if not len(w.words):
                continue
            logits, kept = model.forward(w, keep=True)
            step += 1
            for name, g in model.backward(w, kept, (_sigmoid(logits) - toxic[chosen]) / len(chosen)).items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model.weights[name] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def score(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The probability that each whole text is toxic."""
    offsets, data = string_buffers(texts)
    out = []
    for a, b in blocks(offsets, 1 << 18):
        w = text_windows(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
        parts = [
            model.forward(Windows(w.words, w.characters, w.members[i : i + 4096], w.text))
            for i in range(0, len(w.members), 4096)
        ]
        logits = np.concatenate(parts)
        out.append(np.maximum.reduceat(logits, np.searchsorted(w.text, np.arange(b - a))))
    return _sigmoid(np.concatenate(out).astype(np.float64)) if out else np.zeros(0)


def is_held_out(id_col: str):
    """A fifth of the ids, which training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, sample: int = 2000) -> ToxicityModel:
    """Fit to at most ``sample`` labelled rows that are not held out, half of them toxic where there are enough."""
    marked = labels.filter("toxic is not null").filter(~is_held_out(id_col)).select(id_col, "toxic")
    drawn = None
    for value in (1, 0):
        part = marked.filter(F.col("toxic") == value).orderBy(F.xxhash64(id_col), id_col).limit(sample // 2)
        drawn = part if drawn is None else drawn.union(part)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col)
    # One text stands for all rows of a repeated id, so the driver never gets more than the sample.
    rows = rows.groupBy(id_col, "toxic").agg(F.min("text").alias("text")).orderBy(id_col, "toxic").select("text", "toxic").toArrow()
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000) -> DataFrame:
    """Toxicity of every whole text: id_col, held_out, score (0 to 1), predicted (1 from 0.5 on).

    ``labels`` holds id_col and toxic (0, 1 or null).  Only a bounded sample of it is
    learnt from, and never an id that is held out; labels are no input of a score.

    Null and empty texts are scored as a text without words.  One row comes out for each
    row, repeated or not, also with a null id (never held out); other columns are not read.
    Without labelled rows the untrained network scores.
    """
    model = train_toxicity(docs, labels, id_col, text_col, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(model, batch.column(1)), pa.float64())], names=["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scored = source.mapInArrow(run, f"id {kind}, score double")
    return scored.select(
        F.col("id").alias(id_col), is_held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000) -> DataFrame:
    """The documents scored below 0.5, with all their columns; see score_toxicity."""
    model = train_toxicity(docs, labels, id_col, text_col, sample)
    return keep_rows(docs, text_col, lambda texts: score(model, texts) < 0.5)
