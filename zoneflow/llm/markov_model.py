"""Log probabilities of whole texts under a hidden Markov language model.

Hidden states follow each other and emit word classes; a word is drawn from its class
by how often it occurs.  The most frequent words are classes of their own, all others
share classes by their last letters, so the trained tables stay small while the word counts grow
with the corpus.  Expected counts (Baum-Welch) are summed over all training texts on the
cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import RangeHasher, word_blocks
from zoneflow.sinks.interim import saved

STATES = 8
OWN_CLASSES = 448
SHARED_CLASSES = 256
#: Bytes at the end of a word that say which shared class it belongs to.
ENDING = 3
ROUNDS = 4
#: Tokens of a stretch; texts are learnt in stretches, and scored in stretches that are chained exactly.
STRETCH = 256
BLOCK_BYTES = 1 << 21
#: Blocks that are looked up together.
GROUP_BLOCKS = 8
END = np.uint64(0x0E0D)


def is_held_out(id_col: str):
    """A seventh of the ids, which training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))


@dataclass
class _Part:
    """A block of texts on its way into a group: its tokens as places among its own distinct words."""

    ids: pa.Array
    held: np.ndarray
    lengths: np.ndarray
    distinct: np.ndarray
    endings: np.ndarray
    training: np.ndarray
    tokens: np.ndarray


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    for batch in batches:
        for a, b, words in word_blocks(batch.column(1), limit=BLOCK_BYTES):
            lengths = words.counts + 1
            tokens = np.full(lengths.sum(), END, np.uint64)
            tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(b - a), words.counts)] = words.hashes
            distinct, example, which = np.unique(tokens, return_index=True, return_inverse=True)
            endings = np.zeros(len(tokens), np.int64)
            endings[tokens != END] = RangeHasher(words.data, lower=True)(np.maximum(words.ends - ENDING, words.starts), words.ends) % np.uint64(SHARED_CLASSES)
            held = np.asarray(batch.column(2).slice(a, b - a).to_pylist(), bool)
            training = np.bincount(which, np.repeat(~held, lengths), len(distinct)).astype(np.int64)
            yield _Part(batch.column(0).slice(a, b - a), held, lengths, distinct, endings[example], training, which.astype(np.uint32))


def _index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each group of blocks: its documents, its distinct words, and its tokens as places among them.

    Blocks share the list of words, which are looked up on the cluster once for each group.
    """
    task = TaskContext.get().partitionId() << 32
    parts = _parts(batches)
    number = 0
    while group := list(islice(parts, GROUP_BLOCKS)):
        words, place = np.unique(np.concatenate([p.distinct for p in group]), return_inverse=True)
        endings = np.zeros(len(words), np.int16)
        endings[place] = np.concatenate([p.endings for p in group])
        training = np.bincount(place, np.concatenate([p.training for p in group]), len(words)).astype(np.int64)
        ends = np.cumsum([len(p.distinct) for p in group])
        tokens = np.concatenate([place[end - len(p.distinct) : end][p.tokens].astype("<u4") for end, p in zip(ends, group)])
        one = lambda values, kind: pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))
        ids = pa.concat_arrays([p.ids for p in group])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([task + number]),
                pa.ListArray.from_arrays([0, len(ids)], ids),
                one(np.concatenate([p.held for p in group]), pa.bool_()),
                one(np.concatenate([p.lengths for p in group]), pa.int64()),
                one(words.view(np.int64), pa.int64()),
                one(endings, pa.int16()),
                one(training, pa.int64()),
                pa.array([pa.compress(tokens.tobytes(), "zstd", asbytes=True)]),
            ],
            names=["block", "ids", "held", "lengths", "words", "endings", "training", "tokens"],
        )
        number += 1


@dataclass
class Vocabulary:
    """What every task needs to know of the training words: bounded by the number of classes."""

    total: int
    distinct: int
    own: np.ndarray
    own_counts: np.ndarray
    shared_total: np.ndarray
    shared_distinct: np.ndarray

    def log_inside(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of a word's chance inside its class; the words never seen count as one more word."""
        k = np.maximum(classes - OWN_CLASSES, 0)
        inside = np.log10((counts + 1) / (self.shared_total[k] + self.shared_distinct[k] + 1))
        return np.where(classes < OWN_CLASSES, 0.0, inside)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("count"), "word").limit(OWN_CLASSES).collect()
    own = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(own)
    own_counts = np.array([r["count"] for r in top], np.int64)[order]
    endings = np.array([r["ending"] for r in top], np.int64)[order]
    own = own[order]
    sums = counts.groupBy(F.col("ending").alias("k")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    total, distinct = np.zeros(SHARED_CLASSES), np.zeros(SHARED_CLASSES)
    for r in sums:
        total[r["k"]], distinct[r["k"]] = r["n"], r["v"]
    total -= np.bincount(endings, own_counts, SHARED_CLASSES)
    distinct -= np.bincount(endings, minlength=SHARED_CLASSES)
    return Vocabulary(totals[0], totals[1], own, own_counts, total, distinct)


def _code(vocabulary: Vocabulary):
    """Joins a block with the counts of its words: a row for each document, its tokens as classes."""

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        schema = ["id", "held_out", "n_tokens", "n_known", "base_score", "inside", "classes"]
        kinds = [block.schema.field("ids").type.value_type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
        parts = []
        for i in range(len(block)):
            classes = np.array(block["endings"][i].values).astype(np.int64) + OWN_CLASSES
            counts = np.zeros(len(classes))
            place, own = np.divmod(known["place_own"].to_numpy(), OWN_CLASSES + 1)
            own -= 1
            counts[place] = known["count"].to_numpy()
            classes[place[own >= 0]] = own[own >= 0]
            lengths = np.array(block["lengths"][i].values)
            tokens = np.frombuffer(pa.decompress(block["tokens"][i].as_py(), int(4 * lengths.sum()), "zstd"), "<u4")
            first = np.concatenate([[0], np.cumsum(lengths)])
            base = np.log10((counts + 1) / (vocabulary.total + vocabulary.distinct + 1))
            total = lambda values: np.add.reduceat(values[tokens], first[:-1])
            coded = classes[tokens].astype("<i2")
            columns = [
                block["ids"][i].values, block["held"][i].values, lengths, total((counts > 0).astype(np.int64)), total(base),
                total(vocabulary.log_inside(classes, counts)), [coded[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
            ]
            parts.append(pa.table([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], names=schema))
        return pa.concat_tables(parts) if parts else pa.table([pa.array([], k) for k in kinds], names=schema)

    return run


@dataclass
class MarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def first_guess(vocabulary: Vocabulary) -> MarkovModel:
        """States that mostly stay and differ at random in what they emit."""
        sizes = np.zeros(OWN_CLASSES + SHARED_CLASSES)
        sizes[: len(vocabulary.own_counts)] = vocabulary.own_counts
        sizes[OWN_CLASSES:] = vocabulary.shared_total
        emit = (sizes + 1) * np.random.default_rng(3).gamma(1.0, 1.0, (STATES, len(sizes)))
        move = np.full((STATES, STATES), 0.1 / STATES) + np.eye(STATES) * 0.9
        return MarkovModel(np.full(STATES, 1 / STATES), move, emit / emit.sum(1, keepdims=True))

    @staticmethod
    def from_counts(counts: np.ndarray) -> MarkovModel:
        """The most likely tables for expected counts, each count raised a little."""
        start, move, emit = np.split(counts + 0.01, [STATES, STATES + STATES * STATES])
        move, emit = move.reshape(STATES, STATES), emit.reshape(STATES, -1)
        return MarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def expected_counts(self, tokens: np.ndarray, lengths: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Scaled forward and backward recursion over stretches side by side (a row each, longest first)."""
        emit = np.ascontiguousarray(self.emit.T).astype(np.float32)
        move = self.move.astype(np.float32)
        steady = np.where(opens[:, None], self.start, 1 / STATES).astype(np.float32)
        width = tokens.shape[1]
        active = np.searchsorted(-lengths, -np.arange(1, width + 1), "right")
        ahead, scales = [], []
        state = steady
        for t in range(width):
            n = active[t]
            state = (state[:n] @ move if t else state[:n]) * emit[tokens[:n, t]]
            scale = state.sum(1, keepdims=True)
            state = state / scale
            ahead.append(state)
            scales.append(scale)
        moves = np.zeros((STATES, STATES))
        emitted = np.zeros(self.emit.shape)
        back = np.ones((len(lengths), STATES), np.float32)
        for t in range(width - 1, -1, -1):
            n = active[t]
            here = ahead[t] * back[:n]
            here /= here.sum(1, keepdims=True)
            for k in range(STATES):
                emitted[k] += np.bincount(tokens[:n, t], here[:, k], self.emit.shape[1])
            if t:
                seen = emit[tokens[:n, t]] * back[:n] / scales[t]
                moves += self.move * (ahead[t - 1][:n].T @ seen)
                back[:n] = seen @ move.T
        return np.concatenate([here[opens[: len(here)]].sum(0), moves.ravel(), emitted.ravel()])

    def log_likelihood(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence of classes.

        Every stretch is run from each state at once, which gives its transfer matrix; the
        matrices of a sequence are then chained, so the result is that of one long recursion.
        """
        table, lengths, opens = stretches(tokens, first)
        order = np.argsort(-lengths, kind="stable")
        table, lengths, first_of_all = table[order], lengths[order], opens[order]
        emit = np.ascontiguousarray(self.emit.T)
        width = table.shape[1]
        active = np.searchsorted(-lengths, -np.arange(1, width + 1), "right")
        matrix = np.tile(np.eye(STATES), (len(lengths), 1, 1))
        logs = np.zeros(len(lengths))
        for t in range(width):
            n = active[t]
            part = (matrix[:n].reshape(-1, STATES) @ self.move).reshape(n, STATES, STATES)
            if t == 0:
                # No move leads to the first token of a sequence.
                part[first_of_all] = matrix[first_of_all]
            part *= emit[table[:n, t]][:, None, :]
            if t % 8 == 7 or t == width - 1:
                scale = part.max((1, 2))
                part /= scale[:, None, None]
                logs[:n] += np.log10(scale)
            matrix[:n] = part
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        begins = np.flatnonzero(opens)
        number = np.diff(np.append(begins, len(opens)))
        out = np.zeros(len(begins))
        state = np.tile(self.start, (len(begins), 1))
        for k in range(number.max(initial=0)):
            own = np.flatnonzero(number > k)
            at = place[begins[own] + k]
            state[own] = np.einsum("ni,nij->nj", state[own], matrix[at])
            scale = state[own].sum(1)
            state[own] /= scale[:, None]
            out[own] += np.log10(scale) + logs[at]
        return out + np.log10(np.maximum(state.sum(1), 1e-300))


def stretches(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences cut into rows of STRETCH tokens: the rows, their lengths, and which ones open a sequence."""
    counts = np.diff(first)
    number = -(-counts // STRETCH)
    at = np.concatenate([[0], np.cumsum(number)])
    owner = np.repeat(np.arange(len(counts)), number)
    begin = first[owner] + (np.arange(at[-1]) - at[owner]) * STRETCH
    lengths = np.minimum(first[owner + 1] - begin, STRETCH)
    padded = np.append(tokens, np.zeros(STRETCH, tokens.dtype)).astype(np.int64)
    table = np.lib.stride_tricks.sliding_window_view(padded, STRETCH)[begin]
    opens = np.zeros(len(owner), bool)
    opens[at[:-1]] = True
    return table, lengths, opens


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x.as_py(), "<i2") for x in column]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _expect(model: MarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.column(0).slice(at, 1000)
                table, lengths, opens = stretches(*_sequences(part))
                order = np.argsort(-lengths, kind="stable")
                total = total + model.expected_counts(table[order], lengths[order], opens[order])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "amount"])

    return run


def _score(model: MarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.log_likelihood(*_sequences(batch.column("classes").slice(at, 1000))) for at in range(0, len(batch), 1000)]
            if scores:
                total = np.concatenate(scores) + batch.column("inside").to_numpy()
                yield batch.drop_columns(["classes", "inside"]).append_column("score", pa.array(total))

    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """log10 probability of every whole text, learnt from the texts that are not held out.

    A text is its words (A-Z lower-cased) and one end token.  Returns id_col, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (independent words
    with counts raised by one) and score (the hidden Markov model).

    Null and empty texts are an end token alone.  One row comes out for each row, repeated or
    not; a null id is never held out; other columns are not read.  Without any training
    text all words are equally unknown.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), is_held_out(id_col).alias("held"))
    kind = source.schema["id"].dataType.simpleString()
    blocks = saved(
        source.mapInArrow(
            _index_words,
            f"block long, ids array<{kind}>, held array<boolean>, lengths array<long>, words array<long>, endings array<smallint>, training array<long>, tokens binary",
        ),
        "word-blocks",
    )
    spread = blocks.select(F.explode(F.arrays_zip("words", "endings", "training")).alias("w")).filter("w.training > 0")
    counts = saved(spread.groupBy(F.col("w.words").alias("word")).agg(F.first("w.endings").alias("ending"), F.sum("w.training").alias("count")), "word-counts")
    vocabulary = _vocabulary(counts)
    # The few frequent words have classes of their own; a table of bounded size tells which.
    frequent = docs.sparkSession.createDataFrame([(w, i) for i, w in enumerate(vocabulary.own.view(np.int64).tolist())], "word long, own int")
    classed = counts.join(F.broadcast(frequent), "word", "left").select("word", "count", F.coalesce("own", F.lit(-1)).alias("own"))
    places = blocks.select("block", F.posexplode("words").alias("place", "word"))
    known = places.join(classed, "word").select(F.col("block").alias("of_block"), (F.col("place").cast("long") * (OWN_CLASSES + 1) + F.col("own") + 1).alias("place_own"), "count")
    # The words themselves stay behind: tokens, lengths and endings are all that is left to say.
    coded = saved(
        blocks.drop("words", "training").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
            _code(vocabulary),
            f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, inside double, classes binary",
        ),
        "coded-texts",
    )
    model = MarkovModel.first_guess(vocabulary)
    training = coded.filter("not held_out").select("classes")
    for _ in range(rounds if vocabulary.total else 0):
        cells = training.mapInArrow(_expect(model), "cell long, amount double").groupBy("cell").agg(F.sum("amount").alias("amount"))
        amounts = np.zeros(STATES * (1 + STATES + OWN_CLASSES + SHARED_CLASSES))
        for cell, amount in cells.collect():
            amounts[cell] = amount
        model = MarkovModel.from_counts(amounts)
    scored = coded.mapInArrow(_score(model), f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
