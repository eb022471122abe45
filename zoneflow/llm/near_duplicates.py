"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys are computed per document, each half key from
a few minhashes.  A table key is a pair of half keys, one from either collection,
so ``half_keys`` squared tables need only 2 * half_keys * hashes_per_half minhashes.
Documents that share a table key are candidates; a candidate becomes a link only
when the full shingle sets reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.words import mix, shingles, word_blocks
from zoneflow.operators.components import smallest_reachable
from zoneflow.sinks.interim import saved

HALF_KEYS = 14
HASHES_PER_HALF = 3
#: A block of nodes that one task compares with another block.
BLOCK_NODES = 1000
BLOCK_SHINGLES = 500_000
#: How often groups larger than a block are split by their rarer shingles.
SPLITS = 4
#: Nodes of a group that tell which shingles are frequent in it.
ORDER_NODES = 100


def _distinct_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: the sorted distinct shingles of each, end to end, and where each begins."""
    for a, b, words in word_blocks(texts):
        every, first = shingles(words, size)
        sets = [np.unique(every[first[i] : first[i + 1]]) for i in range(b - a)]
        begins = np.zeros(b - a + 1, np.int64)
        np.cumsum([len(s) for s in sets], out=begins[1:])
        yield np.concatenate(sets), begins


def _half_keys(values: np.ndarray, begins: np.ndarray, half_keys: int, per_half: int) -> np.ndarray:
    """A row of 2 * half_keys keys for each set; sets must not be empty."""
    factors = np.random.default_rng(7).integers(1, 2**64, 2 * half_keys * per_half, dtype=np.uint64) | np.uint64(1)
    out = np.zeros((len(begins) - 1, 2 * half_keys), np.uint64)
    for k in range(2 * half_keys):
        key = np.full(len(begins) - 1, k, np.uint64)
        for factor in factors[k * per_half : (k + 1) * per_half]:
            key = mix(key ^ np.minimum.reduceat((values ^ (factor >> np.uint64(7))) * factor, begins[:-1]))
        out[:, k] = key
    return out


def _signatures(size: int, half_keys: int, per_half: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, begins in _distinct_sets(batch.column(1), size):
                n = np.diff(begins)
                full = n > 0
                ids = np.zeros(len(n), np.uint64)
                keys = np.zeros((len(n), 2 * half_keys), np.uint64)
                if full.any():
                    tight = np.append(begins[:-1][full], begins[-1])
                    sums = np.add.reduceat(mix(values ^ np.uint64(0x5BD1E995)), tight[:-1])
                    ids[full] = mix(sums + n[full].astype(np.uint64))
                    keys[full] = _half_keys(values, tight, half_keys, per_half)
                lists = lambda part: pa.ListArray.from_arrays(
                    np.arange(len(n) + 1, dtype=np.int32) * half_keys, pa.array(np.ascontiguousarray(part).view(np.int64).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(n)),
                        batch.column(2).slice(at, len(n)),
                        pa.array(n),
                        pa.array(ids.view(np.int64), mask=~full),
                        lists(keys[:, :half_keys]),
                        lists(keys[:, half_keys:]),
                    ],
                    names=["id", "text_key", "n_shingles", "set_id", "left_keys", "right_keys"],
                )
                at += len(n)

    return run


def _sets_of(ids: pa.Array, texts: pa.Array, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The shingle set of every distinct id, and which of them each row has."""
    _, first, which = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
    out = []
    for values, begins in _distinct_sets(texts.take(pa.array(first)), size):
        out += np.split(values, begins[1:-1])
    return out, which


def _similar(size: int, percent: int):
    """Keeps the rows (x, y, text_x, text_y) whose shingle sets are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            left, i = _sets_of(batch.column(0), batch.column(2), size)
            right, j = _sets_of(batch.column(1), batch.column(3), size)
            keep = np.zeros(len(batch), bool)
            for k in range(len(batch)):
                a, b = left[i[k]], right[j[k]]
                both = np.concatenate([a, b])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[k] = 100 * common >= percent * (len(both) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _frequent_shingles(size: int):
    """One row (hub, shingles, counts) with the shingles that several rows (hub, text) of a group have."""

    def run(group: pa.Table) -> pa.Table:
        values = np.concatenate([v for v, _ in _distinct_sets(group["text"].combine_chunks(), size)])
        shingles_, counts = np.unique(values, return_counts=True)
        several = counts > 1
        lists = [pa.array([part[several].view(np.int64)], pa.list_(pa.int64())) for part in (shingles_, counts)]
        return pa.table([group["hub"][:1], *lists], names=["hub", "shingles", "counts"])

    return run


def _leading_shingles(own: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set when the rarer ones of its group come first.

    Alike sets have at least ``percent`` of either set in common.  Put in one order, they
    then share one of the first shingles that are left when all but one of so many are
    taken away.  That holds for any order, so ``counts`` may come from a part of the group.
    """
    seen = np.zeros(len(own), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        seen = np.where(frequent[at] == own, counts[at], 0)
    needed = -(-percent * len(own) // 100)
    return own[np.lexsort((own, seen))][: len(own) - needed + 1]


def _split_keys(size: int, percent: int):
    """Turns rows (node, hub, label, text, shingles, counts) into one row (node, hub, label, shingle) per leading shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sets, i = _sets_of(batch.column(0), batch.column(3), size)
            _, first, j = np.unique(batch.column(1).to_numpy(), return_index=True, return_inverse=True)
            frequent, counts = ([batch.column(c)[int(k)].values.to_numpy() for k in first] for c in (4, 5))
            frequent = [f.view(np.uint64) for f in frequent]
            step = 1000
            for at in range(0, len(batch), step):
                keys = [_leading_shingles(sets[i[k]], frequent[j[k]], counts[j[k]], percent) for k in range(at, min(at + step, len(batch)))]
                rows = pa.array(np.repeat(np.arange(at, at + len(keys)), [len(k) for k in keys]))
                shingle = pa.array(np.concatenate(keys).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in range(3)), shingle], names=["node", "hub", "label", "shingle"])

    return run


def _with_common_keys(nodes: DataFrame) -> DataFrame:
    """The nodes with those half keys that another node has too; no other can be part of a shared table key.

    ``first_keys`` are the keys of a few tables, one for each half key of a side.
    """
    halves = nodes.select("node", F.explode(F.concat("left_keys", "right_keys")).alias("half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("nodes")).filter("nodes > 1").select("half")
    kept = halves.join(common, "half").groupBy("node").agg(F.collect_list("half").alias("common"))
    only = lambda side: F.array_intersect(side, "common").alias(side)
    first = F.zip_with("left_keys", "right_keys", lambda a, b: F.xxhash64(a, b)).alias("first_keys")
    return nodes.join(kept, "node").select("node", "n", first, only("left_keys"), only("right_keys")).filter("size(left_keys) > 0 and size(right_keys) > 0")


def _first_pairs(nodes: DataFrame) -> DataFrame:
    """(node, hub): for each node the one to compare it with first, which leads most of its first buckets."""
    keys = nodes.select("node", F.explode("first_keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub != last").select("key", "hub")
    led = keys.join(hubs, "key").filter("node != hub")
    return led.groupBy("node").agg(F.mode("hub", True).alias("hub"))


def _open_groups(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, n, hub, n_hub, apart): groups that hold all nodes that share a table key but no component so far.

    Components are matched by their keys, not nodes, so many near copies count once for
    each key.  Those that share a key form a group with the smallest of them, whose
    smallest node is the hub.  Large components have small labels, so few groups hold them.
    """
    placed = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    pairs = F.flatten(F.transform("left_keys", lambda a: F.transform("right_keys", lambda b: F.xxhash64(a, b))))
    keys = placed.select("label", F.explode(pairs).alias("key")).distinct().repartition("key")
    least = keys.groupBy("key").agg(F.min("label").alias("hub"), F.max("label").alias("last")).filter("hub != last").select("key", "hub")
    groups = keys.join(least, "key").select("label", "hub").distinct()
    hubs = nodes.select(F.col("node").alias("hub"), F.col("n").alias("n_hub"))
    members = placed.select("node", "n", "label").join(groups, "label").join(hubs, "hub")
    return members.select("node", "n", "hub", "n_hub", (F.col("label") != F.col("hub")).alias("apart"))


def _hub_links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The (node, hub) pairs whose full shingle sets are alike."""
    left = texts.select("node", F.col("text").alias("text_x"))
    right = texts.select(F.col("node").alias("hub"), F.col("text").alias("text_y"))
    full = pairs.join(left, "node").join(right, "hub").select("node", "hub", "text_x", "text_y")
    return full.mapInArrow(_similar(size, percent), "x long, y long")


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(hub, node, n, label, parts) of hubs whose members lie in different components so far.

    ``parts`` is the number of blocks of about BLOCK_NODES nodes that the group makes.
    """
    placed = members.join(labels, "node", "left").select("hub", "node", "n", F.coalesce("label", "node").alias("label"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_NODES, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    open_hubs = (
        placed.groupBy("hub")
        .agg(F.min("label").alias("a"), F.max("label").alias("b"), F.count(F.lit(1)).alias("size"), parts.alias("parts"))
        .filter("a != b and size > 2")
    )
    return placed.join(open_hubs.select("hub", "parts"), "hub")


def _split(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The members of smaller groups, each with a hub of its own, that still bring all alike nodes together.

    What made a group large is text that its members share.  Members are dealt out by
    their shingles that are rarest in the group, so unlike ones part, and their number
    costs rows in proportion.  Shingles that only one component has bring nothing together.
    The old hub was compared with all of them and is left out.
    """
    own = groups.filter("node != hub").select("node", "n", "hub", "label")
    rank = F.row_number().over(Window.partitionBy("hub").orderBy("node"))
    some = own.select("hub", "node", rank.alias("rank")).filter(F.col("rank") <= ORDER_NODES).join(texts, "node")
    frequent = some.select("hub", "text").groupBy("hub").applyInArrow(_frequent_shingles(size), "hub long, shingles array<long>, counts array<long>")
    full = own.join(texts, "node").join(frequent, "hub").select("node", "hub", "label", "text", "shingles", "counts")
    keys = full.mapInArrow(_split_keys(size, percent), "node long, hub long, label long, shingle long")
    placed = saved(keys.select(F.xxhash64("hub", "shingle").alias("key"), "node", "label"), "split-keys")
    ends = placed.groupBy("key").agg(F.min("node").alias("hub"), F.min("label").alias("a"), F.max("label").alias("b"))
    known = own.select("node", "n", "label").distinct()
    return (
        placed.join(ends.filter("a != b").select("key", "hub"), "key").select("node", "hub").distinct()
        .join(known, "node")
        .join(known.select(F.col("node").alias("hub"), F.col("n").alias("n_hub"), F.col("label").alias("hub_label")), "hub")
        .select("node", "n", "hub", "n_hub", (F.col("label") != F.col("hub_label")).alias("apart"))
    )


def _links_in_blocks(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the components so far, by their labels, that have alike nodes in one group.

    Each pair of blocks of a group is a task group of its own.
    """
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (
        groups.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("split", "hub", "node", "label", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    return dealt.join(texts, "node").groupBy("split", "hub", "low", "high").applyInArrow(_links_in_group(size, percent), "x long, y long")


def _labels(nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, label): the component of every linked node but its smallest, from nodes with their half keys.

    Each node is compared with one other first, which joins most near copies.  Nodes that
    share a table key and are still apart then form groups, and all are compared with the
    hub of theirs.  Groups still in several components are compared in whole if they fit a
    block, and split if they don't.  Those that splitting does not make cheaper, and what
    SPLITS rounds leave too large, are compared block by block.
    """
    near_size = 100 * F.least("n", "n_hub") >= percent * F.greatest("n", "n_hub")
    links = saved(_hub_links(_first_pairs(nodes), texts, size, percent), "links")
    labels = smallest_reachable(links, "x", "y")
    members = saved(_open_groups(nodes, labels), "hub-members")
    groups, large, cost = [], None, None
    for split in range(SPLITS + 1):
        pairs = members.filter("apart").filter(near_size).select("node", "hub")
        found = saved(_hub_links(pairs, texts, size, percent), "links")
        # Later links join two components each, so without any the labels stay.
        if not found.isEmpty():
            labels = smallest_reachable(labels.union(found), "node", "label")
        unsettled = saved(_unsettled(members, labels).withColumn("split", F.lit(split)), "unsettled")
        # Each row meets ``parts`` blocks.
        every, above = unsettled.agg(F.sum("parts"), F.sum(F.when(F.col("parts") > 1, F.col("parts")))).first()
        if large is not None and (every or 0) >= cost:
            groups.append(large)
            break
        if not above or split == SPLITS:
            groups.append(unsettled)
            break
        groups.append(unsettled.filter("parts = 1"))
        large, cost = unsettled.filter("parts > 1"), above
        members = saved(_split(large, texts, size, percent), "hub-members")
    rest = saved(_links_in_blocks(reduce(DataFrame.union, groups), texts, size, percent), "links")
    return labels if rest.isEmpty() else smallest_reachable(labels.union(rest), "node", "label")


def _links_in_group(size: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        labels = group["label"].to_numpy()
        parts = list(_distinct_sets(group["text"], size))
        values = np.concatenate([p[0] for p in parts])
        lengths = np.concatenate([np.diff(p[1]) for p in parts])
        _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(labels)), lengths)
        shared = counts[which] > 1
        column = (np.cumsum(counts > 1) - 1)[which[shared]]
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(labels), len(labels)), np.float32)
        width = 4096
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [at, at + width])
            has = np.zeros((len(labels), width), np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            common += has @ has.T
        union = lengths[:, None] + lengths[None, :] - common
        x, y = np.nonzero((100 * common >= percent * union) & (labels[:, None] < labels[None, :]))
        joined = np.unique(np.stack([labels[x], labels[y]]), axis=1)
        return pa.table({"x": joined[0], "y": joined[1]})

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
    half_keys: int = HALF_KEYS,
    hashes_per_half: int = HASHES_PER_HALF,
) -> DataFrame:
    """Groups of near duplicates: (id_col, n_shingles, component_id, kept), one row for each input row.

    Two documents are linked when their sets of ``shingle``-word shingles have
    100 * intersection >= percent * union; groups are the connected components.
    ``component_id`` is the smallest id of the group and ``kept`` marks that row.

    Copies with equal sets become one node, so a group of copies costs one row per
    copy.  Nodes that share a bucket (a table key) are first compared with one
    hub; nodes of one hub still in different components are then compared with each
    other, large groups after they were split by their rarer shingles, so no
    candidate pair that could join two components is skipped.
    A pair of similarity s shares no bucket, and is missed unless other documents join it,
    with a chance of about 2 * (1 - s ** hashes_per_half) ** half_keys: 1 in 11,000 for
    pairs at exactly 80 percent, less for closer ones.

    A null or empty text, or one without words, has no shingles and is alone in its
    group.  A row with a null id never names a group: alone it has a null
    ``component_id`` and is kept.  Repeated rows of one id share group and flag.
    Other columns of ``docs`` are not read.
    """
    return (
        _grouped(docs, id_col, text_col, shingle, percent, half_keys, hashes_per_half)
        .select("id", "n_shingles", "component_id", "kept")
        .withColumnRenamed("id", id_col)
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near_duplicates, with all its columns: one with the smallest id.

    Rows without words are groups of their own, each id, null included, and text once.
    """
    found = saved(_grouped(docs, id_col, text_col, shingle, percent, HALF_KEYS, HASHES_PER_HALF).select("group", "id", "text_key"), "groups")
    # A group without any id is known by its least text.
    first = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"))
    rows = found.groupBy("group", "id", "text_key").agg(F.count(F.lit(1)).alias("n")).join(first, "group")
    leads = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    others = rows.withColumn("leads", leads).filter("n > 1 or not leads").select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "leads")
    same = lambda side: docs[id_col].eqNullSafe(side["_id"]) & (F.xxhash64(docs[text_col]) == side["_key"])
    repeated = others.filter("leads")
    return docs.join(others, same(others), "left_anti").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col]))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int, half_keys: int, hashes_per_half: int) -> DataFrame:
    """The rows of near_duplicates with ``text_key``, a hash that tells texts of a repeated id apart."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    signs = saved(
        source.mapInArrow(
            _signatures(shingle, half_keys, hashes_per_half),
            f"id {source.schema['id'].dataType.simpleString()}, text_key long, n_shingles long, set_id long, left_keys array<long>, right_keys array<long>",
        ),
        "signatures",
    )
    nodes = saved(
        signs.filter("set_id is not null")
        .groupBy(F.col("set_id").alias("node"))
        .agg(
            F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("example"),
            F.first("n_shingles").alias("n"),
            F.first("left_keys").alias("left_keys"),
            F.first("right_keys").alias("right_keys"),
        )
        .select("node", "example.id", "example.text_key", "n", "left_keys", "right_keys"),
        "nodes",
    )
    candidates = saved(_with_common_keys(nodes), "common-keys")
    texts = saved(_texts(source, candidates, nodes), "candidate-texts")
    labels = _labels(candidates, texts, shingle, percent)

    groups = nodes.select("node", "id").join(labels, "node", "left").select("node", "id", F.coalesce("label", "node").alias("label"))
    smallest = groups.groupBy("label").agg(F.min("id").alias("component_id"))
    named = groups.join(smallest, "label").select(F.col("node").alias("set_id"), "component_id", "label")
    found = signs.select("id", "text_key", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
    alone = F.concat_ws("/", F.coalesce(F.col("id").cast("string"), F.lit("-")), "text_key")
    return found.select(
        "id", "text_key", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
        F.coalesce(F.col("label").cast("string"), alone).alias("group"),
    )


def _texts(source: DataFrame, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of the candidates, one text for each node."""
    wanted = nodes.select("node", F.col("id").alias("_id"), F.col("text_key").alias("_key")).join(candidates, "node", "left_semi")
    same = (F.col("text_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))
    return source.join(wanted, same).select("node", "text").dropDuplicates(["node"])
