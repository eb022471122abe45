"""Training mixes: which documents to take, and how often, so that every source gets its share.

Documents may belong to several sources at once.  They are summed up by the set of sources
they belong to, and a min-cost flow routes the words of each set to the quotas of its sources;
every further repetition of the same words costs more than the one before, so repetition is
spread as thinly as the quotas allow.  The driver sees sets of sources only, never documents.

Each set's documents then stand in a seeded random order, and the flow takes words from the
front, starting over where words are repeated.  Only the last document of a quota is taken in part.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.sinks.interim import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Stretches of the random order whose words are summed up first, so that no task orders a whole source.
STRETCHES = 4096


@dataclass
class Source:
    name: str | None
    size: int
    target: float


def targets(sizes: dict[str | None, int], weights: Sequence[float], total: float, most_copies: int) -> list[Source]:
    """What each source should give of ``total`` words; sources by name, null last, take turns with the weights.

    A target stops at ``most_copies`` times the source; the others share what is left over by weight.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        left, shares = total - sum(full.values()), sum(weight[n] for n in names if n not in full)
        found = {n: left * weight[n] / shares for n in names if n not in full}
        above = {n: float(most_copies * sizes[n]) for n, t in found.items() if t > most_copies * sizes[n]}
        if not above:
            return [Source(n, sizes[n], (full | found)[n]) for n in names]
        full |= above


def cheapest_flow(supplies: list[int], quotas: list[int], links: list[tuple[int, int]], copies: int) -> dict[tuple[int, int], int]:
    """Words that flow over each link (supply, quota), as many as possible with the fewest repetitions.

    A supply can be used up ``copies`` times; the k-th time costs k - 1 a word.  Paths of least
    cost are filled one after the other, undoing earlier choices where that pays.
    """
    source, sink = len(supplies) + len(quotas), len(supplies) + len(quotas) + 1
    edges: list[list[int]] = []
    leaving: list[list[int]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> int:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(edges))
            edges.append([y, r, c])
        return len(edges) - 2

    for i, supply in enumerate(supplies):
        for k in range(copies):
            connect(source, i, supply, k)
    places = {(i, j): connect(i, len(supplies) + j, copies * supplies[i], 0) for i, j in links}
    for j, quota in enumerate(quotas):
        connect(len(supplies) + j, sink, quota, 0)
    while True:
        cost, over = {source: 0}, {}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                b, room, price = edges[e]
                if room and (b not in cost or cost[a] + price < cost[b]):
                    cost[b], over[b] = cost[a] + price, e
                    queue.append(b)
        if sink not in cost:
            return {link: edges[e ^ 1][1] for link, e in places.items()}
        path, node = [], sink
        while node != source:
            path.append(over[node])
            node = edges[over[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_copies: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1,
) -> DataFrame:
    """How many words a mix takes of every document.

    ``source_col`` names a document's source, or is an array of all its sources.  The mix has
    ``share`` times the words of all documents, spread over the sources by :func:`targets`.
    Columns: id_col, size (words of the text), taken (words taken, repetitions counted, never
    more than ``most_copies`` times the size) and sources, which lists for each source of the
    document its name, size, target and the words taken for it.  The same rows, seed and weights
    give the same mix.

    Null and empty texts have no words.  A null source is a source of its own, as is an empty
    or null array.  One row comes out for each row, repeated or not, also with a null id; other
    columns are not read.
    """
    own = F.col(source_col)
    if isinstance(docs.schema[source_col].dataType, T.ArrayType):
        own = F.when(F.size(own) > 0, F.array_sort(F.array_distinct(own))).otherwise(F.array(F.lit(None).cast("string")))
    else:
        own = F.array(own.cast("string"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"), own.alias("names"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
            F.xxhash64(F.lit(seed), id_col, text).alias("spot"),
        ),
        "sized-documents",
    ).withColumn("set", F.to_json("names"))
    sets = sized.groupBy("set").agg(F.first("names").alias("names"), F.sum("size").alias("size")).orderBy("set").collect()
    sizes: dict[str | None, int] = {}
    for row in sets:
        for name in row["names"]:
            sizes[name] = sizes.get(name, 0) + row["size"]
    sources = targets(sizes, weights, share * sum(row["size"] for row in sets), most_copies) if sizes else []
    place = {s.name: j for j, s in enumerate(sources)}
    links = [(i, place[name]) for i, row in enumerate(sets) for name in row["names"]]
    flow = cheapest_flow([row["size"] for row in sets], [round(s.target) for s in sources], links, most_copies)
    plan = []
    for i, row in enumerate(sets):
        at, parts = 0, []
        for name in row["names"]:
            s, words = sources[place[name]], flow[i, place[name]]
            parts.append((s.name, s.size, s.target, at, at + words))
            at += words
        plan.append((row["set"], row["size"], parts))
    quotas = docs.sparkSession.createDataFrame(
        plan, "set string, all long, parts array<struct<name:string,size:long,target:double,begin:long,end:long>>"
    )

    stretch = F.shiftrightunsigned("spot", 64 - (STRETCHES - 1).bit_length()).alias("stretch")
    placed = sized.select("*", stretch)
    before = Window.partitionBy("set").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("set", "stretch").agg(F.sum("size").alias("_sum"))
    sums = sums.select("set", "stretch", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("set", "stretch").orderBy("spot", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = placed.withColumn("_upto", F.sum("size").over(inside)).join(sums, ["set", "stretch"]).join(quotas, "set")
    first = F.col("_before") + F.col("_upto") - F.col("size")

    def words(part):
        """Words of the document's copies that lie between the part's ends."""
        copies = [first + F.col("all") * k for k in range(most_copies)]
        return sum((F.greatest(F.least(part["end"], c + F.col("size")) - F.greatest(part["begin"], c), F.lit(0)) for c in copies), F.lit(0))

    taken = F.transform("parts", lambda p: F.struct(p["name"].alias("name"), p["size"].alias("size"), p["target"].alias("target"), words(p).cast("bigint").alias("taken")))
    return ordered.select(F.col("id").alias(id_col), "size", taken.alias("sources")).select(
        id_col, "size", F.aggregate("sources", F.lit(0).cast("bigint"), lambda a, s: a + s["taken"]).alias("taken"), "sources"
    )
