"""Approximate nearest neighbours by cosine, through a neighbour graph over all vectors.

The graph is built by descent (Dong et al., 2011): every vector starts with random
neighbours, and each pass joins the graph with itself, so that a vector meets the
neighbours of its neighbours and keeps the nearest. Queries then walk the graph
greedily: from a few random places they expand the nearest vectors seen so far until
none of the best is left to expand.

Vectors are dealt by content into shards of about ``SHARD_ROWS``, each with a graph of
its own. A shard and a block of queries fit in one task at every size of the table, and
a query takes the nearest of what it finds in all shards.

Vectors that are null, zero, or hold a null or non-finite component take no part. Only
vectors of one length are compared. Rows with equal vectors share one node of the graph,
which names the smallest ids among them, as many as a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import row_key, stage

SHARD_ROWS = 8192    # on average
QUERY_BLOCK = 2048   # queries that meet a shard in one task, on average
DEGREE = 16          # neighbours kept by each vector
PASSES = 5           # at most; fewer once a pass renews under SETTLED of the neighbours
SETTLED = 0.1
BEAM = 200           # best vectors that a query keeps in hand while it walks


def usable(vector: str):
    """Whether a vector has a direction: some component, all of them finite, not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dealt(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable vector as doubles, and the key that equal vectors share."""
    found = rows.filter(usable(vector)).withColumn("vector", F.transform(vector, lambda x: x.cast("double") + 0.0))
    return found.select("*", F.size("vector").alias("width"), *row_key("vector", "width"))


def index_vectors(table: DataFrame, row_id: str, vector: str, most: int) -> DataFrame:
    """(shard, place, width, vector, ids) of every distinct vector, with its ``most`` smallest ids in order."""
    rows = _dealt(table.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("given")), "given").drop("given").dropna(subset=["id"])
    by_key = Window.partitionBy("key_a", "key_b").orderBy("id")
    least = rows.dropDuplicates(["key_a", "key_b", "id"]).withColumn("n", F.row_number().over(by_key)).filter(F.col("n") <= most)
    nodes = stage(least.groupBy("key_a", "key_b").agg(F.first("width").alias("width"), F.first("vector").alias("vector"),
                                                      F.array_sort(F.collect_list("id")).alias("ids")))
    shards = -(-nodes.count() // SHARD_ROWS) or 1
    nodes = nodes.withColumn("shard", F.pmod("key_a", F.lit(shards)).cast("int"))
    place = F.row_number().over(Window.partitionBy("shard", "width").orderBy("key_b", "key_a")) - 1
    return stage(nodes.select("shard", place.alias("place"), "width", "vector", "ids"))


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[n].combine_chunks().to_numpy(zero_copy_only=False) for n in names]


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A list column as where each list starts and all its values in a row."""
    column = table[name].combine_chunks()
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten().to_numpy(zero_copy_only=False)


def _directions(table: pa.Table) -> np.ndarray:
    """Unit vectors in order of place, in single precision, for walking the graph."""
    x = _lists(table, "vector")[1].reshape(len(table), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


_GRAPH = "shard int, width int, place int, near array<int>, renewed int"


def _nearest(met: pa.Table, nodes: pa.Table) -> pa.Table:
    """The nearest of the vectors that each vector of a shard has met."""
    nodes = nodes.sort_by("place")
    x, (start, other) = _directions(nodes), _lists(met, "met")
    (place,), (old_start, old) = _columns(met, "place"), _lists(met, "near")
    near, renewed = [], []
    for i, p in enumerate(place):
        found = np.unique(other[start[i] : start[i + 1]])
        found = found[found != p]
        if len(found) > DEGREE:
            found = found[np.argpartition(-(x[found] @ x[p]), DEGREE - 1)[:DEGREE]]
        near.append(found)
        renewed.append(len(np.setdiff1d(found, old[old_start[i] : old_start[i + 1]], assume_unique=True)))
    shard, width = nodes["shard"][0].as_py(), nodes["width"][0].as_py()
    columns = [pa.array([shard] * len(place), pa.int32()), pa.array([width] * len(place), pa.int32()), pa.array(place, pa.int32()),
               pa.array(near, pa.list_(pa.int32())), pa.array(renewed, pa.int32())]
    return pa.Table.from_arrays(columns, names=["shard", "width", "place", "near", "renewed"])


def build_graph(nodes: DataFrame) -> DataFrame:
    """(shard, width, place, near) of every indexed vector: the places of its nearest neighbours in its shard."""
    group = ["shard", "width"]
    held = nodes.groupBy(*group).agg(F.count("*").alias("held"))
    start = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(DEGREE)), lambda i: F.pmod(F.xxhash64("place", i), "held").cast("int")))
    graph = stage(nodes.select(*group, "place").join(held, group).select(*group, "place", start.alias("near"), F.lit(DEGREE).alias("renewed")))
    for _ in range(PASSES):
        edges = graph.select(*group, "place", F.explode("near").alias("by"))
        edges = edges.unionByName(edges.select(*group, F.col("by").alias("place"), F.col("place").alias("by"))).distinct()
        lists = graph.select(*group, F.col("place").alias("by"), F.array_append("near", F.col("place")).alias("near"))
        # A vector has at most one neighbour of each place in its shard, so these groups are bounded by the shard.
        met = edges.join(lists, [*group, "by"]).groupBy(*group, "place").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("met"))
        met = met.join(graph.select(*group, "place", "near"), [*group, "place"])
        graph = stage(met.groupBy(*group).cogroup(nodes.select(*group, "place", "vector").groupBy(*group)).applyInArrow(_nearest, _GRAPH), free=True)
        if (graph.agg(F.avg("renewed")).first()[0] or 0) < SETTLED * DEGREE:
            break
    return graph.drop("renewed")


def _walk(q: np.ndarray, x: np.ndarray, start: np.ndarray, near: np.ndarray, beam: int) -> np.ndarray:
    """Places of the best ``beam`` vectors that a greedy walk from random places finds.

    Each expanded vector also shows two random others, so that a cluster without links from outside is found too.
    """
    n, at_once = len(x), 8
    random = np.random.default_rng(n)
    seen, best = np.zeros(n, bool), np.unique(random.integers(0, n, beam // 4))
    seen[best] = True
    score, open_ = x[best] @ q, np.ones(len(best), bool)
    while open_.any():
        todo = np.flatnonzero(open_)
        todo = todo[np.argsort(-score[todo], kind="stable")[:at_once]]
        open_[todo] = False
        found = np.concatenate([*(near[start[p] : start[p + 1]] for p in best[todo]), random.integers(0, n, 2 * at_once)])
        found = np.unique(found[~seen[found]])
        seen[found] = True
        best, score = np.concatenate([best, found]), np.concatenate([score, x[found] @ q])
        open_ = np.concatenate([open_, np.ones(len(found), bool)])
        if len(best) > beam:
            keep = np.argpartition(-score, beam - 1)[:beam]
            best, score, open_ = best[keep], score[keep], open_[keep]
    return best


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of one vector to each of several, in double precision and the same for equal vectors."""
    a, b = a / np.abs(a).max(), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum() * (b * b).sum(axis=1))


def _search(k: int, beam: int):
    def search(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(nodes):
            nodes = nodes.sort_by("place")
            x, (start, near), (first, ids) = _directions(nodes), _lists(nodes, "links"), _lists(nodes, "ids")
            vectors = _lists(nodes, "vector")[1].reshape(len(nodes), -1)
            asked, own = _directions(queries), _lists(queries, "vector")[1].reshape(len(queries), -1)
            for key_a, key_b, q, v in zip(*_columns(queries, "key_a", "key_b"), asked, own):
                best = _walk(q, x, start, near, beam)
                score = _cosines(v, vectors[best])
                top = sorted((-s, int(i)) for s, p in zip(score, best) for i in ids[first[p] : first[p + 1]])[:k]
                out += [(key_a, key_b, i, -s) for s, i in top]
        columns = list(zip(*out)) or [[]] * 4
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                                    names=["key_a", "key_b", "found", "score"])

    return search


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int, row_id: str = "id", vector: str = "vector", beam: int = BEAM) -> DataFrame:
    """(query_id, rank, found_id, score) of the ``k`` nearest rows found for each query, by falling cosine, then id.

    ``queries`` has the same two columns as ``table``; a row is never its own neighbour. Queries without a usable
    vector get no rows, and neither do rows without an id. Repeated rows count once.
    """
    nodes = index_vectors(table, row_id, vector, k + 1)
    graph = build_graph(nodes)
    group = ["shard", "width"]
    back = graph.select(*group, F.explode("near").alias("place"), F.col("place").alias("by"))
    both = graph.select(*group, "place", F.explode("near").alias("by")).unionByName(back)
    links = both.groupBy(*group, "place").agg(F.collect_set("by").alias("links"))
    nodes = stage(nodes.join(links, [*group, "place"], "left").withColumn("links", F.coalesce("links", F.array().cast("array<int>"))))

    asked = stage(_dealt(queries.select(F.col(row_id).cast("long").alias("query_id"), F.col(vector).alias("given")), "given").drop("given")
                  .dropna(subset=["query_id"]).dropDuplicates(["query_id", "key_a", "key_b"]))
    distinct = asked.dropDuplicates(["key_a", "key_b"])
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    # Every block of queries meets every shard: the queries are few, and both sides of a meeting are bounded.
    shards = nodes.select(*group).distinct()
    sent = (distinct.join(F.broadcast(shards.groupBy("width").agg(F.collect_list("shard").alias("shards"))), "width")
            .select(F.explode("shards").alias("shard"), "width", F.pmod("key_b", F.lit(blocks)).cast("int").alias("block"), "key_a", "key_b", "vector"))
    met = nodes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    group = [*group, "block"]
    found = sent.groupBy(*group).cogroup(met.groupBy(*group)).applyInArrow(_search(k + 1, beam), "key_a long, key_b long, found long, score double")
    order = (F.col("score").desc(), F.col("found"))
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("key_a", "key_b").orderBy(*order))).filter(F.col("n") <= k + 1)
    own = asked.select("query_id", "key_a", "key_b").join(best, ["key_a", "key_b"]).filter("query_id != found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return own.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias("found_id"), "score")
