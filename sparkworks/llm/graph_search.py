"""Approximate nearest neighbours by inner product, on pruned directed graphs.

Vectors are dealt to shards of bounded size, and each shard gets a graph (S. J. Subramanya et al., "DiskANN",
2019). Vectors join it in growing batches: a greedy search from the entry point proposes neighbours for each,
and pruning keeps those that no kept neighbour is much closer to. The relaxed comparison leaves some long
edges, over which a search crosses the shard in few steps. A query walks every shard with a beam, the
best vectors found so far, and the best of all shards are merged.

Inner products are turned into distances by one more component that gives all vectors of a shard the same
length, so vectors of unequal length are found as well.

Equal vectors are one node with the smallest of their ids: copies would otherwise fill each other's edges.
As ties go to smaller ids, no others can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.storage import JobTables

SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
DEGREE = 32  # edges of a node
BEAM = 96  # vectors that a search keeps
RELAXATION = 1.2  # how many times closer a kept neighbour must be to drop another
_EXPANDED = 4  # nodes of the beam that are followed at a time
_TOGETHER = 512  # searches made side by side

_INDEX_DDL = "shard int, node int, vector array<float>, ids array<long>, neighbours array<int>"


def usable_vector(vector: str) -> Column:
    """True unless a vector is null, all zero, or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists of ``column`` as rows, filled up with zeros or cut to ``width``."""
    lists = column.combine_chunks()
    sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), values.dtype)
    inside = np.arange(max(width, sizes.max(initial=0))) < sizes[:, None]
    kept = inside[:, :width]
    rows[kept] = values[np.broadcast_to(np.arange(inside.shape[1]) < width, inside.shape)[inside]]
    return rows


def _search(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best nodes of each query with their products, best first, and all nodes that the search followed.

    Unused places hold node -1. Node 0 is the entry point.
    """
    n = len(queries)
    nodes, scores = np.full((n, beam), -1, np.int32), np.full((n, beam), -np.inf, np.float32)
    nodes[:, 0], scores[:, 0] = 0, queries @ vectors[0]
    seen, done = np.zeros((n, len(vectors)), bool), np.zeros((n, beam), bool)
    seen[:, 0] = True
    followed, active = [], np.arange(n)
    while len(active):
        waiting = (nodes[active] >= 0) & ~done[active]
        order = np.argsort(~waiting, axis=1, kind="stable")[:, :_EXPANDED]  # best first, as the beam is sorted
        chosen = np.where(np.take_along_axis(waiting, order, 1), np.take_along_axis(nodes[active], order, 1), -1)
        going = chosen[:, 0] >= 0
        active, order, chosen = active[going], order[going], chosen[going]
        if not len(active):
            break
        done[active[:, None], order] = True
        step = np.full((n, _EXPANDED), -1, np.int32)
        step[active] = chosen
        followed.append(step)
        found = np.where(chosen[:, :, None] >= 0, graph[chosen], -1)
        for k in range(found.shape[1]):  # a node that two others lead to counts once
            new = (found[:, k] >= 0) & ~seen[active[:, None], found[:, k]]
            found[:, k][~new] = -1
            rows, places = np.nonzero(new)
            seen[active[rows], found[rows, k, places]] = True
        found = found.reshape(len(active), -1)
        rows, places = np.nonzero(found >= 0)
        products = np.full(found.shape, -np.inf, np.float32)
        products[rows, places] = np.einsum("ij,ij->i", vectors[found[rows, places]], queries[active[rows]])
        merged = np.concatenate([scores[active], products], axis=1)
        best = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
        scores[active] = np.take_along_axis(merged, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], np.zeros(found.shape, bool)], axis=1), best, 1)
    return nodes, scores, np.concatenate(followed, axis=1)


def _prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Up to ``degree`` neighbours of each point: the nearest first, without those much closer to one already kept."""
    own = vectors[points]
    products = np.where(candidates >= 0, np.einsum("ijk,ik->ij", vectors[candidates], own), -np.inf)
    order = np.argsort(-products, axis=1, kind="stable")
    candidates, products = np.take_along_axis(candidates, order, 1), np.take_along_axis(products, order, 1)
    length = np.square(own[0]).sum()  # of every vector
    distance = 2 * (length - products)
    others = vectors[candidates]
    between = 2 * (length - others @ others.transpose(0, 2, 1))
    left = (candidates >= 0) & (candidates != points[:, None])
    left[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    kept, room = np.full((len(points), degree), -1, np.int32), np.zeros(len(points), int)
    for k in range(candidates.shape[1]):
        taking = np.flatnonzero(left[:, k] & (room < degree))
        kept[taking, room[taking]] = candidates[taking, k]
        room[taking] += 1
        left[taking] &= relaxation ** 2 * between[taking, k] > distance[taking]
    return kept


def _incoming(graph: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that ``points`` lead to, and for each the points that do."""
    ends = graph[points].ravel()
    starts = np.repeat(points, graph.shape[1])[ends >= 0]
    order = np.argsort(ends[ends >= 0], kind="stable")
    ends, starts = ends[ends >= 0][order], starts[order]
    nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
    sources = np.full((len(nodes), counts.max(initial=0)), -1, np.int32)
    sources[np.repeat(np.arange(len(nodes)), counts), np.arange(len(ends)) - np.repeat(first, counts)] = starts
    return nodes, sources


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxation: float = RELAXATION) -> np.ndarray:
    """The neighbours of every vector, -1 where there are fewer than ``degree``. The first vector is the entry point.

    All ``vectors`` must have the same length.
    """
    graph, there = np.full((len(vectors), degree), -1, np.int32), 1
    while there < len(vectors):
        batch = np.arange(there, min(len(vectors), 2 * there, there + _TOGETHER))
        followed = _search(graph, vectors, vectors[batch], beam)[2]
        graph[batch] = _prune(vectors, batch, followed, degree, relaxation)
        nodes, sources = _incoming(graph, batch)
        for part in np.array_split(np.arange(len(nodes)), -(-len(nodes) // _TOGETHER)):
            full = np.concatenate([graph[nodes[part]], sources[part]], axis=1)
            graph[nodes[part]] = _prune(vectors, nodes[part], full[:, (full >= 0).any(axis=0)], degree, relaxation)
        there = batch[-1] + 1
    return graph


def _same_length(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more component, which makes them as long as the longest."""
    squares = np.square(vectors, dtype=np.float64).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


def _indexed_shard(rows: pa.Table) -> pa.Table:
    width = int(np.diff(rows["vector"].combine_chunks().offsets.to_numpy()).max())
    vectors = _matrix(rows["vector"], width)
    middle = int(np.argmax(vectors @ vectors.mean(axis=0)))
    order = np.concatenate([[middle], np.delete(np.arange(len(vectors)), middle)])
    graph = build_graph(_same_length(vectors[order]))
    return pa.table({"shard": rows["shard"], "node": pa.array(range(len(order)), pa.int32()), "vector": rows["vector"].take(order),
                     "ids": rows["ids"].take(order), "neighbours": pa.array(list(graph), pa.list_(pa.int32()))})


def vector_graph(candidates: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The searchable index of ``candidates``, ``(id, vector)``: a row for each node of each shard's graph.

    Columns: ``shard``; ``node``, its place in the shard; ``vector``; ``ids``, the ``k + 1`` smallest of those with
    this vector; ``neighbours``, nodes of the same shard.
    """
    tables = JobTables(candidates.sparkSession)
    order = Window.partitionBy("vector").orderBy("id")
    nodes = tables.store(
        candidates.where(F.col("id").isNotNull() & usable_vector("vector")).select("id", F.col("vector").cast("array<float>").alias("vector"))
        .withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-nodes.count() // shard_vectors))
    return nodes.select(F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids").groupBy(
        "shard").applyInArrow(_indexed_shard, _INDEX_DDL)


def _best_of_shard(queries: pa.Table, index: pa.Table, k: int) -> Iterator[dict]:
    index = index.sort_by("node")
    width = int(np.diff(index["vector"].combine_chunks().offsets.to_numpy()).max())
    vectors, graph, ids = _matrix(index["vector"], width), _matrix(index["neighbours"], DEGREE), index["ids"].to_pylist()
    sought, lengthened = _matrix(queries["vector"], width), _same_length(vectors)
    for start in range(0, len(sought), _TOGETHER):
        part = slice(start, start + _TOGETHER)
        plain = sought[part]
        nodes, _, _ = _search(graph, lengthened, np.column_stack([plain, np.zeros(len(plain), np.float32)]), max(BEAM, 2 * k))
        exact = (vectors[nodes].astype(float) * plain[:, None].astype(float)).sum(axis=2)
        for query_id, vector, near, scores in zip(queries["id"][part].to_pylist(), plain, nodes, exact):
            found = [(-score, i) for node, score in zip(near, scores) if node >= 0 for i in ids[node]
                     if i != query_id or not np.array_equal(vectors[node], vector)]
            for score, i in sorted(found)[:k]:
                yield {"query_id": query_id, "id": i, "score": -score}


def search_graph(index: DataFrame, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest that a beam search finds for each of ``queries``, ``(id, vector)``.

    Blocks of queries meet each shard of ``index`` in tasks of fixed size.
    """
    usable = queries.where(F.col("id").isNotNull() & usable_vector("vector")).select(
        "id", F.col("vector").cast("array<float>").alias("vector"))
    blocks = max(1, -(-usable.count() // query_block))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    left = usable.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
    right = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def best(queries: pa.Table, index: pa.Table) -> pa.Table:
        found = _best_of_shard(queries, index, k) if len(queries) and len(index) else []
        return pa.Table.from_pylist(list(found), schema)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        best, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other ``candidates`` found for each of ``queries``.

    Both are ``(id long, vector array<float>)``; other columns play no part. Nearest is the largest inner product,
    ``score``, worked out in double precision from the vectors given; ties go to the smaller id. A row that has the id
    and the vector of the query is the query itself, not a candidate, and rows that repeat both count once; queries that share an id share their ranks. Vectors
    that are null, all zero, or hold a null or non-finite component take no part; missing components count as
    zero. Fewer than ``k`` candidates give fewer ranks, and an empty side gives no rows.
    """
    tables = JobTables(candidates.sparkSession)
    return search_graph(tables.store(vector_graph(candidates, k), "vector-graph"), queries, k)
