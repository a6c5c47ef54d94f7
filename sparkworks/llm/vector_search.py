"""Exact nearest neighbours by inner product, term at a time.

Each component of a vector is a term with a weight. A block of candidates is held as one posting
array for each term; a query adds its weight times the postings of each term it has into one dense
array of scores, from which the best are selected. Blocks of queries meet blocks of candidates in
tasks of fixed size, and the best of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 1_024


def integer_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector with a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _postings(vectors: pd.Series) -> np.ndarray:
    """One row for each term; a vector that lacks a term weighs 0 there."""
    terms = np.zeros((max(map(len, vectors), default=0), len(vectors)), dtype=np.int64)
    for position, vector in enumerate(vectors):
        terms[:len(vector), position] = vector
    return terms


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties to the smaller id; a query is not its own candidate."""
    candidates = candidates.sort_values("id", ignore_index=True)
    ids, postings, found = candidates["id"].to_numpy(), _postings(candidates["vector"]), []
    for query, vector in zip(queries["id"], queries["vector"]):
        scores = np.zeros(len(ids), dtype=np.int64)
        weights = np.asarray(vector, dtype=np.int64)[:len(postings)]
        for term in np.flatnonzero(weights):
            scores += weights[term] * postings[term]
        places = np.flatnonzero(ids != query)
        if len(places) > k:
            least = np.partition(scores[places], len(places) - k)[len(places) - k]
            places = places[scores[places] >= least]
        places = places[np.argsort(-scores[places], kind="stable")][:k]  # ids ascend among equal scores
        found.append(pd.DataFrame({"query_id": query, "id": ids[places], "score": scores[places]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def top_k_inner_product(queries: DataFrame, candidates: DataFrame, k: int,
                        candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best of all ``candidates`` for each of ``queries``.

    Both sides are ``(id long, vector array<long>)``. Rows with a null id or vector take no part, and
    other columns are ignored. Fewer than ``k`` candidates give fewer ranks; without queries or
    candidates the result is empty. Repeated candidate rows count once each.
    """
    queries, candidates = (side.select("id", "vector").dropna() for side in (queries, candidates))
    candidate_blocks = max(1, -(-candidates.count() // candidate_block))
    query_blocks = max(1, -(-queries.count() // query_block))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.select("id", "vector", own(query_blocks).alias("qb"), every(candidate_blocks).alias("cb"))
    right = candidates.select("id", "vector", own(candidate_blocks).alias("cb"), every(query_blocks).alias("qb"))
    best = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInPandas(
        lambda q, c: best_in_block(q, c, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
