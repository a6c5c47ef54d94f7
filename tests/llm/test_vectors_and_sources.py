"""Source divergence, graph search and whitening against plain versions, on small rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from sparkworks.llm import divergence, graph_search, whitening

ODD_VECTORS = [None, [], [None, 1.0], [float("nan")] * 6, [float("inf")] * 6]


def plain_divergence(rows, min_documents, top_terms):
    counts, documents = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    distance, expected = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(of):
            return [1 + 10 ** 9 * (of[t] + 2) // (sum(of[k] for k in kept) + 2 * len(kept)) for t in kept]

        whole, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, p in own.items():
            pairs = [(-sum(map(distance, p, own[o])), o.encode()) for o in sources if o != source]
            terms = [(-distance(a, b), t.encode()) for a, b, t in zip(p, whole, kept) if sources[source][t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                expected += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(expected)


def test_divergence_equals_whole_sums(spark):
    rng = random.Random(3)
    vocabulary = ["The", "the", "Über", "über", "中文", "x1y", "don't", "ét", "A", "z", "\x7fq", "ﬁ", "café", "b😀c", "ß", "word"]
    rows = [(rng.choice(["en", "de", None]), f"s{min(rng.randrange(14), 8)}", " ".join(rng.choices(vocabulary, k=rng.randrange(12))))
            for _ in range(300)]
    rows += [("en", None, None), ("en", "", ""), ("fr", "only", "seldom words"), ("it", "a", None), ("it", "b", "rare"), rows[0],
             ("de", "s1", "The über " * 20_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string")
    expected = plain_divergence(rows, 5, 4)
    for blocks in ({}, {"group_block": 2, "term_block": 3}):
        got = divergence.source_divergence(docs, min_documents=5, top_terms=4, **blocks)
        assert sorted(map(tuple, got.collect())) == expected
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_graph_search_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    vectors = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame([(int(n), v.tolist()) for n, v in enumerate(vectors)], "id long, vector array<float>")
    index = graph_search.vector_graph(df, 10, shard_vectors=1000)
    assert index.select("shard").distinct().count() == 3 and index.count() == 3000
    got = {}
    for r in graph_search.search_graph(index, df.where("id % 20 = 0"), 10, query_block=64).collect():
        got.setdefault(r["query_id"], {})[r["id"]] = r["score"]
    products, hits = vectors[::20].astype(float) @ vectors.T.astype(float), 0
    for query, scores in zip(range(0, 3000, 20), products):
        np.testing.assert_allclose(list(got[query].values()), scores[list(got[query])])
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(got[query]))
    assert hits / products.shape[0] / 10 >= 0.9


def test_graph_search_on_copies_ties_and_odd_vectors(spark):
    same = [(n, [1.0, 2.0]) for n in range(40, 0, -1)]
    rows = [*same, same[0], (50, [2.0, 1.0]), (51, [2.0]), (52, [0.0, 0.0]), (None, [9.0, 9.0]), (20, [3.0, 3.0])]
    rows += [(60 + n, v) for n, v in enumerate(ODD_VECTORS)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "id long, vector array<float>, score int")
    got = [tuple(r) for r in graph_search.nearest_neighbours(df.where("id in (2, 51, 52, 60)"), df, 3).collect()]
    assert sorted(got) == [
        (2, 1, 20, 9.0), (2, 2, 1, 5.0), (2, 3, 3, 5.0),
        (51, 1, 20, 6.0), (51, 2, 50, 4.0), (51, 3, 1, 2.0)]
    assert graph_search.nearest_neighbours(df, df.limit(0), 3).count() == 0
    assert graph_search.nearest_neighbours(df.limit(0), df, 3).count() == 0
    assert graph_search.nearest_neighbours(df.where("id = 50"), df.where("id = 50"), 3).count() == 0


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    vectors = 100_000 + np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 300).astype(int)
    df = spark.createDataFrame([(int(n) // 2, v.tolist(), 1) for n, v in enumerate(vectors)] + [(1, None, 1)],
                               "id long, vector array<long>, component int")
    got = whitening.whiten(df, components=5).collect()
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = vectors - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    assert len(got) == 5 * n and {r["n"] for r in got} == {n}
    own = sorted((k // 2, int(((n * v - sums) ** 2).sum()), c + 1, expected[k][c]) for k, v in enumerate(vectors) for c in range(5))
    found = sorted((r["id"], int(r["deviation"]), r["component"], abs(r["whitened"])) for r in got)
    assert [r[:3] for r in found] == [r[:3] for r in own]
    np.testing.assert_allclose([r[3] for r in found], [r[3] for r in own], atol=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9
    shares = {r["component"]: r["explained"] for r in got}
    np.testing.assert_allclose([shares[c + 1] for c in range(5)], values[::-1][:5] / values.sum(), rtol=1e-9)


def test_whitening_without_variance(spark):
    schema = "id long, vector array<long>"
    flat = whitening.whiten(spark.createDataFrame([(1, [1, 5, 2]), (2, [3, 5]), (3, [3, 5, 0])], schema)).collect()
    assert len(flat) == 9 and {r["component"] for r in flat if r["whitened"] is None} == {2, 3}
    one = whitening.whiten(spark.createDataFrame([(1, [4, 5])], schema)).collect()
    assert [(r["whitened"], r["identity_error"], int(r["deviation"])) for r in one] == [(None, None, 0)] * 2
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
