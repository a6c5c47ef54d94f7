"""Property tests: set algebra, indexing and splits agree with plain Python on random bags."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkworks.operators import bags, splits
from sparkworks.operators.index import with_index

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_bags = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=6)), max_size=25)


@SETTINGS
@given(a=small_bags, b=small_bags, parts=st.integers(min_value=1, max_value=5))
def test_subtract_and_intersection_match_python(spark, a, b, parts):
    da = spark.createDataFrame([(x,) for x in a], "v int").repartition(parts)
    db = spark.createDataFrame([(x,) for x in b], "v int")
    got = Counter(r["v"] for r in bags.subtract(da, db).collect())
    assert got == Counter(x for x in a if x not in set(b))
    inter = {r["v"] for r in bags.intersection(da, db).collect()}
    assert inter == set(a) & set(b)


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=6))
def test_index_follows_sorted_order(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, tag int").repartition(parts)
    got = sorted((r["idx"], r["v"], r["tag"]) for r in with_index(df, ["v", "tag"], "idx").collect())
    assert [g[0] for g in got] == list(range(len(values)))
    assert [(g[1], g[2]) for g in got] == sorted((v, i) for i, v in enumerate(values))


@SETTINGS
@given(n=st.integers(min_value=0, max_value=300), seed=st.integers(min_value=0, max_value=1000))
def test_splits_are_complete_and_disjoint(spark, n, seed):
    df = spark.range(0, n).withColumnRenamed("id", "key")
    parts = splits.random_split(df, "key", (0.6, 0.4), seed)
    keys = [sorted(r["key"] for r in p.collect()) for p in parts]
    assert sorted(keys[0] + keys[1]) == list(range(n))
    assert not set(keys[0]) & set(keys[1])
