"""Jobs whose output has no SQL statement: checked by exact round trips and totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import scale_dir
from sparkworks.plans import ratings, reviews


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir("sf0.01")


def test_hashed_features_count_every_token(spark, data_dir):
    rows = reviews.review_hashed_features(spark, data_dir).collect()
    tokens = {r["line_no"]: r["tokens"] for r in reviews.review_content_tokens(spark, data_dir).collect()}
    assert len(rows) == len(tokens)
    for r in rows:
        assert r["features"].size == 1 << 20
        assert sum(r["features"].values) == r["n_tokens"] == len(tokens[r["line_no"]])


def test_partition_profile_keeps_every_row(spark, data_dir):
    profile = ratings.rating_partition_profile(spark, data_dir).collect()
    assert sorted(r["partition_id"] for r in profile) == list(range(16))
    assert sum(r["n"] for r in profile) == ratings.clean_ratings(spark, data_dir).count()
    hot = max(profile, key=lambda r: r["n"])
    assert hot["min"] <= hot["max"]


def test_load_ratings_writes_clean_rows_only(spark, data_dir):
    clean = ratings.load_ratings_job(spark, data_dir)
    assert clean.where(~F.col("rating").between(1, 5)).count() == 0
    assert clean.count() == clean.distinct().count()


def test_job_table_lists_every_plan_function():
    from sparkworks.jobs import JOBS
    assert len(JOBS) == len(set(JOBS.values())) >= 70
    assert all(callable(f) for f in JOBS.values())


def test_command_line_runner_writes_parquet(spark, data_dir):
    import tempfile
    from sparkworks.__main__ import run
    out = tempfile.mkdtemp(prefix="cli-") + "/net_sales"
    run(spark, "net_sales", data_dir, out=out)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir}/patrons.parquet").count()


@pytest.fixture(scope="module")
def tiny_graph(spark):
    """A folder with small accounts and follows tables holding the graph's edge cases."""
    import datetime as dt
    import tempfile
    folder = tempfile.mkdtemp(prefix="graph-")
    t = dt.datetime(2024, 1, 1)
    # Handles and ages made up for the test: 10 and 11 tie as oldest followers of 12,
    # 13 is isolated, 14 follows itself, 99 has no account row.
    accounts = [(10, "a", 40, t), (11, "b", 40, t), (12, "c", 30, t), (13, "d", 31, t), (14, "e", None, t)]
    follows = [(10, 12, 3, t), (11, 12, 9, t), (11, 12, 9, t), (14, 14, None, t), (12, 99, 6, t), (12, 10, 2, t)]
    spark.createDataFrame(accounts, "account_id long, handle string, age int, joined_at timestamp").write.parquet(
        f"{folder}/accounts.parquet")
    spark.createDataFrame(follows, "src long, dst long, weight int, followed_at timestamp").write.parquet(
        f"{folder}/follows.parquet")
    return folder


def test_graph_jobs_on_edge_cases(spark, tiny_graph):
    from sparkworks.plans import social
    older = {r["account_id"] for r in social.older_accounts(spark, tiny_graph).collect()}
    assert older == {10, 11, 13}
    adult_edges = sorted((r["src"], r["dst"]) for r in social.adult_subgraph_edges(spark, tiny_graph).collect())
    assert adult_edges == [(10, 12), (11, 12), (11, 12), (12, 10)]
    report = {r["account_id"]: r for r in social.social_graph_report(spark, tiny_graph).collect()}
    assert report[12]["oldest_follower_id"] == 10 and report[12]["oldest_follower_age"] == 40
    assert report[12]["mean_follower_age"] == 40.0 and report[12]["in_degree"] == 3
    assert report[13]["balanced"] and report[13]["oldest_follower_id"] is None
    assert report[14]["in_degree"] == 1 and report[14]["out_degree"] == 1 and report[14]["mean_follower_age"] is None
    triplets = social.follow_triplets(spark, tiny_graph).collect()
    assert len(triplets) == 6
    unknown = [r for r in triplets if r["dst"] == 99][0]
    assert unknown["dst_handle"] is None and unknown["src_handle"] == "c"
    comps = {r["id"]: (r["component"], r["size"]) for r in social.account_components(spark, tiny_graph).collect()}
    assert comps == {10: (10, 4), 11: (10, 4), 12: (10, 4), 99: (10, 4), 13: (13, 1), 14: (14, 1)}
    adult = {r["account_id"]: r["component"] for r in social.adult_components(spark, tiny_graph).collect()}
    assert adult == {10: 10, 11: 10, 12: 10, 13: 13}
    mutual = sorted((r["src"], r["dst"]) for r in social.mutual_follows(spark, tiny_graph).collect())
    assert mutual == [(10, 12), (12, 10), (14, 14)]
    one_way = sorted((r["src"], r["dst"]) for r in social.one_way_follows(spark, tiny_graph).collect())
    assert one_way == [(11, 12), (11, 12), (12, 99)]
