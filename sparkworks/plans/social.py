"""Jobs over the follow graph: ``accounts`` are vertices, ``follows`` are edges from
follower (src) to followed (dst). Copies, parallel edges and self-loops are edges
like any other unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.bags import intersection, reversed_pairs, subtract
from sparkworks.operators.graph import (
    aggregate_neighbors, balanced_vertices, circles, component_sizes, connected_components, degrees, distances,
    in_degrees, influence, subgraph, triplets, vertex_ids)
from sparkworks.operators.tabular import rank_within_group
from sparkworks.sources.tables import read_table

EDGE_COLUMNS = ["src", "dst", "weight", "followed_at"]
TRIPLET_COLUMNS = ["src", "src_handle", "src_age", "dst", "dst_handle", "dst_age", "weight", "followed_at"]
PAIRS_PER_TASK = 2_000_000  # accounts and their suggestions that one task counts


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows").select(*EDGE_COLUMNS)


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts(spark, data_dir).select(F.col("account_id").alias("id"), "handle", "age")


def follow_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow edge with handle and age of both ends (null for unknown ids)."""
    return triplets(_vertices(spark, data_dir), follows(spark, data_dir), ["handle", "age"]).select(*TRIPLET_COLUMNS)


def heavy_follows(spark: SparkSession, data_dir: str, above: int = 5) -> DataFrame:
    """Triplets of edges whose weight is greater than ``above``; filtered before the joins."""
    heavy = follows(spark, data_dir).where(F.col("weight") > above)
    return triplets(_vertices(spark, data_dir), heavy, ["handle", "age"]).select(*TRIPLET_COLUMNS)


def older_accounts(spark: SparkSession, data_dir: str, above: int = 30) -> DataFrame:
    """Accounts with age greater than ``above``."""
    return accounts(spark, data_dir).where(F.col("age") > above).select("account_id", "handle", "age")


def _adult_subgraph(spark: SparkSession, data_dir: str, min_age: int) -> tuple[DataFrame, DataFrame]:
    vertices = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "age")
    return subgraph(vertices, follows(spark, data_dir), F.col("age") >= min_age)


def adult_subgraph_edges(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Follow rows whose both ends are accounts aged ``min_age`` or more."""
    return _adult_subgraph(spark, data_dir, min_age)[1].select(*EDGE_COLUMNS)


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak components of the whole follow graph, labelled by their smallest id, with sizes."""
    edges = follows(spark, data_dir).select("src", "dst")
    ids = accounts(spark, data_dir).select(F.col("account_id").alias("id"))
    return component_sizes(connected_components(ids, edges))


def adult_components(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Weak components of the subgraph of accounts aged ``min_age`` or more."""
    vertices, edges = _adult_subgraph(spark, data_dir, min_age)
    comps = connected_components(vertices.select("id"), edges.select("src", "dst"))
    return comps.select(F.col("id").alias("account_id"), "component")


def follower_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed id: incoming edges, sum and maximum of their weights."""
    return aggregate_neighbors(follows(spark, data_dir), F.col("weight"), [
        F.count(F.lit(1)).alias("in_edges"),
        F.sum("msg").cast("long").alias("weight_total"),
        F.max("msg").alias("max_weight"),
    ])


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id of accounts or of an edge end, with attributes when known and edge counts."""
    edges = follows(spark, data_dir).select("src", "dst")
    verts = _vertices(spark, data_dir)
    ids = vertex_ids(verts, edges)
    deg = degrees(edges)
    return (ids.join(verts.withColumn("known", F.lit(True)), "id", "left")
            .join(deg, "id", "left")
            .select("id", F.coalesce("known", F.lit(False)).alias("known"), "handle", "age",
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_edges"),
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_edges")))


def one_way_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (src, dst) bag minus the reversed bag: every copy of a followed-back pair removed."""
    pairs = follows(spark, data_dir).select("src", "dst")
    return subtract(pairs, reversed_pairs(pairs))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs present in both directions (a self-loop is its own mutual pair)."""
    pairs = follows(spark, data_dir).select("src", "dst")
    return intersection(pairs, reversed_pairs(pairs))


def social_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: age, degrees, balance, oldest known follower and mean follower age."""
    verts = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "age")
    edges = follows(spark, data_dir).select("src", "dst")
    followers = verts.where(F.col("age").isNotNull()).select(
        F.col("id").alias("src"), F.col("age").alias("follower_age"))
    aged = edges.join(followers, "src")
    oldest = aged.groupBy(F.col("dst").alias("id")).agg(
        F.max(F.struct(F.col("follower_age"), (-F.col("src")).alias("neg_id"))).alias("_o"),
        F.avg("follower_age").alias("mean_follower_age"))
    deg = degrees(edges)
    joined = verts.join(deg, "id", "left").join(oldest, "id", "left")
    in_d = F.coalesce("in_degree", F.lit(0)).cast("long")
    out_d = F.coalesce("out_degree", F.lit(0)).cast("long")
    return joined.select(
        F.col("id").alias("account_id"), "age", in_d.alias("in_degree"), out_d.alias("out_degree"),
        (in_d == out_d).alias("balanced"),
        (-F.col("_o.neg_id")).alias("oldest_follower_id"),
        F.col("_o.follower_age").alias("oldest_follower_age"),
        "mean_follower_age")


def balanced_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose in-degree equals their out-degree, accounts without edges included."""
    verts = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "handle", "age")
    balanced = balanced_vertices(verts, follows(spark, data_dir).select("src", "dst"))
    return balanced.select(F.col("id").alias("account_id"), "handle", "age", "in_degree", "out_degree")


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every id in the follow graph: followers count by their own influence."""
    handles = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "handle")
    scores = influence(handles.select("id"), follows(spark, data_dir))
    return scores.join(handles, "id", "left").select("id", "handle", "followers", "influence")


def account_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely knit each account's circle is: how many of its contacts are in contact with each other."""
    return circles(accounts(spark, data_dir).select(F.col("account_id").alias("id")), follows(spark, data_dir))


def follow_distance(spark: SparkSession, data_dir: str, starts: list[int] | None = None) -> DataFrame:
    """How many times a post must be passed on to followers to get from ``starts`` to each account, and by whom.

    By default it starts at the account with the most followers.
    """
    ids = accounts(spark, data_dir).select(F.col("account_id").alias("id"))
    links = follows(spark, data_dir).select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    if starts is None:
        every = vertex_ids(ids, links)
        first = every.join(in_degrees(links), "id", "left").orderBy(F.desc_nulls_last("in_degree"), "id").limit(1).select("id")
    else:
        first = spark.createDataFrame([(i,) for i in starts], "id long")
    to_followers = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return distances(ids, to_followers, first).withColumnRenamed("before", "passed_by")


def _tasks_for_pairs(own: DataFrame, theirs: DataFrame) -> int:
    """How many tasks keep the pairs that ``own`` and ``theirs`` form at ``PAIRS_PER_TASK`` each; the session's number at least.

    With fewer than that, Spark would deal the counted pairs again for the join after it.
    """
    sizes = [side.groupBy("between").agg(F.count(F.lit(1)).alias(name)) for side, name in ((own, "before"), (theirs, "after"))]
    pairs = sizes[0].join(sizes[1], "between").agg(F.sum(F.col("before") * F.col("after"))).first()[0] or 0
    return max(int(own.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // PAIRS_PER_TASK))


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts that each account doesn't follow yet, but most of those it follows do.

    There are far more pairs than links, so their number decides into how many tasks the counting is split.
    """
    known = accounts(spark, data_dir).select("account_id").distinct()
    links = follows(spark, data_dir).select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    own = links.select(F.col("src").alias("account_id"), F.col("dst").alias("between")).join(known, "account_id", "left_semi")
    theirs = links.select(F.col("src").alias("between"), F.col("dst").alias("suggested_id")).join(
        known.withColumnRenamed("account_id", "suggested_id"), "suggested_id", "left_semi")
    pairs = own.join(theirs, "between").where(F.col("account_id") != F.col("suggested_id")).select("account_id", "suggested_id")
    shared = pairs.repartition(_tasks_for_pairs(own, theirs), "account_id", "suggested_id").groupBy(
        "account_id", "suggested_id").agg(F.count(F.lit(1)).alias("via"))
    followed = links.select(F.col("src").alias("account_id"), F.col("dst").alias("suggested_id"))
    fresh = shared.join(followed, ["account_id", "suggested_id"], "left_anti")
    return rank_within_group(fresh, "account_id", [F.desc("via"), F.asc("suggested_id")], k=k).select(
        "account_id", "rank", "suggested_id", "via")
