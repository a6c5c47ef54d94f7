"""Batch jobs over the post feed and its authors.

A post can appear several times (redeliveries); jobs that speak of posts count
each post_id once, and redelivered copies share the post's text and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import alpha_tokens
from sparkworks.operators.index import with_index
from sparkworks.operators.tabular import rank_within_group
from sparkworks.operators.text import sentiment_scores
from sparkworks.sources.lexicon import word_signs
from sparkworks.sources.tables import read_table


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def distinct_posts(rows: DataFrame) -> DataFrame:
    """One row per post_id: the columns of its earliest delivery."""
    cols = ["account_id", "created_at", "received_at", "lang", "text", "hashtags", "shares"]
    first = rows.groupBy("post_id").agg(F.min_by(F.struct(*cols), "received_at").alias("_f"))
    return first.select("post_id", *[F.col(f"_f.{c}").alias(c) for c in cols])


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case letter-only tokens of each distinct post."""
    return distinct_posts(posts(spark, data_dir)).select("post_id", alpha_tokens(F.col("text")).alias("tokens"))


def index_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0-based index over all post rows by creation time, post id and delivery time."""
    rows = posts(spark, data_dir).select("post_id", "created_at", "received_at")
    indexed = with_index(rows, ["created_at", "post_id", "received_at"], "idx")
    return indexed.select("idx", "post_id", "received_at")


def account_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct posts, total and mean lexicon score, signed post counts, followers."""
    unique = distinct_posts(posts(spark, data_dir)).select("post_id", "account_id", "text")
    signs = word_signs(read_table(spark, data_dir, "lexicon"))
    scored = sentiment_scores(unique, "post_id", alpha_tokens(F.col("text")), signs, keep=["account_id"])
    per_account = scored.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").cast("long").alias("total_score"),
        F.count_if(F.col("score") > 0).alias("positive_posts"),
        F.count_if(F.col("score") < 0).alias("negative_posts"))
    followers = (read_table(spark, data_dir, "follows").select("src", "dst").distinct()
                 .groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("followers")))
    accounts = read_table(spark, data_dir, "accounts").select("account_id")
    joined = accounts.join(per_account, "account_id", "left").join(followers, "account_id", "left")
    n_posts = F.coalesce("posts", F.lit(0)).cast("long")
    total = F.coalesce("total_score", F.lit(0)).cast("long")
    return joined.select(
        "account_id", n_posts.alias("posts"), total.alias("total_score"),
        F.when(n_posts > 0, total / n_posts).alias("mean_score"),
        F.coalesce("positive_posts", F.lit(0)).cast("long").alias("positive_posts"),
        F.coalesce("negative_posts", F.lit(0)).cast("long").alias("negative_posts"),
        F.coalesce("followers", F.lit(0)).cast("long").alias("followers"))


def hashtag_trends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each UTC day's ``k`` most used hashtags, with the mean lexicon score of the posts that list them."""
    tags = F.array_distinct(F.transform(F.filter("hashtags", lambda t: t != ""), F.lower))
    unique = distinct_posts(posts(spark, data_dir)).select("post_id", "created_at", "text", tags.alias("tags")).where(F.size("tags") > 0)
    signs = word_signs(read_table(spark, data_dir, "lexicon"))
    scored = sentiment_scores(unique, "post_id", alpha_tokens(F.col("text")), signs, keep=["created_at", "tags"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    used = scored.select(day.alias("day"), F.explode("tags").alias("hashtag"), "score").groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"))
    return rank_within_group(used, "day", [F.desc("posts"), F.asc("hashtag")], k=k).select(
        "day", "rank", "hashtag", "posts", "mean_score")
