"""Jobs over the rating service: validated ratings, per-film and per-user reports,
stand-in predictors and their error, and time-ordered dataset splits.

Every job takes ``(spark, data_dir)`` and reads ``ratings`` (and ``movies`` where
titles or genres are needed) from ``data_dir``. "Valid ratings" always means the
clean table: present ratings between 1 and 5, exact repeated rows collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.evaluation import map_at_depths, map_for_shared_ranking, regression_metrics
from sparkworks.operators.ratings import (
    append_batches, current_ratings, current_ratings_table, film_stats, latest_per_pair, merge_ratings, most_active, popularity_ranking)
from sparkworks.operators.sizing import broadcast_if_small
from sparkworks.operators.splits import hash_partition_profile, k_fold, per_user_holdout, write_splits
from sparkworks.operators.tabular import rank_within_group
from sparkworks.session import scratch_path
from sparkworks.sources.ratings import RATING_COLUMNS, load_ratings, rejected_ratings, valid_ratings
from sparkworks.sources.tables import read_table


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ratings, lazily (the same rows ``load_ratings_job`` writes)."""
    return valid_ratings(ratings_table(spark, data_dir))


def movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_table(spark, data_dir).select("item_id", "title")


def load_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all ratings; rejects go to a quarantine table with their reason."""
    base = scratch_path(spark, "load_ratings")
    return load_ratings(ratings_table(spark, data_dir), f"{base}/ratings", f"{base}/quarantine")


def latest_ratings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Current rating per (user, film), merged into the stored table at ``table_path`` (by default a new one)."""
    table = current_ratings_table(spark, table_path or scratch_path(spark, "latest_ratings"))
    merge_ratings(table, ratings_table(spark, data_dir))
    return current_ratings(table)


def rating_load_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the ratings month by month into one stored table, and what each load changed.

    ``table_path`` holds the table with its log, and the rejected rows of each month in ``quarantine``. Months that
    it has already are passed over, so a load that was stopped goes on where it was.
    """
    path = table_path or scratch_path(spark, "rating_load_history")
    table, ratings = current_ratings_table(spark, path), ratings_table(spark, data_dir).select(*RATING_COLUMNS)

    def month_rows(first_day: str) -> DataFrame:
        start = F.lit(first_day).cast("date")
        rows = ratings.where((F.col("rated_at") >= start) & (F.col("rated_at") < F.add_months(start, 1)))
        rejected_ratings(rows).write.mode("overwrite").parquet(f"{path}/quarantine/month={first_day}")
        return rows

    append_batches(table, ratings, F.trunc("rated_at", "month").cast("string"), month_rows)
    counts = ["received", "rejected", "repeated", "added", "replaced"]
    log = spark.createDataFrame([(name, *(report[c] for c in counts)) for name, report in table.reports.items()],
                                "month string, " + ", ".join(f"{c} long" for c in counts))
    held = F.sum("added").over(Window.orderBy("month"))  # one row for each month
    return log.select(F.to_date("month").alias("month"), *counts, held.alias("table_rows"))


def user_top_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-rated films (later first on ties, then by id), with titles."""
    order = [F.desc("rating"), F.desc("rated_at"), F.asc("item_id")]
    top = rank_within_group(clean_ratings(spark, data_dir), "user_id", order, k=k)
    return top.join(titles(spark, data_dir), "item_id", "left").select(
        "user_id", "rank", "item_id", "rating", "rated_at", "title")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films with most ratings, with title and mean rating."""
    stats = clean_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    order = [F.desc("n_ratings"), F.asc("item_id")]
    top = stats.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
    return ranked.join(titles(spark, data_dir), "item_id", "left").select(
        "rank", "item_id", "title", "n_ratings", "mean_rating")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film in the catalogue or the ratings: counts, distinct raters and mean rating."""
    stats = film_stats(clean_ratings(spark, data_dir))
    catalog = titles(spark, data_dir).withColumn("in_catalog", F.lit(True))
    joined = catalog.join(stats, "item_id", "full_outer")
    return joined.select(
        "item_id", "title",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        F.coalesce("raters", F.lit(0)).cast("long").alias("raters"),
        "mean_rating")


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: films, ratings and mean rating; a film counts once in each of its genres.

    Ratings are reduced to one row per film before meeting the genre lists, so the
    heavy film costs one row per genre rather than its full rating count.
    """
    per_film = clean_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = movies_table(spark, data_dir).select(
        "item_id", F.explode(F.array_distinct("genres")).alias("genre"))
    joined = genres.join(per_film, "item_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def genre_taste_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each occupation rates each genre, beside the mean of all raters for that genre.

    Each rater's latest rating of a film counts, once in each of the film's genres. Ratings are summed by
    rater and genre before they meet the occupations.
    """
    latest = latest_per_pair(clean_ratings(spark, data_dir))
    genres = movies_table(spark, data_dir).select(
        "item_id", F.explode(F.array_distinct(F.array_compact("genres"))).alias("genre"))
    per_rater = latest.select("user_id", "item_id", "rating").join(broadcast_if_small(genres), "item_id").groupBy(
        "user_id", "genre").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    raters = read_table(spark, data_dir, "raters").select("user_id", F.lower(F.trim("occupation")).alias("occupation"))
    taste = per_rater.join(raters, "user_id").groupBy("occupation", "genre").agg(
        F.count(F.lit(1)).alias("n_raters"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total"))
    genre = Window.partitionBy("genre")  # one row for each occupation
    return taste.select("occupation", "genre", "n_raters", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
                        (F.sum("total").over(genre) / F.sum("n_ratings").over(genre)).alias("genre_mean"))


def ratings_of_user(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Every valid rating of one user with titles; default user: the most active one."""
    ratings = clean_ratings(spark, data_dir)
    if user_id is None:
        chosen = F.broadcast(most_active(ratings, "user_id"))
        rows = ratings.join(chosen, "user_id")
    else:
        rows = ratings.where(F.col("user_id") == F.lit(user_id))
    # A combined aggregate joined back rather than a window over the user's rows; the
    # rows belong to one user, so the count table has at most one row.
    counts = F.broadcast(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user_ratings")))
    return rows.join(titles(spark, data_dir), "item_id", "left").join(counts, "user_id").select(
        "user_id", "item_id", "rating", "rated_at", "title", "n_user_ratings")


def rated_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rated film ids as one sorted list, repeats kept."""
    return clean_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("item_id")).alias("items"))


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw and valid counts, smallest, largest, total and mean valid rating.

    One shuffle: rows are grouped by all four columns (collapsing repeats and
    counting raw copies), then a single global aggregate reads both counts.
    """
    rating = F.col("rating")
    grouped = ratings_table(spark, data_dir).groupBy(*RATING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    valid = rating.isNotNull() & rating.between(1.0, 5.0)
    valid_rating = F.when(valid, rating)
    return grouped.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.min(valid_rating).alias("min_rating"),
        F.max(valid_rating).alias("max_rating"),
        F.sum(valid_rating).alias("sum_rating"),
        F.avg(valid_rating).alias("mean_rating"),
    )


def movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films grouped by release decade (null release dates form one group)."""
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    return movies_table(spark, data_dir).groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("films"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"))


def baseline_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each rating by its film's mean rating, over all valid rows."""
    ratings = clean_ratings(spark, data_dir)
    means = ratings.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    scored = ratings.join(means, "item_id")
    return regression_metrics(scored, "rating", "prediction").select("rows", "mse", "rmse", "mae")


def popularity_map_at_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (10, 2000)) -> DataFrame:
    """MAP at each k of the popularity ranking against every user's rated films."""
    ratings = clean_ratings(spark, data_dir)
    ranking = popularity_ranking(ratings, k=max(ks))
    return map_at_depths(ratings.select("user_id", "item_id"), ranking, list(ks), shared=True).select(
        F.col("k").cast("int").alias("k"), "users", "map")


def popularity_mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-ranking MAP of the popularity ranking, each user's films as a set."""
    ratings = clean_ratings(spark, data_dir)
    actual = ratings.select("user_id", "item_id")
    ranking = popularity_ranking(ratings)
    return map_for_shared_ranking(actual, ranking, k=None, distinct_actual=True)


def holdout_splits(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    order = [F.asc("rated_at"), F.asc("item_id"), F.asc("rating")]
    return per_user_holdout(ratings, "user_id", order, start, stop, max_test).select(
        "user_id", "item_id", "rating", "rated_at", "seq", "split")


def rating_holdout_splits(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                          max_test: int = 0) -> DataFrame:
    """Each rater's ratings ``start..stop`` in time go to test, the rest to base; files written."""
    splits = holdout_splits(clean_ratings(spark, data_dir), start, stop, max_test)
    path = scratch_path(spark, "rating_holdout_splits")
    splits.write.mode("overwrite").parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    write_splits(table, f"{path}/tsv", "split", ("user_id", "item_id"),
                 ["user_id", "item_id", "rating", "rated_at"])
    return table


def rating_kfold_splits(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """K contiguous folds of the time order; test and base files written per fold."""
    order = [F.asc("rated_at"), F.asc("user_id"), F.asc("item_id"), F.asc("rating")]
    folds = k_fold(clean_ratings(spark, data_dir), order, k).select(
        "user_id", "item_id", "rating", "rated_at", "fold")
    path = scratch_path(spark, "rating_kfold_splits")
    folds.write.mode("overwrite").parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    cols = ["user_id", "item_id", "rating", "rated_at"]
    # Every row is the test row of its own fold and a base row of the other k - 1.
    members = F.transform(F.sequence(F.lit(1), F.lit(k)), lambda n: F.struct(
        n.alias("fold_set"), F.when(F.col("fold") == n, "test").otherwise("base").alias("split")))
    write_splits(table, f"{path}/tsv", ["fold_set", "split"], ("user_id", "item_id"), cols, members)
    return table


def rating_partition_profile(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Skew report: valid ratings hash-partitioned by film into ``partitions`` parts.

    One row per partition (empty ones included) with its row count and smallest and
    largest film id, which shows how much a heavy film loads a single task of any
    job that shuffles ratings by film.
    """
    return hash_partition_profile(clean_ratings(spark, data_dir), "item_id", partitions)


def rating_holdout_splits_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second per-user holdout: each rater's ratings 11 to 20 in time go to test."""
    return rating_holdout_splits(spark, data_dir, start=11, stop=20)
