"""Rating events: validation with a quarantine, and loaders for delimited rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]
MIN_RATING = 1.0
MAX_RATING = 5.0


def rejection_reason(rating: F.Column, low: float = MIN_RATING, high: float = MAX_RATING) -> F.Column:
    """Why a rating is unusable, or null when it is valid (NaN counts as out of range)."""
    return (F.when(rating.isNull(), F.lit("missing rating"))
            .when(~rating.between(low, high), F.lit("rating out of range")))


def valid_ratings(ratings: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING) -> DataFrame:
    """Ratings that are present and within ``[low, high]``, exact repeated rows collapsed.

    Re-ratings of one film by one user differ in time or value and stay as separate
    rows. The repeat check hashes all four columns, so a hot film or rater does not
    concentrate the shuffle.
    """
    rating = F.col("rating")
    return (ratings.select(*RATING_COLUMNS)
            .where(rating.isNotNull() & rating.between(low, high))
            .dropDuplicates())


def rejected_ratings(ratings: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING) -> DataFrame:
    """Every unusable rating row with its ``reason``."""
    reason = rejection_reason(F.col("rating"), low, high)
    return ratings.select(*RATING_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def load_ratings(ratings: DataFrame, clean_path: str, quarantine_path: str,
                 low: float = MIN_RATING, high: float = MAX_RATING) -> DataFrame:
    """Validate every row, write rejects to a quarantine table and the clean table, return it."""
    spark = ratings.sparkSession
    rejected_ratings(ratings, low, high).write.mode("overwrite").parquet(quarantine_path)
    valid_ratings(ratings, low, high).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(clean_path)


def read_ratings_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """A delimited rating file: the first three fields as ``(user_id, item_id, rating)``.

    Any further fields (such as an epoch time) are ignored.
    """
    schema = T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("extra", T.StringType()),
    ])
    return (spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE")
            .csv(path).select("user_id", "item_id", "rating"))


def read_item_titles(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """The first two fields of a pipe-separated film file: ``(item_id, title)``; no quoting."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    return lines.select(F.col("value").alias("line"), parts.alias("p")).select(
        F.expr("try_cast(p[0] AS BIGINT)").alias("item_id"),
        F.col("p")[1].alias("title"),
    ).where(F.col("item_id").isNotNull())
