"""Streaming jobs over the post feed.

Posts arrive as files; a post can be delivered more than once (exact repeats or
later redeliveries) and arbitrarily late. Every job keeps its progress and its
place in the feed in a checkpoint, so a stop and restart at any point neither loses
nor repeats a post, and writes through an idempotent per-batch sink.

Late posts must count however late they are, so no watermark could ever free streaming
state. Jobs with one row for each post therefore hold none: they merge each batch into a
stored table keyed by post, where a redelivery meets the post's row. Post ids grow with
time, so the table is cut by ranges of ids: a batch rewrites the latest range and those
of its late posts. Only the window totals keep an entry per post id in the state store
(RocksDB, on local disk and in the checkpoint rather than in executor memory).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.functions.text import alpha_tokens, content_tokens, letter_digit_runs, title_phrase
from sparkworks.operators.sizing import broadcast_if_small
from sparkworks.operators.text import MAX_LEXICON_BROADCAST, phrase_index, phrase_mentions, polarity, sentiment_scores
from sparkworks.plans.reviews import save_review_classifier
from sparkworks.session import scratch_path
from sparkworks.sources.lexicon import word_signs
from sparkworks.sources.tables import POSTS_SCHEMA, read_table
from sparkworks.storage import KeyedTable
from sparkworks.streaming.sinks import BatchTable, MergedTable, StreamJob
from sparkworks.streaming.sources import FILES_PER_BATCH, post_stream
from sparkworks.streaming.windows import sliding_window_stats, with_empty_windows

POST_VALUE_COLUMNS = ["account_id", "created_at", "received_at", "lang", "text", "hashtags", "shares"]

INGEST_SCHEMA = T.StructType(list(POSTS_SCHEMA.fields) + [T.StructField("deliveries", T.LongType())])
MATCH_SCHEMA = T.StructType([POSTS_SCHEMA["post_id"], POSTS_SCHEMA["account_id"],
                             POSTS_SCHEMA["created_at"], POSTS_SCHEMA["text"]])
SCORED_SCHEMA = T.StructType([POSTS_SCHEMA["post_id"], POSTS_SCHEMA["account_id"], POSTS_SCHEMA["created_at"],
                              T.StructField("score", T.IntegerType()), T.StructField("polarity", T.StringType())])
MENTION_SCHEMA = T.StructType([*SCORED_SCHEMA.fields[:4], T.StructField("phrases", T.ArrayType(T.StringType()))])
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("posts", T.LongType()), T.StructField("min_shares", T.IntegerType()),
    T.StructField("max_shares", T.IntegerType())])
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("deliveries", T.LongType()), T.StructField("min_shares", T.IntegerType()),
    T.StructField("max_shares", T.IntegerType())])
FIRST_SCHEMA = T.StructType([POSTS_SCHEMA["post_id"], POSTS_SCHEMA["received_at"]])
CLASSIFIED_SCHEMA = T.StructType([
    POSTS_SCHEMA["post_id"], POSTS_SCHEMA["account_id"], POSTS_SCHEMA["created_at"],
    T.StructField("positive_probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])
BATCH_COUNT_SCHEMA = T.StructType([T.StructField("posts", T.LongType())])

TRACKED_KEYWORDS = ("great", "awful")
POST_ID_RANGE_BITS = 51  # post ids that differ only in so many low bits lie together: about six days of posts


def _locations(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    if sink and checkpoint:
        return sink, checkpoint
    base = scratch_path(spark, name)
    return sink or f"{base}/table", checkpoint or f"{base}/checkpoint"


def _post_table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = ("post_id",)) -> KeyedTable:
    return KeyedTable(spark, path, schema, list(keys), bucket=F.shiftright("post_id", POST_ID_RANGE_BITS), remembered=1)


def _once(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each post; all deliveries of a post give the same one."""
    return stored.unionByName(new).dropDuplicates(["post_id"])


def _first_delivery(rows: DataFrame, deliveries: Column) -> DataFrame:
    """Each post as it was delivered first, with the total of ``deliveries``."""
    first = rows.groupBy("post_id").agg(
        F.min_by(F.struct(*POST_VALUE_COLUMNS), "received_at").alias("_first"), F.sum(deliveries).alias("deliveries"))
    return first.select("post_id", *[F.col(f"_first.{c}").alias(c) for c in POST_VALUE_COLUMNS], "deliveries")


def build_ingest(spark: SparkSession, data_dir: str, sink: str | None = None,
                 checkpoint: str | None = None, file_glob: str | None = None,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Upsert the feed into a table keyed by post_id: earliest delivery, delivery count."""
    sink, checkpoint = _locations(spark, "ingest_posts", sink, checkpoint)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)
    table = MergedTable(_post_table(spark, sink, INGEST_SCHEMA),
                        lambda stored, new: _first_delivery(stored.unionByName(new), F.col("deliveries")))
    count = lambda batch, batch_id: _first_delivery(batch, F.lit(1))
    return StreamJob(posts.writeStream.foreachBatch(table.writer(count)), checkpoint, table)


def ingest_posts_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the ingest over the posts present now; the table keyed by post_id."""
    return build_ingest(spark, data_dir, **options).run_available().result(spark)


def build_keyword_filter(spark: SparkSession, data_dir: str, keywords: Sequence[str] = TRACKED_KEYWORDS,
                         sink: str | None = None, checkpoint: str | None = None,
                         file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Posts with a token equal to a tracked keyword (all posts when none are tracked)."""
    sink, checkpoint = _locations(spark, "post_keyword_filter", sink, checkpoint)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)
    if keywords:
        tracked = F.array(*[F.lit(k) for k in keywords])
        posts = posts.where(F.arrays_overlap(alpha_tokens(F.col("text")), tracked))
    table = MergedTable(_post_table(spark, sink, MATCH_SCHEMA), _once)
    matches = posts.select(*MATCH_SCHEMA.fieldNames())
    return StreamJob(matches.writeStream.foreachBatch(table.writer()), checkpoint, table)


def post_keyword_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Posts mentioning a tracked keyword, over the posts present now."""
    return build_keyword_filter(spark, data_dir, **options).run_available().result(spark)


def build_sentiment(spark: SparkSession, data_dir: str, sink: str | None = None,
                    checkpoint: str | None = None, file_glob: str | None = None,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Score each post by the lexicon (positive minus negative tokens) and keep it once.

    The lexicon is loaded once, checked for size and cached as the signed word table;
    each micro-batch joins its posts against it.
    """
    sink, checkpoint = _locations(spark, "post_sentiment", sink, checkpoint)
    cached_signs = word_signs(read_table(spark, data_dir, "lexicon")).cache()
    signs = broadcast_if_small(cached_signs, MAX_LEXICON_BROADCAST)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        scores = sentiment_scores(batch.dropDuplicates(["post_id"]), "post_id", alpha_tokens(F.col("text")), signs, check_size=False,
                                  keep=["account_id", "created_at"])
        return scores.select(
            "post_id", "account_id", "created_at", "score", polarity(F.col("score")).alias("polarity"))

    table = MergedTable(_post_table(spark, sink, SCORED_SCHEMA), _once)
    job = StreamJob(posts.writeStream.foreachBatch(table.writer(score)), checkpoint, table)
    job.cached.append(cached_signs)
    return job


def post_sentiment_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Lexicon score and polarity of every distinct post present now."""
    job = build_sentiment(spark, data_dir, **options).run_available()
    job.release()
    return job.result(spark)


def build_film_mentions(spark: SparkSession, data_dir: str, sink: str | None = None, checkpoint: str | None = None,
                        file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Keep each post that mentions a film's title, with its lexicon score and the titles as phrases of words.

    Titles are looked up by their rarest word, so their number doesn't matter.
    """
    sink, checkpoint = _locations(spark, "film_mentions", sink, checkpoint)
    titles = phrase_index(read_table(spark, data_dir, "movies").select(title_phrase(F.col("title")).alias("phrase"))).cache()
    cached_signs = word_signs(read_table(spark, data_dir, "lexicon")).cache()
    index, signs = broadcast_if_small(titles), broadcast_if_small(cached_signs, MAX_LEXICON_BROADCAST)

    def find(batch: DataFrame, batch_id: int) -> DataFrame:
        posts = batch.dropDuplicates(["post_id"])
        words = F.transform(letter_digit_runs(F.col("text")), F.lower)
        found = phrase_mentions(posts, "post_id", words, index).groupBy("post_id").agg(F.collect_list("phrase").alias("phrases"))
        return sentiment_scores(posts.join(found, "post_id"), "post_id", alpha_tokens(F.col("text")), signs, check_size=False,
                                keep=["account_id", "created_at", "phrases"]).select(*MENTION_SCHEMA.fieldNames())

    table = MergedTable(_post_table(spark, sink, MENTION_SCHEMA), _once)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)
    job = StreamJob(posts.writeStream.foreachBatch(table.writer(find)), checkpoint, table)
    job.cached += [titles, cached_signs]
    return job


def film_buzz(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Each UTC day's posts that mention a film's title, with their authors and mean lexicon score."""
    job = build_film_mentions(spark, data_dir, **options).run_available()
    job.release()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    daily = job.result(spark).select(day.alias("day"), "account_id", "score", F.explode("phrases").alias("phrase")).groupBy(
        "day", "phrase").agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("account_id").alias("authors"),
                             F.avg("score").alias("mean_score"))
    films = read_table(spark, data_dir, "movies").select("item_id", title_phrase(F.col("title")).alias("phrase")).distinct()
    return daily.join(films, "phrase").select("day", "item_id", "posts", "authors", "mean_score")


def build_classified(spark: SparkSession, data_dir: str, model_path: str, sink: str | None = None,
                     checkpoint: str | None = None, file_glob: str | None = None,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Classify each post with the saved review classifier in ``model_path`` and keep it once."""
    sink, checkpoint = _locations(spark, "classified_posts", sink, checkpoint)
    model = PipelineModel.load(model_path)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)

    def classify(batch: DataFrame, batch_id: int) -> DataFrame:
        return model.transform(batch.dropDuplicates(["post_id"]).withColumn("tokens", content_tokens(F.col("text")))).select(
            "post_id", "account_id", "created_at", vector_to_array("probability")[1].alias("positive_probability"),
            F.col("prediction").cast("int").alias("prediction"))

    table = MergedTable(_post_table(spark, sink, CLASSIFIED_SCHEMA), _once)
    return StreamJob(posts.writeStream.foreachBatch(table.writer(classify)), checkpoint, table)


def classify_posts_stream(spark: SparkSession, data_dir: str, model_path: str | None = None, **options) -> DataFrame:
    """How likely each distinct post is positive, by the classifier learnt from all labelled reviews.

    A run that continues an earlier one names its ``model_path``; without it the model is fitted anew.
    """
    if model_path is None:
        model_path = scratch_path(spark, "review_classifier")
        save_review_classifier(spark, data_dir, model_path)
    return build_classified(spark, data_dir, model_path, **options).run_available().result(spark)


def build_window_stats(spark: SparkSession, data_dir: str, length: str = "5 hours", slide: str = "2 hours",
                       sink: str | None = None, checkpoint: str | None = None,
                       file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Posts per sliding event-time window, with the smallest and largest share count.

    Windows end on multiples of ``slide`` since the epoch. Each post counts once; windows are updated whenever posts arrive, however
    late, and the table keeps each window's latest totals.
    """
    sink, checkpoint = _locations(spark, "post_window_stats", sink, checkpoint)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)
    fresh = posts.select("post_id", "created_at", "shares").dropDuplicates(["post_id"])
    stats = sliding_window_stats(fresh, "created_at", "shares", length, slide)
    flat = stats.select("window_start", "window_end", F.col("n").alias("posts"),
                        F.col("min_value").alias("min_shares"), F.col("max_value").alias("max_shares"))
    table = BatchTable(sink, WINDOW_SCHEMA)
    return StreamJob(flat.writeStream.outputMode("update").foreachBatch(table.writer()), checkpoint, table,
                     ["window_start", "window_end"])


def post_window_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sliding-window post counts and share extremes over the posts present now."""
    return build_window_stats(spark, data_dir, **options).run_available().result(spark)


def build_batch_counts(spark: SparkSession, data_dir: str, sink: str | None = None,
                       checkpoint: str | None = None, file_glob: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> StreamJob:
    """Rows in each micro-batch of the post stream: ``(batch_id, posts)``."""
    sink, checkpoint = _locations(spark, "post_batch_counts", sink, checkpoint)
    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.agg(F.count(F.lit(1)).alias("posts"))

    table = BatchTable(sink, BATCH_COUNT_SCHEMA)
    return StreamJob(posts.writeStream.foreachBatch(table.writer(count)), checkpoint, table)


def post_batch_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The throughput log ``(batch_id, posts)`` after processing the posts present now."""
    job = build_batch_counts(spark, data_dir, **options).run_available()
    return job.table.read_all(spark).select("batch_id", "posts")


def build_feed_monitor(spark: SparkSession, data_dir: str, length: str = "5 hours", slide: str = "2 hours",
                       sink: str | None = None, checkpoint: str | None = None, file_glob: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> tuple[StreamJob, BatchTable]:
    """Deliveries per sliding window of arrival time, and each post's first arrival, as every batch has them.

    The parts of all batches add up to the same totals however the feed is cut, so the stream needs no state.
    """
    sink, checkpoint = _locations(spark, "post_feed_monitor", sink, checkpoint)
    arrivals, firsts = BatchTable(f"{sink}/arrivals", ARRIVAL_SCHEMA), BatchTable(f"{sink}/firsts", FIRST_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        stats = sliding_window_stats(batch, "received_at", "shares", length, slide)
        arrivals.write_batch(stats.withColumnsRenamed(
            {"n": "deliveries", "min_value": "min_shares", "max_value": "max_shares"}), batch_id)
        firsts.write_batch(batch.groupBy("post_id").agg(F.min("received_at").alias("received_at")), batch_id)

    posts = post_stream(spark, data_dir, file_glob, max_files_per_trigger).select("post_id", "received_at", "shares")
    return StreamJob(posts.writeStream.foreachBatch(write), checkpoint, arrivals), firsts


def post_feed_monitor(spark: SparkSession, data_dir: str, length: str = "5 hours", slide: str = "2 hours",
                      **options) -> DataFrame:
    """Deliveries and new posts per window of arrival time, silent windows included, over the posts present now."""
    job, firsts = build_feed_monitor(spark, data_dir, length, slide, **options)
    arrivals = job.run_available().result(spark).groupBy("window_start", "window_end").agg(
        F.sum("deliveries").alias("deliveries"), F.min("min_shares").alias("min_shares"), F.max("max_shares").alias("max_shares"))
    new = firsts.read(spark).groupBy("post_id").agg(F.min("received_at").alias("received_at"))
    new = sliding_window_stats(new, "received_at", "post_id", length, slide).select("window_end", F.col("n").alias("new_posts"))
    windows = with_empty_windows(arrivals, slide, "deliveries").join(new, "window_end", "left").select(
        "window_start", "window_end", "deliveries", F.coalesce("new_posts", F.lit(0)).alias("new_posts"), "min_shares", "max_shares")
    path = scratch_path(spark, "post_feed_windows")
    windows.write.parquet(path)
    return spark.read.parquet(path)
