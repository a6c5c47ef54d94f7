"""Stream jobs equal their batch definitions over several micro-batches and after a restart."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, duck, scale_dir
from sparkworks.plans import checks
from sparkworks.plans.reviews import save_review_classifier
from sparkworks.streaming import posts as streams

JOBS = {
    "ingest_posts_stream": streams.ingest_posts_stream,
    "post_keyword_filter": streams.post_keyword_filter,
    "post_sentiment_stream": streams.post_sentiment_stream,
    "post_window_stats": streams.post_window_stats,
    "post_feed_monitor": streams.post_feed_monitor,
    "film_buzz": streams.film_buzz,
}


@pytest.fixture(scope="module")
def feed():
    """The sf0.01 posts in arrival order, cut into three files, beside the lexicon."""
    source = Path(scale_dir("sf0.01"))
    folder = Path(tempfile.mkdtemp(prefix="feed-"))
    table = pq.read_table(source / "posts.parquet").sort_by("received_at")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), folder / f"posts-{i + 1}.parquet")
    for table in ("lexicon", "movies"):
        shutil.copy(source / f"{table}.parquet", folder / f"{table}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_over_three_batches_equals_batch_result(spark, feed, name):
    df = JOBS[name](spark, str(feed), file_glob="posts-*.parquet", max_files_per_trigger=1)
    assert_same_rows(df, duck(scale_dir("sf0.01")), checks.statement(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_restart_neither_loses_nor_repeats(spark, feed, name):
    partial = Path(tempfile.mkdtemp(prefix="feed-part-"))
    for table in ("lexicon", "movies"):
        shutil.copy(feed / f"{table}.parquet", partial / f"{table}.parquet")
    for i in (1, 2):
        shutil.copy(feed / f"posts-{i}.parquet", partial / f"posts-{i}.parquet")
    state = Path(tempfile.mkdtemp(prefix="stream-state-"))
    sink, checkpoint = str(state / "table"), str(state / "checkpoint")
    JOBS[name](spark, str(partial), sink=sink, checkpoint=checkpoint, file_glob="posts-*.parquet")
    shutil.copy(feed / "posts-3.parquet", partial / "posts-3.parquet")
    df = JOBS[name](spark, str(partial), sink=sink, checkpoint=checkpoint, file_glob="posts-*.parquet")
    assert_same_rows(df, duck(scale_dir("sf0.01")), checks.statement(name))


def test_classified_posts_do_not_depend_on_batches(spark, feed, sf001, tmp_path):
    save_review_classifier(spark, sf001, str(tmp_path / "model"))
    run = lambda **options: {r["post_id"]: tuple(r) for r in streams.classify_posts_stream(
        spark, str(feed), str(tmp_path / "model"), file_glob="posts-*.parquet", **options).collect()}
    whole, cut = run(), run(max_files_per_trigger=1)
    assert whole == cut
    posts = {r["post_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/posts.parquet").select("post_id", "text").collect()}
    assert set(whole) == set(posts)
    assert all(whole[p][3:] == (0.5, 0) for p, text in posts.items() if text is None)
    assert all(row[4] == int(row[3] > 0.5) for row in whole.values())
    by_text = {(posts[p], row[3]) for p, row in whole.items()}
    assert len(by_text) == len(set(posts.values()))


def test_batch_counts_log_every_batch(spark, feed):
    df = streams.post_batch_counts(spark, str(feed), file_glob="posts-*.parquet", max_files_per_trigger=1)
    rows = sorted((r["batch_id"], r["posts"]) for r in df.collect())
    assert [b for b, _ in rows] == [0, 1, 2]
    total = sum(pq.read_metadata(feed / f"posts-{i}.parquet").num_rows for i in (1, 2, 3))
    assert sum(n for _, n in rows) == total


def test_continuous_run_reaches_the_same_result(spark, feed):
    state = Path(tempfile.mkdtemp(prefix="stream-cont-"))
    job = streams.build_ingest(spark, str(feed), sink=str(state / "table"), checkpoint=str(state / "ckpt"),
                               file_glob="posts-*.parquet")
    query = job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(spark), duck(scale_dir("sf0.01")), checks.statement("ingest_posts_stream"))


def test_integer_stream_windows(spark):
    import datetime as dt
    import pyarrow as pa
    from pyspark.sql import types as T
    from sparkworks.streaming.sinks import BatchTable, StreamJob
    from sparkworks.streaming.sources import stream_source
    from sparkworks.streaming.windows import sliding_window_stats, with_empty_windows
    folder = Path(tempfile.mkdtemp(prefix="ints-"))
    epoch = dt.datetime(1970, 1, 1)
    for b in range(10):
        values = list(range(100 * b + 1, 100 * b + 101))
        table = pa.table({"ts": pa.array([epoch + dt.timedelta(seconds=b)] * 100, pa.timestamp("us", tz="UTC")),
                          "value": pa.array(values, pa.int32())})
        pq.write_table(table, folder / f"batch-{b:02d}.parquet")
    schema = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("value", T.IntegerType())])
    stream = stream_source(spark, str(folder), schema, "batch-*.parquet", 1)
    stats = sliding_window_stats(stream, "ts", "value", "5 seconds", "2 seconds")
    out_schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("window_end", T.TimestampType()),
                               T.StructField("n", T.LongType()), T.StructField("min_value", T.IntegerType()),
                               T.StructField("max_value", T.IntegerType())])
    state = Path(tempfile.mkdtemp(prefix="ints-state-"))
    table = BatchTable(str(state / "t"), out_schema)
    job = StreamJob(stats.writeStream.outputMode("update").foreachBatch(table.writer()), str(state / "c"), table,
                    ["window_start", "window_end"])
    result = job.run_available().result(spark)
    got = {int((r["window_end"] - epoch).total_seconds()): (r["n"], r["min_value"], r["max_value"])
           for r in result.collect()}
    assert got == {2: (200, 1, 200), 4: (400, 1, 400), 6: (500, 101, 600), 8: (500, 301, 800),
                   10: (500, 501, 1000), 12: (300, 701, 1000), 14: (100, 901, 1000)}
    sparse = result.where("n != 400")
    filled = {int((r["window_end"] - epoch).total_seconds()): r["n"]
              for r in with_empty_windows(sparse, "2 seconds").collect()}
    assert filled[4] == 0 and len(filled) == 7


def test_sentiment_job_releases_its_lexicon(spark, feed):
    job = streams.build_sentiment(spark, str(feed), file_glob="posts-*.parquet")
    cached = job.cached[0]
    assert cached.is_cached
    job.run_available().release()
    assert not cached.is_cached


@pytest.mark.parametrize("job", ["ingest_posts_stream", "post_keyword_filter", "post_sentiment_stream", "post_window_stats"])
def test_posts_in_part_files_give_the_rows_of_one_file(spark, sf001, tmp_path, job):
    posts, lexicon = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("posts", "lexicon"))
    for parts in (1, 3):
        lexicon.write.parquet(f"{tmp_path}/{parts}/lexicon.parquet")
        posts.repartition(parts).write.parquet(f"{tmp_path}/{parts}/posts.parquet")
    whole, split = (getattr(streams, job)(spark, f"{tmp_path}/{parts}") for parts in (1, 3))
    assert whole.count() > 0 and split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()


def test_a_missing_post_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFound"):
        streams.post_keyword_filter(spark, str(tmp_path))
