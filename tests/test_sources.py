"""File sources and sinks: quarantines, split files and delimited loaders round-trip."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from helpers import scale_dir
from sparkworks.operators.splits import write_splits
from sparkworks.sources.mail import parse_mail_vectors
from sparkworks.sources.ratings import load_ratings, read_item_titles, read_ratings_file
from sparkworks.sources.reviews import parse_labeled_reviews
from sparkworks.sources.text import read_lines, read_word_list


def _read_tsv_folder(folder: Path) -> list[list[str]]:
    rows = []
    for part in sorted(folder.glob("part-*")):
        with open(part, newline="") as handle:
            rows.extend(csv.reader(handle, delimiter="\t"))
    return rows


def test_load_ratings_quarantine(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [(1, 1, 4.0, t), (1, 1, 4.0, t), (1, 2, None, t), (1, 3, 6.0, t), (1, 4, 0.0, t), (1, 5, float("nan"), t)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp")
    base = tempfile.mkdtemp(prefix="ratings-")
    clean = load_ratings(df, f"{base}/clean", f"{base}/quarantine")
    assert clean.count() == 1
    reasons = sorted((r["item_id"], r["reason"]) for r in spark.read.parquet(f"{base}/quarantine").collect())
    assert reasons == [(2, "missing rating"), (3, "rating out of range"), (4, "rating out of range"),
                       (5, "rating out of range")]


def test_review_and_mail_quarantines_keep_line_numbers(spark):
    data_dir = scale_dir("sf0.01")
    lines = spark.read.parquet(f"{data_dir}/review_lines.parquet")
    path = tempfile.mkdtemp(prefix="reviews-q-")
    parsed = parse_labeled_reviews(lines, path)
    rejected = spark.read.parquet(path)
    assert parsed.count() + rejected.count() == lines.count()
    assert parsed.join(rejected, "line_no").count() == 0
    mail = spark.read.parquet(f"{data_dir}/mail_lines.parquet")
    mpath = tempfile.mkdtemp(prefix="mail-q-")
    usable = parse_mail_vectors(mail, mpath)
    assert usable.count() + spark.read.parquet(mpath).count() == mail.count()


def test_split_files_are_sorted_and_complete(spark):
    rows = [(u, i, float(1 + (u * i) % 5), "test" if (u + i) % 3 == 0 else "base")
            for u in range(40, 0, -1) for i in range(25, 0, -1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, split string").repartition(7)
    out = Path(tempfile.mkdtemp(prefix="splits-")) / "files"
    write_splits(df, str(out), "split", ("user_id", "item_id"))
    for part in ("base", "test"):
        got = [(int(u), int(i)) for u, i, _ in _read_tsv_folder(out / f"split={part}")]
        want = sorted((u, i) for u, i, _, s in rows if s == part)
        assert got == want


def test_delimited_rating_and_title_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="files-"))
    (folder / "ratings.tsv").write_text("1\t10\t4\t881250949\n2\t11\t3\t891717742\n")
    (folder / "items.txt").write_text("10|Some Film (1995)|01-Jan-1995||http://x|0|1\nbad line\n11|Other|||\n")
    ratings = read_ratings_file(spark, str(folder / "ratings.tsv"))
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 10, 4.0), (2, 11, 3.0)]
    titles = read_item_titles(spark, str(folder / "items.txt"))
    assert sorted(tuple(r) for r in titles.collect()) == [(10, "Some Film (1995)"), (11, "Other")]


def test_lines_and_word_lists(spark):
    folder = Path(tempfile.mkdtemp(prefix="words-"))
    (folder / "words.txt").write_text("good\n\nfine\ngood\n crisp\n")
    lines = read_lines(spark, str(folder / "words.txt"))
    assert lines.count() == 5
    words = sorted(r["word"] for r in read_word_list(lines).collect())
    assert words == [" crisp", "fine", "good"]
    assert lines.where(F.col("line") == "").count() == 1
