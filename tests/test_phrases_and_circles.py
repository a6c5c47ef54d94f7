"""Worked examples: titles found in texts, words that mark opinions, triangles of a graph, batches merged once."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkworks.functions.text import letter_digit_runs, title_phrase
from sparkworks.operators.graph import circles
from sparkworks.operators.text import opinion_words, phrase_index, phrase_mentions
from sparkworks.plans import reviews
from sparkworks.storage import KeyedTable
from sparkworks.streaming.sinks import MergedTable


def test_titles_as_phrases(spark):
    titles = {"Vale, The (1972) ": "the vale", "Vale, The": "the vale", "Up (2009)": "up", "1984": "1984", "(1984)": "",
              "L'Été  Rouge": "l été rouge", "Theory, Then": "theory then", "": "", None: None}
    rows = spark.createDataFrame([(t,) for t in titles], "title string").select("title", title_phrase(F.col("title"))).collect()
    assert {t: phrase or "" for t, phrase in rows} == {t: phrase or "" for t, phrase in titles.items()}


def test_phrases_are_found_as_whole_words_in_order(spark):
    index = phrase_index(spark.createDataFrame([("the vale",), ("vale",), ("the",), ("the vale",), ("",), (None,)], "phrase string"))
    assert index.count() == 3 and index.where("phrase = 'the vale'").count() == 1
    # Texts made up for the test.
    texts = {1: "See #Vale, the best", 2: "THE... Vale!", 3: "vales", 4: None, 5: "", 6: "the old vale; the vale; the vale"}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = phrase_mentions(docs, "id", F.transform(letter_digit_runs(F.col("text")), F.lower), index).collect()
    assert sorted(map(tuple, found)) == [(1, "the"), (1, "vale"), (2, "the"), (2, "the vale"), (2, "vale"),
                                         (6, "the"), (6, "the vale"), (6, "vale")]


def test_circles(spark):
    ids = spark.createDataFrame([(1,), (9,), (None,)], "id long")
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (2, 3), (3, 4), (4, 4), (3, 4)], "src long, dst long")
    expected = {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, pytest.approx(1 / 3)), 4: (1, 0, None), 9: (0, 0, None)}
    assert {r[0]: tuple(r[1:]) for r in circles(ids, edges).collect()} == expected
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    assert {r[0]: tuple(r[1:]) for r in circles(ids, turned).collect()} == expected
    assert circles(ids.limit(0), edges.limit(0)).count() == 0


def test_opinion_words_change_sides_with_the_labels(spark):
    # Reviews made up for the test: "fine" marks label 1, "dull" label 0, "film" neither.
    rows = [(1, ["fine", "film", "fine"])] * 30 + [(0, ["dull", "film"])] * 25 + [(1, ["rare"]), (0, [])]
    docs = spark.createDataFrame(rows, "label int, tokens array<string>")
    words = {r["word"]: r for r in opinion_words(docs, "label", "tokens").collect()}
    assert {w: (r["positive"], r["negative"], r["learned"]) for w, r in words.items()} == {
        "fine": (30, 0, "positive"), "dull": (0, 25, "negative"), "film": (30, 25, "neutral")}
    assert words["fine"]["log_odds"] == pytest.approx(math.log(30.5 * 26.5 / (0.5 * 1.5)))
    turned = {r["word"]: r for r in opinion_words(docs.withColumn("label", 1 - F.col("label")), "label", "tokens").collect()}
    assert all(turned[w]["log_odds"] == pytest.approx(-r["log_odds"]) for w, r in words.items())


def test_learned_words_are_a_lexicon(spark, sf001, tmp_path):
    words = reviews.learn_opinion_words(spark, sf001, above=3, output=str(tmp_path))
    marked = {(r["word"], r["learned"]) for r in words.collect() if r["learned"] != "neutral"}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/lexicon.parquet").collect()} == marked
    assert reviews.lexicon_signs(spark, str(tmp_path)).count() == len(marked)


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    total = lambda stored, new: stored.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    table = lambda: MergedTable(KeyedTable(spark, str(tmp_path / "t"), "k long, n long", ["k"], bucket=F.shiftright("k", 3),
                                           remembered=1), total)
    batch = lambda *rows: spark.createDataFrame(rows, "k long, n long")
    first = table()
    first.writer()(batch((1, 1), (2, 1), (None, 1)), 0)
    first.writer()(batch((1, 1), (90, 5)), 1)
    first.writer()(batch((1, 1), (90, 5)), 1)
    restarted = table()
    restarted.writer()(batch((1, 1), (90, 5)), 1)
    restarted.writer()(batch().limit(0), 2)
    assert {tuple(r) for r in restarted.read(spark).collect()} == {(1, 2), (2, 1), (None, 1), (90, 5)}
