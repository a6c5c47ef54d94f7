"""Worked examples for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.functions.text import EMAIL_PATTERN, EMAIL_PATTERN_PLAIN, alpha_tokens, clean_text, content_tokens
from sparkworks.operators import bags, evaluation, graph, splits, tabular
from sparkworks.operators.index import with_index
from sparkworks.operators.text import lemmatize, sentiment_scores, term_frequencies, tf_idf, word_count
from sparkworks.sources.lexicon import load_lexicon, word_signs
from sparkworks.sources.mail import parse_labeled_vectors
from sparkworks.sources.reviews import parse_labeled_lines
from sparkworks.sources.text import sequence_source, table_from_tuples, values_source


def letters(spark, text):
    return values_source(spark, list(text), T.StringType(), 3)


def test_ledger_net_sales_and_state_filter(spark):
    rows = [(11, 90.5, 10.0, "TX"), (12, 300.0, 0.0, "NY"), (13, 75.0, 25.0, "NY"), (14, 42.0, 50.0, "NY"),
            (15, None, 5.0, "TX"), (16, 1.0, 0.0, "ny")]
    df = spark.createDataFrame(rows, "id int, sales double, discount double, state string")
    net = {r["id"]: r["net"] for r in tabular.append_column(df, F.col("sales") - F.col("discount"), "net").collect()}
    assert net == {11: 80.5, 12: 300.0, 13: 50.0, 14: -8.0, 15: None, 16: 1.0}
    assert {r["id"] for r in tabular.filter_equals(df, "state", "NY").collect()} == {12, 13, 14}


def test_bag_algebra(spark):
    alphabet = letters(spark, "abcdefghijklmnopqrstuvwxyz")
    vowels = letters(spark, "aeiou")
    assert bags.subtract(alphabet, vowels).count() == 21
    assert bags.subtract(vowels, alphabet).count() == 0
    doubled = bags.union_all(vowels, vowels)
    assert doubled.count() == 10 and bags.distinct_rows(doubled).count() == 5
    assert bags.subtract(doubled, vowels).count() == 0
    assert bags.subtract(doubled, letters(spark, "a")).count() == 8
    inter = sorted(r[0] for r in bags.intersection(letters(spark, "abcdefghijkl"), vowels).collect())
    assert inter == ["a", "e", "i"]


def test_subtract_is_null_safe(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None)], "k int, v string")
    assert bags.subtract(a, b).collect() == [Row(k=2, v="x")]


def test_numbers_and_groups(spark):
    numbers = sequence_source(spark, 1, 100, 4)
    below = numbers.where(F.col("value") < 34)
    assert below.count() == 33
    assert bags.subtract(numbers, below).count() == 67
    profile = splits.partition_profile(numbers, "value", 6).collect()
    assert sum(r["n"] for r in profile) == 100 and len(profile) == 6


def test_index_is_consecutive_and_partition_independent(spark):
    rng = random.Random(3)
    values = [(rng.randint(0, 50), rng.random()) for _ in range(500)]
    expected = sorted(values)
    for parts in (1, 7):
        df = spark.createDataFrame(values, "a int, b double").repartition(parts)
        got = sorted((r["idx"], r["a"], r["b"]) for r in with_index(df, ["a", "b"], "idx").collect())
        assert [g[0] for g in got] == list(range(500))
        assert [(g[1], g[2]) for g in got] == expected


def test_index_of_letters(spark):
    idx = {r["value"]: r["idx"] for r in with_index(letters(spark, "zyxwvutsrqponmlkjihgfedcba"), ["value"]).collect()}
    assert idx["a"] == 0 and idx["z"] == 25


def test_splits_are_disjoint_complete_and_reproducible(spark):
    df = spark.range(0, 4000).withColumnRenamed("id", "key")
    first = {r["key"]: r["part"] for r in splits.train_test_split(df, "key", (0.6, 0.4), 11).collect()}
    again = {r["key"]: r["part"] for r in splits.train_test_split(df.repartition(5), "key", (0.6, 0.4), 11).collect()}
    assert first == again and len(first) == 4000
    n_train = sum(1 for p in first.values() if p == "train")
    assert abs(n_train - 2400) <= 4 * math.sqrt(0.24 * 4000)
    sample = {r["key"] for r in splits.sample_rows(df, "key", 0.2, 11).collect()}
    assert abs(len(sample) - 800) <= 4 * math.sqrt(0.16 * 4000)
    train = {k for k, p in first.items() if p == "train"}
    share = len(sample & train) / len(sample)
    assert 0.5 < share < 0.7


def test_k_fold_blocks(spark):
    df = spark.range(0, 103).withColumnRenamed("id", "t")
    folds = {r["t"]: r["fold"] for r in splits.k_fold(df, ["t"], 5).collect()}
    sizes = [list(folds.values()).count(i) for i in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1
    assert all(folds[a] <= folds[b] for a, b in zip(range(102), range(1, 103)))


def test_per_user_holdout_with_cap(spark):
    rows = [(u, t) for u in range(3) for t in range(15)]
    df = spark.createDataFrame(rows, "user_id int, t int")
    out = splits.per_user_holdout(df, "user_id", [F.col("t")], 1, 10)
    counts = {r["user_id"]: r["n"] for r in out.where("split = 'test'").groupBy("user_id").count()
              .withColumnRenamed("count", "n").collect()}
    assert counts == {0: 10, 1: 10, 2: 10}
    capped = splits.per_user_holdout(df, "user_id", [F.col("t")], 1, 10, max_test=15)
    assert capped.where("split = 'test'").count() == 15
    assert capped.count() == 45


SOCIAL_VERTICES = [(10, "p", 19), (20, "q", 33), (30, "r", 71), (40, "s", 46), (50, "t", 30), (60, "u", 38), (70, "v", 25)]
SOCIAL_EDGES = [(10, 20, 6), (20, 30, 5), (30, 20, 9), (40, 50, 2), (50, 40, 12), (60, 20, 1), (70, 10, 3), (40, 70, 4)]


@pytest.fixture(scope="module")
def social(spark):
    v = spark.createDataFrame(SOCIAL_VERTICES, "id long, name string, age int")
    e = spark.createDataFrame(SOCIAL_EDGES, "src long, dst long, weight int")
    return v, e


def test_social_degrees_and_followers(spark, social):
    v, e = social
    deg = {r["id"]: (r["in_degree"], r["out_degree"]) for r in graph.with_degrees(v, e).collect()}
    assert deg == {10: (1, 1), 20: (3, 1), 30: (1, 1), 40: (1, 2), 50: (1, 1), 60: (0, 1), 70: (1, 1)}
    balanced = sorted(r["id"] for r in graph.balanced_vertices(v, e).collect())
    assert balanced == [10, 30, 50, 70]
    heavy = {(r["src"], r["dst"]) for r in graph.filter_triplets(v, e, ["age"], F.col("weight") > 5).collect()}
    assert heavy == {(10, 20), (30, 20), (50, 40)}
    ages = v.select(F.col("id").alias("src"), F.col("age").alias("a"))
    agg = graph.aggregate_neighbors(e.join(ages, "src"), F.struct("a", (-F.col("src")).alias("n")),
                                    [F.max("msg").alias("oldest")])
    oldest = {r["id"]: -r["oldest"]["n"] for r in agg.collect()}
    assert oldest == {10: 70, 20: 30, 30: 20, 40: 50, 50: 40, 70: 40}
    mean = graph.aggregate_neighbors(e.join(ages, "src"), F.col("a"), [F.avg("msg").alias("m")])
    assert {r["id"]: r["m"] for r in mean.collect()} == {
        10: 25.0, 20: 128 / 3, 30: 33.0, 40: 30.0, 50: 46.0, 70: 46.0}


def test_social_subgraph_components(spark, social):
    v, e = social
    kept, edges = graph.subgraph(v, e, F.col("age") >= 30)
    assert {(r["src"], r["dst"]) for r in edges.collect()} == {
        (20, 30), (30, 20), (40, 50), (50, 40), (60, 20)}
    comps = {r["id"]: r["component"] for r in graph.connected_components(kept.select("id"), edges).collect()}
    assert comps == {20: 20, 30: 20, 60: 20, 40: 40, 50: 40}


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    ids = rng.sample(range(10_000), 300)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(220)]
    edges += [(ids[0], ids[0]), (ids[1], ids[2]), (ids[1], ids[2])]
    expected = _union_find(ids, edges)
    ids_df = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in graph.connected_components(ids_df, e).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    rng = random.Random(5)
    ids = rng.sample(range(1, 1_000_000), 400)
    chain = list(zip(ids, ids[1:]))
    ids_df = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(chain, "src long, dst long")
    comps = {r["component"] for r in graph.connected_components(ids_df, e).collect()}
    assert comps == {min(ids)}


def test_sentiment_examples(spark):
    # Opinion words and messages made up for the test.
    lex = spark.createDataFrame([("good", "positive"), ("fine", "positive"), ("bad", "negative"),
                                 ("fine", "negative"), ("bad", "negative")], "word string, polarity string")
    docs = spark.createDataFrame([(1, "Good good bad"), (2, "good! bad"), (3, "fine"), (4, "123"), (5, ""),
                                  (6, None)], "id long, text string")
    scores = {r["id"]: r["score"] for r in
              sentiment_scores(docs, "id", alpha_tokens(F.col("text")), word_signs(lex)).collect()}
    assert scores == {1: 1, 2: -1, 3: 1, 4: 0, 5: 0, 6: 0}
    pairs = {(r["word"], r["polarity"]): r["in_both"] for r in load_lexicon(lex).collect()}
    assert len(pairs) == 4 and pairs[("fine", "positive")] and not pairs[("good", "positive")]


def test_alpha_tokens_drop_punctuated_and_newline_pieces(spark):
    df = spark.createDataFrame([("Great!  #Indie naïve ok\n end GREAT",)], "text string")
    assert df.select(alpha_tokens(F.col("text"))).first()[0] == ["end", "great"]


CLEANED = [
    ("Pay $12.50 NOW!!! :-)",
     "pay normalizedcurrencysymbol normalizednumber normalizednumber now normalizedemonicon"),
    ("see https://www.shop.com/x", "see normalizedurl x"),
    ("Nice :D", "nice d"),
    ("at 10:30 (2018)",
     "at normalizednumber normalizedemonicon normalizednumber normalizednumber normalizedemonicon"),
    # The address below is made up for the test.
    ("bob@x.com and more at y.de end", "normalizedemailadress end"),
    ("R&amp;D &nbsp;<br />", "rd &nbsp; br"),
    ("it's a_b; ok", "it's a_b; ok"),
]


def test_clean_text_examples(spark):
    df = spark.createDataFrame(CLEANED, "text string, expected string")
    for row in df.select(clean_text(F.col("text")).alias("got"), "expected").collect():
        assert row["got"] == row["expected"]


def test_fast_email_pattern_matches_plain_pattern(spark):
    rng = random.Random(11)
    alphabet = "ab1_.-@ x.comde.uk"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(F.regexp_replace("t", EMAIL_PATTERN, "#").alias("fast"),
                     F.regexp_replace("t", EMAIL_PATTERN_PLAIN, "#").alias("plain")).collect()
    assert all(r["fast"] == r["plain"] for r in rows)


def test_fast_email_pattern_on_long_words(spark):
    # Long words and addresses made up for the test.
    texts = ["a" * 20_000 + " xy@z.com", "b" * 20_000 + "@z.com", "c-" * 10_000 + "@z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.regexp_replace("t", EMAIL_PATTERN, "#")).collect()]
    assert got[0].endswith(" #") and got[1] == "#" and got[2] == texts[2]


def test_content_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("The Film's 3D effects, ok? Über-cool x2",)], "text string")
    assert df.select(content_tokens(F.col("text"))).first()[0] == ["the", "film", "effects", "über", "cool"]
    assert df.select(content_tokens(F.col("text"), ["The"])).first()[0] == ["film", "effects", "über", "cool"]


def test_tf_idf_example(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "b"]), (2, ["a", "c"]), (3, ["a"])], "id long, tokens array<string>")
    w = {(r["id"], r["term"]): r["weight"] for r in tf_idf(term_frequencies(docs, "id"), "id", 3).collect()}
    assert w[(1, "a")] == 0.0 and w[(1, "b")] == pytest.approx(1.386294, abs=1e-6)


def test_word_count_is_case_sensitive(spark):
    lines = spark.createDataFrame([("Film film film.",), ("",), ("  film\tFilm ",)], "line string")
    counts = {r["word"]: r["n"] for r in word_count(lines).collect()}
    assert counts == {"Film": 2, "film": 2, "film.": 1}


def test_lemmas_keep_order_and_unknown_words(spark):
    docs = spark.createDataFrame([(1, ["films", "zog", "was", "films"]), (2, []), (3, None)], "id long, tokens array<string>")
    lemmas = spark.createDataFrame([("films", "film"), ("was", "be")], "form string, lemma string")
    out = {r["id"]: r["lemmas"] for r in lemmatize(docs, "id", "tokens", lemmas).collect()}
    assert out == {1: ["film", "zog", "be", "film"], 2: [], 3: []}


def test_binary_metrics_example(spark):
    rows = [(0, 0)] * 4 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 3
    scored = spark.createDataFrame(rows, "label int, prediction int")
    m = evaluation.binary_metrics(scored).first()
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["class0_tpr"] == pytest.approx(0.8) and m["class0_fpr"] == pytest.approx(0.4)
    assert m["area_under_roc"] == pytest.approx(0.7) and m["area_under_pr"] == pytest.approx(0.7)


def test_binary_metrics_match_library_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rng = random.Random(4)
    rows = [(float(rng.random() < 0.4), float(rng.random() < 0.5)) for _ in range(300)]
    scored = spark.createDataFrame(rows, "label double, prediction double")
    m = evaluation.binary_metrics(scored).first()
    for metric, col in (("areaUnderROC", "area_under_roc"), ("areaUnderPR", "area_under_pr")):
        ev = BinaryClassificationEvaluator(rawPredictionCol="prediction", metricName=metric, numBins=0)
        assert m[col] == pytest.approx(ev.evaluate(scored), abs=1e-9)


def test_average_precision_examples(spark):
    df = spark.createDataFrame([([1, 2, 3, 4], [1, 9, 2], 3), ([], [1], 3), ([1, 1], [1, 9], 2), ([1], [1, 1], 2)],
                               "actual array<int>, predicted array<int>, k int")
    got = [r[0] for r in df.select(evaluation.average_precision_at_k(F.col("actual"), F.col("predicted"), 3)).collect()]
    assert got[0] == pytest.approx(5 / 9) and got[1] == 1.0
    at2 = [r[0] for r in df.select(evaluation.average_precision_at_k(F.col("actual"), F.col("predicted"), 2)).collect()]
    assert at2[2] == pytest.approx(0.5) and at2[3] == pytest.approx(2.0)
    actual = spark.createDataFrame([(1, i) for i in (1, 2, 3, 4)], "user_id int, item_id int")
    ranking = spark.createDataFrame([(1, 1), (2, 9), (3, 2)], "pos int, item_id int")
    whole = evaluation.map_for_shared_ranking(actual, ranking, distinct_actual=True).first()
    assert whole["map"] == pytest.approx(5 / 12)
    at3 = evaluation.map_at_depths(actual, ranking, [3], shared=True).first()
    assert at3["map"] == pytest.approx(5 / 9)


def test_regression_metrics_laws(spark):
    scored = spark.createDataFrame([(1.0, 1.5), (3.0, 2.0), (5.0, 5.0)], "rating double, prediction double")
    m = evaluation.regression_metrics(scored).first()
    assert m["rmse"] ** 2 == pytest.approx(m["mse"]) and m["mae"] <= m["rmse"]
    empty = evaluation.regression_metrics(scored.where("false")).first()
    assert empty["rows"] == 0 and empty["mse"] is None


def test_labeled_review_parsing(spark):
    # Review lines made up for the test, including deliberately malformed ones.
    lines = [
        'id\tsentiment\treview',
        '"1_9"\t1\t"Great film"',
        '"2_1"\t0',
        '"3_1"\t0\t"a"\t"b"',
        '"4_2"\tpositive\t"text"',
        '"5_3"\t\t"text"',
        '"6_8"\t1\t""',
        '"7_8"\t1\t"he said \\"hi\\" \\\\ and\ta tab"',
        '"8_8"\t1.0\t"x"',
        '"9_8"\t1\t"unclosed',
        '"10_2"\t-0\t"sign"',
        '',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    parsed = {r["line_no"]: (r["id"], r["label"], r["text"]) for r in parse_labeled_lines(df).collect()}
    assert set(parsed) == {1, 6, 7, 10}
    assert parsed[6] == ("6_8", 1, "")
    assert parsed[7] == ("7_8", 1, 'he said "hi" \\ and\ta tab')
    assert parsed[10][1] == 0


def test_mail_vector_parsing(spark):
    good = ",".join(["1"] + ["0.5"] * 57)
    lines = [good, " " + good + "  ", good + ",1", ",".join(["0"] * 57), good.replace("0.5", "?", 1),
             good.replace("0.5", "", 1), "", good.replace("0.5", "-1", 1)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    parsed = {r["line_no"]: r for r in parse_labeled_vectors(df).collect()}
    assert set(parsed) == {0, 1, 7}
    assert parsed[0]["label"] == 1.0 and len(parsed[0]["features"]) == 57 and parsed[7]["features"][0] == -1.0


def test_table_builders(spark):
    df = table_from_tuples(spark, [(1, "x"), (2, None)], ["id", "name"])
    assert df.columns == ["id", "name"] and df.count() == 2


def test_group_index_splits_a_hot_group(spark):
    from sparkworks.operators.index import with_group_index
    rng = random.Random(8)
    rows = [(0, rng.random()) for _ in range(3000)] + [(g, rng.random()) for g in range(1, 200) for _ in range(3)]
    rows += [(None, 0.5), (None, 0.25)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = with_group_index(df, ["g"], ["v"], "i", partitions=8).collect()
    assert len(got) == len(rows)
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["v"], r["i"]))
    for members in by_group.values():
        members.sort()
        assert [i for _, i in members] == list(range(len(members)))


def test_index_keeps_a_callers_cache(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "v").cache()
    df.count()
    assert with_index(df, ["v"]).count() == 50
    assert df.is_cached
    df.unpersist()


def test_escapes_in_quoted_and_unquoted_fields(spark):
    # Made up for the test: stray and escaped quotes inside review lines.
    lines = [r'a_1	1	say \"yes\" or \no', r'"b_9"	0	"tab	inside \"x\""', r'c_2	1	bare " quote', r'd_2	x	text']
    rows = [(n, line.replace(r"\t", "\t")) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r["line_no"]: (r["id"], r["label"], r["text"]) for r in parse_labeled_lines(df).collect()}
    assert got == {0: ("a_1", 1, 'say "yes" or \\no'), 1: ("b_9", 0, 'tab\tinside "x"')}


def test_influence_keeps_its_edges_in_place(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "src long, dst long")
    kept, join = [], type(edges).join

    def watched(self, other, *args, **kwargs):
        if self.columns == ["src", "dst"]:
            kept.append(self.storageLevel.useMemory)
        return join(self, other, *args, **kwargs)

    monkeypatch.setattr(type(edges), "join", watched)
    graph.influence(edges.select(F.col("src").alias("id")), edges).collect()
    assert kept and all(kept)


def test_influence_of_a_small_graph(spark):
    # Made up for the test: 2 and 3 follow 1, once twice over; 1 follows 2; 4 follows only itself.
    edges = spark.createDataFrame([(2, 1), (3, 1), (3, 1), (1, 2), (4, 4)], "src long, dst long")
    ids = spark.createDataFrame([(1,), (4,), (5,)], "id long")
    got = {r["id"]: r for r in graph.influence(ids, edges, tolerance=1e-6).collect()}
    assert {i: r["followers"] for i, r in got.items()} == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0}
    value = {i: r["influence"] for i, r in got.items()}
    assert sum(value.values()) == pytest.approx(1)
    # 3, 4 and 5 have no followers: x = 0.03 + 0.17 * 2x.
    least = 0.03 / 0.66
    assert [value[3], value[4], value[5]] == pytest.approx([least] * 3, rel=1e-5)
    assert value[1] == pytest.approx(least + 0.85 * (value[2] + value[3]), rel=1e-5)
    assert value[2] == pytest.approx(least + 0.85 * value[1], rel=1e-5)
    assert graph.influence(ids.limit(0), edges.limit(0)).collect() == []


def test_profile_of_hash_partitions_is_that_of_a_shuffle(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 7, id) AS key")
    shuffled = splits.partition_profile(splits.repartition_rows(rows, 6, "key"), "key", 6)
    assert sorted(map(tuple, splits.hash_partition_profile(rows, "key", 6).collect())) == sorted(map(tuple, shuffled.collect()))


def test_factorisation_deletes_what_it_has_sent(tmp_path):
    import subprocess
    import sys
    from pathlib import Path
    program = """
import sys
from pathlib import Path
from sparkworks.operators.recommend import fit_factors
from sparkworks.session import build_session
folder = Path(sys.argv[1])
spark = build_session("local[2]", "factors", 2, {"spark.local.dir": f"{folder}/local", "spark.checkpoint.dir": f"{folder}/shared"})
ratings = spark.range(400).selectExpr("id % 20 AS user_id", "id % 33 AS item_id", "1.0 + id % 5 AS rating")
model = fit_factors(ratings, rank=4, iterations=10, path=f"{folder}/factors")
print("shuffles left:", len({f.name.split("_")[1] for f in folder.glob("local/**/shuffle_*")}))
"""
    run = subprocess.run([sys.executable, "-c", program, str(tmp_path)], cwd=Path(__file__).parent.parent,
                         capture_output=True, text=True, check=True, timeout=180)
    assert int(run.stdout.rsplit("shuffles left:")[1]) < 20  # each of the ten iterations has two


def test_rows_in_several_splits_are_sorted_in_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "ROWS_PER_FILE", 30)
    rows = spark.range(100).selectExpr("id * 37 % 101 AS user_id", "id AS item_id", "id % 3 AS fold")
    members = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda n: F.struct(
        n.alias("fold_set"), F.when(F.col("fold") == n, "test").otherwise("base").alias("split")))
    splits.write_splits(rows, str(tmp_path / "out"), ["fold_set", "split"], columns=["user_id", "item_id"], members=members)
    for fold in range(3):
        for split in ("test", "base"):
            files = sorted((tmp_path / "out" / f"fold_set={fold}" / f"split={split}").glob("part-*"))
            read = [tuple(map(int, line.split("\t"))) for f in files for line in f.read_text().splitlines()]
            assert read == sorted((i * 37 % 101, i) for i in range(100) if (i % 3 == fold) == (split == "test"))
