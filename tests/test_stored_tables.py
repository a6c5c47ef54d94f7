"""Stored rating tables, follow distance and score curves against plain versions, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from sparkworks.operators import evaluation, graph
from sparkworks.operators.text import derive_word_forms
from sparkworks.plans import mail, social
from sparkworks.plans import ratings as rating_jobs
from sparkworks.plans.reviews import lemma_table

SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp"


@pytest.fixture(scope="module")
def rating_rows():
    rng = random.Random(2)
    rows = [(rng.randrange(9), rng.randrange(6), rng.choice([None, 0.0, float("nan"), 1.0, 2.0, 3.0, 4.0, 5.0]),
             dt.datetime(2024, rng.choice([1, 2, 4, 12]), rng.randrange(1, 5))) for _ in range(160)]
    return rows + rows[:20] + [(1, 1, 3.0, dt.datetime(2024, 1, 31, 23, 59, 59)), (1, 1, 4.0, dt.datetime(2024, 2, 1))]


def plain_latest(rows):
    by_pair = defaultdict(set)
    for user, item, rating, at in rows:
        if rating is not None and 1 <= rating <= 5:
            by_pair[user, item].add((at, rating))
    return {(*pair, max(found)[1], max(found)[0], len(found)) for pair, found in by_pair.items()}


def test_monthly_loads(spark, rating_rows, tmp_path):
    spark.createDataFrame(rating_rows, SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    expected, seen = [], set()
    for month in (1, 2, 4, 12):
        rows = [r for r in rating_rows if r[3].month == month]
        valid = [r for r in rows if r[2] is not None and 1 <= r[2] <= 5]
        pairs = {r[:2] for r in valid}
        expected.append((dt.date(2024, month, 1), len(rows), len(rows) - len(valid), len(valid) - len(set(valid)),
                         len(pairs - seen), len(pairs & seen), len(seen | pairs)))
        seen |= pairs
    for _ in range(2):  # loading again changes nothing
        log = rating_jobs.rating_load_history(spark, str(tmp_path), f"{tmp_path}/t")
        assert [tuple(r) for r in log.orderBy("month").collect()] == expected
    quarantined = spark.read.parquet(f"{tmp_path}/t/quarantine")
    assert quarantined.count() == sum(r[2] for r in expected) and quarantined.where("reason is null").count() == 0


def test_follow_distance_equals_breadth_first_search(spark, tmp_path):
    rng = random.Random(4)
    follows = [(rng.randrange(40), rng.randrange(40)) for _ in range(60)] + [(k + 100, k + 99) for k in range(1, 12)] + [(100, 5), (7, 7)]
    spark.createDataFrame([(k,) for k in (*range(0, 40, 2), 500)], "account_id long").write.parquet(f"{tmp_path}/accounts.parquet")
    edges = spark.createDataFrame(follows, "src long, dst long")
    ids = {*range(0, 40, 2), 500} | {i for edge in follows for i in edge}
    for starts in ([5], [5, 8], [500], []):
        steps, level = dict.fromkeys(starts, 0), set(starts)
        while level:
            level = {a for a, b in follows if b in level and a not in steps}
            steps |= dict.fromkeys(level, max(steps.values(), default=0) + 1)
        by = {i: min((b for a, b in follows if a == i and steps.get(b) == steps[i] - 1), default=None) for i in steps}
        got = graph.distances(spark.read.parquet(f"{tmp_path}/accounts.parquet").withColumnRenamed("account_id", "id"),
                              edges.selectExpr("dst AS src", "src AS dst"), spark.createDataFrame([(s,) for s in starts], "id long"))
        assert sorted(map(tuple, got.collect())) == sorted((i, steps.get(i), by.get(i)) for i in ids)


def test_suggestions_are_counted_in_more_tasks_when_there_are_more_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    edges = {(a, b) for a, b in ((rng.randrange(30), rng.randrange(30)) for _ in range(200)) if a != b}
    spark.createDataFrame([(k,) for k in range(25)], "account_id long").write.parquet(f"{tmp_path}/accounts.parquet")
    spark.createDataFrame(sorted(edges) * 2 + [(1, 1)], "src long, dst long").selectExpr(
        "*", "1 AS weight", "current_timestamp() AS followed_at").write.parquet(f"{tmp_path}/follows.parquet")
    via = defaultdict(int)
    for a, between in edges:
        for c in (c for b, c in edges if b == between and c != a and (a, c) not in edges and max(a, c) < 25):
            via[a, c] += 1
    expected = [(a, k, c, via[a, c]) for a in range(25) for k, c in enumerate(
        sorted((c for b, c in via if b == a), key=lambda c: (-via[a, c], c))[:10], 1)]
    pairs = sum(a < 25 and c < 25 and b == d for a, b in edges for d, c in edges)
    monkeypatch.setattr(social, "PAIRS_PER_TASK", 50)
    dealt, tasks = [], social._tasks_for_pairs
    monkeypatch.setattr(social, "_tasks_for_pairs", lambda *sides: dealt.append(tasks(*sides)) or dealt[0])
    assert sorted(map(tuple, social.follow_suggestions(spark, str(tmp_path)).collect())) == expected
    assert dealt == [max(-(-pairs // 50), int(spark.conf.get("spark.sql.shuffle.partitions")))] and pairs > 500


def test_posts_start_at_the_most_followed_account(spark, sf001):
    found = social.follow_distance(spark, sf001)
    start = [r["id"] for r in found.where("steps = 0").collect()]
    edges = {(r["src"], r["dst"]) for r in social.follows(spark, sf001).collect() if r["src"] != r["dst"]}
    followers = defaultdict(int)
    for _, dst in edges:
        followers[dst] += 1
    assert start == [min(followers, key=lambda i: (-followers[i], i))]


def plain_areas(rows):
    good, spam = ([s for s, y in rows if y == label] for label in (0, 1))
    if not good or not spam:
        return None, None
    roc = sum((s > g) + (s == g) / 2 for s in spam for g in good) / len(spam) / len(good)
    points = [(sum(s >= t for s in spam), sum(g >= t for g in good)) for t in sorted({s for s, _ in rows}, reverse=True)]
    recall, precision = [0, *(p / len(spam) for p, _ in points)], [p / (p + n) for p, n in points]
    return roc, float(np.trapezoid([precision[0], *precision], recall))


@pytest.mark.parametrize("labels", [(0, 1), (0,), (1,), ()])
def test_curve_areas_with_ties(spark, labels):
    rng = random.Random(5)
    rows = [(float(rng.randrange(12)), rng.choice(labels)) for _ in range(200)] if labels else []
    df = spark.createDataFrame([*rows, (None, 1)], "score double, label int")
    got = evaluation.curve_areas(evaluation.score_curve(df)).first()
    assert got[2:] == pytest.approx(plain_areas(rows)) if len(labels) == 2 else got[2:] == (None, None)


def test_spam_thresholds_lose_no_more_than_allowed(spark, sf001):
    vectors = sorted(map(tuple, mail.usable_vectors(spark, sf001).select("line_no", "label", "features").collect()))
    n, x = len(vectors), np.array([v[2] for v in vectors])
    labels, folds = np.array([v[1] for v in vectors]), np.array([k * 5 // len(vectors) for k in range(n)])
    scores = np.zeros(n)
    for fold in range(5):
        values = []
        for label in (0, 1):
            own = x[(folds != fold) & (labels == label)]
            prior = (len(own) + 1) / ((folds != fold).sum() + 2)
            values.append(np.log(prior) + x[folds == fold] @ np.log((own.sum(axis=0) + 1) / (own.sum() + x.shape[1])))
        scores[folds == fold] = values[1] - values[0]
    areas = plain_areas(list(zip(scores, labels)))
    for row in mail.spam_filter_thresholds(spark, sf001).collect():
        allowed = [t for t in scores if (scores[labels == 0] >= t).mean() <= row["max_loss"]]
        assert row["threshold"] == pytest.approx(min(allowed)) if allowed else row["threshold"] is None
        if allowed:
            assert row["caught"] == pytest.approx((scores[labels == 1] >= min(allowed) - 1e-9).mean())
        assert (row["area_under_roc"], row["area_under_pr"]) == pytest.approx(areas)


def test_word_forms_come_from_the_vocabulary(spark):
    docs = [["try", "tries", "tried", "use", "using", "used", "stop", "stopped", "thing", "boring", "bore", "news", "new"],
            ["try", "villain", "villains", "watch", "watches", "watchs", "hero", "heroes", "hop", "hope", "hoping"],
            ["pass", "passes", "passs", "play", "plaies", "plays", "ending", "endings", "end", "the", "thes", "hoping", "hope"], ["hope"]]
    df = spark.createDataFrame([(d,) for d in docs], "tokens array<string>")
    got = {r["word"]: (r["base"], r["reviews"], r["base_reviews"]) for r in derive_word_forms(df, "tokens", ["boring", "news"]).collect()}
    assert got == {"tries": ("try", 1, 2), "tried": ("try", 1, 2), "using": ("use", 1, 1), "used": ("use", 1, 1),
                   "stopped": ("stop", 1, 1), "villains": ("villain", 1, 1), "watches": ("watch", 1, 1), "heroes": ("hero", 1, 1),
                   "hoping": ("hope", 2, 3), "passes": ("pass", 1, 1), "plays": ("play", 1, 1), "ending": ("end", 1, 1),
                   "endings": ("ending", 1, 1), "thes": ("the", 1, 1)}
    lemmas = {r["form"]: r["lemma"] for r in lemma_table(spark, derive_word_forms(df, "tokens", ["boring", "news"])).collect()}
    assert lemmas["villains"] == "villain" and lemmas["endings"] == "end" and lemmas["better"] == "good" and "boring" not in lemmas


def test_stored_tables_leave_no_shuffle_files(tmp_path):
    program = """
import sys
from pathlib import Path
from sparkworks.session import build_session
from sparkworks.storage import JobTables
folder = Path(sys.argv[1])
spark = build_session("local[2]", "shuffles", 2, {"spark.local.dir": f"{folder}/local", "spark.checkpoint.dir": f"{folder}/shared"})
counts = JobTables(spark).store(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
left = len([*folder.glob("local/**/shuffle_*")])
print("files left:", left, "rows:", counts.count())
"""
    run = subprocess.run([sys.executable, "-c", program, str(tmp_path)], cwd=Path(__file__).parent.parent,
                         capture_output=True, text=True, check=True, timeout=120)
    assert "files left: 0 rows: 7" in run.stdout
