"""Laws of the fitted models, checked by brute force on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import scale_dir
from sparkworks.plans import mail, reviews
from sparkworks.plans.ratings import clean_ratings


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir("sf0.01")


def test_spam_job(spark, data_dir):
    out = mail.spam_naive_bayes(spark, data_dir).first()
    usable = mail.usable_vectors(spark, data_dir).count()
    assert out["train_rows"] + out["test_rows"] == usable
    assert abs(out["train_rows"] / usable - 0.6) < 0.1
    scores = mail.spam_nb_scores(spark, data_dir)
    share = scores.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    prior = mail.spam_nb_parameters(spark, data_dir).agg(F.max("prior")).first()[0]
    assert share > prior


@pytest.mark.parametrize("job", [reviews.review_classifier, reviews.review_classifier_bayes,
                                 reviews.review_classifier_svm, reviews.review_classifier_cleaned])
def test_review_classifier_laws(spark, data_dir, job):
    out = job(spark, data_dir).first()
    base = reviews.review_classifier(spark, data_dir).first()
    assert (out["train_rows"], out["test_rows"]) == (base["train_rows"], base["test_rows"])
    for col in ("accuracy", "class0_tpr", "class0_fpr", "area_under_pr", "area_under_roc"):
        assert out[col] is None or 0 <= out[col] <= 1
    recall1 = 1 - out["class0_fpr"]
    assert out["area_under_roc"] == pytest.approx((recall1 + out["class0_tpr"]) / 2)


def _planted_reviews(spark, n=600, seed=3):
    # Reviews made up for the test: label 1 texts lean on "superb", label 0 on "dreadful".
    import random
    rng = random.Random(seed)
    filler = ["plot", "actor", "scene", "camera", "music", "story", "ending", "cast"]
    rows = []
    for i in range(n):
        label = int(rng.random() < 0.5)
        words = [rng.choice(filler) for _ in range(12)]
        cue = "superb" if label else "dreadful"
        if rng.random() < 0.85:
            words.insert(rng.randrange(len(words)), cue)
        rows.append((i, label, words))
    return spark.createDataFrame(rows, "line_no long, label int, tokens array<string>")


def test_regression_metrics_match_library_evaluator(spark):
    import random
    from pyspark.ml.evaluation import RegressionEvaluator
    from sparkworks.operators.evaluation import regression_metrics
    rng = random.Random(6)
    rows = [(float(rng.randint(1, 5)), rng.uniform(0, 6)) for _ in range(400)]
    scored = spark.createDataFrame(rows, "rating double, prediction double")
    ours = regression_metrics(scored).first()
    for metric in ("mse", "rmse", "mae"):
        ev = RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName=metric)
        assert ours[metric] == pytest.approx(ev.evaluate(scored), rel=1e-9)


def test_model_selection_saves_what_it_chose(spark, data_dir, tmp_path):
    from pyspark.ml import PipelineModel
    out = reviews.review_model_selection(spark, data_dir, output=str(tmp_path)).collect()
    assert [(r["preparation"], r["unit_length"]) for r in out] == [
        ("tokens", False), ("tokens", True), ("lemmas", False), ("lemmas", True)]
    chosen = [r for r in out if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in out)
    parts = {r["part"]: r["count"] for r in reviews.split_reviews(spark, data_dir).groupBy("part").count().collect()}
    assert {(r["train_rows"], r["test_rows"]) for r in out} == {(parts["train"], parts["test"])}
    counted = spark.read.parquet(str(tmp_path / "confusion"))
    assert counted.agg(F.sum(counted.columns[-1])).first()[0] == parts["test"]
    assert PipelineModel.load(str(tmp_path / "model")).stages[0].getInputCol() == chosen[0]["preparation"]
