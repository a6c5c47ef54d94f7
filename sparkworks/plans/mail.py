"""Spam filter jobs over the mail feature lines.

Lines are parsed into a label and 57 features; lines that are not 58 decimal
numbers are quarantined. The multinomial Naive Bayes model needs non-negative
counts, so rows with a negative feature are left out of fitting and scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.classify import fit_naive_bayes, naive_bayes_parameters
from sparkworks.operators.evaluation import accuracy, curve_areas, score_curve
from sparkworks.operators.index import with_index_and_count
from sparkworks.operators.splits import train_test_split
from sparkworks.session import scratch_path
from sparkworks.sources.mail import non_negative, parse_labeled_vectors
from sparkworks.sources.mail import parse_mail_vectors as parse_with_quarantine
from sparkworks.sources.tables import read_table
from sparkworks.storage import JobTables

SMOOTHING = 1.0
SPLIT_WEIGHTS = (0.6, 0.4)
SPLIT_SEED = 42
THRESHOLD_SCHEMA = ("max_loss double, threshold double, lost double, caught double, area_under_roc double, "
                    "area_under_pr double")


def mail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_lines").select("line_no", "line")


def usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose features are all 0 or more."""
    return non_negative(parse_labeled_vectors(mail_lines(spark, data_dir)))


def parse_mail_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, label, features) of every usable line; the others go to a quarantine table."""
    return parse_with_quarantine(mail_lines(spark, data_dir), scratch_path(spark, "mail_quarantine"))


def spam_nb_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-feature likelihoods of Naive Bayes fitted on all usable lines."""
    return naive_bayes_parameters(usable_vectors(spark, data_dir), smoothing=SMOOTHING)


def spam_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label predicted for each usable line by the model fitted on all of them."""
    vectors = usable_vectors(spark, data_dir)
    model = fit_naive_bayes(vectors, smoothing=SMOOTHING)
    predicted = model.predict(F.col("features"))
    return vectors.select("line_no", "label", predicted.alias("predicted")).withColumn(
        "correct", F.col("predicted") == F.col("label"))


def spam_naive_bayes(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 60/40 split, Naive Bayes fitted on the training part, test accuracy."""
    split = train_test_split(usable_vectors(spark, data_dir), "line_no", SPLIT_WEIGHTS, seed).cache()
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    model = fit_naive_bayes(train, smoothing=SMOOTHING)
    scored = test.select("label", model.predict(F.col("features")).alias("prediction"))
    acc = accuracy(scored).first()
    train_rows = train.count()
    out = spark.createDataFrame(
        [(train_rows, acc["rows"], acc["accuracy"])], "train_rows long, test_rows long, accuracy double")
    split.unpersist()
    return out


def _held_out_scores(vectors: DataFrame, folds: int) -> DataFrame:
    """``(label, score)`` of each row under Naive Bayes fitted on the other folds, for labels 0 and 1.

    One pass sums each feature by fold and label; what a model is fitted on is the whole less its own fold.
    """
    indexed, rows = with_index_and_count(vectors, ["line_no"], "idx")
    dealt = indexed.select("label", "features", F.floor(F.col("idx") * folds / F.lit(max(rows, 1))).cast("int").alias("fold"))
    found = dealt.select("fold", "label", F.posexplode("features").alias("feature", "x")).groupBy("fold", "label", "feature").agg(
        F.sum("x").alias("total"), F.count(F.lit(1)).alias("rows")).collect()  # a row for each fold, label and feature
    width = 1 + max((r["feature"] for r in found), default=0)
    sums, counts = np.zeros((folds, 2, width)), np.zeros((folds, 2))
    for r in found:
        sums[r["fold"], int(r["label"]), r["feature"]] = r["total"]
        counts[r["fold"], int(r["label"])] = r["rows"]
    sums, counts = sums.sum(axis=0) - sums, counts.sum(axis=0) - counts
    priors = np.log((counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + 2 * SMOOTHING))
    likelihoods = np.log((sums + SMOOTHING) / (sums.sum(axis=2, keepdims=True) + width * SMOOTHING))
    of_fold = lambda values: F.get(F.array(*values), F.col("fold"))
    value = lambda label: F.aggregate(
        F.zip_with("features", of_fold([F.array(*map(F.lit, likelihoods[k, label].tolist())) for k in range(folds)]), lambda x, w: x * w),
        of_fold([F.lit(float(priors[k, label])) for k in range(folds)]), lambda total, x: total + x)
    return dealt.select("label", (value(1) - value(0)).alias("score"))


def spam_filter_thresholds(spark: SparkSession, data_dir: str, max_losses: Sequence[float] = (0.001, 0.01, 0.05),
                           folds: int = 5) -> DataFrame:
    """How much spam a filter catches if at most a given share of good mail may be lost, and the score to set it to.

    Every line is scored by a model that hasn't seen it. The areas under both curves tell how well the scores part
    spam from good mail whatever the threshold.
    """
    vectors = usable_vectors(spark, data_dir).where(F.col("label").isin(0, 1))
    curve = JobTables(spark).store(score_curve(_held_out_scores(vectors, folds)), "spam-scores")
    areas = curve_areas(curve).first()
    positives, negatives = areas["positives"], areas["negatives"]
    if not positives or not negatives:
        return spark.createDataFrame([(m, *[None] * 5) for m in max_losses], THRESHOLD_SCHEMA)
    rows = []
    for max_loss in max_losses:
        lowest = curve.where(F.col("lost") / negatives <= max_loss).agg(F.min_by(F.struct("score", "lost", "caught"), "score")).first()[0]
        at = (lowest["score"], lowest["lost"] / negatives, lowest["caught"] / positives) if lowest else (None, 0.0, 0.0)
        rows.append((max_loss, *at, areas["area_under_roc"], areas["area_under_pr"]))
    return spark.createDataFrame(rows, THRESHOLD_SCHEMA)
