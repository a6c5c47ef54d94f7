"""A quality classifier learnt from trusted good documents and unlabelled text.

Trusted positives are easy to come by; a fair sample of bad web text isn't. Positive-unlabelled
learning needs none: the risk on negatives is the risk on unlabelled text less the share of it that
positives make up. That difference can fall below zero only by overfitting, so it is held at zero (R.
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The share of positives among unlabelled text, the class prior, is estimated from scores: among the
highest-scored texts nearly all are positive, so there the ratio of the unlabelled and the positive share
comes down to the prior (S. Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

Features describe the form of a text, whatever its language: its bytes by kind, repeated words and lines,
lengths. They are computed for every whole text; the model is fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.storage import stored

SAMPLE_ROWS = 20_000  # positives, and as many unlabelled texts, that a model is fitted on
BINS = 12
_STEPS, _RATE, _DECAY = 400, 0.1, 1e-3
_CERTAIN = 1 - 1e-6

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, 9, 13), "line": (10,),
          "stop": b".,;:", "call": b"!?", "quote": b"'\"()-", "beyond_ascii": range(128, 256)}


def text_features(text: str | None) -> list[float]:
    """Shares of each kind of byte, repetition and lengths; all zero for a null or blank text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * (len(_KINDS) + 7)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    kinds = [counts[list(k)].sum() for k in _KINDS.values()]
    lines = data.split(b"\n")
    return [*kinds, 1 - sum(kinds), len(set(words)) / len(words), len(set(lines)) / len(lines),
            np.log1p(len(words)), (len(data) - len(words)) / len(words), np.log1p(len(words) / len(lines)),
            len(set(words)) / len(words) ** 0.8]


def document_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, features array<double>)`` of every row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        describe, "id long, features array<double>")


@dataclass
class QualityModel:
    """A logistic model on features that are cut into bins."""

    edges: np.ndarray  # bin borders, one row for each feature
    weights: np.ndarray  # one for each bin of each feature, then the intercept
    prior: float  # share of positives among unlabelled text

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of being a good text, for each row."""
        return 1 / (1 + np.exp(-(_binned(features, self.edges) @ self.weights)))


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    places = np.stack([np.searchsorted(e, f, side="right") for e, f in zip(edges, features.T)], axis=1)
    width = edges.shape[1] + 1
    onehot = np.zeros((len(features), edges.shape[0] * width + 1), dtype=np.float32)
    np.put_along_axis(onehot, places + width * np.arange(edges.shape[0]), 1.0, axis=1)
    onehot[:, -1] = 1.0
    return onehot


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of least non-negative risk under the logistic loss."""
    weights, mean, square = np.zeros(positive.shape[1], dtype=np.float32), 0.0, 0.0
    chance = lambda x: 1 / (1 + np.exp(-(x @ weights)))
    for step in range(1, _STEPS + 1):
        p, u = chance(positive), chance(unlabelled)
        as_negative = -np.log1p(-np.minimum(u, _CERTAIN)).mean() + prior * np.log1p(-np.minimum(p, _CERTAIN)).mean()
        negative = unlabelled.T @ u / len(u) - prior * positive.T @ p / len(p)
        gradient = prior * positive.T @ (p - 1) / len(p) + negative if as_negative >= 0 else -negative
        gradient += _DECAY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        change = _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights -= change.astype(np.float32)
    return weights


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among ``unlabelled``, given the scores of both."""
    thresholds = np.unique(np.quantile(positive, np.linspace(0, 0.9, 91)))
    share = lambda x: (x[:, None] >= thresholds).mean(axis=0)
    slack = np.sqrt(np.log(20) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    p, u = share(positive), share(unlabelled)
    best = np.argmin((u + slack) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit_quality_model(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on feature rows of trusted positives and of unlabelled texts; either may be empty."""
    if not len(positive) or not len(unlabelled):
        width = len(text_features(""))
        return QualityModel(np.zeros((width, 1)), np.zeros(width * 2 + 1), 0.5)
    edges = np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    p, u = _binned(positive, edges), _binned(unlabelled, edges)
    apart = _descend(p, u, 0.5)  # tells the two samples apart, which is enough to estimate the prior
    half = slice(None, None, 2)
    prior = estimated_prior(p[half] @ apart, u[half] @ apart)
    return QualityModel(edges, _descend(p, u, prior), prior)


def quality_scores(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(id, score)`` of every row of ``docs``: how likely its text is as good as the trusted ones.

    ``trusted`` has the ids of good documents in a column named as in ``docs``. ``unlabelled`` has those to
    learn the rest from, all others by default. Each sample holds the ``sample_rows`` rows of lowest id
    hash. Null and empty texts get a score like any other; without trusted ids every score is 0.5.
    """
    features = stored(document_features(docs, id_col, text_col), "text-features")
    good = trusted.select(F.col(id_col).cast("long").alias("id")).distinct()
    rest = features.join(good, "id", "left_anti") if unlabelled is None else features.join(
        unlabelled.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")

    def sample(rows: DataFrame) -> np.ndarray:
        chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("features")
        return np.array([r[0] for r in chosen.collect()], dtype=float).reshape(-1, len(text_features("")))

    model = fit_quality_model(sample(features.join(good, "id", "left_semi")), sample(rest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), dtype=float).reshape(batch.num_rows, -1)
            yield pa.record_batch([batch.column(0), pa.array(model.score(rows), pa.float64())], ["id", "score"])

    return features.mapInArrow(score, "id long, score double")
