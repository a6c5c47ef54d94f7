"""Mail feature lines: comma-separated numbers, the label first, then the features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
MAIL_FEATURES = 57


def split_labeled_vectors(lines: DataFrame, n_features: int = MAIL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """``(line_no, line)`` rows to ``(line_no, label, features array<double>)`` and rejects.

    Spaces at both ends are ignored; a usable line has exactly ``n_features + 1``
    decimal numbers and the first one is the label. The whole line is checked by one
    anchored pattern, then split. Casts are ``try_cast``: the
    optimizer may evaluate them before the validity filter, and a rejected field
    such as ``?`` must not fail the job.
    """
    number = NUMBER_PATTERN[2:-2]
    line_pattern = r"\A *" + number + "(?:," + number + "){" + str(n_features) + r"} *\z"
    fields = F.split(F.regexp_replace(F.col("line"), r"\A +| +\z", ""), ",", -1)
    staged = lines.select("line_no", "line", F.col("line").rlike(line_pattern).alias("_ok")).select(
        "line_no", "line", "_ok", F.when(F.col("_ok"), fields).alias("_f"))
    parsed = staged.where("_ok").select(
        "line_no",
        F.col("_f")[0].try_cast("double").alias("label"),
        F.transform(F.slice("_f", 2, n_features), lambda x: x.try_cast("double")).alias("features"),
    )
    rejected = staged.where(~F.col("_ok")).select(
        "line_no", "line", F.lit("unusable line").alias("reason"))
    return parsed, rejected


def parse_labeled_vectors(lines: DataFrame, n_features: int = MAIL_FEATURES) -> DataFrame:
    """The usable lines as ``(line_no, label, features)``, lazily."""
    return split_labeled_vectors(lines, n_features)[0]


def parse_mail_vectors(lines: DataFrame, quarantine_path: str, n_features: int = MAIL_FEATURES) -> DataFrame:
    """Parse mail lines and write unusable ones with their ``line_no`` to a quarantine table."""
    parsed, rejected = split_labeled_vectors(lines, n_features)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return parsed


def non_negative(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """Rows whose features are all 0 or more, as count-based models require."""
    return vectors.where(F.forall(features_col, lambda x: x >= 0))
