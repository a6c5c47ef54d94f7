"""Labeled review dump: quote-aware parsing of tab-separated lines into (id, label, text).

A record is one line: three tab-separated fields, ``"`` quotes a field, and a
backslash before a quote or a backslash makes it literal (any other backslash
stays). A tab inside quotes belongs to the field. Lines that do not have exactly
three fields with closed quotes and an integer label are quarantined. The whole
check is one anchored regular expression per line, evaluated by the JVM; its
quantifiers are possessive so texts of tens of thousands of characters scan in
linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One field: a quoted run or an unquoted one without tab or bare quote; either may hold escapes.
FIELD_PATTERN = r'"(?:[^"\\]++|\\[\s\S])*+"|(?:[^\t"\\]++|\\["\\]?+)*+'
LINE_PATTERN = r"\A(" + FIELD_PATTERN + r")\t(" + FIELD_PATTERN + r")\t(" + FIELD_PATTERN + r")\z"
HEAD_PATTERN = r"\A(" + FIELD_PATTERN + r")\t(" + FIELD_PATTERN + r")\t"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _unquote(name: str) -> F.Column:
    """Remove enclosing quotes and resolve escaped quotes and backslashes."""
    field = F.col(name)
    inner = F.when(field.startswith('"'), F.expr(f"substring({name}, 2, length({name}) - 2)")).otherwise(field)
    return F.regexp_replace(inner, r'\\(["\\])', "$1")


def split_labeled_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(line_no, line)`` rows to parsed ``(line_no, id, label, text)`` and rejected lines."""
    line = F.col("line")
    staged = lines.select(
        "line_no", "line",
        line.rlike(LINE_PATTERN).alias("_ok"),
    ).select(
        "line_no", "line", "_ok",
        F.when(F.col("_ok"), F.regexp_extract(line, HEAD_PATTERN, 1)).alias("_f1"),
        F.when(F.col("_ok"), F.regexp_extract(line, HEAD_PATTERN, 2)).alias("_f2"),
    ).select(
        "line_no", "line", "_ok", "_f1", "_f2",
        F.when(F.col("_ok"), F.expr("substring(line, length(_f1) + length(_f2) + 3)")).alias("_f3"),
    ).select(
        "line_no", "line", "_ok",
        _unquote("_f1").alias("id"),
        _unquote("_f2").alias("_label"),
        _unquote("_f3").alias("text"),
    ).select(
        "line_no", "line", "id", "text",
        F.when(F.col("_ok") & F.col("_label").rlike(INTEGER_PATTERN),
               F.expr("try_cast(_label AS INT)")).alias("label"),
    )
    # Filters on the label stop at the generator; below it they would parse each line again.
    record = F.inline(F.array(F.struct("line_no", "line", "id", "text", "label")))
    staged = staged.select(record)
    parsed = staged.where(F.col("label").isNotNull()).select("line_no", "id", "label", "text")
    rejected = staged.where(F.col("label").isNull()).select(
        "line_no", "line", F.lit("malformed line").alias("reason"))
    return parsed, rejected


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """The well-formed records of ``(line_no, line)`` rows, lazily."""
    return split_labeled_lines(lines)[0]


def parse_labeled_reviews(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the dump, write malformed lines with their ``line_no`` to a quarantine table."""
    parsed, rejected = split_labeled_lines(lines)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return parsed
