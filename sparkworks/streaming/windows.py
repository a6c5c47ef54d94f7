"""Sliding event-time window statistics for any stream or table.

Windows end on whole multiples of ``slide`` since the epoch, so the start offset
passed to ``window()`` is ``(-length) mod slide``; each window is
``[end - length, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(text: str) -> int:
    """Seconds in an interval written like ``"5 hours"`` or ``"2 seconds"``."""
    amount, unit = text.split()
    return int(amount) * _UNITS[unit.rstrip("s")]


def end_aligned_start(length: str, slide: str) -> str:
    """The ``window()`` start offset that makes window ends multiples of ``slide``."""
    return f"{(-interval_seconds(length)) % interval_seconds(slide)} seconds"


def sliding_window_stats(rows: DataFrame, time_col: str, value_col: str, length: str, slide: str,
                         extra: list[Column] | None = None) -> DataFrame:
    """``(window_start, window_end, n, min_value, max_value)`` per window with rows.

    Works on batch and streaming DataFrames alike; on a stream the aggregation is
    stateful and is updated as rows arrive.
    """
    w = F.window(time_col, length, slide, end_aligned_start(length, slide)).alias("w")
    stats = rows.groupBy(w).agg(F.count(F.lit(1)).alias("n"), F.min(value_col).alias("min_value"),
                                F.max(value_col).alias("max_value"), *(extra or []))
    return stats.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        *[c for c in stats.columns if c != "w"])


def with_empty_windows(stats: DataFrame, slide: str, count_col: str = "n") -> DataFrame:
    """Finished window statistics plus a zero-count row for every empty window between
    the first and last window end.

    The ends are generated from the result's own time span (one row per slide), so the
    added rows are bounded by that span, not by the input size.
    """
    step = interval_seconds(slide)
    length_s = (F.col("window_end").cast("long") - F.col("window_start").cast("long"))
    span = stats.agg(F.min("window_end").alias("_lo"), F.max("window_end").alias("_hi"),
                     F.first(length_s).alias("_len"))
    ends = span.select(F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step} SECONDS"))).alias("window_end"),
                       "_len")
    grid = ends.select((F.col("window_end") - F.make_interval(secs=F.col("_len"))).alias("window_start"),
                       "window_end")
    filled = grid.join(stats.drop("window_start"), "window_end", "left")
    return filled.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)))
