"""Broadcast only what is proven small, and split what is large.

``broadcast_if_small`` reads at most ``max_rows + 1`` rows of a side and hints a broadcast only when the side is
within the bounds of rows and bytes. Larger sides are left to the planner, where adaptive
execution still converts a join to a broadcast when the runtime size allows, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20
DEFAULT_PARTITION_BYTES = 128 << 20


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``df``, with a broadcast hint if it has at most ``max_rows`` rows and, as JSON text, ``max_bytes``."""
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def partitions_for(df: DataFrame, text_col: str, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> int:
    """How many partitions keep the texts of ``text_col`` at ``partition_bytes`` each; the session's number at least."""
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // partition_bytes))
