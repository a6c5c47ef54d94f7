"""Relational steps that several jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.index import with_group_index


def append_column(df: DataFrame, expr: Column, alias: str) -> DataFrame:
    """All columns plus a computed one."""
    return df.select("*", expr.alias(alias))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (null never matches)."""
    return df.where(F.col(column) == F.lit(value))


def rank_within_group(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                      k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row inside its group; with ``k``, only ranks up to ``k``.

    Filtering ``row_number() <= k`` lets the planner cut each group to ``k`` rows
    before the shuffle, so a heavy group costs no more than a light one afterwards.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked
