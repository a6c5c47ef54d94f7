"""Bag and set algebra over DataFrames.

``subtract`` follows bag semantics of removing *every* copy of a row found in the
other input, which neither ``DataFrame.subtract`` (a set difference) nor
``exceptAll`` (removes one copy per match) gives; it is a null-safe anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_condition(a: DataFrame, b: DataFrame, columns: list[str]):
    return reduce(lambda acc, c: acc & c, [a[c].eqNullSafe(b[c]) for c in columns])


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b``; other copies in ``a`` survive."""
    columns = a.columns
    b_keys = b.select(*columns).distinct()
    return a.join(b_keys, _null_safe_condition(a, b_keys, columns), "left_anti")


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return a.unionByName(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b.select(*a.columns))


def subtract_partitioned(a: DataFrame, b: DataFrame, partitions: int) -> DataFrame:
    """``subtract`` with both sides hash-partitioned on all columns into ``partitions`` parts."""
    cols = [F.col(c) for c in a.columns]
    return subtract(a.repartition(partitions, *cols), b.repartition(partitions, *cols))


def reversed_pairs(pairs: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Swap the two columns of a pair bag, keeping their names."""
    return pairs.select(F.col(right).alias(left), F.col(left).alias(right))
