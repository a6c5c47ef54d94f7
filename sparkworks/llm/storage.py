"""Intermediate tables that several steps of an operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkworks.session import scratch_path
from sparkworks.storage import write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared job folder and read back: computed once, safe if executors go."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
