"""Telling the rows of a corpus apart where ids repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.sizing import broadcast_if_small


def row_key(id_col: str, text_col: str) -> Column:
    """``(id, text)``: the id of a row and a 64-bit hash of its text, so that only copies of a row share it."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose key is in the column ``row`` of ``dropped``; rows without an id stay."""
    keyed = docs.withColumn("__row", row_key(id_col, text_col))
    gone = dropped.where(F.col("row.id").isNotNull()).select(F.col("row").alias("__row"))
    return keyed.join(broadcast_if_small(gone), "__row", "left_anti").select(*docs.columns)
