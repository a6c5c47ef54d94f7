"""Generic sources: text files, word lists, integer ranges and in-memory tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``(line string)``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def lines_of_table(df: DataFrame, line_col: str = "line", position_col: str = "line_no") -> DataFrame:
    """A table of stored lines as ``(line_no, line)``; the position travels with the line."""
    return df.select(F.col(position_col).alias("line_no"), F.col(line_col).alias("line"))


def read_word_list(lines: DataFrame, line_col: str = "line", skip_empty: bool = True) -> DataFrame:
    """A word list (one word per line) as a distinct set ``(word)``.

    Words are kept exactly as stored; with ``skip_empty`` empty lines are left out.
    """
    words = lines.select(F.col(line_col).alias("word"))
    if skip_empty:
        words = words.where(F.col("word").isNotNull() & (F.col("word") != ""))
    return words.distinct()


def sequence_source(spark: SparkSession, low: int, high: int, partitions: int = 4) -> DataFrame:
    """The inclusive integer range ``low..high`` in ``partitions`` parts: ``(value long)``."""
    return spark.range(low, high + 1, 1, partitions).withColumnRenamed("id", "value")


def values_source(spark: SparkSession, values: Iterable, data_type: T.DataType,
                  partitions: int | None = None) -> DataFrame:
    """A list of values as a one-column bag ``(value)``, duplicates kept."""
    schema = T.StructType([T.StructField("value", data_type)])
    df = spark.createDataFrame([(v,) for v in values], schema)
    return df.repartition(partitions) if partitions else df


def table_from_schema(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A table from positional rows and a declared schema."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def table_from_records(spark: SparkSession, records: Sequence[Row]) -> DataFrame:
    """A table whose schema is reflected from ``Row`` records."""
    return spark.createDataFrame(list(records))


def table_from_tuples(spark: SparkSession, tuples: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A table from tuples plus column names; types come from the values."""
    return spark.createDataFrame(list(tuples)).toDF(*names)
