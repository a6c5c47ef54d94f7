"""Jobs over the patron ledger: net sales, rows of one state, and a per-state report.

State codes are compared exactly as stored; padded, lower-case and empty codes are
their own groups and the null codes form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.tabular import append_column, filter_equals
from sparkworks.sources.tables import read_table

PATRON_COLUMNS = ["patron_id", "name", "sales", "discount", "state"]


def patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patrons").select(*PATRON_COLUMNS)


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patron row with ``net_sales = sales - discount`` (null if either is null)."""
    return append_column(patrons(spark, data_dir), F.col("sales") - F.col("discount"), "net_sales")


def patrons_in_state(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Patron rows whose stored state equals ``state`` exactly."""
    return filter_equals(patrons(spark, data_dir), "state", state)


def patron_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored state: rows, largest discount, population standard deviation of discount."""
    return patrons(spark, data_dir).groupBy("state").agg(
        F.count(F.lit(1)).alias("patrons"),
        F.max("discount").alias("max_discount"),
        F.stddev_pop("discount").alias("discount_stddev"),
    )
