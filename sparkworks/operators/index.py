"""A consecutive zero-based row index over a whole DataFrame, computed in parallel.

A window with ``orderBy`` and no ``partitionBy`` sorts everything in one task. Here
the rows are range-partitioned on the order columns (the partitioner samples the
full composite key, so a heavy first column still splits), sorted within each
partition and checkpointed to the shared checkpoint folder. The checkpoint freezes
which rows sit in which partition and in what order, so
``monotonically_increasing_id`` gives a stable position inside each partition.
Partition sizes (one small row per partition) are turned into starting offsets,
which are broadcast back; the index is offset plus position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import checkpoint_root

_POSITION_BITS = 33


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _frozen(df: DataFrame, partitions: int, keys: list[Column]) -> DataFrame:
    """Range-partitioned, sorted and checkpointed rows of ``df``.

    The input is persisted while the range bounds are sampled and the checkpoint is
    written, so upstream work runs once; it is released as soon as the checkpoint
    holds the rows. An input the caller cached stays cached.
    """
    owned = not df.is_cached
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if owned else df
    try:
        return source.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    finally:
        if owned:
            source.unpersist()


def with_index(df: DataFrame, order: Sequence[str | Column], index_col: str = "idx",
               partitions: int | None = None) -> DataFrame:
    """``df`` plus ``index_col``: the 0-based position of each row in ``order``.

    ``order`` may hold sort expressions such as ``F.desc("n")``. Rows equal in every
    order column are interchangeable. The call runs two small jobs (range sampling
    and the checkpoint) and returns a lazily indexed DataFrame.
    """
    return with_index_and_count(df, order, index_col, partitions)[0]


def with_index_and_count(df: DataFrame, order: Sequence[str | Column], index_col: str = "idx",
                         partitions: int | None = None) -> tuple[DataFrame, int]:
    """``with_index`` plus the row count, read from the checkpointed rows.

    The count scans the checkpoint, so the input's upstream work is not repeated.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [_as_column(c) for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = _frozen(df, n, order_cols)
    located = frozen.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
                           "_n").cache()
    total = offsets.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    indexed = located.join(F.broadcast(offsets.drop("_n")), "_part")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return indexed.select(*[F.col(c) for c in df.columns],
                          (F.col("_offset") + position).alias(index_col)), int(total)


def with_group_index(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                     index_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """``df`` plus the 0-based position of each row within its group, in ``order``.

    Unlike ``row_number()`` over ``Window.partitionBy(group)``, no group has to fit in
    one task: rows are range-partitioned on (group, order), so a group holding a large
    share of all rows spreads over many partitions. Each (partition, group) span
    contributes one small row (its first position and size); a running sum over a
    group's spans, at most one per partition, gives the span's offset. The span table
    is the output of an aggregation, so adaptive execution knows its real size and
    broadcasts it when small; otherwise both sides are shuffled on (partition, group),
    which spreads a hot group because its rows carry different partition ids.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(g) for g in group] + [_as_column(c) for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = _frozen(df, n, keys)
    located = frozen.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mono"))
    spans = located.groupBy("_part", *group).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_part", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    spans = spans.select(*[F.col(c).alias(f"_s_{c}") for c in spans.columns])
    on = located["_part"] == spans["_s__part"]
    for g in group:
        on = on & located[g].eqNullSafe(spans[f"_s_{g}"])
    joined = located.join(spans, on)
    position = F.col("_s__offset") + F.col("_mono") - F.col("_s__first")
    return joined.select(*[located[c] for c in df.columns], position.alias(index_col))
