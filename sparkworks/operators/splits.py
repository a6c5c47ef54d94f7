"""Sampling, random splits, k-fold and per-user holdout splits, and split writers.

Random choices use keyed draws (see ``sparkworks.functions.draws``): each row's
fate depends only on the seed and its key, so results are reproducible under any
partitioning and after task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.draws import keyed_draw
from sparkworks.operators.index import with_group_index, with_index, with_index_and_count

ROWS_PER_FILE = 500_000  # of all splits together, so that a task sorts them in memory


def sample_rows(df: DataFrame, key: str | Column, fraction: float = 0.2, seed: str | int = 0) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli, no replacement)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.where(keyed_draw(key_col, seed, salt="sample:") < F.lit(fraction))


def split_column(key: Column, weights: Sequence[float], names: Sequence[str], seed: str | int) -> Column:
    """The part name of each row for a weighted random split."""
    total = float(sum(weights))
    draw = keyed_draw(key, seed, salt="split:")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(draw < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def train_test_split(df: DataFrame, key: str | Column, weights: Sequence[float] = (0.6, 0.4),
                     seed: str | int = 11, names: Sequence[str] = ("train", "test"),
                     part_col: str = "part") -> DataFrame:
    """``df`` with a ``part`` column; parts are disjoint and together hold every row."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.withColumn(part_col, split_column(key_col, weights, names, seed))


def random_split(df: DataFrame, key: str | Column, weights: Sequence[float] = (0.6, 0.4),
                 seed: str | int = 11) -> list[DataFrame]:
    """The parts of ``train_test_split`` as separate DataFrames, in weight order."""
    names = [f"p{i}" for i in range(len(weights))]
    tagged = train_test_split(df, key, weights, seed, names, "_part")
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def k_fold(df: DataFrame, order: Sequence[str | Column], k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Fold ``i`` (1-based) is the ``i``-th contiguous block of ``order``: ``floor(idx * k / N) + 1``."""
    indexed, total = with_index_and_count(df, order, "_idx")
    fold = (F.floor(F.col("_idx") * F.lit(k) / F.lit(max(total, 1))) + 1).cast("int")
    return indexed.withColumn(fold_col, fold).drop("_idx")


def per_user_holdout(df: DataFrame, user: str, order: Sequence[Column], start: int = 1, stop: int = 10,
                     max_test: int = 0, seq_col: str = "seq", split_col: str = "split") -> DataFrame:
    """Rows ``start..stop`` (1-based, inclusive) of each user go to ``test``, the rest to ``base``.

    Positions come from a grouped index, so a user with a large share of all rows is
    numbered by many tasks. With ``max_test > 0`` only the first ``max_test``
    candidates in (user, seq) order are taken overall; later candidates go to ``base``.
    """
    numbered = with_group_index(df, [user], order, "_pos")
    numbered = numbered.withColumn(seq_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
    candidate = F.col(seq_col).between(start, stop)
    if max_test <= 0:
        return numbered.withColumn(split_col, F.when(candidate, "test").otherwise("base"))
    candidates = with_index(numbered.where(candidate), [F.col(user), F.col(seq_col)], "_cand")
    taken = candidates.where(F.col("_cand") < max_test).select(user, seq_col, F.lit(True).alias("_taken"))
    return (numbered.join(taken, [user, seq_col], "left")
            .withColumn(split_col, F.when(F.col("_taken"), "test").otherwise("base"))
            .drop("_taken"))


def write_splits(df: DataFrame, path: str, split_col: str | Sequence[str] = "split",
                 sort_keys: Sequence[str] = ("user_id", "item_id"),
                 columns: Sequence[str] | None = None, members: Column | None = None) -> None:
    """Tab-separated files per split value, each sorted by ``sort_keys``.

    ``split_col`` may name several columns (for example fold and part). The output
    is range-partitioned on the keys and sorted within partitions, so a split's files read
    in name order give its rows sorted; one job writes all splits. A row that is in several splits
    lists them in ``members``, an array of structs of the split columns; it is copied only where it is written.
    """
    split_cols = [split_col] if isinstance(split_col, str) else list(split_col)
    cols = list(columns) if columns else [c for c in df.columns if c not in split_cols]
    tasks = max(1, -(-df.count() // ROWS_PER_FILE))
    ranged = df.repartitionByRange(tasks, *sort_keys)
    if members is not None:
        ranged = ranged.withColumn("_member", F.explode(members)).select(*cols, "_member.*")
    (ranged.select(*split_cols, *cols)
     .sortWithinPartitions(*split_cols, *sort_keys)
     .write.mode("overwrite").partitionBy(*split_cols)
     .option("sep", "\t").csv(path))


def hash_partition_profile(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """How rows would spread if hash-partitioned on ``key``: ``(partition_id, n, min, max)``, empty parts included.

    Rows are counted by key first and the counts then dealt to partitions as a shuffle would deal the rows, so
    the heavy partition that the report may show never arises.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    profile = counts.groupBy(F.pmod(F.hash(key), F.lit(partitions)).alias("partition_id")).agg(
        F.sum("rows").alias("n"), F.min(key).alias("min"), F.max(key).alias("max"))
    parts = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return parts.join(profile, "partition_id", "left").select(
        "partition_id", F.coalesce("n", F.lit(0)).alias("n"), "min", "max")


def partition_profile(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """How rows spread over partitions: ``(partition_id, n, min, max)`` per partition.

    With ``partitions``, empty partitions up to that count are listed with ``n = 0``.
    """
    prof = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min(column).alias("min"), F.max(column).alias("max"))
    if partitions is None:
        return prof
    spark = df.sparkSession
    ids = spark.range(0, partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(prof, "partition_id", "left")
            .select("partition_id", F.coalesce("n", F.lit(0)).alias("n"), "min", "max"))


def repartition_rows(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """The same rows over ``partitions`` parts, hash-partitioned on ``keys`` if given."""
    return df.repartition(partitions, *keys) if keys else df.repartition(partitions)
