"""Shards of bounded size by extendible hashing.

Every row has a 64-bit hash; a shard is the set of rows whose hashes begin with the same bits. All rows
start in one shard without any bits. A shard above the byte limit splits on its next bit, the others stay
as they are, so shards are few and each fits the limit. The directory of shards names their bits.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.storage import stored
from sparkworks.operators.sizing import broadcast_if_small

SHARD_BYTES = 64 << 20
HASH_BITS = 64


def _first_bits(hashed: str, depth: Column) -> Column:
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col(hashed), (HASH_BITS - depth).cast("int")))


def shard_directory(rows: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(depth, prefix, shard_bytes, shard_rows)`` of each shard; its hashes begin with ``depth`` bits of ``prefix``.

    ``rows`` is ``(hash long, bytes long)``. A shard exceeds ``max_bytes`` only if no bit can split it: a
    single row above the limit, or rows of one hash. No rows give an empty directory.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    deepest, start, found = min(HASH_BITS, ceil(log2(max(1.0, total / max_bytes))) + 3), 0, []
    waiting = rows
    while True:
        # Rows are summed to the cells of the deepest level once; all levels above add up cells.
        cells = stored(waiting.groupBy(_first_bits("hash", F.lit(deepest)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("hash").alias("low"),
            F.max("hash").alias("high")), "shard-cells")
        levels = cells.select("*", F.explode(F.sequence(F.lit(start), F.lit(deepest))).alias("depth")).select(
            "*", _first_bits("low", F.col("depth")).alias("prefix"))
        sizes = levels.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
            F.min("low").alias("low"), F.max("high").alias("high"))
        fitting = sizes.where((F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high")))
        first = levels.join(fitting.select("depth", "prefix"), ["depth", "prefix"]).groupBy("cell").agg(
            F.min("depth").alias("depth"))
        leaves = stored(fitting.join(levels.join(first, ["cell", "depth"]).select("depth", "prefix").distinct(),
                                     ["depth", "prefix"]).drop("low", "high"), "shard-leaves")
        found.append(leaves)
        open_cells = cells.join(first, "cell", "left_anti").select("cell")
        if deepest == HASH_BITS or open_cells.isEmpty():
            break
        waiting = waiting.withColumn("cell", _first_bits("hash", F.lit(deepest))).join(
            broadcast_if_small(open_cells), "cell", "left_semi").drop("cell")
        start, deepest = deepest + 1, min(HASH_BITS, deepest + 8)
    directory = found[0]
    for leaves in found[1:]:
        directory = directory.union(leaves)
    return directory


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write ``docs`` to ``path``, one folder ``shard=b<bits>`` for each shard, and return the directory.

    The hash covers id and text, so rows that repeat an id spread as well; exact copies of a row stay
    together. Size is that of the text in bytes, 0 if null. The letter
    before the bits keeps readers from taking them for a number. A column of ``docs`` named ``shard`` is left out.
    """
    hashed = F.xxhash64(F.col(id_col), F.col(text_col))
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
    rows = stored(docs.select(hashed.alias("hash"), size.alias("bytes")), "shard-rows")
    directory = shard_directory(rows, max_bytes)
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr(
        f"substring(lpad(bin(prefix), {HASH_BITS}, '0'), {HASH_BITS} + 1 - depth)"))
    names = directory.withColumn("name", F.concat(F.lit("b"), bits))
    kept = [c for c in docs.columns if c.lower() != "shard"]
    dealt = docs.select(F.struct(*kept).alias("row"), hashed.alias("hash"), F.lit(None).cast("string").alias("shard"))
    for (depth,) in names.select("depth").distinct().collect():  # at most one for each bit
        level = names.where(F.col("depth") == depth).select("prefix", F.col("name"))
        dealt = dealt.withColumn("prefix", _first_bits("hash", F.lit(depth))).join(
            broadcast_if_small(level), "prefix", "left").select(
            "row", "hash", F.coalesce("shard", "name").alias("shard"))
    dealt.select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)
    return names.select(F.col("name").alias("shard"), "depth", "shard_bytes", "shard_rows")
