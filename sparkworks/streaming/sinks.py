"""Idempotent streaming sinks: one folder per micro-batch, replaced on replay.

``foreachBatch`` may run a batch again after a failure. Each batch writes to
``<table>/batch_id=<n>`` with overwrite, so a replay replaces its own output and
never duplicates it; together with the checkpointed offsets and state this gives
exactly-once results. Reading the table unions the batch folders (partition
discovery supplies ``batch_id``); for upserted tables the newest version of each
key wins.

Jobs that keep one row for each key merge their batches into a stored table instead.
The table remembers the last batch, so a replay changes nothing, and it takes the place
of streaming state: a key can come again after years without being held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from sparkworks.storage import KeyedTable


class BatchTable:
    """A table made of per-batch folders under ``path``."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")

    def writer(self, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        """A ``foreachBatch`` function, optionally transforming each batch first."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(transform(batch, batch_id) if transform else batch, batch_id)
        return write

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every row of every batch, with ``batch_id``; empty before the first batch."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], full)

    def read(self, spark: SparkSession) -> DataFrame:
        """The appended rows of all batches."""
        return self.read_all(spark).drop("batch_id")

    def read_latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """For each key, the row of the latest batch that wrote it."""
        rows = self.read_all(spark)
        values = [c for c in self.schema.fieldNames() if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames())


class MergedTable:
    """A stored table that micro-batches are merged into, each once, by ``combine(stored, new)``.

    It belongs to one stream checkpoint, as it tells batches apart by their numbers.
    """

    def __init__(self, table: KeyedTable, combine: Callable[[DataFrame, DataFrame], DataFrame]):
        self._table, self._combine = table, combine

    def writer(self, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        """A ``foreachBatch`` function, optionally transforming each batch first."""
        def write(batch: DataFrame, batch_id: int) -> None:
            rows = (transform(batch, batch_id) if transform else batch).persist()
            try:
                self._table.merge(rows, self._combine, str(batch_id))
            finally:
                rows.unpersist()
        return write

    def read(self, spark: SparkSession) -> DataFrame:
        """One row for each key, as of the last batch."""
        return self._table.read()


class StreamJob:
    """A configured stream writer, its checkpoint and its sink table.

    ``run_available`` processes everything present and stops (a scheduled,
    incremental run); ``start`` keeps the query running with a processing-time
    trigger. Both resume from the same checkpoint, so the two modes can alternate.
    """

    def __init__(self, writer, checkpoint: str, table: BatchTable | MergedTable, keys: Sequence[str] | None = None):
        self.writer = writer.option("checkpointLocation", checkpoint)
        self.checkpoint = checkpoint
        self.table = table
        self.keys = list(keys) if keys else None
        self.cached: list[DataFrame] = []

    def release(self) -> None:
        """Unpersist lookup data cached for the job's lifetime."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()

    def run_available(self, timeout_s: float | None = None) -> "StreamJob":
        query = self.writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return self

    def start(self, processing_time: str = "10 seconds"):
        """Start the query continuously; returns the running ``StreamingQuery``."""
        return self.writer.trigger(processingTime=processing_time).start()

    def result(self, spark: SparkSession) -> DataFrame:
        """The sink table: newest version per key for upserted tables, else all rows."""
        return self.table.read_latest(spark, self.keys) if self.keys else self.table.read(spark)


def run_available(query_writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start a writer with ``availableNow`` and wait until all present input is processed."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
