"""Tables that jobs write: intermediate ones of a single job, and keyed ones that later runs merge into."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.session import scratch_path

BUCKETS = 16
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and its path there."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet and delete the shuffle files of doing so at once.

    Otherwise they stay until the driver collects garbage, and jobs of many steps fill the disks with them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_DELETE_SHUFFLES, "false")
    conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DELETE_SHUFFLES, before)


class JobTables:
    """Tables that one job writes for itself, and deletes once their successors are written.

    Each is computed once and survives the loss of an executor, unlike a cached one.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to a new folder and read back."""
        path = scratch_path(self._spark, name)
        write_table(df, path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = table, path
        return table

    def replace(self, df: DataFrame, name: str, *old: DataFrame) -> DataFrame:
        """``df`` stored, after which the ``old`` tables that it was made from are deleted."""
        table = self.store(df, name)
        self.drop(*old)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object has stored; nothing may read them afterwards."""
        for table in tables:
            files, path = _located(self._spark, self._paths.pop(id(table))[1])
            files.delete(path, True)


class KeyedTable:
    """A stored table with one row for each key, which batches are merged into.

    Rows lie in buckets by the hash of their key, or by ``bucket``, a whole number made from the key that groups
    rows which change together. A merge writes only the buckets that it touches anew. A
    manifest lists the current folder of each bucket and the batches merged so far; it is one small file that
    appears at once. A run that stops half-way thus leaves the table as it was, and a batch that comes again under
    its name changes nothing, as long as it is among the last ``remembered`` ones (by default, all are remembered).
    One run may merge at a time; any number may read.

    ``append`` stores a batch beside the rows of its buckets, so that it costs no more than the batch. Until ``settle``
    or a merge puts them together, a key has a row for each batch that was appended.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: list[str], buckets: int = BUCKETS,
                 bucket: Column | None = None, remembered: int | None = None):
        self._spark, self._path, self._schema, self._keys = spark, path.rstrip("/"), schema, keys
        self._own: set[str] = set()  # folders that this object has written
        self._version, self._folders, self._reports = 0, {}, {}
        files, manifests = _located(spark, f"{self._path}/manifests/*/_SUCCESS")
        versions = [int(found.getPath().getParent().getName()) for found in files.globStatus(manifests) or ()]
        self._buckets, self._bucket, self._remembered = buckets, bucket, remembered
        if versions:
            self._version = max(versions)
            manifest = json.loads(spark.read.text(f"{self._path}/manifests/{self._version}").first()[0])
            self._reports, self._buckets = manifest["reports"], manifest["buckets"]
            self._folders = {b: [found] if isinstance(found, str) else found for b, found in manifest["folders"].items()}

    @property
    def reports(self) -> dict[str, dict]:
        """What was noted of each named batch, in the order of merging."""
        return dict(self._reports)

    def _rows(self, buckets: list[str]) -> DataFrame:
        folders = [f"{self._path}/{folder}/bucket={b}" for b in buckets for folder in self._folders.get(b, ())]
        return self._spark.read.schema(self._schema).parquet(*folders) if folders else self._spark.createDataFrame([], self._schema)

    @property
    def unsettled(self) -> list[str]:
        """The buckets in which a key may have several rows."""
        return sorted(b for b, folders in self._folders.items() if len(folders) > 1)

    def read(self) -> DataFrame:
        """The rows of the last merge. Read again after another merge, which deletes what it replaces."""
        return self._rows(sorted(self._folders))

    def _bucket_of_row(self) -> Column:
        by_hash = F.pmod(F.xxhash64(*self._keys), F.lit(self._buckets))
        return (by_hash if self._bucket is None else F.coalesce(self._bucket, F.lit(0))).alias("bucket")

    def _write(self, rows: DataFrame) -> str:
        """Write ``rows`` by bucket to a new folder and return its name."""
        folder = f"data/{self._version + 1}-{uuid.uuid4().hex[:8]}"
        rows.select("*", self._bucket_of_row()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self._path}/{folder}")
        return folder

    def _publish(self) -> None:
        """Make the present folders and reports those of the table."""
        self._version += 1
        manifest = json.dumps({"buckets": self._buckets, "folders": self._folders, "reports": self._reports})
        self._spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.text(f"{self._path}/manifests/{self._version}")

    def _replace(self, folder: str, buckets: list[str]) -> set[str]:
        """Let ``folder`` hold these buckets; returns the folders that held them before."""
        replaced = {f"{old}/bucket={b}" for b in buckets for old in self._folders.get(b, ())}
        self._folders |= {b: [folder] for b in buckets}
        return replaced

    def _delete_own(self, replaced: set[str]) -> None:
        for old in replaced & self._own:
            files, path = _located(self._spark, f"{self._path}/{old}")
            files.delete(path, True)

    def append(self, rows: DataFrame, batch: str, report: dict) -> bool:
        """Store ``rows``, one for each key, beside those of the table; False if ``batch`` was merged before."""
        if batch in self._reports:
            return False
        folder = self._write(rows)
        files, path = _located(self._spark, f"{self._path}/{folder}")
        names = [found.getPath().getName() for found in files.listStatus(path) if found.isDirectory()]
        for b in (name.removeprefix("bucket=") for name in names if name.startswith("bucket=")):
            self._folders[b] = [*self._folders.get(b, ()), folder]
            self._own.add(f"{folder}/bucket={b}")
        self._reports[batch] = report
        self._publish()
        return True

    def settle(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Put together what was appended: ``combine`` makes one row for each key from all of its rows."""
        if buckets := self.unsettled:
            folder = self._write(combine(self._rows(buckets)))
            replaced = self._replace(folder, buckets)
            self._publish()
            self._own |= {f"{folder}/bucket={b}" for b in buckets}
            self._delete_own(replaced)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], batch: str | None = None,
              notes: Callable[[DataFrame], dict] = lambda merged: {}) -> bool:
        """Replace the rows of all touched buckets by ``combine(stored, rows)``; False if ``batch`` was merged before.

        ``notes`` makes the report of the batch from the new rows of these buckets; it is kept in the same step.
        """
        if batch in self._reports:
            return False
        touched = sorted(str(r[0]) for r in rows.select(self._bucket_of_row()).distinct().collect())  # one small number for each bucket
        folder = self._write(combine(self._rows(touched), rows))
        replaced = self._replace(folder, touched)
        if batch is not None:
            self._reports[batch] = notes(self._rows(touched))
            if self._remembered:
                self._reports = dict(list(self._reports.items())[-self._remembered:])
        self._publish()
        self._own |= {f"{folder}/bucket={b}" for b in touched}
        self._delete_own(replaced)
        return True
