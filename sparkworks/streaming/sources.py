"""Streaming sources with declared schemas.

Files that arrive in a folder are read as a stream; ``max_files_per_trigger`` bounds
each micro-batch. A schema is always given, never inferred, so a malformed new file
cannot change the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkworks.sources.tables import POSTS_SCHEMA, table_path

FILES_PER_BATCH = 1000


def stream_source(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                  max_files_per_trigger: int = FILES_PER_BATCH, file_format: str = "parquet") -> DataFrame:
    """A streaming DataFrame over files matching ``file_glob`` in ``folder``."""
    return (spark.readStream.format(file_format).schema(schema)
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(folder))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store Spark reaches; an error if nothing is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(place).isDirectory()


def post_stream(spark: SparkSession, data_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The post feed as a stream: the table ``posts`` of ``data_dir``, be it one file or a folder of part files.

    With ``file_glob``, the files of that name in ``data_dir`` instead.
    """
    if file_glob is None:
        posts = table_path(data_dir, "posts")
        if _is_folder(spark, posts):
            return stream_source(spark, posts, POSTS_SCHEMA, "*.parquet", max_files_per_trigger)
        file_glob = posts.rpartition("/")[2]
    return stream_source(spark, data_dir, POSTS_SCHEMA, file_glob, max_files_per_trigger)
