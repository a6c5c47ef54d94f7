"""The operators of this package on whole tables, each a function of a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import (
    decontamination, divergence, graph_search, html_text, line_dedup, packing, quality, sharding, simhash, token_files,
    vector_search, whitening)
from sparkworks.session import scratch_path
from sparkworks.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
ACCEPTED_SCORE = 0.3


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, and what each document reads back as."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training windows of 1,024 tokens, a row for each piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=0)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MB of text, and where each document lies."""
    path = scratch_path(spark, "shards")
    directory = sharding.write_shards(read_table(spark, data_dir, "documents"), path)
    return spark.read.parquet(path).join(F.broadcast(directory), "shard").select("doc_id", "shard", "depth", "shard_bytes", "shard_rows")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and component of every document."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth one, by inner product of integer components."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.integer_components("embedding", 256).alias("vector"))
    best = vector_search.top_k_inner_product(vectors.where(F.col("id") % 50 == 0), vectors, k=5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _held_out(doc_id: str) -> F.Column:
    """A fifth of all documents, whose labels nothing is learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled good, without the held-out part."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~_held_out("doc_id")).select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled good ones outside the held-out part."""
    scores = quality.quality_scores(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return scores.select(F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    found = decontamination.benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each group of like lines kept once."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def source_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of all sources of a language lie apart, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors for every twentieth one, by a search on pruned graphs."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = graph_search.nearest_neighbours(vectors.where(F.col("id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest uncorrelated components of every vector, from whole 1024ths."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.transform(
        vector_search.integer_components("embedding", 1024), lambda x: x + 100_000).alias("vector"))
    return whitening.whiten(vectors).select(
        F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        "explained", "identity_error")
