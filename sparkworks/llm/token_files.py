"""Token ids of a corpus on disk: small, in id order, and quick to open at one document.

Layout of a token folder, all of it Parquet so that any store Spark reaches will do:

* ``blocks``: one row for up to 512 neighbouring documents. ``frames`` holds their compressed
  ids one behind the other, ``frame_ends`` the offset index into it. Each document is a
  zstandard frame of its own, so a reader decompresses one document, not its block.
* ``dictionary``: the dictionary that all frames share, with its hash. Short documents, whose
  frames have little history of their own, gain most from it. Each block names the hash.
* ``shards``: documents and tokens before each shard, for positions in the whole corpus.

Ids are two bytes wide on disk where the vocabulary allows it, four otherwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.tokenizing import ID_BYTES, encoder_for
from sparkworks.operators.sizing import partitions_for

DICTIONARY_BYTES = 112_640
SAMPLE_DOCUMENTS = 1_000  # documents that the dictionary is trained on
SAMPLE_BYTES = 8_192  # of each of them, from the middle
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 8 << 20
LEVEL = 3

_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("tokens_before", pa.int64()), ("n_tokens", pa.int64()), ("id_width", pa.int32()),
    ("dictionary_hash", pa.string()), ("ids", pa.list_(pa.int64())),
    ("token_counts", pa.list_(pa.int64())), ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary())])
_BLOCKS_DDL = ("shard int, first_id long, last_id long, tokens_before long, n_tokens long, id_width int, "
               "dictionary_hash string, ids array<long>, token_counts array<long>, frame_ends array<long>, "
               "frames binary")
_DOCUMENTS_DDL = "shard int, id long, start_in_shard long, n_tokens long, tokens binary"


def _packed(encoder, text: str | None, end_id: int) -> np.ndarray:
    return np.frombuffer(encoder.encode(text) + end_id.to_bytes(ID_BYTES, "little"), dtype="<u4")


def _width(tokenizer_file: str, end_id: int) -> int:
    return 2 if max(encoder_for(tokenizer_file).vocabulary_size, end_id + 1) <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, end_id: int,
                     sample_documents: int = SAMPLE_DOCUMENTS) -> bytes:
    """A dictionary from the serialized ids of ``sample_documents`` documents, chosen by id hash.

    Too few or too short documents for training give their own bytes as the dictionary, or none.
    """
    import zstandard
    chosen = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_documents).select("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        width = _width(tokenizer_file, end_id)
        for batch in batches:
            out = []
            for text in batch.column(0):
                data = _packed(encoder, text.as_py(), end_id).astype(f"<u{width}").tobytes()
                middle = max(0, len(data) - SAMPLE_BYTES) // 2 // width * width
                out.append(data[middle:middle + SAMPLE_BYTES])
            yield pa.record_batch([pa.array(out, pa.binary())], ["sample"])

    samples = [bytes(r[0]) for r in chosen.mapInArrow(encode, "sample binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path`` in id order.

    A null text is an empty one, an empty table gives empty files, rows that share an id all stay,
    and a null id comes first. Other columns play no part. ``path`` must not exist.
    """
    import zstandard
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, id_col, text_col, tokenizer_file, end_id)
    name = _hash(dictionary)
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)  # at most DICTIONARY_BYTES

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        width = _width(tokenizer_file, end_id)
        compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        shard, before = TaskContext.get().partitionId(), 0
        ids, counts, ends, frames = [], [], [], bytearray()

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = [shard, known[0] if known else None, known[-1] if known else None, before, sum(counts), width,
                   name, ids, counts, ends, bytes(frames)]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                tokens = _packed(encoder, text.as_py(), end_id)
                frames += compressor.compress(tokens.astype(f"<u{width}").tobytes())
                ids.append(doc_id.as_py())
                counts.append(len(tokens))
                ends.append(len(frames))
                if len(ids) >= BLOCK_DOCUMENTS or len(frames) >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    ids, counts, ends, frames = [], [], [], bytearray()
        if ids:
            yield block()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(partitions_for(docs, text_col), "id").sortWithinPartitions("id")
     .mapInArrow(blocks, _BLOCKS_DDL).write.parquet(f"{path}/blocks"))
    totals = (spark.read.schema(_BLOCKS_DDL).parquet(f"{path}/blocks").groupBy("shard")
              .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.size("ids")).alias("n_documents")))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    totals.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
                  F.coalesce(F.sum("n_documents").over(earlier), F.lit(0)).alias("documents_before")) \
        .write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, ids: list[int] | None = None) -> DataFrame:
    """``(id, start, n_tokens, tokens)`` of every document, or of those named in ``ids``.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds little-endian
    unsigned 32-bit ids. With ``ids``, Parquet statistics skip blocks outside their range and only
    the frames asked for are decompressed.
    """
    import zstandard
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    name, shared = _hash(dictionary), spark.sparkContext.broadcast(dictionary)
    wanted = None if ids is None else set(ids)
    blocks = spark.read.schema(_BLOCKS_DDL).parquet(f"{path}/blocks")
    if ids is not None:
        blocks = blocks.where((F.col("last_id") >= min(ids, default=0)) & (F.col("first_id") <= max(ids, default=-1)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        for batch in batches:
            for block in range(batch.num_rows):
                row = {f: batch.column(f)[block] for f in batch.schema.names}
                if row["dictionary_hash"].as_py() != name:
                    raise ValueError(f"a block of {path} was written with another dictionary than {name}")
                frames, width = memoryview(row["frames"].as_buffer()), row["id_width"].as_py()
                start, a, out = row["tokens_before"].as_py(), 0, []
                for doc_id, count, end in zip(*(row[f].as_py() for f in ("ids", "token_counts", "frame_ends"))):
                    if wanted is None or doc_id in wanted:
                        tokens = np.frombuffer(reader.decompress(frames[a:end]), dtype=f"<u{width}")
                        out.append((row["shard"].as_py(), doc_id, start, count, tokens.astype("<u4").tobytes()))
                    start, a = start + count, end
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = list(zip(*out)) or [()] * len(kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["shard", "id", "start_in_shard", "n_tokens", "tokens"])

    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))  # one row for each file part
    return blocks.mapInArrow(documents, _DOCUMENTS_DDL).join(shards, "shard").select(
        "id", (F.col("tokens_before") + F.col("start_in_shard")).alias("start"), "n_tokens", "tokens")

