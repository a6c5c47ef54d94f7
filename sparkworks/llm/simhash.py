"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit shingle hash, set where most shingles of the
text have it set. Texts that differ in few shingles have fingerprints that differ in few bits.

Fingerprints within ``max_distance`` bits are found by meeting in the middle: each one emits all
variants within half that distance, and two fingerprints are linked if they share a variant. So many
variants around a point are few (65 at half a distance of one), hence no group can grow with the
data, however many copies a text has: copies share a fingerprint and are collapsed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.llm.storage import stored
from sparkworks.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_CHUNK = 1 << 15  # shingles whose bits are counted together


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words
    than a shingle is one shingle.
    """
    import xxhash
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), _CHUNK):
        part = hashes[k:k + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(signs, pa.int64())], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "id long, fingerprint long")


def _flips(bits: int) -> list[int]:
    """Every signed 64-bit mask with at most ``bits`` bits set."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprints(signed: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(src, dst)`` links that join all ids whose distinct ``fingerprint`` values lie close.

    ``signed`` has one row ``(id, fingerprint)`` for each fingerprint. All members of a variant's group
    lie within ``max_distance`` of each other, so links to the smallest one are enough.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: variants reach half of it from either side")
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in _flips(max_distance // 2)]))
    variants = signed.select("id", "fingerprint", masks.alias("mask")).select(
        "id", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint")
    group = Window.partitionBy("variant")
    first = F.min(F.struct("id", "fingerprint")).over(group)
    return (variants.withColumn("first", first)
            .where((F.col("id") != F.col("first.id"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= max_distance))
            .select(F.col("id").alias("src"), F.col("first.id").alias("dst")).distinct())


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id, fingerprint, component_id)``: every row with the smallest id it is linked to.

    Links pass on: two documents share a component if a chain of close fingerprints leads from one to
    the other. Null, empty and blank texts have fingerprint 0 and are linked like any others; repeated
    rows come out as often as they go in; a row without an id gets the component of its fingerprint,
    null if only such rows have it.
    """
    signed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    known = distinct.where(F.col("id").isNotNull())
    links = stored(near_fingerprints(known, max_distance), "fingerprint-links")
    groups = connected_components(known.select("id"), links)
    labels = distinct.join(groups, "id", "left").select("fingerprint", F.col("component").alias("component_id"))
    return signed.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without those that are not the smallest id of their component.

    Rows without an id stay, and so do all rows that repeat the id of one that stays.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_distance)
    dropped = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
