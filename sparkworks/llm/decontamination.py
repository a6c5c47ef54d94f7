"""Benchmark passages in training documents, found even if some of their words were changed.

A run of words counts as an overlap if at least 11 of 13 neighbouring words (more than 0.8 of them) are
those of a benchmark item, in the same places. Spaced seeds find the places to compare: a mask takes
six of up to nine neighbouring words and ignores the others, so a changed word at an ignored position
does no harm. Wherever two words in a run of 13 are changed, one of the two masks still fits somewhere
in it; the tests try every pair. Seeds of documents and items meet in a join on their hashes, and each hit
is verified word by word along the item.

Items of fewer than 11 words leave no room for changes: they overlap where all of their words stand in a row.

Words are runs of letters and digits in lower case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.rows import row_key, without_rows
from sparkworks.llm.storage import stored
from sparkworks.operators.sizing import broadcast_if_small

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
RUN_WORDS = 13
MIN_EQUAL = 11


def _word_hashes(text: str) -> Column:
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, masks: Sequence[Sequence[int]] = MASKS) -> DataFrame:
    """Each position of ``words`` with the hash of every mask laid there; other columns stay.

    The array is padded, so a mask also fits at the end of a text; what it reads there is null.
    """
    span = 1 + max(map(max, masks))
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - k, F.lit(0))).alias(f"w{k}") for k in range(span)]
    others = [c for c in rows.columns if c != "words"]
    laid = rows.select(*others, F.posexplode(F.arrays_zip(*shifted)).alias("position", "seed"))
    return laid.select(*others, "position", *[
        F.xxhash64(*[F.col(f"seed.w{k}") for k in mask]).alias(f"mask{n}") for n, mask in enumerate(masks)])


def _whole_items(words: DataFrame, items: DataFrame) -> DataFrame:
    """The overlaps of ``(id, words)`` with short items, of which every word must stand in its place."""
    sizes = [r[0] for r in items.select(F.size("item_hashes")).distinct().collect()]
    runs = F.explode(F.array(*[F.struct(F.lit(size).alias("n_words"), F.col(f"mask{n}").alias("hash"))
                               for n, size in enumerate(sizes)])).alias("run")
    whole = items.select("item", F.struct(F.size("item_hashes").alias("n_words"), F.xxhash64(*[
        F.get("item_hashes", F.lit(k)) for k in range(MIN_EQUAL - 1)]).alias("hash")).alias("run"))
    n_words = F.col("run.n_words")
    return _seeds(words, [range(size) for size in sizes]).select("id", "position", runs).join(
        broadcast_if_small(whole), "run").select("id", "item", n_words.alias("equal_words"), n_words.alias("item_words"),
                                                 F.col("position").alias("first_word"), n_words.alias("n_words"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item, equal_words, item_words, first_word, n_words)`` of each overlap of a document and an item.

    ``equal_words`` of the item's ``item_words`` stand in the document at the places where they should;
    the compared stretch is the document's ``n_words`` words from ``first_word``. An item that stands in a
    document twice gives two rows. Items of fewer than 13 words must match in at least 11 of them, those
    of fewer than 11 in all. Items of equal text are one, under the smallest id. Null and empty texts overlap
    nothing; rows without an id are not reported.
    """
    known_items = stored(benchmark.select(F.col(item_col).alias("item"), _word_hashes(item_text_col).alias("item_hashes"))
                         .where(F.size("item_hashes") > 0).groupBy("item_hashes").agg(F.min("item").alias("item")),
                         "benchmark-items")
    items, short = known_items.where(F.size("item_hashes") >= MIN_EQUAL), known_items.where(F.size("item_hashes") < MIN_EQUAL)
    item_seeds = stored(_seeds(items.select("item", F.col("item_hashes").alias("words"))), "benchmark-seeds")
    words = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = words.select("id", _word_hashes("text").alias("words"))
    laid = _seeds(hashed)
    for n in range(len(MASKS)):
        known = item_seeds.select(f"mask{n}").distinct().withColumn(f"hit{n}", F.lit(True))
        laid = laid.join(broadcast_if_small(known), f"mask{n}", "left")
    hits = laid.where(F.coalesce(*[f"hit{n}" for n in range(len(MASKS))]))
    by_mask = lambda rows: F.explode(F.array(*[
        F.struct(F.lit(n).alias("mask"), F.col(f"mask{n}").alias("hash")) for n in range(len(MASKS))])).alias("seed")
    found = hits.select("id", "position", by_mask(hits))
    sought = item_seeds.select("item", F.col("position").alias("item_position"), by_mask(item_seeds))
    lines = stored(found.join(broadcast_if_small(sought), "seed").select(
        "id", "item", (F.col("position") - F.col("item_position")).alias("shift")).distinct(), "benchmark-hits")

    in_docs = words.join(broadcast_if_small(lines.groupBy("id").agg(
        F.collect_list(F.struct("item", "shift")).alias("lines"))), "id")
    compared = in_docs.select("id", _word_hashes("text").alias("words"), "lines").select(
        "id", "words", F.explode("lines").alias("line")).select("id", "words", "line.item", "line.shift").join(
        broadcast_if_small(items), "item")
    first = F.greatest(F.col("shift"), F.lit(0))
    past = F.least(F.col("shift") + F.size("item_hashes"), F.size("words"))
    stretch = compared.select(
        "id", "item", F.size("item_hashes").alias("item_words"), first.alias("first_word"), (past - first).alias("n_words"),
        F.zip_with(F.slice("words", first + 1, past - first),
                   F.slice("item_hashes", first - F.col("shift") + 1, past - first),
                   lambda a, b: (a == b).cast("int")).alias("equal"))
    total = lambda bits: F.aggregate(bits, F.lit(0), lambda a, b: a + b)
    runs = F.sequence(F.lit(1), F.greatest(F.size("equal") - RUN_WORDS + 1, F.lit(1)))
    overlaps = stretch.where(F.exists(runs, lambda k: total(F.slice("equal", k, RUN_WORDS)) >= MIN_EQUAL)).select(
        "id", "item", total("equal").alias("equal_words"), "item_words", "first_word", "n_words")
    return overlaps if short.isEmpty() else overlaps.union(_whole_items(hashed, short))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without those that overlap a benchmark item; rows without an id stay, and so do others that only share an id."""
    keyed = docs.where(F.col(id_col).isNotNull()).select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = benchmark_overlaps(keyed, benchmark, "row", "text", item_col, item_text_col)
    dropped = stored(found.select(F.col("id").alias("row")).distinct(), "contaminated")
    return without_rows(docs, dropped, id_col, text_col)
