"""How far the vocabularies of sources in one language lie apart, and which words set a source apart.

Each group of documents, a language and a source, gives every common term of its language a share in
billionths, smoothed so that none is zero. The divergence of two groups is the sum over all terms of
``(p - q)^2 / (p + q)``, each rounded down, with ``p`` and ``q`` their shares (a symmetric chi-square distance).
All of it is whole numbers, so the result does not depend on the order of the work.

The shares of a language are a matrix of groups by terms. Tasks own cells of a cube: a block of groups, another
block of groups, and a block of terms. Each gets the two slices of the matrix that meet there, and works
out the divergence of its pairs over its terms; a sum along the term axis completes them. A cell has the same
size whatever the number of groups, terms and documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.sizing import partitions_for
from sparkworks.storage import JobTables

MIN_DOCUMENTS = 10  # of a language, that a term must stand in
TOP_TERMS = 10
UNIT = 1_000_000_000  # parts that shares are counted in
GROUP_BLOCK = 64
TERM_BLOCK = 8_192

# ASCII letters become lower case, other ASCII characters spaces; bytes of other characters stay.
_LETTERS = bytes(b | 0x20 if chr(b).isalpha() and b < 128 else b if b > 127 else 0x20 for b in range(256))

_COUNTS_DDL = "lang string, source string, term string, n long, documents long"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The terms of all ``texts`` in order, and the place of the text that each stands in."""
    letters = np.frombuffer(b" ".join([t.as_buffer() for t in texts] + [b""]).translate(_LETTERS), np.uint8)
    inside = letters != ord(" ")
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum(np.append(0, lengths), dtype=np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters[inside]))
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, text_ends), prepend=0)), terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, summed over a batch."""
    for batch in batches:
        text, terms = _words(batch.column(2))
        by_text = pa.table({"text": text, "term": terms}).group_by(["text", "term"]).aggregate([([], "count_all")])
        groups = {name: batch.column(k).take(by_text["text"].combine_chunks()) for k, name in enumerate(("lang", "source"))}
        counts = pa.table(groups | {"term": by_text["term"], "n": by_text["count_all"]}).group_by(
            ["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
        yield from counts.rename_columns(["lang", "source", "term", "n", "documents"]).to_batches()


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(lang, source, term, n, documents)``: how often, and in how many documents, a group has each term.

    Terms are runs of ASCII letters, in lower case, and of characters outside ASCII. Null counts as the empty
    string in all three columns.
    """
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    # Documents of a group come together, so that a task counts few groups; large groups spread over many tasks.
    gathered = known.repartitionByRange(partitions_for(known, "text"), "lang", "source", F.xxhash64("text"))
    return gathered.mapInArrow(_count_terms, _COUNTS_DDL).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, in whole parts of ``UNIT``."""
    exact = lambda c: c.cast("decimal(20,0)")
    return 1 + F.floor(exact(n + 2) * F.lit(UNIT).cast("decimal(10,0)") / exact(total + 2 * terms)).cast("long")


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _cell(rows: pa.Table) -> pa.Table:
    """Divergence over one block of terms, of each pair of groups from the two blocks of a cell."""
    rows = rows.sort_by("source")  # so that a pair has the same order in every cell
    side, other = rows["block"].to_numpy(), rows["a"][0].as_py()
    width = rows["width"][0].as_py()
    shares = np.repeat(rows["absent"].to_numpy()[:, None], width, axis=1)
    for share, places, values in zip(shares, rows["places"], rows["shares"]):
        share[places.values.to_numpy()] = values.values.to_numpy()
    names, left = rows["source"].to_pylist(), np.flatnonzero(side == other)
    within = rows["a"][0] == rows["b"][0]
    right = left if within else np.flatnonzero(side != other)
    found = []
    for k, one in enumerate(left):
        others = right[k + 1:] if within else right
        found += zip([names[one]] * len(others), [names[o] for o in others],
                     _distance(shares[one], shares[others]).sum(axis=1).tolist())
    columns = list(zip(*found)) or [[], [], []]
    return pa.table([pa.array([rows["lang"][0].as_py()] * len(found), pa.string()), pa.array(columns[0], pa.string()),
                     pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["lang", "source", "item", "value"])


def _pair_divergence(shares: DataFrame, groups: DataFrame, blocks: DataFrame, group_block: int) -> DataFrame:
    """``(lang, source, item, value)`` of every two groups of a language, each once."""
    slices = shares.groupBy("lang", "source", "term_block").agg(
        F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
    # Every group has a slice in every block: a term that it lacks still has a share.
    slices = groups.join(blocks, "lang").join(slices, ["lang", "source", "term_block"], "left").select(
        "lang", "source", "term_block", "width", "absent", "block", "group_blocks",
        *[F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in ("places", "shares")])
    partner = F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1))
    cells = slices.withColumn("partner", partner).withColumn("a", F.least("block", "partner")).withColumn(
        "b", F.greatest("block", "partner"))
    return cells.groupBy("lang", "a", "b", "term_block").applyInArrow(
        _cell, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, group_block: int = GROUP_BLOCK,
                      term_block: int = TERM_BLOCK) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    * ``part`` "pair": ``item`` is another source of the language, ``value`` the divergence from it. All of them.
    * ``part`` "term": ``item`` is a term that the source uses more than its language does, ``value`` how far the two
      shares lie apart. The ``top_terms`` of the largest values.

    Ranks count from 1 by falling value, ties by item. Only terms in at least ``min_documents`` documents of a
    language count. Null is the empty string in all columns; repeated rows count each; a source without any
    text is compared like others, and in a language without common terms all divergences are 0; an empty table gives
    no rows. Columns of other names play no part.
    """
    tables = JobTables(docs.sparkSession)
    counts = tables.store(term_counts(docs, lang_col, source_col, text_col), "term-counts")
    common = tables.store(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                          .where(F.col("documents") >= min_documents).drop("documents"), "common-terms")

    sources = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                          F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")).distinct()
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    langs = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / group_block).cast("int").alias("group_blocks")).join(
        langs, "lang", "left").fillna(0)
    langs = tables.store(langs.withColumn("term_blocks", F.greatest(F.ceil(F.col("terms") / term_block), F.lit(1)).cast("int")),
                         "languages")
    place = Window.partitionBy("lang", "term_block").orderBy("term")
    placed = tables.store(common.join(langs, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks").cast("int"))
                          .select("lang", "term", "term_block", (F.row_number().over(place) - 1).cast("long").alias("place"),
                                  _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "placed-terms")
    used = tables.store(counts.select("lang", "source", "term", "n").join(placed, ["lang", "term"]), "used-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = tables.store(
        sources.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang").select(
            "lang", "source", "total", "terms", "group_blocks", F.pmod(F.xxhash64("source"), "group_blocks").cast("int").alias("block"),
            F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0).alias("absent")),
        "groups")
    shares = used.join(groups.select("lang", "source", "total", "terms"), ["lang", "source"]).withColumn(
        "p", _share(F.col("n"), F.col("total"), F.col("terms")))

    sizes = placed.groupBy("lang", "term_block").agg(F.count(F.lit(1)).alias("width"))
    blocks = langs.select("lang", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block")).join(
        sizes, ["lang", "term_block"], "left").fillna(0)
    pairs = _pair_divergence(shares, groups, blocks, group_block)
    both_ways = pairs.union(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    telling = shares.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(order).alias("rank"))
    return ranked(both_ways, "pair").union(ranked(telling, "term").where(F.col("rank") <= top_terms))
