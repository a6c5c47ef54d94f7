"""Lines that repeat across a corpus, copied exactly or with small changes, kept once.

A line is compared by its character shingles: the eight characters from the start of each word, in lower
case, so that a changed word spoils only its own shingle and that of a short word before it. Longer words have more starts inside, so that every character counts: links at each of their parts,
text in scripts without spaces at each character. A link thus weighs about as much as other text of its
length. Two lines are alike if their sets of shingles have a Jaccard similarity of 0.8 or more.

* Signature: the five smallest shingle hashes of a line (bottom-k MinHash).
* Bands: every three out of the five. Lines as alike as 0.8 have nine in ten shingles in common, and share three of
  the five in 99 of 100 cases. In each band a line is compared with the first and with the three before it, ordered by
  signature, so bands of up to five lines are compared in full.
* Crowded bands: a passage that many lines share puts them all in the same few bands. The lines of larger
  bands are therefore also matched by their rarest shingles. Lines that are alike must share one of
  those, so none is missed, while a common passage brings no lines together. Lines that are linked already
  are not compared again, so many copies of one line stay cheap.
* Verification: exact Jaccard similarity of the whole sets.
* Components of verified links keep their first line, by document id and place.

Equal lines are told by a 64-bit hash and count as one from the start, so a line that stands in a third
of all documents is one row in every later step.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.llm.rows import row_key
from sparkworks.operators.graph import connected_components
from sparkworks.operators.sizing import broadcast_if_small
from sparkworks.storage import JobTables

SHINGLE_CHARACTERS = 8
MIN_SIMILARITY = 0.8
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split())
# What a shingle starts at, none longer than a shingle: a word or a part of one with marks behind it, a character of a
# script without spaces, or other characters.
PIECE = (rf"[0-9a-zÀ-ɏ]{{1,{SHINGLE_CHARACTERS}}}+[!-/:-@\[-`{{-~]{{0,2}}+|[{UNSPACED}]|\S{{1,{SHINGLE_CHARACTERS}}}+")
SIGNATURE = 5
BAND = 3  # shingles of a signature that alike lines must share
MAX_FREQUENT_LINES = 1_000  # lines that hold more than a thousandth of all places each
BAND_PARTS = 2  # the bands are compared in so many parts, one after another, as they take more room than the texts
NEIGHBOURS = 3  # lines before it in a band that a line is compared with, besides the first
ROUNDING = 1e-6  # leeway where sizes are compared before the exact similarity is known


def _shingles(line: Column) -> Column:
    starts = F.regexp_extract_all(F.lower(line), F.lit(rf"(?=(\S.{{0,{SHINGLE_CHARACTERS - 1}}}))(?:{PIECE})"), F.lit(1))
    return F.array_distinct(F.transform(starts, lambda s: F.xxhash64(s)))


def _bands(signature: str) -> Column:
    """The hash of each three out of the signature, or of all shingles of a line that has fewer."""
    at = lambda k: F.get(F.col(signature), F.lit(k))
    threes = [F.when(at(k[2]).isNotNull(), F.xxhash64(*map(at, k))) for k in combinations(range(SIGNATURE), BAND)]
    few = F.when(F.size(signature) < BAND, F.xxhash64(signature))
    return F.filter(F.array(few, *threes), lambda h: h.isNotNull())


def _ordered(pairs: DataFrame) -> DataFrame:
    """``(line, other)`` as ``(src, dst)``, the larger hash first."""
    return pairs.select(F.greatest("line", "other").alias("src"), F.least("line", "other").alias("dst"))


def _components(links: DataFrame) -> DataFrame:
    """``(line, component)`` of every line that has a link."""
    linked = links.select(F.col("src").alias("line")).union(links.select("dst")).distinct()
    return connected_components(linked, links, "line")


def _verified(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Those of the ``(src, dst)`` pairs whose shingles in ``sets`` are alike."""
    of = lambda end: sets.select(F.col("line").alias(end), F.col("shingles").alias(f"{end}_shingles"))
    shared = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    either = F.size("src_shingles") + F.size("dst_shingles") - shared
    return pairs.join(of("src"), "src").join(of("dst"), "dst").where(shared >= min_similarity * either).select("src", "dst")


def _rare_shingles(sets: DataFrame, min_similarity: float) -> DataFrame:
    """``(line, n, left, shingle)``: the rarest of each line's ``n`` shingles, ``left`` being those from there on.

    They are so many that two alike lines share one of them at least: with shingles ordered from rare to common,
    the first that both have must leave each line enough for the overlap they need.
    """
    each = sets.dropDuplicates(["line"]).select("line", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("lines"))
    ranked = each.join(common, "shingle").groupBy("line", "n").agg(
        F.sort_array(F.collect_list(F.struct("lines", "shingle"))).alias("ranked"))
    spare = F.floor(F.col("n") * (1 - min_similarity) + ROUNDING).cast("int")
    return ranked.select("line", "n", F.posexplode(F.slice("ranked", F.lit(1), spare + 1)).alias("at", "rank")).where(
        "rank.lines > 1").select("line", "n", (F.col("n") - F.col("at")).alias("left"), F.col("rank.shingle").alias("shingle"))


def _of_mixed_shingles(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """``rare`` with each line's component, where a shingle has lines of several; ``stray`` if not of its most common one."""
    known = rare.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    mixed = known.groupBy("shingle").agg(F.mode("component").alias("main"), F.min("component").alias("least"),
                                         F.max("component").alias("most")).where("least < most").select("shingle", "main")
    return known.join(mixed, "shingle").withColumn("stray", F.col("component") != F.col("main")).drop("main")


def _near_pairs(mixed: DataFrame) -> DataFrame:
    """``(src, dst)``: lines of different components that stand next to each other under a shingle."""
    under = Window.partitionBy("shingle").orderBy(F.xxhash64("line", "shingle"))
    before = F.array(*[F.lag(F.struct("line", "component"), k).over(under) for k in range(1, NEIGHBOURS + 1)])
    near = mixed.select("line", "component", before.alias("near")).select("line", "component", F.explode("near").alias("near"))
    return _ordered(near.where(F.col("component") != F.col("near.component")).select(
        "line", F.col("near.line").alias("other"))).distinct()


def _all_pairs(mixed: DataFrame, min_similarity: float) -> DataFrame:
    """``(src, dst)``: every pair of lines of different components that may be alike.

    Under each shingle, the lines outside its most common component are joined with all, not all with all.
    """
    part = min_similarity / (1 + min_similarity)  # of both sizes together, that alike lines share at least
    a, b = mixed.where(F.col("left") + ROUNDING >= 2 * part * F.col("n")).alias("a"), mixed.alias("b")
    alike = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
             & (F.struct("a.n", "a.line") < F.struct("b.n", "b.line"))
             & (F.least("a.left", "b.left") + ROUNDING >= part * (F.col("a.n") + F.col("b.n"))))
    met = lambda a, b: a.join(b, alike).select("a.line", F.col("b.line").alias("other"))
    return _ordered(met(a.where("stray"), b).union(met(a.where("not stray"), b.where("stray")))).distinct()


def _joined(tables: JobTables, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with those joined that ``links`` lead between; only these links are followed, not the older ones."""
    of = lambda end: groups.select(F.col("line").alias(end), F.col("component").alias(f"{end}_component"))
    between = tables.store(links.join(of("src"), "src", "left").join(of("dst"), "dst", "left").select(
        *[F.coalesce(f"{end}_component", end).alias(end) for end in ("src", "dst")]), "group-links")
    joined = _components(between).select(F.col("line").alias("component"), F.col("component").alias("joined"))
    alone = links.select(F.col("src").alias("line")).union(links.select("dst")).distinct().join(groups, "line", "left_anti")
    every = groups.select("line", "component").union(alone.select("line", F.col("line").alias("component")))
    return tables.replace(every.join(joined, "component", "left").select(
        "line", F.coalesce("joined", "component").alias("component")), "line-groups", between, groups)


def _link_crowded(tables: JobTables, sets: DataFrame, groups: DataFrame, min_similarity: float) -> DataFrame:
    """``groups`` with those joined that have alike lines in ``sets``.

    Neighbours come first: they link most copies, so that few pairs are left for the full comparison.
    """
    rare = tables.store(_rare_shingles(sets, min_similarity), "rare-shingles")
    for pairs_of in (_near_pairs, lambda mixed: _all_pairs(mixed, min_similarity)):
        mixed = tables.store(_of_mixed_shingles(rare, groups), "mixed-shingles")
        pairs = tables.replace(pairs_of(mixed), "unlinked-pairs", mixed)
        links = tables.replace(_verified(pairs, sets, min_similarity), "crowded-links", pairs)
        if not links.isEmpty():
            groups = _joined(tables, groups, links)
        tables.drop(links)
    tables.drop(rare)
    return groups


def _line_pairs(distinct: DataFrame, part: int) -> DataFrame:
    """``(src, dst, crowded)``: lines that stand near each other in a band; ``crowded`` if it had more lines than that.

    Only the bands of one of the ``BAND_PARTS`` are looked at.
    """
    band = Window.partitionBy("band").orderBy("order", "line")
    own = F.filter(_bands("signature"), lambda h: F.pmod(h, F.lit(BAND_PARTS)) == part)
    banded = distinct.select("line", F.xxhash64("signature").alias("order"), F.explode(own).alias("band"))
    crowded = F.count(F.lit(1)).over(Window.partitionBy("band")) > NEIGHBOURS + 2
    near = {"first": F.first("line").over(band)} | {
        f"before{k}": F.lag("line", k).over(band) for k in range(1, NEIGHBOURS + 1)}
    neighbours = banded.select("line", crowded.alias("crowded"), *[c.alias(n) for n, c in near.items()]).where(
        (F.col("first") != F.col("line")) | F.col("before1").isNotNull()).select(
        "line", "crowded", F.explode(F.array_distinct(F.array(*near))).alias("other"))
    return neighbours.where(F.col("line") != F.col("other")).select(
        F.greatest("line", "other").alias("src"), F.least("line", "other").alias("dst"), "crowded")


def _with_standing(lines: DataFrame, standing: DataFrame) -> DataFrame:
    """``lines`` with the place that each one is kept at. Lines that stand everywhere would crowd one task: they stay in theirs."""
    frequent = F.broadcast(standing.where("frequent").select("line", "kept"))  # at most MAX_FREQUENT_LINES
    others = lines.join(frequent.select("line"), "line", "left_anti").join(standing.select("line", "kept"), "line")
    return lines.join(frequent, "line").unionByName(others)


def repeated_lines(docs: DataFrame, row: str, text_col: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(row, places)``: for each document, the zero-based lines that another line stands for.

    ``row`` names the column that tells documents apart and orders them; rows that are equal in it must have the
    same text. Blank lines are never counted as repeated. Documents without repeated lines or with null texts are
    not listed.
    """
    tables = JobTables(docs.sparkSession)
    text = docs.select(F.col(row).alias("row"), F.col(text_col).alias("text"))
    places = text.select("row", F.posexplode(F.split("text", "\n")).alias("place", "content")).where(F.trim("content") != "")
    lines = tables.store(places.select("row", "place", F.xxhash64("content").alias("line"),
                                       F.slice(F.sort_array(_shingles(F.col("content"))), 1, SIGNATURE).alias("signature")),
                         "line-signatures")
    most = lines.count() // MAX_FREQUENT_LINES
    distinct = tables.store(lines.groupBy("line").agg(
        F.min(F.struct("row", "place")).alias("first"), F.first("signature").alias("signature"),
        (F.count(F.lit(1)) > most).alias("frequent")), "distinct-lines")
    parts = [tables.store(_line_pairs(distinct, part), "band-pairs") for part in range(BAND_PARTS)]
    pairs = tables.replace(reduce(DataFrame.union, parts).groupBy("src", "dst").agg(F.max("crowded").alias("crowded")),
                           "line-pairs", *parts)
    distinct = tables.replace(distinct.drop("signature"), "first-places", distinct)

    wanted = tables.store(pairs.select(F.col("src").alias("line")).union(pairs.select("dst")).distinct().join(distinct, "line").groupBy(
        F.col("first.row").alias("row")).agg(F.collect_list(F.struct("line", "first.place")).alias("wanted")), "wanted-lines")
    sets = tables.replace(text.join(broadcast_if_small(wanted), "row").select(
        F.split("text", "\n").alias("contents"), F.explode("wanted").alias("wanted")).select(
        F.col("wanted.line").alias("line"), _shingles(F.element_at("contents", F.col("wanted.place") + 1)).alias("shingles")),
        "line-shingles", wanted)
    links = tables.store(_verified(pairs, sets, min_similarity), "line-links")
    groups = tables.replace(_components(links), "line-groups", links)

    among = pairs.where("crowded")
    among = tables.replace(among.select(F.col("src").alias("line")).union(among.select("dst")).distinct(), "crowded-lines", pairs)
    if not among.isEmpty():
        groups = _link_crowded(tables, sets.join(among, "line", "left_semi"), groups, min_similarity)
    tables.drop(sets, among)
    kept = groups.join(distinct, "line").select("line", F.min("first").over(Window.partitionBy("component")).alias("kept"))
    standing = tables.replace(distinct.join(kept, "line", "left").select(
        "line", F.coalesce("kept", "first").alias("kept"), "frequent"), "kept-lines", distinct, groups)
    repeated = _with_standing(lines.select("row", "place", "line"), standing).where(F.struct("row", "place") != F.col("kept"))
    # Stored, so that the tables of all lines are gone before the caller joins whole texts.
    return tables.replace(repeated.groupBy("row").agg(F.collect_set("place").alias("places")), "repeated-lines", lines, standing)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with every group of like lines kept at its first place only, by id and place; no row is dropped.

    A text all of whose lines stand elsewhere becomes empty. Null texts, and texts of rows without an id, stay as
    they are. Rows that share an id and a text are one document; rows that share only an id are several.
    """
    keyed = docs.withColumn("__row", row_key(id_col, text_col))
    repeated = repeated_lines(keyed.where(F.col(id_col).isNotNull()), "__row", text_col, min_similarity).select(
        F.col("row").alias("__row"), F.struct("places").alias("__repeated"))
    standing = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__repeated.places"))
    # An array of one text, so that it is split once and not for every line.
    rebuilt = F.transform(F.array(F.split(F.col(text_col), "\n")), lambda lines: F.array_join(
        F.transform(standing(lines), lambda k: F.get(lines, k)), "\n"))
    text = F.when(F.col("__repeated").isNull(), F.col(text_col)).otherwise(F.get(rebuilt, F.lit(0)))
    return keyed.join(repeated, "__row", "left").withColumn(text_col, text).select(*docs.columns)
