"""Text operators over whole tables: word counts, lexicon scores, term weights, lemmas.

Documents are exploded into (document, token) rows, joined or grouped with
built-in operators and reduced back per document, so the work is spread by Spark
and no document or vocabulary is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions.text import whitespace_words
from sparkworks.operators.index import with_index
from sparkworks.operators.sizing import broadcast_if_small
from sparkworks.storage import JobTables

# The signed lexicon is fixed-size lookup data; above this many words it is joined
# without a broadcast hint.
MAX_LEXICON_BROADCAST = 2_000_000


def explode_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per whitespace-separated word: ``(word)``; empty strings are no words."""
    return lines.select(F.explode(whitespace_words(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Case-sensitive word frequencies ``(word, n)``; partial counts combine before the shuffle."""
    return explode_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, above: int = 20) -> DataFrame:
    """Words counted strictly more than ``above`` times."""
    return counts.where(F.col("n") > above)


def rank_by_count(counts: DataFrame, rank_col: str = "rank") -> DataFrame:
    """A gap-free 1-based rank by count descending, then word (code point order)."""
    indexed = with_index(counts, [F.desc("n"), F.asc("word")], "_idx")
    return indexed.select("word", "n", (F.col("_idx") + 1).cast("int").alias(rank_col))


def sort_by_count(counts: DataFrame) -> DataFrame:
    return counts.select("n", "word").orderBy(F.desc("n"), F.asc("word"))


def sentiment_scores(docs: DataFrame, key: str, tokens: Column, signs: DataFrame,
                     score_col: str = "score", check_size: bool = True,
                     keep: list[str] | None = None) -> DataFrame:
    """``(key, *keep, score)`` for every document: the sum of its tokens' signs, 0 without matches.

    ``signs`` is ``(word, sign)`` and is broadcast once its size is proven bounded
    (pass ``check_size=False`` when the caller already did). Tokens are exploded with
    ``explode_outer`` so documents without tokens keep a row, and the per-document sum
    is combined map-side: a document's tokens sit in one partition, so the shuffle
    carries one partial row per document rather than one per token. ``keep`` columns
    are functionally dependent on the key and travel with it.
    """
    cols = [key] + list(keep or [])
    lexicon = signs.select("word", "sign")
    if check_size:
        lexicon = broadcast_if_small(lexicon, MAX_LEXICON_BROADCAST)
    exploded = docs.select(*cols, F.explode_outer(tokens).alias("word"))
    matched = exploded.join(lexicon, "word", "left")
    return matched.groupBy(*cols).agg(
        F.coalesce(F.sum("sign"), F.lit(0)).cast("int").alias(score_col))


def polarity(score: Column) -> Column:
    return (F.when(score > 0, F.lit("positive"))
            .when(score < 0, F.lit("negative")).otherwise(F.lit("neutral")))


def phrase_index(phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """``(phrase, anchor)``: each distinct phrase of words with a single space between, and the word to look it up by.

    That is its rarest word among all phrases, so that "the", however many phrases start with it, brings up few.
    """
    distinct = phrases.where(F.col(phrase) != "").select(F.col(phrase).alias("phrase")).distinct()
    words = distinct.select("phrase", F.explode(F.array_distinct(F.split("phrase", " "))).alias("word"))
    common = words.groupBy("word").agg(F.count(F.lit(1)).alias("phrases"))
    return words.join(common, "word").groupBy("phrase").agg(F.min_by("word", F.struct("phrases", "word")).alias("anchor"))


def phrase_mentions(docs: DataFrame, key: str, words: Column, index: DataFrame) -> DataFrame:
    """``(key, phrase)`` once for each phrase of ``index`` whose words stand next to each other in the document."""
    each = docs.select(key, words.alias("words")).select(
        key, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("line"),
        F.explode(F.array_distinct("words")).alias("anchor"))
    inside = F.contains(F.col("line"), F.concat(F.lit(" "), F.col("phrase"), F.lit(" ")))
    return each.join(index, "anchor").where(inside).select(key, "phrase").distinct()


def opinion_words(docs: DataFrame, label: str, tokens: str, above: int = 20, errors: float = 3.0) -> DataFrame:
    """Words in more than ``above`` documents, and which of the labels 1 and 0 they mark.

    ``log_odds`` compares the odds of the word in documents of label 1 with those in documents of label 0, half a
    document being added to each count. ``learned`` is "neutral" within ``errors`` standard errors of no difference.
    """
    is_positive = F.col(label) == 1
    total = docs.agg(F.count_if(is_positive), F.count_if(~is_positive)).first()
    counted = docs.select(label, F.explode(F.array_distinct(tokens)).alias("word")).groupBy("word").agg(
        F.count_if(is_positive).alias("positive"), F.count_if(~is_positive).alias("negative")).where(
        F.col("positive") + F.col("negative") > above)
    a, b = F.col("positive") + 0.5, F.col("negative") + 0.5
    c, d = F.lit(total[0]) - F.col("positive") + 0.5, F.lit(total[1]) - F.col("negative") + 0.5
    scored = counted.select("*", F.log(a * d / (b * c)).alias("log_odds"), F.sqrt(1 / a + 1 / b + 1 / c + 1 / d).alias("error"))
    learned = F.when(F.col("log_odds") > errors * F.col("error"), "positive").when(
        F.col("log_odds") < -errors * F.col("error"), "negative").otherwise("neutral")
    return scored.select("word", "positive", "negative", "log_odds", learned.alias("learned"))


def term_frequencies(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """``(key, term, tf)``: how often each distinct token occurs in each document."""
    return (docs.select(key, F.explode(tokens).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def tf_idf(tf: DataFrame, key: str, n_docs: int) -> DataFrame:
    """``(key, term, tf, df, weight)`` with ``weight = tf * ln((N + 1) / (df + 1))``.

    Document frequencies are one aggregate per term joined back on the term, so no
    vocabulary is collected to the driver.
    """
    df_terms = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    joined = tf.join(df_terms, "term")
    weight = F.col("tf") * F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return joined.select(key, "term", "tf", "df", weight.alias("weight"))


def l2_normalize(weights: DataFrame, key: str, weight: str = "weight") -> DataFrame:
    """Weights divided by the L2 norm of their document; a zero norm leaves them 0."""
    norm = F.sqrt(F.sum(F.col(weight) * F.col(weight)).over(Window.partitionBy(key)))
    return weights.select(key, "term", F.when(norm > 0, F.col(weight) / norm)
                          .otherwise(F.col(weight)).alias(weight))


def lemmatize(docs: DataFrame, key: str, tokens: str, lemmas: DataFrame,
              out_col: str = "lemmas", keep: list[str] | None = None) -> DataFrame:
    """``(key, *keep, out_col)``: each document's tokens mapped through ``(form, lemma)``.

    Unknown forms stay unchanged and order is kept. A form is listed once at most. Tokens are exploded with their
    positions (documents without tokens keep one row), joined with the dictionary,
    and each list is rebuilt in position order by one grouping.
    """
    cols = [key] + list(keep or [])
    exploded = docs.select(*cols, F.posexplode_outer(tokens).alias("pos", "form"))
    known = broadcast_if_small(lemmas.select("form", "lemma"), MAX_LEXICON_BROADCAST)
    mapped = exploded.join(known, "form", "left").select(
        *cols, "pos", F.coalesce("lemma", "form").alias("lemma"))
    pairs = F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "lemma")))
    return mapped.groupBy(*cols).agg(
        F.transform(F.array_sort(pairs), lambda s: s["lemma"]).alias(out_col))


def _base_candidates(word: Column) -> Column:
    """What ``word`` may be a regular English form of, by its spelling alone."""
    without = lambda n: F.left(word, F.length(word) - n)
    ends = lambda stem, pattern: stem.rlike(pattern)
    hissing = "(s|x|z|ch|sh)$"
    bases = [F.when(word.endswith("s") & ~ends(without(1), hissing), without(1)),
             F.when(word.endswith("es") & ends(without(2), f"{hissing}|o$"), without(2)),
             F.when(ends(word, "[^aeiou]ie[sd]$"), F.concat(without(3), F.lit("y")))]
    for ending in ("ed", "ing"):
        stem = without(len(ending))
        inflected = word.endswith(ending) & ends(stem, "[aeiouy]")
        bases += [F.when(inflected, stem), F.when(inflected, F.concat(stem, F.lit("e"))),
                  F.when(inflected & ends(stem, r"([^aeiou])\1$"), without(len(ending) + 1))]
    return F.array_compact(F.array_distinct(F.array(*bases)))


def derive_word_forms(docs: DataFrame, tokens: str, exceptions: Sequence[str] = ()) -> DataFrame:
    """``(word, base, reviews, base_reviews)``: words of a corpus that are regular forms of others in it.

    Spelling rules propose base words and the vocabulary confirms them; of several, the one in most documents
    counts, then the first in order. The last two columns count the documents that hold either word.
    """
    known = docs.select(F.explode(F.array_distinct(tokens)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("reviews"))
    known = JobTables(docs.sparkSession).store(known, "vocabulary")
    proposed = known.where(~F.col("word").isin(*exceptions)).select("word", "reviews", F.explode(_base_candidates(F.col("word"))).alias("base"))
    confirmed = proposed.join(known.select(F.col("word").alias("base"), F.col("reviews").alias("base_reviews")), "base")
    best = confirmed.groupBy("word", "reviews").agg(F.min(F.struct(-F.col("base_reviews"), "base", "base_reviews")).alias("best"))
    return best.select("word", "best.base", "reviews", "best.base_reviews")
