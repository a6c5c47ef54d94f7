"""Opinion lexicon: word sets per polarity, and the sign table the scorers join against."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tokens of the sentiment jobs consist only of the letters a to z.
MATCHABLE_PATTERN = r"\A[a-z]+\z"


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct non-empty ``(word, polarity)`` pairs, words exactly as stored.

    ``matchable`` marks words a token can ever equal; ``in_both`` marks words
    listed under more than one polarity.
    """
    pairs = (lexicon.select("word", "polarity")
             .where(F.col("word").isNotNull() & (F.col("word") != "") & F.col("polarity").isNotNull())
             .distinct())
    by_word = Window.partitionBy("word")
    return pairs.select(
        "word", "polarity",
        F.col("word").rlike(MATCHABLE_PATTERN).alias("matchable"),
        (F.count(F.lit(1)).over(by_word) > 1).alias("in_both"),
    )


def word_signs(lexicon: DataFrame, positive: str = "positive", negative: str = "negative") -> DataFrame:
    """``(word, sign)``: +1 for a positive word, -1 for a word that is only negative.

    Only words a token can match are kept, which bounds the table by the lexicon's
    matchable vocabulary.
    """
    words = (lexicon.where(F.col("word").isNotNull() & (F.col("word") != "")
                           & F.col("word").rlike(MATCHABLE_PATTERN)
                           & F.col("polarity").isin(positive, negative)))
    return words.groupBy("word").agg(
        F.when(F.max((F.col("polarity") == positive).cast("int")) == 1, F.lit(1))
        .otherwise(F.lit(-1)).alias("sign"))
