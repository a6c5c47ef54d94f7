"""Jobs over the labeled review dump and the opinion lexicon.

The raw dump is ``review_lines (line_no, line)``. Parsing keeps the well-formed
``(line_no, id, label, text)`` records; the other jobs build on them: cleaning and
masking text, tokens, term weights, lexicon scores and the sentiment classifiers.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import (URL_PATTERN, EMAIL_PATTERN, alpha_tokens, clean_text, content_tokens,
                                       count_matches, letter_digit_runs, normalize_emails, normalize_urls)
from sparkworks.functions.english import NO_FORMS, STOP_WORDS, dictionary_forms
from sparkworks.operators.classify import classify_texts, fit_text_classifier, hashed_term_counts
from sparkworks.operators.evaluation import binary_metrics, confusion_matrix
from sparkworks.operators.splits import sample_rows, train_test_split
from sparkworks.operators.sizing import broadcast_if_small
from sparkworks.operators.text import derive_word_forms as forms_in_corpus
from sparkworks.operators.text import (MAX_LEXICON_BROADCAST, frequent_words as keep_frequent, l2_normalize, lemmatize,
                                       opinion_words, rank_by_count, sentiment_scores, term_frequencies, tf_idf, word_count)
from sparkworks.session import scratch_path
from sparkworks.sources.lexicon import load_lexicon as lexicon_pairs
from sparkworks.sources.lexicon import word_signs
from sparkworks.sources.reviews import parse_labeled_lines, parse_labeled_reviews as parse_with_quarantine
from sparkworks.sources.tables import read_table

SAMPLE_FRACTION = 0.2
SPLIT_WEIGHTS = (0.6, 0.4)
SPLIT_SEED = 11
# Hashed width of the model that classifies other texts: all of it is exchanged in each step of the fit.
SERVED_FEATURES = 1 << 18


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw dump as ``(line_no, line)``."""
    return read_table(spark, data_dir, "review_lines").select("line_no", "line")


def parsed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed review records, lazily."""
    return parse_labeled_lines(review_lines(spark, data_dir))


def parse_labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump into (line_no, id, label, text); malformed lines go to a quarantine table."""
    return parse_with_quarantine(review_lines(spark, data_dir), scratch_path(spark, "review_quarantine"))


def frequent_words(spark: SparkSession, data_dir: str, above: int = 20) -> DataFrame:
    """Words of the raw dump occurring more than ``above`` times, ranked by count."""
    counts = keep_frequent(word_count(review_lines(spark, data_dir)), above)
    return rank_by_count(counts)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased text with emoticons, URLs, e-mails, currency and numbers normalised."""
    return parsed_reviews(spark, data_dir).select("line_no", "label", clean_text(F.col("text")).alias("cleaned"))


def mask_review_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text with web and e-mail addresses masked, and how many of each were replaced."""
    text = F.col("text")
    urls_masked = normalize_urls(text)
    staged = parsed_reviews(spark, data_dir).select(
        "line_no", count_matches(text, URL_PATTERN).alias("urls"), urls_masked.alias("_u"))
    return staged.select(
        "line_no", normalize_emails(F.col("_u")).alias("masked"), "urls",
        count_matches(F.col("_u"), EMAIL_PATTERN).alias("emails"))


def review_tokens(reviews: DataFrame, stop_words=()) -> DataFrame:
    return reviews.select("line_no", "label", content_tokens(F.col("text"), stop_words).alias("tokens"))


def review_content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier tokens of each review: letter-only runs of three or more, lower-cased."""
    return review_tokens(parsed_reviews(spark, data_dir))


def review_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, term, tf) over all parsed reviews."""
    return term_frequencies(review_content_tokens(spark, data_dir), "line_no")


def _tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = review_content_tokens(spark, data_dir)
    n_docs = tokens.count()
    return tf_idf(term_frequencies(tokens, "line_no"), "line_no", n_docs)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight per review and term, document frequencies over all parsed reviews."""
    return _tfidf(spark, data_dir)


def review_tfidf_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights scaled to unit length per review."""
    return l2_normalize(_tfidf(spark, data_dir), "line_no")


def review_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hashed term-count vectors (2^20 buckets) of each review's content tokens."""
    tokens = review_content_tokens(spark, data_dir)
    return hashed_term_counts(tokens, "tokens", "features").select(
        "line_no", "label", F.size("tokens").alias("n_tokens"), "features")


def derive_word_forms(spark: SparkSession, data_dir: str, exceptions: Sequence[str] = NO_FORMS,
                      output: str | None = None) -> DataFrame:
    """Regular English forms in the reviews with their base words, written to ``output`` for jobs that use dictionary forms."""
    path = output or scratch_path(spark, "word_forms")
    forms_in_corpus(review_tokens(parsed_reviews(spark, data_dir)), "tokens", exceptions).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lemma_table(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(form, lemma)``: listed English words, and beyond them the derived ``forms`` ``(word, base)``.

    The base of a derived form may be a form itself: "endings" leads to "end" by way of "ending".
    """
    listed = spark.createDataFrame(list(dictionary_forms().items()), "form string, lemma string")
    derived = forms.select(F.col("word").alias("form"), F.col("base").alias("lemma")).join(
        F.broadcast(listed.select("form")), "form", "left_anti")
    known = listed.union(derived)
    onward = known.select(F.col("form").alias("lemma"), F.col("lemma").alias("onward"))
    return known.join(onward, "lemma", "left").select("form", F.coalesce("onward", "lemma").alias("lemma"))


def content_lemmas(reviews: DataFrame, lemmas: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``(line_no, label, lemmas)``: dictionary forms of each text's words, without short and function words.

    Words that ``lemmas`` doesn't know stay as they are, in lower case.
    """
    words = reviews.select("line_no", "label", F.transform(letter_digit_runs(F.col("text")), F.lower).alias("words"))
    stops = F.lit(list(stop_words))
    return lemmatize(words, "line_no", "words", lemmas, keep=["label"]).withColumn("lemmas", F.filter(
        "lemmas", lambda w: w.rlike(r"\A\p{L}+\z") & (F.length(w) > 2) & ~F.array_contains(stops, w)))


def review_lemmas(spark: SparkSession, data_dir: str, lemmas: DataFrame | None = None,
                  stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Each review as the dictionary forms of its content words."""
    return content_lemmas(parsed_reviews(spark, data_dir), lemmas or lemma_table(spark, derive_word_forms(spark, data_dir)), stop_words)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opinion words per polarity, flagged if matchable and if in both lists."""
    return lexicon_pairs(read_table(spark, data_dir, "lexicon"))


def lexicon_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_signs(read_table(spark, data_dir, "lexicon"))


def review_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score of each parsed review, the label it predicts, and the review's label."""
    reviews = parsed_reviews(spark, data_dir)
    scores = sentiment_scores(reviews, "line_no", alpha_tokens(F.col("text")), lexicon_signs(spark, data_dir),
                              keep=["label"])
    return scores.select("line_no", "label", "score", (F.col("score") > 0).cast("int").alias("predicted"))


def lexicon_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews counted by actual label and lexicon-predicted label."""
    return confusion_matrix(review_lexicon_sentiment(spark, data_dir), "label", "predicted", "label", "predicted")


def lexicon_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, class-0 rates and ROC / PR areas of the lexicon predictor."""
    return binary_metrics(review_lexicon_sentiment(spark, data_dir), "label", "predicted").select(
        "rows", "accuracy", "class0_tpr", "class0_fpr", "area_under_roc", "area_under_pr")


def sample_reviews(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of the parsed reviews, keyed on line_no."""
    return sample_rows(parsed_reviews(spark, data_dir), "line_no", fraction, seed)


def split_reviews(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """A reproducible random 60/40 train/test assignment of the parsed reviews."""
    return train_test_split(parsed_reviews(spark, data_dir), "line_no", SPLIT_WEIGHTS, seed).select(
        "line_no", "part")


def _review_classifier(spark: SparkSession, data_dir: str, estimator, name: str,
                       seed: int = SPLIT_SEED, compact: bool = True, clean: bool = False) -> DataFrame:
    """Sample lines, parse, tokenise, split, TF-IDF, fit, and report test metrics.

    The sample is drawn on raw lines before parsing, so the regular-expression parse
    only runs on the sampled fifth. With ``clean`` the text is normalised before
    tokenising. The confusion matrix is written beside the run.
    """
    # Lines are read as stored: the sampled fifth is light to parse, and the iterative
    # fit runs one task per partition in every iteration.
    stored = read_table(spark, data_dir, "review_lines").select("line_no", "line")
    sampled = sample_rows(stored, "line_no", SAMPLE_FRACTION, seed)
    parsed = parse_labeled_lines(sampled)
    if clean:
        parsed = parsed.withColumn("text", clean_text(F.col("text")))
    docs = review_tokens(parsed)
    split = train_test_split(docs, "line_no", SPLIT_WEIGHTS, seed).cache()
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    result = classify_texts(train, test, estimator, compact=compact)
    result.confusion.write.mode("overwrite").parquet(scratch_path(spark, f"{name}_confusion"))
    counts = split.groupBy().agg(F.count_if(F.col("part") == "train").alias("train_rows"),
                                 F.count_if(F.col("part") == "test").alias("test_rows")).first()
    metrics = result.metrics.select(
        F.lit(counts["train_rows"]).cast("long").alias("train_rows"),
        F.lit(counts["test_rows"]).cast("long").alias("test_rows"),
        "accuracy", "class0_tpr", "class0_fpr", "area_under_pr", "area_under_roc")
    out = spark.createDataFrame(metrics.collect(), metrics.schema)
    split.unpersist()
    return out


def review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sentiment with logistic regression (no intercept, at most 100 iterations)."""
    return _review_classifier(spark, data_dir, review_regression(),
                              "review_classifier")


def review_classifier_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sentiment with multinomial Naive Bayes (smoothing 1.0)."""
    return _review_classifier(spark, data_dir, NaiveBayes(smoothing=1.0, modelType="multinomial"),
                              "review_classifier_bayes", compact=False)


def review_classifier_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sentiment with a linear support vector machine (hinge loss, 100 iterations)."""
    return _review_classifier(spark, data_dir, LinearSVC(maxIter=100), "review_classifier_svm")


def review_regression() -> LogisticRegression:
    """The logistic regression that all review classifiers use."""
    return LogisticRegression(maxIter=100, fitIntercept=False, regParam=0.0, family="binomial")


def review_model_selection(spark: SparkSession, data_dir: str, output: str | None = None,
                           lemmas: DataFrame | None = None, stop_words: Sequence[str] = STOP_WORDS,
                           seed: int = SPLIT_SEED, folds: int = 3) -> DataFrame:
    """Choose how to prepare texts for the review classifier, by cross-validation on the training part.

    Candidates are plain tokens and dictionary forms without stop words, each with weights as they are or
    scaled to unit length. Test rows only measure the outcome. The chosen model is saved as ``model`` and its
    confusion matrix on the test part as ``confusion`` in the new folder ``output``.
    """
    output = output or scratch_path(spark, "review_model_selection")
    texts = parsed_reviews(spark, data_dir)
    prepared = review_tokens(texts).join(
        content_lemmas(texts, lemmas or lemma_table(spark, derive_word_forms(spark, data_dir)), stop_words).drop("label"), "line_no")
    split = train_test_split(prepared, "line_no", SPLIT_WEIGHTS, seed)
    names = [str(k) for k in range(folds)]
    split = train_test_split(split, "line_no", [1] * folds, f"{seed}:folds", names, "fold").cache()
    train, test = split.where(F.col("part") == "train"), split.where(F.col("part") == "test")
    candidates = [(name, unit) for name in ("tokens", "lemmas") for unit in (False, True)]

    def run(candidate: tuple[str, bool], fold: str | None):
        fitted, held = (train, test) if fold is None else (
            train.where(F.col("fold") != fold), train.where(F.col("fold") == fold))
        result = classify_texts(fitted, held, review_regression(), tokens=candidate[0], l2=candidate[1])
        return result, result.metrics.first()["accuracy"]

    runs = [(c, fold) for c in candidates for fold in [*names, None]]
    with ThreadPool(4) as pool:  # small fits leave most cores idle, so some run side by side
        done = dict(zip(runs, pool.starmap(run, runs)))
    validated = {c: sum(done[c, fold][1] for fold in names) / folds for c in candidates}
    chosen = max(candidates, key=validated.get)
    final = done[chosen, None][0]
    final.model.save(f"{output}/model")
    final.confusion.write.parquet(f"{output}/confusion")
    sizes = train.count(), test.count()
    split.unpersist()
    return spark.createDataFrame(
        [(name, unit, *sizes, validated[name, unit], (name, unit) == chosen, done[(name, unit), None][1])
         for name, unit in candidates],
        "preparation string, unit_length boolean, train_rows long, test_rows long, cv_accuracy double, "
        "chosen boolean, test_accuracy double")


def save_review_classifier(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the review classifier on all parsed reviews and save it, term weights included, in a new folder."""
    tokens = review_tokens(parsed_reviews(spark, data_dir))
    fit_text_classifier(tokens, review_regression(), num_features=SERVED_FEATURES, compact=False).save(path)


def learn_opinion_words(spark: SparkSession, data_dir: str, above: int = 20, output: str | None = None) -> DataFrame:
    """Words that mark positive or negative reviews, beside their polarity in the given lexicon.

    Writes two tables to the folder ``output`` (by default a new one): ``words``, which is returned, and
    ``lexicon.parquet``, the learned positive and negative words as the sentiment jobs read them.
    """
    output = output or scratch_path(spark, "opinion_words")
    labelled = parsed_reviews(spark, data_dir).where(F.col("label").isin(0, 1)).select("label", "text").distinct()
    words = opinion_words(labelled.select("label", alpha_tokens(F.col("text")).alias("tokens")), "label", "tokens", above)
    listed = read_table(spark, data_dir, "lexicon").where(F.col("polarity").isin("positive", "negative")).groupBy("word").agg(
        F.max("polarity").alias("listed"))  # "positive" if it has both
    words.join(listed, "word", "left").select(
        "word", F.col("positive").alias("positive_reviews"), F.col("negative").alias("negative_reviews"),
        "log_odds", "learned", "listed").write.parquet(f"{output}/words")
    learned = spark.read.parquet(f"{output}/words")
    learned.where("learned != 'neutral'").select("word", F.col("learned").alias("polarity")).write.parquet(f"{output}/lexicon.parquet")
    return learned


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text source (parsed reviews, distinct posts): tokens, tokens the lexicon scores
    positive or negative, and the matched share; a check of a lexicon before scoring."""
    from sparkworks.plans.posts import distinct_posts, posts as post_rows
    signs = broadcast_if_small(lexicon_signs(spark, data_dir), MAX_LEXICON_BROADCAST)
    sources = parsed_reviews(spark, data_dir).select(F.lit("review").alias("source"), "text").unionByName(
        distinct_posts(post_rows(spark, data_dir)).select(F.lit("post").alias("source"), "text"))
    tokens = sources.select("source", F.explode(alpha_tokens(F.col("text"))).alias("word"))
    counted = tokens.join(signs, "word", "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.col("sign") == 1).alias("positive_tokens"),
        F.count_if(F.col("sign") == -1).alias("negative_tokens"))
    return counted.select("source", "tokens", "positive_tokens", "negative_tokens",
                          F.when(F.col("tokens") > 0, (F.col("positive_tokens") + F.col("negative_tokens"))
                                 / F.col("tokens")).alias("coverage"))


def review_classifier_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic-regression review job on normalised text (placeholders for emoticons,
    URLs, e-mails, currency and numbers), to measure what cleaning changes."""
    return _review_classifier(spark, data_dir, review_regression(),
                              "review_classifier_cleaned", clean=True)
