"""Model evaluation as aggregations: classification counts and rates, regression error,
and ranking precision.

Every metric here is one or two aggregations over the scored rows, so evaluation
costs a scan and a small shuffle, never a collect of predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.index import with_group_index
from sparkworks.operators.sizing import broadcast_if_small
from sparkworks.storage import JobTables


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label: ``(rows, accuracy)``."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     label_alias: str = "label", prediction_alias: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) combination that occurs: ``(label, prediction, n)``."""
    return scored.groupBy(F.col(label).alias(label_alias), F.col(prediction).alias(prediction_alias)).agg(
        F.count(F.lit(1)).alias("n"))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of classification metrics for hard 0/1 predictions, label 1 as positive.

    ``class0_tpr`` and ``class0_fpr`` are the rates with class 0 as the positive class.
    With a single threshold the ROC curve has one inner point, so its area is the mean
    of the two recalls; the PR curve runs from (0, p1) through (r1, p1) to (1, P / T)
    by the trapezoid rule, which is what the binary evaluators compute for hard
    predictions.
    """
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )
    tp, fp, fn, tn, t = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    positives = tp + fn
    tpr1 = _ratio(tp, positives)
    tnr = _ratio(tn, tn + fp)
    p1 = _ratio(tp, tp + fp)
    base = _ratio(positives, t)
    pr_area = F.when(tp + fp == 0, base).otherwise(p1 * tpr1 + (F.lit(1.0) - tpr1) * (p1 + base) / 2)
    return counts.select(
        "rows", "tp", "fp", "fn", "tn",
        _ratio(tp + tn, t).alias("accuracy"),
        tnr.alias("class0_tpr"),
        _ratio(fn, positives).alias("class0_fpr"),
        ((tpr1 + tnr) / 2).alias("area_under_roc"),
        pr_area.alias("area_under_pr"),
    )


def squared_error(scored: DataFrame, label: str = "rating", prediction: str = "prediction",
                  alias: str = "squared_error") -> DataFrame:
    return scored.withColumn(alias, F.pow(F.col(prediction) - F.col(label), 2))


def regression_metrics(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """``(rows, mse, rmse, mae)`` of predictions against labels; null errors when empty."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    ).select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae")


def _ap_from_hits(hits: DataFrame, actual: DataFrame, users: DataFrame, user: str,
                  k: int | None, distinct_actual: bool) -> DataFrame:
    """Per user average precision from hit positions ``(user, pos)``.

    Adds ``hits so far / pos`` at each hit; divides by ``min(|actual|, k)``. An empty
    ``actual`` scores 1.0 (only reachable through ``users`` with no actual rows).
    """
    if k is not None:
        order = Window.partitionBy(user).orderBy("pos")
        numbered = hits.select(user, "pos", F.row_number().over(order).alias("_hit"))
    else:
        # Whole rankings: a user's hits are unbounded, so number them without a per-user window.
        numbered = with_group_index(hits, [user], ["pos"], "_i").select(user, "pos", (F.col("_i") + 1).alias("_hit"))
    scores = numbered.groupBy(user).agg(F.sum(F.col("_hit") / F.col("pos")).alias("_score"))
    sized = actual.select(user, "item").distinct() if distinct_actual else actual.select(user, "item")
    sizes = sized.groupBy(user).agg(F.count(F.lit(1)).alias("_n_actual"))
    n_actual = F.coalesce(F.col("_n_actual"), F.lit(0))
    denominator = F.least(n_actual, F.lit(k)) if k is not None else n_actual
    return (users.select(user).distinct()
            .join(sizes, user, "left").join(scores, user, "left")
            .select(user, F.when(n_actual == 0, F.lit(1.0))
                    .otherwise(F.coalesce("_score", F.lit(0.0)) / denominator).alias("ap")))


def map_for_shared_ranking(actual: DataFrame, ranking: DataFrame, user: str = "user_id",
                           item: str = "item_id", k: int | None = None,
                           distinct_actual: bool = False) -> DataFrame:
    """Mean average precision when every user gets the same ranking ``(pos, item)``.

    ``actual`` is ``(user, item)``, repeats kept unless ``distinct_actual``. With ``k``
    only positions up to ``k`` count and the ranking side is bounded by ``k`` rows.
    Returns ``(users, map)``.
    """
    act = actual.select(F.col(user), F.col(item).alias("item"))
    ranked = ranking.select(F.col("pos"), F.col(item).alias("item"))
    if k is not None:
        ranked = broadcast_if_small(ranked.where(F.col("pos") <= k), max_rows=max(k, 1))
    hits = act.select(user, "item").distinct().join(ranked, "item").select(user, "pos")
    ap = _ap_from_hits(hits, act, act, user, k, distinct_actual)
    return ap.agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("map"))


def map_for_user_rankings(actual: DataFrame, rankings: DataFrame, user: str = "user_id",
                          item: str = "item_id", k: int | None = None,
                          distinct_actual: bool = False, users: DataFrame | None = None) -> DataFrame:
    """Mean average precision of per-user rankings ``(user, pos, item)`` against ``actual``.

    The mean runs over ``users`` (default: the users of ``actual``).
    """
    act = actual.select(F.col(user), F.col(item).alias("item"))
    ranked = rankings.select(F.col(user), F.col("pos"), F.col(item).alias("item"))
    if k is not None:
        ranked = ranked.where(F.col("pos") <= k)
    hits = ranked.join(act.distinct(), [user, "item"]).select(user, "pos")
    ap = _ap_from_hits(hits, act, users if users is not None else act, user, k, distinct_actual)
    return ap.agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("map"))


def map_at_depths(actual: DataFrame, rankings: DataFrame, ks: list[int], user: str = "user_id",
                  item: str = "item_id", shared: bool = False) -> DataFrame:
    """``(k, users, map)`` for several depths in one pass over the hits.

    ``rankings`` is ``(user, pos, item)``, or ``(pos, item)`` when ``shared`` (one
    ranking for every user, bounded by ``max(ks)`` rows and broadcast). ``actual`` is
    ``(user, item)`` with repeats counted in its size. The hit order within a user
    is the same at every depth, so one window numbers the hits for all of them.
    """
    depth = max(ks)
    act = actual.select(F.col(user), F.col(item).alias("item"))
    pairs = act.distinct()
    if shared:
        ranked = broadcast_if_small(
            rankings.where(F.col("pos") <= depth).select("pos", F.col(item).alias("item")), max_rows=max(depth, 1))
        hits = pairs.join(ranked, "item").select(user, "pos")
    else:
        ranked = rankings.where(F.col("pos") <= depth).select(F.col(user), "pos", F.col(item).alias("item"))
        hits = ranked.join(pairs, [user, "item"]).select(user, "pos")
    order = Window.partitionBy(user).orderBy("pos")
    numbered = hits.select(user, "pos", (F.row_number().over(order) / F.col("pos")).alias("_c"))
    scores = numbered.groupBy(user).agg(*[
        F.sum(F.when(F.col("pos") <= k, F.col("_c")).otherwise(0.0)).alias(f"_s{k}") for k in ks])
    sizes = act.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    per_user = sizes.join(scores, user, "left")
    aps = per_user.agg(F.count(F.lit(1)).alias("users"), *[
        F.avg(F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) / F.least(F.col("_n"), F.lit(k))).alias(f"_m{k}")
        for k in ks])
    return aps.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col("users"), F.col(f"_m{k}").alias("map")) for k in ks])).alias("r")
    ).select("r.k", "r.users", "r.map")


def average_precision_at_k(actual: Column, predicted: Column, k: int) -> Column:
    """Average precision of one ranked list against an actual list, both array columns.

    Walks the first ``k`` predictions; at each one found in ``actual`` adds
    ``hits so far / position``; divides by ``min(size(actual), k)``; an empty actual
    gives 1.0. Neither list is deduplicated.
    """
    top = F.slice(predicted, 1, k)
    flags = F.transform(top, lambda x: F.array_contains(actual, x).cast("int"))
    state = F.aggregate(
        flags,
        F.struct(F.lit(0).alias("hits"), F.lit(0.0).alias("score"), F.lit(0).alias("i")),
        lambda acc, f: F.struct(
            (acc["hits"] + f).alias("hits"),
            (acc["score"] + F.when(f == 1, (acc["hits"] + 1) / (acc["i"] + 1)).otherwise(0.0)).alias("score"),
            (acc["i"] + 1).alias("i")))
    return F.when(F.size(actual) == 0, F.lit(1.0)).otherwise(
        state["score"] / F.least(F.size(actual), F.lit(k)))


def score_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``(score, positives, negatives, caught, lost)`` for each distinct score, without null scores.

    ``caught`` and ``lost`` are the rows of label 1 and of label 0 that reach the score. The running sums are taken
    within ranges of scores and shifted by the sums of the ranges above, so no task sees all scores.
    """
    count = lambda value: F.count_if(F.col(label) == value)
    points = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        count(1).alias("positives"), count(0).alias("negatives"))
    tables = JobTables(scored.sparkSession)
    ranged = tables.store(points.repartitionByRange(F.desc("score")).withColumn("range", F.spark_partition_id()), "score-ranges")
    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sums = ranged.groupBy("range").agg(F.sum("positives").alias("p"), F.sum("negatives").alias("n")).select(
        "range", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("p", "n")])
    within = Window.partitionBy("range").orderBy(F.desc("score"))
    return ranged.join(F.broadcast(sums), "range").select(
        "score", "positives", "negatives", (F.col("p_above") + F.sum("positives").over(within)).alias("caught"),
        (F.col("n_above") + F.sum("negatives").over(within)).alias("lost"))


def curve_areas(curve: DataFrame) -> DataFrame:
    """One row ``(positives, negatives, area_under_roc, area_under_pr)`` from a ``score_curve``.

    The first area is the chance that a random row of label 1 outscores one of label 0, ties counting half. The
    second lies under straight lines through precision by recall at every score, level up to the first. Both are null
    if either label is missing.
    """
    ratio = lambda caught, lost: F.try_divide(caught, caught + lost)
    higher, lower = F.col("caught") - F.col("positives"), F.col("lost") - F.col("negatives")
    precision = ratio(F.col("caught"), F.col("lost"))
    sums = curve.agg(
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"), F.coalesce(F.sum("negatives"), F.lit(0)).alias("negatives"),
        F.sum(F.col("negatives") * (higher + F.col("positives") / 2)).alias("roc"),
        F.sum(F.col("positives") * (precision + F.coalesce(ratio(higher, lower), precision)) / 2).alias("pr"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select("positives", "negatives", F.when(both, F.col("roc") / F.col("positives") / F.col("negatives")).alias("area_under_roc"),
                       F.when(both, F.col("pr") / F.col("positives")).alias("area_under_pr"))
