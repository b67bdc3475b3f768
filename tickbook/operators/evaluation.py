"""Validation and evaluation operators: fold plans, class weights, thresholds, recommendation tiers and the
classification metrics, all grouped per symbol (or any key) with built-in aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions import percent_text

# Recommendation tiers by up-probability: (lower bound, recommendation, confidence, style class).
TIERS = [
    (0.60, "STRONG BUY", "High", "buy-strong"),
    (0.55, "WEAK BUY", "Medium", "buy-weak"),
    (0.45, "HOLD", "Low", "hold"),
    (None, "SELL", "High", "sell"),
]


def _usable(p) -> F.Column:
    return p.isNotNull() & ~F.isnan(p)


def threshold_signal(scored: DataFrame, threshold: float = 0.6, prob: str = "probability",
                     out: str = "prediction") -> DataFrame:
    """``prediction = 1`` when the probability reaches ``threshold``; NULL for a NULL or NaN probability."""
    p = F.col(prob)
    return scored.withColumn(out, F.when(_usable(p), (p >= F.lit(threshold)).cast("int")))


def recommend(scored: DataFrame, prob: str = "probability") -> DataFrame:
    """Add prediction (p >= 0.5), recommendation, confidence, color_class and message for each row."""
    p = F.col(prob)
    ok = _usable(p)

    def tier(i: int) -> F.Column:
        expr = None
        for lower, *vals in TIERS:
            cond = ok & (p >= F.lit(lower)) if lower is not None else ok
            expr = F.when(cond, F.lit(vals[i])) if expr is None else expr.when(cond, F.lit(vals[i]))
        return expr

    message = F.concat(F.lit("Our AI predicts a "), percent_text(p), F.lit(" probability of "), F.col("symbol"),
                       F.lit(" increasing tomorrow"))
    return scored.select(
        "*", F.when(ok, (p >= F.lit(0.5)).cast("int")).alias("prediction"),
        tier(0).alias("recommendation"), tier(1).alias("confidence"), tier(2).alias("color_class"),
        F.when(ok, message).alias("message"))


def class_weights(features: DataFrame, by=("symbol",)) -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` per group; NULL for an absent class."""
    g = features.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("n_up"),
                                  F.count_if(F.col("target") == 0).alias("n_down"))
    return g.select(*by, "n", "n_up", "n_down",
                    F.try_divide(F.col("n").cast("double"), 2 * F.col("n_up")).alias("weight_up"),
                    F.try_divide(F.col("n").cast("double"), 2 * F.col("n_down")).alias("weight_down"))


def confusion_counts(predictions: DataFrame, by=("symbol",), threshold: float | None = 0.6) -> DataFrame:
    """tn, fp, fn, tp per group; always all four, 0 when empty. Thresholds ``probability`` unless None."""
    pred = (F.col("probability") >= F.lit(threshold)) if threshold is not None else (F.col("prediction") == 1)
    t = F.col("target")
    return predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((t == 0) & ~pred).alias("tn"), F.count_if((t == 0) & pred).alias("fp"),
        F.count_if((t == 1) & ~pred).alias("fn"), F.count_if((t == 1) & pred).alias("tp"),
        F.avg(t.cast("double")).alias("base_rate"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 (0 when undefined), accuracy; keeps the count and base-rate columns."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    return (counts.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                      F.col("precision") + F.col("recall")), F.lit(0.0)))
            .withColumn("accuracy", F.try_divide(tp + tn, F.col("rows").cast("double"))))


def roc_auc(predictions: DataFrame, by=("symbol",)) -> DataFrame:
    """Exact ROC AUC per group: P(positive scores above negative), ties counting half; NULL with one class.

    Rows are first reduced to counts per (group, distinct score), so the running sum runs over distinct scores
    only; a group's distinct scores are bounded by its rows (one per symbol and date for daily predictions).
    """
    by = list(by)
    per_score = predictions.groupBy(*by, "probability").agg(
        F.count_if(F.col("target") == 1).alias("_pos"), F.count_if(F.col("target") == 0).alias("_neg"))
    below = Window.partitionBy(*by).orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = scored.groupBy(*by).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_wins"))
    return agg.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_wins") / (F.col("positives") * F.col("negatives")).cast("double"))
                      .alias("roc_auc"))


def walk_forward_folds(features: DataFrame, start: int = 2500, step: int = 250, min_rows: int = 3000) -> DataFrame:
    """Expanding-window fold plan per symbol: fold ``k`` tests rows ``[i, i+step)`` and trains on ``[0, i)``.

    ``i = start + k*step`` while ``i < n``; only symbols with ``n > min_rows`` get folds; the last fold may be
    short. One row per (symbol, fold) with row counts and the first and last dates of each side.
    """
    rows = fold_assignments(features, start, step, min_rows)
    return (rows.filter(F.col("fold").isNotNull())
            .groupBy("symbol", "fold")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.min("date").alias("test_first_date"),
                 F.max("date").alias("test_last_date"), F.min("_first_date").alias("train_first_date"),
                 F.min_by("_prev_date", "rn").alias("train_last_date"))
            .select("symbol", F.col("fold").cast("int"),
                    (F.lit(start) + F.col("fold") * F.lit(step)).cast("bigint").alias("train_rows"),
                    "test_rows", "train_first_date", "train_last_date", "test_first_date", "test_last_date"))


def fold_assignments(features: DataFrame, start: int = 2500, step: int = 250, min_rows: int = 3000) -> DataFrame:
    """Each feature row with ``rn`` (0-based by date), ``n`` and its test fold (NULL before ``start`` or when the
    symbol has too few rows)."""
    w = Window.partitionBy("symbol").orderBy("date")
    whole = Window.partitionBy("symbol")
    rows = features.select(
        "*", (F.row_number().over(w) - 1).alias("rn"), F.count(F.lit(1)).over(whole).alias("n"),
        F.lag("date").over(w).alias("_prev_date"), F.min("date").over(whole).alias("_first_date"))
    fold = F.when((F.col("n") > min_rows) & (F.col("rn") >= start),
                  F.floor((F.col("rn") - start) / F.lit(step)).cast("int"))
    return rows.withColumn("fold", fold)


def mean_importance(importances: DataFrame, by=("symbol",), k: int = 10) -> DataFrame:
    """Unweighted mean importance per (group, feature) over folds, ranked within the group, top ``k`` marked."""
    by = list(by)
    mean = importances.groupBy(*by, "feature").agg(F.avg("importance").alias("mean_importance"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("mean_importance").desc(), F.col("feature")))
    return mean.withColumn("rank", rank.cast("int")).withColumn("top10", F.col("rank") <= k)


def next_bar_positions(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Each prediction with the close of its day, that of the symbol's next bar and the return between them."""
    ahead = Window.partitionBy("symbol").orderBy("date")
    bars = clean.select("symbol", "date", F.col("close").alias("entry_close"),
                        F.lead("date").over(ahead).alias("exit_date"), F.lead("close").over(ahead).alias("exit_close"))
    return (predictions.join(bars, ["symbol", "date"])
            .withColumnRenamed("date", "entry_date")
            .withColumn("day_return", F.col("exit_close") / F.col("entry_close") - 1))


def track_record(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per symbol and recommendation: how often the next bar rose, beside the symbol's overall share, and by how much."""
    shown = next_bar_positions(recommend(predictions.drop("prediction")), clean)
    rose = F.count_if(F.col("target") == 1)
    overall = shown.groupBy("symbol").agg((rose / F.count("*")).alias("base_up_share"))
    return (shown.groupBy("symbol", "recommendation")
            .agg(F.count("*").alias("test_rows"), rose.alias("ups"), F.avg("day_return").alias("mean_return"))
            .join(overall, "symbol")
            .select("symbol", "recommendation", "test_rows", "ups", (F.col("ups") / F.col("test_rows")).alias("up_share"),
                    "base_up_share", "mean_return"))


def growth_of_positions(positions: DataFrame) -> DataFrame:
    """Per symbol: positions taken (prediction 1), those that gained, and the growth of 1 put into each in turn."""
    taken, ratio = F.col("prediction") == 1, F.col("exit_close") / F.col("entry_close")
    return positions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(taken).alias("positions"),
        F.count_if(taken & (F.col("exit_close") > F.col("entry_close"))).alias("wins"),
        F.product(F.when(taken, ratio).otherwise(1.0)).alias("growth"), F.product(ratio).alias("baseline_growth"))
