"""Next-day direction models: per-symbol forests, scoring, hold-out and walk-forward validation, predictions.

Every fit is one group of a grouped pandas step (``groupBy(...).applyInPandas``), so the many small models of a
universe or a backtest train in parallel across the cluster, one task per (symbol) or (symbol, fold). A group
holds one symbol's labelled history, bounded by the calendar (one row per trading day). Fitted forests are bytes
in a ``models`` table; scoring cogroups the rows to score with that table by model key, so each model is
deserialised once per task and never travels through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.forest import Forest, fit_forest
from tickbook.sources.schemas import PREDICTORS

FALLBACK = "SPY"
# The default universe trained ahead: the fallback first, then ten widely held symbols.
DEFAULT_UNIVERSE = ["SPY", "AAPL", "MSFT", "GOOGL", "AMZN", "TSLA", "NVDA", "META", "JPM", "JNJ", "V"]

SCORED_ROWS = 20_000
FOREST_DEFAULTS = {"n_trees": 500, "min_samples_split": 50, "max_bins": 32, "seed": 1}

MODEL_SCHEMA = "symbol string, train_rows bigint, up_rows bigint, num_trees int, model binary, error string"
SCORED_SCHEMA = "symbol string, date date, fold int, target int, probability double, error string"
FOLD_OUT_SCHEMA = ("kind string, symbol string, fold int, date date, target int, probability double, "
                   "feature string, importance double")


def _xyw(pdf: pd.DataFrame, predictors: list[str]):
    """Predictors, target and balanced weights in date order: the shuffle's row order must not change a model."""
    pdf = pdf.sort_values("date")
    if pdf["target"].isna().any():
        raise ValueError("rows without a target")
    x = pdf[predictors].to_numpy(dtype=np.float64)
    y = pdf["target"].to_numpy(dtype=np.int64)
    n, n_up = len(y), int(y.sum())
    w = np.where(y == 1, n / (2.0 * max(n_up, 1)), n / (2.0 * max(n - n_up, 1)))
    return x, y, w


def _fit_models_fn(predictors: list[str], params: dict):
    def fit(key, pdf):
        model, error = None, None
        try:
            model = fit_forest(*_xyw(pdf, predictors), **params).to_bytes()
        except Exception as failure:  # one symbol must not stop the others; the row says what went wrong
            error = f"{type(failure).__name__}: {failure}"
        return pd.DataFrame({"symbol": [key[0]], "train_rows": [len(pdf)], "up_rows": [int((pdf["target"] == 1).sum())],
                             "num_trees": [params["n_trees"]], "model": [model], "error": [error]})
    return fit


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition compute-heavy groups over four times the cluster's cores.

    A grouped fit moves little data, so adaptive execution would coalesce its shuffle into a few tasks and run
    the fits one after another; an explicit partition count is kept as given, and the following ``groupBy`` on
    the same keys reuses this partitioning without another shuffle. Several tasks per core let the scheduler
    even out groups of unequal size (later folds train on more rows).
    """
    n = max(4 * df.sparkSession.sparkContext.defaultParallelism, 4)
    return df.repartition(n, *keys)


def fit_models(features: DataFrame, predictors: list[str] = PREDICTORS, **forest) -> DataFrame:
    """One forest per symbol on all its labelled rows, weighted by balanced class weights, or the fit's ``error``."""
    params = {**FOREST_DEFAULTS, **forest}
    return (spread_groups(features.select("symbol", "date", "target", *predictors), "symbol")
            .groupBy("symbol").applyInPandas(_fit_models_fn(predictors, params), MODEL_SCHEMA))


_EMPTY_SCORED = pd.DataFrame({
    "symbol": pd.Series([], dtype=object), "date": pd.Series([], dtype=object), "fold": pd.Series([], dtype="Int64"),
    "target": pd.Series([], dtype="Int64"), "probability": pd.Series([], dtype="float64"),
    "error": pd.Series([], dtype=object)})


def _score_fn(predictors: list[str]):
    def score(key, rows, models):
        if rows.empty or models.empty:
            return _EMPTY_SCORED.copy()
        proba, error = np.nan, None
        try:
            forest = Forest.from_bytes(models["model"].iloc[0])
            proba = forest.predict_proba(rows[predictors].to_numpy(dtype=np.float64))
        except Exception as failure:  # a damaged model only fails its own rows
            error = f"{type(failure).__name__}: {failure}"
        return pd.DataFrame({"symbol": rows["symbol"], "date": rows["date"],
                             "fold": rows["fold"] if "fold" in rows else None,
                             "target": rows["target"] if "target" in rows else None, "probability": proba,
                             "error": error})
    return score


def score_with_models(rows: DataFrame, models: DataFrame, model_key: str = "symbol",
                      predictors: list[str] = PREDICTORS) -> DataFrame:
    """Class-1 probability of each row from the model whose ``symbol`` equals the row's ``model_key``.

    Rows and models are cogrouped on the model key. A model with many rows, such as a fallback for most symbols, is
    copied to as many groups as it takes to keep each at about ``SCORED_ROWS`` rows. Rows whose model can't score them
    get a NULL probability and the ``error``; rows without a model are left out.
    """
    cols = ["symbol", "date", *[c for c in ("fold", "target") if c in rows.columns], *predictors]
    keyed = rows.select(F.col(model_key).alias("_model_key"), *cols)
    parts = keyed.groupBy("_model_key").agg(F.ceil(F.count("*") / F.lit(SCORED_ROWS)).cast("int").alias("_parts"))
    keyed = keyed.join(parts, "_model_key").withColumn("_part", F.pmod(F.xxhash64("symbol", "date"), F.col("_parts")).cast("int"))
    copies = models.select(F.col("symbol").alias("_model_key"), "model").join(parts, "_model_key").select(
        "_model_key", "model", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return (keyed.drop("_parts").groupBy("_model_key", "_part").cogroup(copies.groupBy("_model_key", "_part"))
            .applyInPandas(_score_fn(predictors), SCORED_SCHEMA))


_EMPTY_FOLD_OUT = pd.DataFrame({
    "kind": pd.Series([], dtype=object), "symbol": pd.Series([], dtype=object), "fold": pd.Series([], dtype="int32"),
    "date": pd.Series([], dtype=object), "target": pd.Series([], dtype="Int64"),
    "probability": pd.Series([], dtype="float64"), "feature": pd.Series([], dtype=object),
    "importance": pd.Series([], dtype="float64")})


def _fold_fn(predictors: list[str], params: dict):
    def run(key, pdf):
        train, test = pdf[pdf["_role"] == "train"], pdf[pdf["_role"] == "test"]
        if train.empty or test.empty:
            return _EMPTY_FOLD_OUT.copy()
        x, y, w = _xyw(train, predictors)
        forest = fit_forest(x, y, w, **params)
        proba = forest.predict_proba(test[predictors].to_numpy(dtype=np.float64))
        preds = pd.DataFrame({"kind": "pred", "symbol": test["symbol"].values, "fold": key[1],
                              "date": test["date"].values, "target": test["target"].values, "probability": proba,
                              "feature": None, "importance": np.nan})
        imps = pd.DataFrame({"kind": "imp", "symbol": key[0], "fold": key[1], "date": None, "target": None,
                             "probability": np.nan, "feature": predictors, "importance": forest.importances})
        out = pd.concat([preds, imps], ignore_index=True)
        out["target"] = out["target"].astype("Int64")
        return out
    return run


def fit_and_score_groups(rows: DataFrame, predictors: list[str] = PREDICTORS, **forest) -> DataFrame:
    """For each (symbol, fold) group of rows tagged ``_role`` train/test: fit on train, score test.

    Emits prediction rows (``kind = 'pred'``) and the fold model's importances (``kind = 'imp'``).
    """
    params = {**FOREST_DEFAULTS, **forest}
    return (spread_groups(rows.select("symbol", "fold", "date", "target", "_role", *predictors), "symbol", "fold")
            .groupBy("symbol", "fold").applyInPandas(_fold_fn(predictors, params), FOLD_OUT_SCHEMA))


def walk_forward_rows(features: DataFrame, start: int = 2500, step: int = 250, min_rows: int = 3000) -> DataFrame:
    """Training and test rows of every fold, generated without a join.

    Row ``rn`` is a test row of fold ``floor((rn - start) / step)`` and a training row of every later fold
    ``f`` with ``start + f*step > rn``; ``explode(sequence(...))`` emits exactly those copies.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    rows = features.select("*", (F.row_number().over(w) - 1).alias("rn"),
                           F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"))
    rows = rows.filter(F.col("n") > min_rows)
    n_folds = F.floor((F.col("n") - 1 - start) / F.lit(step)).cast("int") + 1
    first_train_fold = F.greatest(F.lit(0), F.floor((F.col("rn") - start) / F.lit(step)).cast("int") + 1)
    train = (rows.filter(first_train_fold <= n_folds - 1)
             .withColumn("fold", F.explode(F.sequence(first_train_fold, n_folds - 1)))
             .withColumn("_role", F.lit("train")))
    test = (rows.filter(F.col("rn") >= start)
            .withColumn("fold", F.floor((F.col("rn") - start) / F.lit(step)).cast("int"))
            .withColumn("_role", F.lit("test")))
    return train.unionByName(test).drop("rn", "n")


def holdout_rows(features: DataFrame, split_date: str = "2020-01-01") -> DataFrame:
    """Rows before ``split_date`` train and rows on or after it test, per symbol (fold 0)."""
    return features.withColumn("fold", F.lit(0)).withColumn(
        "_role", F.when(F.col("date") < F.lit(split_date).cast("date"), "train").otherwise("test"))
