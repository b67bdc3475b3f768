"""Model jobs: per-symbol training and scoring, hold-out and walk-forward validation, reports, predictions and
the model universe.

All jobs read the training table written once per session and data folder. Training jobs (``train_symbol_model``,
``train_universe``) write to a fresh registry unless one is given, so their statuses depend only on the data;
prediction jobs share one serving registry per session and data folder, in which the fallback model is trained
once on first use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.functions.text import strip_unicode
from tickbook.operators import evaluation as ev
from tickbook.operators import indicators as ind
from tickbook.operators import following as fl
from tickbook.operators import models as md
from tickbook.operators import orders as o
from tickbook.operators.bars import period_change, trailing_window
from tickbook.operators.quotes import current_prices, latest_quotes
from tickbook.plans.features import written_feature_table as feature_table
from tickbook.plans.market import symbol_report, usable_bars
from tickbook.plans.orders import ledger_rebuild
from tickbook.session import new_work_dir, work_root
from tickbook.sources import read_quote_payloads, read_quotes
from tickbook.sources.registry import ModelRegistry
from tickbook.sources.schemas import ACCOUNTS, TRADES

_BACKTESTS: dict = {}


def _registry(spark: SparkSession, registry_root: str | None) -> ModelRegistry:
    return ModelRegistry(spark, registry_root or new_work_dir(spark, "model-registry"))


_FALLBACK_REGISTRIES: dict = {}


def _serving_registry(spark: SparkSession, root: str, registry_root: str | None) -> ModelRegistry:
    """The registry prediction jobs read: the given one, else one per session and data folder that holds the
    fallback model once it has been trained, so several prediction jobs train it once."""
    if registry_root:
        return ModelRegistry(spark, registry_root)
    key = (work_root(spark), root)
    if key not in _FALLBACK_REGISTRIES:
        _FALLBACK_REGISTRIES[key] = new_work_dir(spark, "serving-registry")
    return ModelRegistry(spark, _FALLBACK_REGISTRIES[key])


def written_once(spark: SparkSession, fits: DataFrame) -> DataFrame:
    """Write the output of a costly model step, so that reading it twice does not run it twice."""
    path = new_work_dir(spark, "models") + "/rows"
    fits.write.parquet(path)
    return spark.read.schema(fits.schema).parquet(path)


def train_models_into(registry: ModelRegistry, features: DataFrame, symbols=None, **forest) -> DataFrame:
    """Fit one forest per symbol of ``features`` (optionally only ``symbols``) and save those that could be fitted.

    Returns one row per symbol: its row counts and the ``error`` that stopped its fit, if any.
    """
    if symbols is not None:
        features = features.filter(F.col("symbol").isin(list(symbols)))
    fitted = written_once(registry.spark, md.fit_models(features, **forest))
    registry.save(fitted.filter(F.col("error").isNull()).drop("error"))
    return fitted.drop("model")


def train_symbol_model(spark: SparkSession, root: str, symbols=None, registry_root: str | None = None,
                       **forest) -> DataFrame:
    """Fit, save and list one direction model per symbol with labelled history."""
    reg = _registry(spark, registry_root)
    train_models_into(reg, feature_table(spark, root), symbols, **forest)
    return reg.entries().select("symbol", "train_rows", "up_rows", "predictors", "num_trees")


def score_feature_rows(spark: SparkSession, root: str, registry_root: str | None = None, **forest) -> DataFrame:
    """In-sample class-1 probability of every labelled row from its symbol's saved model; missing ones are trained."""
    feats, registry = feature_table(spark, root), _registry(spark, registry_root)
    missing = feats.join(registry.entries().select("symbol"), "symbol", "left_anti")
    train_models_into(registry, missing, **forest)
    return md.score_with_models(feats, registry.models()).select("symbol", "date", "target", "probability")


def holdout_predictions(spark: SparkSession, root: str, split_date: str = "2020-01-01", threshold: float = 0.6,
                        **forest) -> DataFrame:
    """Fit on rows before ``split_date`` per symbol, score the rows from it on, signal at ``threshold``."""
    out = md.fit_and_score_groups(md.holdout_rows(feature_table(spark, root), split_date), **forest)
    preds = out.filter(F.col("kind") == "pred").select("symbol", "date", "target", "probability")
    return ev.threshold_signal(preds, threshold)


def backtest_outputs(spark: SparkSession, root: str, start: int = 2500, step: int = 250, min_rows: int = 3000,
                     **forest) -> str:
    """Run the walk-forward backtest once per session and data folder; returns the written output folder
    (``kind`` = 'pred' rows and 'imp' fold importances)."""
    key = (work_root(spark), root, start, step, min_rows, tuple(sorted(forest.items())))
    if key not in _BACKTESTS:
        path = new_work_dir(spark, "backtest") + "/folds"
        rows = md.walk_forward_rows(feature_table(spark, root), start, step, min_rows)
        md.fit_and_score_groups(rows, **forest).write.partitionBy("kind").parquet(path)
        _BACKTESTS[key] = path
    return _BACKTESTS[key]


def walk_forward_backtest(spark: SparkSession, root: str, start: int = 2500, step: int = 250,
                          min_rows: int = 3000, threshold: float = 0.6, **forest) -> DataFrame:
    """Out-of-sample probability of every test row of every fold, with the signal at ``threshold``."""
    preds = spark.read.schema(md.FOLD_OUT_SCHEMA).parquet(backtest_outputs(spark, root, start, step, min_rows, **forest)) \
        .filter(F.col("kind") == "pred").select("symbol", "date", "fold", "target", "probability")
    return ev.threshold_signal(preds, threshold)


def backtest_report(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Pooled out-of-sample scores of the backtest per symbol."""
    preds = walk_forward_backtest(spark, root, **kwargs)
    counts = ev.metrics_from_counts(ev.confusion_counts(preds, threshold=kwargs.get("threshold", 0.6)))
    auc = ev.roc_auc(preds).select("symbol", "roc_auc")
    return counts.join(auc, "symbol", "left").select(
        "symbol", "rows", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy", "base_rate", "roc_auc")


def backtest_trade_log(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """The backtest's buy signals as long positions held until the symbol's next bar."""
    return ev.next_bar_positions(walk_forward_backtest(spark, root, **kwargs), usable_bars(spark, root)) \
        .filter(F.col("prediction") == 1) \
        .select("symbol", "entry_date", "exit_date", "fold", "probability", "entry_close", "exit_close", "day_return")


def backtest_returns(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """What the backtest's positions would have earned per symbol, against a position on every test day."""
    return ev.growth_of_positions(
        ev.next_bar_positions(walk_forward_backtest(spark, root, **kwargs), usable_bars(spark, root)))


def recommendation_track_record(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """How the backtest's recommendations held: share and size of next-bar rises per symbol and recommendation."""
    return ev.track_record(walk_forward_backtest(spark, root, **kwargs), usable_bars(spark, root))


def follow_recommendations(spark: SparkSession, root: str, opening_cash: int = 10_000, **kwargs) -> DataFrame:
    """What a new account would have had it traded one share by every recommendation of the backtest, row by row."""
    preds = walk_forward_backtest(spark, root, **kwargs).drop("prediction")
    prices = usable_bars(spark, root).select("symbol", "date", F.col("close").alias("price"))
    return follow(spark, ev.recommend(preds).join(prices, ["symbol", "date"]), opening_cash)


def follow(spark: SparkSession, rated: DataFrame, opening_cash: int) -> DataFrame:
    """Settle the orders that ``rated`` recommends; symbols are walked in parallel unless the cash runs out."""
    rated = written_once(spark, rated.select("date", "symbol", "probability", "recommendation", "price"))
    account = (spark.createDataFrame([(fl.ACCOUNT,)], "user_id bigint")
               .withColumn("opening_cash", F.lit(opening_cash).cast(ACCOUNTS["opening_cash"].dataType)))
    orders, trades = fl.recommended_orders(rated), spark.createDataFrame([], TRADES)
    settled = written_once(spark, o.settle_by_symbol(orders, account, trades))
    if not o.overdrawn_accounts(settled).isEmpty():
        settled = written_once(spark, o.settle_orders(orders, account, trades))
    return fl.followed_account(rated, settled, opening_cash)


def feature_importances(spark: SparkSession, root: str, start: int = 2500, step: int = 250, min_rows: int = 3000,
                        **forest) -> DataFrame:
    """Mean importance of each predictor over a symbol's fold models, ranked, top ten marked."""
    imps = spark.read.schema(md.FOLD_OUT_SCHEMA).parquet(backtest_outputs(spark, root, start, step, min_rows, **forest)) \
        .filter(F.col("kind") == "imp").select("symbol", "fold", "feature", "importance")
    return ev.mean_importance(imps).select("symbol", "feature", "mean_importance", "rank", "top10")


# ---------------------------------------------------------------------------------------------------------------
# Prediction and the model universe

ERROR_SHORT = "Not enough historical data for accurate prediction"
ERROR_NO_FEATURES = "Could not generate features for prediction"


def ensure_fallback(registry: ModelRegistry, features: Callable[[], DataFrame], fallback: str = md.FALLBACK, **forest) -> bool:
    """Train and save the fallback model when the registry lacks it; False when it cannot be trained.

    ``features`` gives the training table, which is built only if it is needed.
    """
    if registry.entries().filter(F.col("symbol") == fallback).limit(1).count():
        return True
    train_models_into(registry, features(), [fallback], **forest)
    return bool(registry.entries().filter(F.col("symbol") == fallback).limit(1).count())


def resolve_models_of(symbols: DataFrame, registry: ModelRegistry, fallback: str = md.FALLBACK) -> DataFrame:
    """For each symbol: its own model, else the fallback's, else a request to train the fallback."""
    entries = registry.entries().select("symbol", "location")
    fb_row = entries.filter(F.col("symbol") == fallback).select("location").first()  # registry metadata
    out = symbols.join(entries, "symbol", "left").withColumn(
        "_fb_location", F.lit(fb_row.location if fb_row else None).cast("string"))
    return out.select(
        "symbol",
        F.when(F.col("location").isNotNull(), F.col("symbol"))
        .when(F.col("_fb_location").isNotNull(), F.lit(fallback)).alias("model_symbol"),
        F.coalesce("location", "_fb_location").alias("location"),
        F.when(F.col("location").isNotNull(), "own").when(F.col("_fb_location").isNotNull(), "fallback")
        .otherwise("train_fallback").alias("source"))


def _training_table(spark: SparkSession, root: str, symbols=None) -> Callable[[], DataFrame]:
    """The whole training table, or only the fallback's rows when a few symbols are asked for."""
    if symbols is None:
        return lambda: feature_table(spark, root)
    return lambda: ind.build_features(usable_bars(spark, root, [md.FALLBACK]))


def predict_symbols(spark: SparkSession, root: str, registry_root: str | None = None, symbols=None, **forest) -> DataFrame:
    """Next-day recommendation (or the reason there is none) for every symbol with bars and the default list.

    ``symbols`` answers for those alone, from their own bars.
    """
    reg = _serving_registry(spark, root, registry_root)
    clean = usable_bars(spark, root, symbols)
    asked = known_symbols(spark, clean) if symbols is None else _listed(spark, symbols)
    return predict_for(spark, asked, clean, reg, _training_table(spark, root, symbols), **forest).drop("model_symbol")


def _listed(spark: SparkSession, symbols) -> DataFrame:
    return spark.createDataFrame([(symbol,) for symbol in dict.fromkeys(symbols)], "symbol string")


def known_symbols(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """The symbols with bars and those of the default list."""
    universe = spark.createDataFrame([(s,) for s in md.DEFAULT_UNIVERSE], "symbol string")
    return universe.unionByName(clean.select("symbol").distinct()).distinct()


def predict_for(spark: SparkSession, symbols: DataFrame, clean: DataFrame, registry: ModelRegistry,
                features: Callable[[], DataFrame] | None, **forest) -> DataFrame:
    """Recommendation for each of ``symbols`` from its model in ``registry``, else the fallback's, or the error.

    A missing fallback model is trained on the table that ``features`` gives; without ``features`` none is trained.
    """
    recent = clean.groupBy("symbol").agg(F.least(F.count(F.lit(1)), F.lit(1100)).alias("_recent"))
    latest = written_once(spark, ind.latest_feature_rows(clean))
    fallback_ok = features is None or ensure_fallback(registry, features, **forest)
    resolved = resolve_models_of(symbols, registry)
    status = (symbols.join(recent, "symbol", "left").join(latest.select("symbol", F.lit(True).alias("_feat")),
                                                          "symbol", "left")
              .join(resolved, "symbol", "left")
              .withColumn("error",
                          F.when(F.coalesce("_recent", F.lit(0)) < 1000, ERROR_SHORT)
                          .when(F.col("_feat").isNull(), ERROR_NO_FEATURES)
                          .when(F.col("model_symbol").isNull(),
                                F.lit("Prediction error: no model for the symbol and the fallback could not be "
                                      "trained" if not fallback_ok else "Prediction error: no model"))))
    to_score = (latest.join(status.filter(F.col("error").isNull()).select("symbol", "model_symbol"), "symbol")
                .withColumn("date", F.col("as_of")))
    in_use = latest.select("symbol").union(spark.createDataFrame([(md.FALLBACK,)], "symbol string"))
    scored = md.score_with_models(to_score, registry.models(in_use), "model_symbol") \
        .select("symbol", F.col("date").alias("as_of"), "probability", F.col("error").alias("_failed"))
    scored = written_once(spark, scored)
    rec = ev.recommend(scored.filter(F.col("_failed").isNull()).drop("_failed"))
    failed = scored.filter(F.col("_failed").isNotNull()).select("symbol", "_failed")
    return (status.join(failed, "symbol", "left")
            .select("symbol", F.coalesce("error", F.concat(F.lit("Prediction error: "), "_failed")).alias("error"),
                    "model_symbol")
            .join(rec, "symbol", "left")
            .select("symbol", "as_of", "prediction", "probability", "confidence", "recommendation", "color_class",
                    "message", "error", F.when(F.col("error").isNull(), F.col("model_symbol")).alias("model_symbol")))


def symbol_detail(spark: SparkSession, root: str, registry_root: str | None = None, symbols=None, **forest) -> DataFrame:
    """Quote, 90-day summary and next-day recommendation of every quoted symbol, or of ``symbols``, in one batch."""
    report = symbol_report(spark, root, symbols)
    reg = _serving_registry(spark, root, registry_root)
    pred = predict_for(spark, report.select("symbol"), usable_bars(spark, root, symbols), reg,
                       _training_table(spark, root, symbols), **forest)
    return report.join(pred, "symbol", "left").select(
        "symbol", "name", "price", "quote_ts", "first_close", "last_close", "last_date", "change_pct", "direction",
        "as_of", "prediction", "probability", "recommendation", "confidence", "color_class", "message", "error")


NOT_FOUND = "Stock not found"


def stock_pages(spark: SparkSession, root: str, symbols=None, registry_root: str | None = None, **forest) -> DataFrame:
    """The stock page of each requested symbol: quote, closes of the last 90 days and next-day recommendation.

    ``symbols`` are taken as typed, by default all that the quote service was asked for; they are trimmed and upper-cased
    and each result gives one row. Only the bars of requested symbols are read and scored. Symbols without a quote are not
    found; a failed prediction leaves the quote in place.
    """
    typed = read_quote_payloads(spark, root).select("symbol") if symbols is None else _listed(spark, symbols)
    asked = typed.select(F.upper(strip_unicode("symbol")).alias("symbol")).distinct()
    wanted = None if symbols is None else [row.symbol for row in asked.collect()]
    quotes = latest_quotes(read_quotes(spark, root), wanted).select("symbol", "name", "price")
    clean = usable_bars(spark, root, wanted).join(asked, "symbol", "left_semi")
    chart = trailing_window(clean).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("chart"))
    found = written_once(spark, asked.join(quotes, "symbol").join(chart, "symbol", "left").join(
        period_change(clean).select("symbol", "change_pct"), "symbol", "left"))
    predicted = predict_for(spark, found.select("symbol"), clean, _serving_registry(spark, root, registry_root),
                            _training_table(spark, root, wanted), **forest)
    pages = found.join(predicted.select("symbol", "as_of", "probability", "recommendation", "error"), "symbol", "left")
    return asked.join(pages.withColumn("_found", F.lit(True)), "symbol", "left").select(
        "symbol", "name", "price", "chart", "change_pct", "as_of", "probability", "recommendation",
        F.when(F.col("_found"), F.col("error")).otherwise(NOT_FOUND).alias("error"))


def holding_recommendations(spark: SparkSession, root: str, user_ids=None, registry_root: str | None = None,
                            **forest) -> DataFrame:
    """Next-day recommendation for every position held after settlement, with its current value.

    Short positions and those of unknown accounts count. Neither a failed prediction nor a missing price drops a
    position. ``user_ids`` answers for those accounts alone, with the same rows.
    """
    held = (ledger_rebuild(spark, root, user_ids=user_ids).groupBy("user_id", "symbol")
            .agg(F.sum(F.col("shares").cast("decimal(19,0)")).cast("decimal(38,0)").alias("shares"))
            .filter(F.col("shares") != 0))
    symbols = written_once(spark, held.select("symbol").distinct())
    clean = usable_bars(spark, root).join(symbols, "symbol", "left_semi")
    predicted = predict_for(spark, symbols, clean, _serving_registry(spark, root, registry_root), _training_table(spark, root),
                            **forest).select("symbol", "as_of", "probability", "recommendation", "error")
    return held.join(current_prices(read_quotes(spark, root)), "symbol", "left").join(predicted, "symbol", "left").select(
        "user_id", "symbol", "shares", "price", (F.col("shares") * F.col("price")).cast("decimal(38,4)").alias("market_value"),
        "as_of", "probability", "recommendation", "error")


def train_missing(registry: ModelRegistry, features: DataFrame, symbols=None, **forest) -> DataFrame:
    """Train and save the models that ``registry`` lacks, the fallback first, then ``symbols``; report on each."""
    spark = registry.spark
    wanted = list(dict.fromkeys([md.FALLBACK, *(symbols or md.DEFAULT_UNIVERSE)]))
    saved = {r.symbol for r in registry.entries().filter(F.col("symbol").isin(wanted)).select("symbol").collect()}
    missing = [s for s in wanted if s not in saved]
    fits = [train_models_into(registry, features, group, **forest)
            for group in ([s for s in missing if s == md.FALLBACK], [s for s in missing if s != md.FALLBACK]) if group]
    asked = spark.createDataFrame([(i, s, s in saved) for i, s in enumerate(wanted)], "n int, symbol string, saved boolean")
    fitted = spark.createDataFrame([], md.MODEL_SCHEMA).drop("model")
    for fit in fits:
        fitted = fitted.unionByName(fit)
    trained = F.col("train_rows").isNotNull() & F.col("error").isNull()
    return (asked.join(fitted, "symbol", "left").orderBy("n")
            .select("symbol", F.when(F.col("saved"), "exists").when(trained, "trained").otherwise("failed").alias("status"),
                    F.when(trained, F.col("train_rows")).alias("train_rows"),
                    F.when(~F.col("saved") & ~trained, F.coalesce("error", F.lit("no labelled rows"))).alias("error")))


def train_universe(spark: SparkSession, root: str, symbols=None, registry_root: str | None = None,
                   **forest) -> DataFrame:
    """Train and save missing models: the fallback SPY first, then the requested symbols."""
    return train_missing(_registry(spark, registry_root), feature_table(spark, root), symbols, **forest)


def train_and_recommend(spark: SparkSession, root: str, symbols=None, registry_root: str | None = None,
                        **forest) -> DataFrame:
    """Train the missing models, then recommend for every symbol from the registry that now holds them."""
    registry, features, clean = _registry(spark, registry_root), feature_table(spark, root), usable_bars(spark, root)
    train_missing(registry, features, symbols, **forest)
    return predict_for(spark, known_symbols(spark, clean), clean, registry, lambda: features, **forest).select(
        "symbol", "model_symbol", "as_of", "probability", "recommendation", "error")


def models_to_train(spark: SparkSession, root: str, registry_root: str | None = None, **forest) -> DataFrame:
    """Symbols of the default universe and of the bar history without a saved model, with whether they have
    labelled rows to train on. The registry starts with the fallback model, as prediction would leave it."""
    reg = _serving_registry(spark, root, registry_root)
    feats = feature_table(spark, root)
    ensure_fallback(reg, lambda: feats, **forest)
    universe = known_symbols(spark, usable_bars(spark, root))
    trainable = feats.groupBy("symbol").agg(F.count(F.lit(1)).alias("labelled_rows"))
    return (universe.join(reg.entries().select("symbol"), "symbol", "left_anti")
            .join(trainable, "symbol", "left")
            .select("symbol", F.coalesce("labelled_rows", F.lit(0)).cast("bigint").alias("labelled_rows"),
                    (F.coalesce("labelled_rows", F.lit(0)) > 0).alias("trainable")))


def resolve_models(spark: SparkSession, root: str, registry_root: str | None = None, **forest) -> DataFrame:
    """Model choice of every symbol of the universe and the bar history: own, fallback, or train the fallback.
    The registry starts with the fallback model when it can be trained."""
    reg = _serving_registry(spark, root, registry_root)
    ensure_fallback(reg, _training_table(spark, root), **forest)
    universe = known_symbols(spark, usable_bars(spark, root))
    return resolve_models_of(universe, reg)
