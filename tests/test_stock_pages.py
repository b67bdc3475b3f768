"""Answers for chosen symbols and holdings, and scoring of many rows with one model."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbook.operators import models as md
from tickbook.plans import ledger, market, models as pm
from tickbook.sources.registry import ModelRegistry

ASKED = [" spy ", "SPY", "aapl\n", "\u3000", "no such symbol"]  # made-up input as users might type it


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    """A data folder and a registry with models of the fallback and one other symbol."""
    root, registry = data_dir("sf0.001"), str(tmp_path_factory.mktemp("registry"))
    pm.train_universe(spark, root, symbols=["AAPL"], registry_root=registry, n_trees=5)
    return root, registry


def test_stock_pages_of_all_requests_and_of_some(spark, served):
    root, registry = served
    every = {r.symbol: r for r in pm.stock_pages(spark, root, registry_root=registry).collect()}
    typed = pm.read_quote_payloads(spark, root).select("symbol").distinct().collect()
    assert every.keys() == {r.symbol.strip().upper() for r in typed}
    some = {r.symbol: r for r in pm.stock_pages(spark, root, ASKED, registry).collect()}
    assert some.keys() == {"SPY", "AAPL", "", "NO SUCH SYMBOL"} and pm.stock_pages(spark, root, [], registry).count() == 0
    assert all(some[symbol] == every[symbol] for symbol in some if symbol in every)
    for symbol in ("", "NO SUCH SYMBOL"):
        assert some[symbol].asDict() == {**dict.fromkeys(some[symbol].asDict()), "symbol": symbol, "error": pm.NOT_FOUND}
    predicted = {r.symbol: r for r in pm.predict_symbols(spark, root, registry).collect()}
    quotes = {r.symbol: r for r in ledger.latest_quotes(spark, root).collect()}
    change = {r.symbol: r.change_pct for r in market.ninety_day_change(spark, root).collect()}
    closes = {}
    for r in market.trailing_90_day_bars(spark, root).collect():
        closes.setdefault(r.symbol, []).append((r.date, r.close))
    for symbol, page in every.items():
        if symbol not in quotes:
            assert page.error == pm.NOT_FOUND
            continue
        assert (page.name, page.price, page.change_pct) == (quotes[symbol].name, quotes[symbol].price, change.get(symbol))
        assert (None if page.chart is None else [tuple(bar) for bar in page.chart]) == (sorted(closes[symbol]) if symbol in closes else None)
        want = predicted.get(symbol)
        assert (page.as_of, page.probability, page.recommendation, page.error) == (
            (want.as_of, want.probability, want.recommendation, want.error) if want else (None, None, None, pm.ERROR_SHORT))
    assert {r.error is None for r in every.values()} == {True, False}


def test_predictions_for_chosen_symbols_equal_those_for_all(spark, served):
    root, registry = served
    every = {r.symbol: r for r in pm.predict_symbols(spark, root, registry).collect()}
    some = pm.predict_symbols(spark, root, registry, symbols=["AAPL", "MSFT", "V"]).collect()
    assert {r.symbol: r for r in some} == {symbol: every[symbol] for symbol in ("AAPL", "MSFT", "V")}
    assert [r.symbol for r in pm.symbol_detail(spark, root, registry, symbols=["AAPL"]).collect()] == ["AAPL"]


def test_models_are_own_fallback_or_missing(spark, served, tmp_path):
    root, registry = served
    source = {r.symbol: r.source for r in pm.resolve_models(spark, root, registry).collect()}
    assert source["SPY"] == source["AAPL"] == "own" and source["MSFT"] == source["V"] == "fallback"
    missing = {r.symbol: r.trainable for r in pm.models_to_train(spark, root, registry).collect()}
    assert missing.keys() == source.keys() - {"SPY", "AAPL"} and missing["MSFT"] and not missing["V"]
    symbols = spark.createDataFrame([("MSFT",)], "symbol string")
    assert pm.resolve_models_of(symbols, ModelRegistry(spark, str(tmp_path))).first().source == "train_fallback"


def test_one_model_scores_its_rows_in_several_groups(spark, served, monkeypatch):
    root, registry = served
    rows = pm.feature_table(spark, root).filter(F.col("symbol").isin("SPY", "MSFT")).withColumn("key", F.lit("SPY"))
    models = ModelRegistry(spark, registry).models()
    whole = md.score_with_models(rows, models, "key").orderBy("symbol", "date").collect()
    monkeypatch.setattr(md, "SCORED_ROWS", 1000)
    assert md.score_with_models(rows, models, "key").orderBy("symbol", "date").collect() == whole and len(whole) > 5000
