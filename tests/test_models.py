import datetime as dt
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickbook.operators import evaluation as ev
from tickbook.operators import forest
from tickbook.operators import indicators as ind
from tickbook.operators import models as md
from tickbook.operators.forest import Forest, fit_forest
from tickbook.plans import models as pm
from tickbook.sources.registry import ModelRegistry
from tickbook.sources.schemas import PREDICTORS


def _auc(p, y):
    pos, neg = p[y == 1], p[y == 0]
    return (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))


def test_forest_learns_planted_signal_and_not_noise():
    # Made-up predictors: one carries the label, the rest are noise.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 25))
    y = (x[:, 4] + rng.normal(scale=0.5, size=3000) > 0).astype(int)
    f = fit_forest(x[:2000], y[:2000], n_trees=60)
    p = f.predict_proba(x[2000:])
    assert ((p >= 0) & (p <= 1)).all()
    assert _auc(p, y[2000:]) > 0.8
    assert int(np.argmax(f.importances)) == 4
    assert f.importances.min() >= 0 and abs(f.importances.sum() - 1) < 1e-9
    noise = rng.integers(0, 2, 3000)
    g = fit_forest(x[:2000], noise[:2000], n_trees=60)
    assert 0.4 < _auc(g.predict_proba(x[2000:]), noise[2000:]) < 0.6


def test_forest_grows_and_scores_in_little_memory():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 9))
    y = (x[:, 0] + rng.normal(size=3000) > 0).astype(int)
    tracemalloc.start()
    f = fit_forest(x, y, n_trees=200)
    grown = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    f.predict_proba(x)
    scored = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert grown < 50 * 3000 * 200
    assert scored < 35 * 3000 * 200


def test_blocks_do_not_change_a_forest(monkeypatch):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 25))
    y = (x[:, 2] > 0.3).astype(int)
    whole = fit_forest(x, y, n_trees=15)
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 900)
    monkeypatch.setattr(forest, "_SCORED_CELLS", 100)
    parts = fit_forest(x, y, n_trees=15)
    assert all(np.array_equal(getattr(whole, name), getattr(parts, name)) for name in ("feature", "split_bin", "left", "right", "value"))
    assert np.array_equal(whole.predict_proba(x), parts.predict_proba(x))


def test_saved_forest_scores_the_same():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 25))
    y = (x[:, 0] > 0).astype(int)
    f = fit_forest(x, y, n_trees=20)
    assert np.array_equal(Forest.from_bytes(f.to_bytes()).predict_proba(x), f.predict_proba(x))


def test_scores_are_mean_leaf_values_found_in_little_memory():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 9))
    f = fit_forest(x, (x[:, 1] + rng.normal(size=3000) > 0).astype(int), n_trees=100)
    tracemalloc.start()
    scores = f.predict_proba(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 100_000

    def leaf(codes, node):
        while f.feature[node] >= 0:
            node = (f.left if codes[f.feature[node]] <= f.split_bin[node] else f.right)[node]
        return f.value[node]
    assert np.allclose(scores[:50], [np.mean([leaf(codes, root) for root in f.tree_roots]) for codes in f.bins(x[:50])])
    assert f.predict_proba(x[:0]).shape == (0,)


def _synthetic_features(spark, symbols=("AAA", "BBB"), n=400):
    # Made-up feature rows with a planted signal in close_ratio_2.
    rng = np.random.default_rng(11)
    frames = []
    for s in symbols:
        x = rng.normal(size=(n, len(PREDICTORS)))
        pdf = pd.DataFrame(x, columns=PREDICTORS)
        pdf["symbol"] = s
        pdf["date"] = [dt.date(2000, 1, 1) + dt.timedelta(days=i) for i in range(n)]
        pdf["target"] = (pdf["close_ratio_2"] > 0).astype("int32")
        frames.append(pdf)
    return spark.createDataFrame(pd.concat(frames)[["symbol", "date", "target", *PREDICTORS]])


def test_registry_round_trip_matches_in_task_scores(spark):
    feats = _synthetic_features(spark, symbols=("AAA", "^B/B=1"))
    reg = ModelRegistry(spark, tempfile.mkdtemp(prefix="registry-", dir="/tmp"))
    assert pm.train_models_into(reg, feats, n_trees=25).filter("error IS NULL").count() == 2
    entries = {r.symbol: r for r in reg.entries().collect()}
    assert sorted(entries) == ["AAA", "^B/B=1"]
    for symbol, entry in entries.items():
        assert entry.predictors == PREDICTORS
        assert symbol in {r.symbol for r in spark.read.parquet(entry.location).select("symbol").collect()}
    saved = md.score_with_models(feats, reg.models()).select("symbol", "date", "probability")
    rows = (feats.withColumn("fold", F.lit(0)).withColumn("_role", F.lit("train"))
            .unionByName(feats.withColumn("fold", F.lit(0)).withColumn("_role", F.lit("test"))))
    direct = md.fit_and_score_groups(rows, n_trees=25).filter("kind = 'pred'").select("symbol", "date", "probability")
    a = {(r.symbol, r.date): r.probability for r in saved.collect()}
    b = {(r.symbol, r.date): r.probability for r in direct.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    auc = ev.roc_auc(saved.join(feats.select("symbol", "date", "target"), ["symbol", "date"]))
    assert all(r.roc_auc > 0.9 for r in auc.collect())


def test_only_files_with_current_models_are_read(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "saved models"))
    saved = lambda *rows: spark.createDataFrame([(s, 9, 4, 1, text.encode()) for s, text in rows],
                                                "symbol string, train_rows long, up_rows long, num_trees int, model binary").coalesce(1)
    found = lambda models: {r.symbol: bytes(r.model).decode() for r in models.collect()}
    files = lambda models: " ".join(path for path in models.inputFiles() if "/blobs/" in path)
    assert found(registry.models()) == {}
    old, mixed, new = [registry.save(saved(*rows)) for rows in (
        [("A", "first")], [("A", "second"), ("B", "kept")], [("A", "third"), ("C", "only")])]
    assert found(registry.models()) == {"A": "third", "B": "kept", "C": "only"}
    read = files(registry.models())
    assert old not in read and mixed in read and new in read
    some = registry.models(spark.createDataFrame([("B",), ("B",), ("none",)], "symbol string"))
    assert found(some) == {"B": "kept"} and mixed in files(some) and new not in files(some)


def test_walk_forward_rows_never_train_on_test_dates(spark):
    feats = _synthetic_features(spark, n=260)
    rows = md.walk_forward_rows(feats, start=100, step=50, min_rows=150).toPandas()
    for (sym, fold), g in rows.groupby(["symbol", "fold"]):
        train, test = g[g._role == "train"], g[g._role == "test"]
        assert len(train) == 100 + 50 * fold
        assert train.date.max() < test.date.min()
        assert len(test) == min(50, 260 - (100 + 50 * fold))
    assert sorted(rows.fold.unique()) == [0, 1, 2, 3]


def test_recommendation_tiers_at_the_boundaries(spark):
    df = spark.createDataFrame([("S", p) for p in [0.6, 0.55, 0.5, 0.45, 0.4499, None, float("nan")]],
                               "symbol string, probability double")
    got = [(r.recommendation, r.confidence, r.color_class, r.prediction) for r in ev.recommend(df).collect()]
    assert got == [("STRONG BUY", "High", "buy-strong", 1), ("WEAK BUY", "Medium", "buy-weak", 1),
                   ("HOLD", "Low", "hold", 1), ("HOLD", "Low", "hold", 0), ("SELL", "High", "sell", 0),
                   (None, None, None, None), (None, None, None, None)]
    msg = ev.recommend(spark.createDataFrame([("SPY", 0.6234)], "symbol string, probability double")).first().message
    assert msg == "Our AI predicts a 62.34% probability of SPY increasing tomorrow"


def test_prediction_errors_and_fallback(spark):
    # Made-up bars: a long random walk for the fallback, a short history, and a flat series.
    rng = np.random.default_rng(2)
    days = pd.bdate_range("2015-01-01", periods=1200)
    walk = 50 * np.exp(np.cumsum(rng.normal(0, 0.01, 1200)))
    bars = pd.concat([
        pd.DataFrame({"symbol": "SPY", "date": days.date, "close": walk, "volume": rng.integers(1, 1000, 1200)}),
        pd.DataFrame({"symbol": "NEW", "date": days[:300].date, "close": walk[:300], "volume": 5}),
        pd.DataFrame({"symbol": "FLAT", "date": days.date, "close": 3.0, "volume": 7}),
    ])
    clean = spark.createDataFrame(bars, "symbol string, date date, close double, volume bigint")
    feats = ind.build_features(clean, since=None)
    reg = ModelRegistry(spark, tempfile.mkdtemp(prefix="registry-", dir="/tmp"))
    symbols = spark.createDataFrame([("SPY",), ("NEW",), ("FLAT",), ("GONE",)], "symbol string")
    out = {r.symbol: r for r in pm.predict_for(spark, symbols, clean, reg, lambda: feats, n_trees=15).collect()}
    assert out["NEW"].error == pm.ERROR_SHORT and out["GONE"].error == pm.ERROR_SHORT
    assert out["FLAT"].error == pm.ERROR_NO_FEATURES and out["FLAT"].probability is None
    assert out["SPY"].error is None and 0 <= out["SPY"].probability <= 1
    assert out["SPY"].as_of == days[-1].date()
    resolved = {r.symbol: r.source for r in pm.resolve_models_of(symbols, reg).collect()}
    assert resolved == {"SPY": "own", "NEW": "fallback", "FLAT": "fallback", "GONE": "fallback"}


def test_holdout_skips_symbols_without_both_sides(spark):
    feats = _synthetic_features(spark, symbols=("AAA", "OLD"), n=300)
    # OLD only has rows before the split, so it yields no predictions; AAA straddles the split.
    feats = feats.filter((F.col("symbol") == "AAA") | (F.col("date") < F.lit("2000-06-01").cast("date")))
    out = md.fit_and_score_groups(md.holdout_rows(feats, "2000-06-01"), n_trees=10).filter("kind = 'pred'")
    assert {r.symbol for r in out.select("symbol").distinct().collect()} == {"AAA"}
    assert out.count() == feats.filter("symbol = 'AAA' AND date >= DATE'2000-06-01'").count()


def test_train_universe_statuses_then_exists(spark):
    from tests.conftest import data_dir
    root = data_dir("sf0.001")
    reg_root = tempfile.mkdtemp(prefix="registry-", dir="/tmp")
    first = pm.train_universe(spark, root, registry_root=reg_root, n_trees=5).collect()
    assert [r.symbol for r in first][0] == "SPY" and len(first) == len(md.DEFAULT_UNIVERSE)
    status = {r.symbol: (r.status, r.train_rows, r.error) for r in first}
    for s in ("SPY", "AAPL", "MSFT"):
        assert status[s][0] == "trained" and status[s][1] > 3000 and status[s][2] is None
    for s in ("GOOGL", "TSLA", "V"):
        assert status[s][0] == "failed" and status[s][1] is None and status[s][2]
    again = {r.symbol: r.status for r in pm.train_universe(spark, root, registry_root=reg_root, n_trees=5).collect()}
    assert all(again[s] == "exists" for s in ("SPY", "AAPL", "MSFT"))


def test_symbol_detail_has_one_row_per_quoted_symbol(spark):
    from tests.conftest import data_dir
    from tickbook.plans import market
    root = data_dir("sf0.001")
    reg_root = tempfile.mkdtemp(prefix="registry-", dir="/tmp")
    detail = pm.symbol_detail(spark, root, registry_root=reg_root, n_trees=5)
    report = market.symbol_report(spark, root)
    assert sorted(r.symbol for r in detail.collect()) == sorted(r.symbol for r in report.collect())
    for r in detail.collect():
        assert (r.error is None) == (r.probability is not None)
        if r.error is None:
            assert r.as_of is not None and r.recommendation in {"STRONG BUY", "WEAK BUY", "HOLD", "SELL"}


FOLDS = {"start": 6000, "step": 1500, "min_rows": 7000, "n_trees": 4}


def test_backtest_positions_follow_its_signals(spark):
    from tests.conftest import data_dir
    root = data_dir("sf0.001")
    preds = pm.walk_forward_backtest(spark, root, **FOLDS).toPandas()
    log = pm.backtest_trade_log(spark, root, **FOLDS).toPandas()
    assert len(log) == (preds.prediction == 1).sum() > 0
    assert np.allclose(log.day_return, log.exit_close / log.entry_close - 1) and (log.exit_date > log.entry_date).all()
    signals = log.merge(preds, left_on=["symbol", "entry_date"], right_on=["symbol", "date"])
    assert len(signals) == len(log) and ((signals.exit_close > signals.entry_close) == (signals.target == 1)).all()
    report = {r.symbol: r for r in pm.backtest_report(spark, root, **FOLDS).collect()}
    returns = {r.symbol: r for r in pm.backtest_returns(spark, root, **FOLDS).collect()}
    assert set(report) == set(returns) == set(preds.symbol)
    for symbol, row in returns.items():
        mine = log[log.symbol == symbol]
        assert row.test_rows == (preds.symbol == symbol).sum() and row.positions == len(mine)
        assert row.positions == report[symbol].tp + report[symbol].fp and row.wins == report[symbol].tp
        assert np.isclose(row.growth, np.prod(mine.exit_close / mine.entry_close))
        assert row.baseline_growth > 0
    record = pm.recommendation_track_record(spark, root, **FOLDS).toPandas()
    strong = {r.symbol: (r.test_rows, r.ups) for r in record.itertuples() if r.recommendation == "STRONG BUY"}
    assert strong == {s: (r.tp + r.fp, r.tp) for s, r in report.items() if r.tp + r.fp}
    assert record.groupby("symbol").test_rows.sum().to_dict() == {s: r.rows for s, r in report.items()}
    closes = {(r.symbol, r.date): r.close for r in pm.usable_bars(spark, root).collect()}
    days = {s: sorted(d for symbol, d in closes if symbol == s) for s in report}
    following = {(s, a): closes[s, b] / closes[s, a] - 1 for s, own in days.items() for a, b in zip(own, own[1:])}
    sold = preds[preds.probability < 0.45]
    for r in record[record.recommendation == "SELL"].itertuples():
        mine = sold[sold.symbol == r.symbol]
        assert np.isclose(r.mean_return, np.mean([following[r.symbol, day] for day in mine.date]))
        assert np.isclose(r.up_share, mine.target.mean()) and np.isclose(r.base_up_share, preds[preds.symbol == r.symbol].target.mean())
    ranks = pm.feature_importances(spark, root, **FOLDS).toPandas()
    assert (ranks.groupby("symbol").size() == len(PREDICTORS)).all() and (ranks.groupby("symbol").top10.sum() == 10).all()


def test_backtest_returns_without_folds_are_empty(spark):
    from tests.conftest import data_dir
    none = {"min_rows": 10**6, "n_trees": 2}
    assert pm.backtest_trade_log(spark, data_dir("sf0.001"), **none).count() == 0
    assert pm.backtest_returns(spark, data_dir("sf0.001"), **none).count() == 0


def test_recommendations_use_the_models_trained_in_the_same_run(spark):
    from tests.conftest import data_dir
    root, reg_root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="registry-", dir="/tmp")
    rows = pm.train_and_recommend(spark, root, symbols=["AAPL", "NONE"], registry_root=reg_root, n_trees=5).collect()
    good = {r.symbol: r for r in rows if r.error is None}
    assert good["AAPL"].model_symbol == "AAPL" and good["MSFT"].model_symbol == good["SPY"].model_symbol == "SPY"
    assert {r.symbol for r in rows} == {r.symbol for r in pm.predict_symbols(spark, root, reg_root).collect()}
    assert all(r.probability is None and r.model_symbol is None and r.as_of is None for r in rows if r.error)
    own = md.score_with_models(pm.ind.latest_feature_rows(pm.usable_bars(spark, root)).withColumn("date", F.col("as_of")),
                               ModelRegistry(spark, reg_root).models())
    assert {r.symbol: r.probability for r in own.collect()}["AAPL"] == good["AAPL"].probability
