"""Extreme numbers, damaged models, empty snapshots and malformed payloads."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbook.operators import indicators as ind
from tickbook.operators import models as md
from tickbook.operators import orders as o
from tickbook.operators.quotes import classify_quote_payloads
from tickbook.plans import models as pm
from tickbook.sources.schemas import PREDICTORS

TS = dt.datetime(2026, 1, 5, 12)


def test_settlement_is_exact_for_any_quantity(spark):
    largest = 9223372036854775807
    orders = spark.createDataFrame(
        [(1, 1, TS, "SELL", "A", largest, Decimal("2.5000"), "valid"), (2, 1, TS, "BUY", "B", 9007199254740993, Decimal("1"), "valid"),
         (3, 1, TS, "BUY", "C", None, None, "bad_shares")],
        "order_id long, user_id long, ts timestamp, side string, symbol string, quantity long, price decimal(18,4), status string")
    accounts = spark.createDataFrame([(1, "a", Decimal("10"), TS)], "user_id long, username string, opening_cash decimal(18,4), created_ts timestamp")
    trades = spark.createDataFrame([], "trade_id long, user_id long, symbol string, shares long, total decimal(18,4), trade_date string, trade_time string")
    got = o.settle_orders(orders, accounts, trades, allow_untraded_short=True).orderBy("order_id").collect()
    cash = Decimal("10") + largest * Decimal("2.5")
    assert [(r["quantity"], r["shares"], r["cash_after"]) for r in got] == [
        (largest, -largest, cash), (9007199254740993, 9007199254740993, cash - 9007199254740993), (None, None, cash - 9007199254740993)]


def test_payload_bodies_must_be_one_json_object(spark):
    good = '{"chart":{"result":[{"meta":{"shortName":"A","regularMarketPrice":1.5}}]}}'
    bodies = [good, good + " trailing <html>", good.replace('{"chart"', '{"x":1,"x":2,"chart"'), good + "\n",
              good + good, good + "\n{}", good + " trailing }", good + ",1]{}", good + "," + good, "[" + good + "]"]
    rows = spark.createDataFrame([(k, "A", TS, b) for k, b in enumerate(bodies)], "payload_id long, symbol string, ts timestamp, body string")
    got = [r["reason"] for r in classify_quote_payloads(rows).orderBy("payload_id").collect()]
    assert got == [None, "bad_json", None, None, *["bad_json"] * 6]


def _features(spark):
    rows = [(s, dt.date(2000, 1, 1) + dt.timedelta(days=k), (k * 7 + len(s)) % 3 % 2, *(float((k * (p + 3)) % 17) for p in range(len(PREDICTORS))))
            for s in ("A", "BB", "CCC") for k in range(150)]
    return spark.createDataFrame(rows, "symbol string, date date, target int, " + ", ".join(f"{p} double" for p in PREDICTORS))


def test_fits_do_not_depend_on_row_order_and_fail_alone(spark):
    feats = _features(spark)
    broken = feats.withColumn("target", F.when(F.col("symbol") != "CCC", F.col("target")))  # NULL targets can't be fitted
    one, two = (md.fit_models(f, n_trees=5).orderBy("symbol").collect() for f in (feats, feats.orderBy(F.desc("date"))))
    assert [bytes(r["model"]) for r in one] == [bytes(r["model"]) for r in two]
    failing = {r["symbol"]: r["error"] for r in md.fit_models(broken.where("symbol <> 'BB'"), n_trees=5).collect()}
    assert failing["CCC"] and failing["A"] is None
    # One damaged model, one without rows to score and rows without a model.
    saved = md.fit_models(feats, n_trees=5).withColumn("model", F.when(F.col("symbol") == "A", F.lit(b"damaged")).otherwise(F.col("model")))
    saved = saved.where("symbol <> 'CCC'").unionByName(saved.where("symbol = 'BB'").withColumn("symbol", F.lit("unused")))
    scored = {r["symbol"]: (r["n"], r["errors"]) for r in md.score_with_models(feats, saved).groupBy("symbol").agg(
        F.count("probability").alias("n"), F.count("error").alias("errors")).collect()}
    assert scored == {"A": (0, 150), "BB": (150, 0)}


def test_backtest_without_eligible_symbols_is_empty(spark):
    root = data_dir("sf0.001")
    for job in (pm.walk_forward_backtest, pm.backtest_report, pm.feature_importances):
        assert job(spark, root, min_rows=1_000_000, n_trees=2).count() == 0


def test_complete_days_count_the_training_rows(spark):
    bars = spark.read.parquet(f"{data_dir('sf0.001')}/bars.parquet").where("symbol = 'AAPL' AND close > 0").dropDuplicates(["date"])
    bars = bars.where(~F.isnan("close"))
    assert ind.complete_days(bars).count() == ind.complete_rows(ind.indicators(bars)).count() > 0
    huge = bars.withColumn("close", F.when(F.col("date") == "2015-06-01", F.lit(1e300)).otherwise(F.col("close")))
    assert ind.complete_days(huge).count() == ind.complete_days(bars).count()


def test_a_huge_close_only_affects_the_means_that_hold_it(spark):
    closes = [float(5 + k % 7) for k in range(2300)]
    closes[300], closes[310], closes[1200] = 1e300, 2e16, 3e15
    rows = [("A", dt.date(2000, 1, 1) + dt.timedelta(days=k), close, 1) for k, close in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double, volume long")
    got = ind.indicators(bars, with_recursive=False).orderBy("t").select("close_ratio_250", "close_ratio_1000").collect()
    for column, h in enumerate((250, 1000)):
        for t in range(len(closes)):
            want = None if t < h else closes[t - 1] / sum(close / h for close in closes[t - h:t])
            assert got[t][column] == (want if want is None else pytest.approx(want, rel=1e-12)), (h, t)
