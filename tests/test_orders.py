import sys
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickbook.operators import orders as o
from tickbook.sources.schemas import TRADES


def _example(spark, allow):
    # Made-up single-account order log with a known settlement.
    rows = [(1, "BUY", " aapl ", "10", 100), (2, "BUY", "MSFT", "20", 200), (3, "BUY", "AAPL", "51", 100),
            (4, "SELL", "AAPL", "4", 150), (5, "SELL", "AAPL", "7", 150), (6, "BUY", "AAPL", "0", 150),
            (7, "BUY", "AAPL", "1.5", 150), (8, "BUY", "NOPE", "x", None), (9, "SELL", "XYZ", "2", 50),
            (10, "SELL_ONE", "XYZ", None, 50), (11, "BUY", "MSFT", "28", 200)]
    df = spark.createDataFrame(
        [(i, 7, f"2026-01-01 00:00:{i:02d}", side, sym, sh, None if p is None else Decimal(p)) for i, side, sym, sh, p in rows],
        "order_id bigint, user_id bigint, ts string, side string, symbol string, shares_text string, "
        "price decimal(18,4)").withColumn("ts", F.to_timestamp("ts")).withColumn("symbol", o.normalize_symbol("symbol"))
    accounts = spark.createDataFrame([(7, "u", Decimal("10000"))], "user_id bigint, username string, "
                                     "opening_cash decimal(18,4)")
    trades = spark.createDataFrame([], "trade_id bigint, user_id bigint, symbol string, shares bigint, "
                                   "total decimal(18,4), trade_date string, trade_time string")
    out = o.settle_orders(o.validate_orders(df), accounts, trades, allow).orderBy("order_id").collect()
    return [(r.status, float(r.cash_after)) for r in out]


def test_settlement_example(spark):
    assert _example(spark, False) == [
        ("accepted", 9000), ("accepted", 5000), ("insufficient_cash", 5000), ("accepted", 5600),
        ("insufficient_shares", 5600), ("zero_shares", 5600), ("invalid_shares", 5600), ("unknown_symbol", 5600),
        ("insufficient_shares", 5600), ("insufficient_shares", 5600), ("accepted", 0)]
    allowed = _example(spark, True)
    assert allowed[8] == ("accepted", 5700) and allowed[9][0] == "insufficient_shares" and allowed[10] == ("accepted", 100)


def test_settlement_takes_more_tasks_for_more_orders_and_each_order_once(spark):
    assert o.task_count(50_000_000, spark) >= 100 * o.task_count(1, spark) / spark.sparkContext.defaultParallelism
    placed = [(i, 1, datetime(2024, 1, 2, i % 5), "BUY_ONE", None if i % 7 == 0 else "A", None) for i in range(20)]
    orders_twice = spark.createDataFrame(placed * 2, "order_id bigint, user_id bigint, ts timestamp, side string, symbol string, "
                                                     "shares_text string")
    quotes = spark.createDataFrame([(1, "A", datetime(2024, 1, 1), Decimal(2))], "quote_id bigint, symbol string, ts timestamp, "
                                                                                "price decimal(18,4)")
    accounts = spark.createDataFrame([(1, Decimal(9))], "user_id bigint, opening_cash decimal(18,4)")
    settled = o.settle_orders(o.validate_orders(o.price_orders(orders_twice, quotes, partitions=5)), accounts,
                              spark.createDataFrame([], TRADES), partitions=7)
    assert settled.rdd.getNumPartitions() == 7
    assert sorted(r.order_id for r in settled.collect()) == list(range(20))
    assert settled.filter("status = 'accepted'").count() == 4


def test_walk_takes_few_calls_per_order():
    """One busy account is walked in one task, so the calls that each of its orders costs decide how long that takes."""
    n = 2000
    orders = pd.DataFrame({
        "user_id": 7, "kind": 2, "ts": pd.Timestamp("2024-01-02", tz="UTC") + pd.to_timedelta(range(n), unit="s"),
        "order_id": range(n), "side": ["BUY", "SELL"] * (n // 2), "symbol": "SPY", "quantity": "2",
        "price_units": "10000", "status": "valid", "amount": None})
    start = pd.DataFrame({"user_id": [7], "kind": [0], "amount": ["30000"]})
    batches = [orders.head(1).assign(user_id=8), pd.concat([start, orders])]
    calls = []
    before = sys.getprofile()
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event in ("call", "c_call") else None)
    try:
        _, settled = o._settle_partitions(False)(iter(batches))
    finally:
        sys.setprofile(before)
    assert settled["status"].tolist() == ["accepted"] * n
    assert settled["cash"].tolist() == ["1.0000", "3.0000"] * (n // 2)
    assert settled["order_id"].tolist() == list(range(n))
    assert len(calls) < 12 * n
