"""Accounts against the index fund, compared with plain SQL over the rebuilt ledger, and places with ties."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from tickbook.operators.comparison import against_index, with_place
from tickbook.plans import ledger, market

AGAINST_MARKET_SQL = f"""
WITH spy AS (SELECT date, close FROM ({market.LOAD_BARS_SQL}) WHERE symbol = 'SPY'),
priced AS (SELECT t.user_id, t.total, s.close FROM rebuilt t ASOF LEFT JOIN spy s ON CAST(t.trade_date AS DATE) >= s.date),
units AS (SELECT user_id, SUM(CAST(total AS DOUBLE) / close) AS units, COUNT(*) - COUNT(close) AS missing
          FROM priced GROUP BY 1),
v AS (SELECT * FROM ({ledger.ACCOUNT_VALUES_SQL.replace("trades", "rebuilt")})),
g AS (SELECT a.user_id, v.account_value, CAST(v.account_value - a.opening_cash AS DECIMAL(38,4)) AS gain,
             round(CAST(v.cash AS DOUBLE) + CASE WHEN u.user_id IS NULL THEN 0 WHEN missing = 0
                   THEN units * (SELECT arg_max(close, date) FROM spy) END, 2) AS market_value
      FROM accounts a JOIN v USING (user_id) LEFT JOIN units u ON u.user_id = a.user_id)
SELECT *, CASE WHEN gain IS NOT NULL THEN rank() OVER (ORDER BY gain DESC NULLS LAST) END AS place FROM g"""


def test_places_share_ties_and_skip_nulls(spark):
    rng = random.Random(2)
    gains = [None, 0, 0] + [rng.choice([0, rng.randint(-500, 500)]) for _ in range(3000)]
    rows = spark.createDataFrame([(k, None if g is None else Decimal(g)) for k, g in enumerate(gains)],
                                 "user_id long, gain decimal(38,4)")
    known = sorted((g for g in gains if g is not None), reverse=True)
    first = {g: known.index(g) + 1 for g in set(known)}
    assert {r.user_id: r.place for r in with_place(rows, "gain").collect()} == {k: first.get(g) for k, g in enumerate(gains)}
    assert with_place(rows.filter("false"), "gain").count() == 0


def test_trades_before_the_first_index_bar_and_without_any_bar(spark):
    accounts = spark.createDataFrame([(k, Decimal(100), datetime(2025, 1, 1)) for k in (1, 2, 3)],
                                     "user_id long, opening_cash decimal(18,4), created_ts timestamp")
    values = spark.createDataFrame([(1, Decimal(80), None), (2, Decimal(60), Decimal(90)), (3, Decimal(100), Decimal(100))],
                                   "user_id long, cash decimal(38,4), account_value decimal(38,4)")
    trades = spark.createDataFrame([(1, "2025-01-01", Decimal(20)), (2, "2025-01-04", Decimal(40))],
                                   "user_id long, trade_date string, total decimal(38,4)")
    bars = spark.createDataFrame([(date(2025, 1, 3), 10.0), (date(2025, 1, 9), 15.0)], "date date, close double")
    got = {r.user_id: r.market_value for r in against_index(values, accounts, trades, bars).collect()}
    assert got == {1: None, 2: 120.0, 3: 100.0}
    got = {r.user_id: r.market_value for r in against_index(values, accounts, trades, bars.filter("false")).collect()}
    assert got == {1: None, 2: None, 3: 100.0}
