"""Ledger jobs: positions, cash, valuation, statements, history and ledger checks.

Each covers all accounts, or only ``user_ids``, which then filter the scan. ``ledger`` names a table written by
``plans.orders.ledger_rebuild`` to read in place of the landed trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import comparison
from tickbook.operators import ledger as lg
from tickbook.operators import quotes as q
from tickbook.plans.market import usable_bars
from tickbook.plans.orders import ledger_rebuild, settle_order_log_job
from tickbook.plans.sql_common import LATEST_QUOTES_CTE
from tickbook.session import new_work_dir
from tickbook.sources import read_accounts, read_quotes, read_trades


def positions(spark: SparkSession, root: str, user_ids=None, symbols=None, ledger: str | None = None) -> DataFrame:
    """Net shares and net cost per account and symbol; closed positions dropped."""
    return lg.positions(read_trades(spark, root, user_ids, symbols, ledger))


def cost_basis(spark: SparkSession, root: str, user_ids=None, symbols=None, ledger: str | None = None) -> DataFrame:
    """Unit cost (net cost / net shares) of every open position."""
    return lg.cost_basis(read_trades(spark, root, user_ids, symbols, ledger))


def cash_balances(spark: SparkSession, root: str, user_ids=None, ledger: str | None = None) -> DataFrame:
    """Current cash of every account derived from the ledger."""
    return lg.cash_balances(read_accounts(spark, root, user_ids), read_trades(spark, root, user_ids, ledger=ledger))


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The current priced quote per normalised symbol."""
    return q.latest_quotes(read_quotes(spark, root))


def position_values(spark: SparkSession, root: str, user_ids=None, symbols=None,
                    ledger: str | None = None) -> DataFrame:
    """Every open position marked to market at the current quote."""
    return lg.position_values(read_trades(spark, root, user_ids, symbols, ledger), read_quotes(spark, root))


def account_values(spark: SparkSession, root: str, user_ids=None, ledger: str | None = None) -> DataFrame:
    """Cash plus market value of open positions for every account."""
    return lg.account_values(read_accounts(spark, root, user_ids), read_trades(spark, root, user_ids, ledger=ledger),
                             read_quotes(spark, root))


def portfolio_statements(spark: SparkSession, root: str, user_ids=None, ledger: str | None = None) -> DataFrame:
    """The portfolio statement of every account: the library's entry job."""
    return lg.portfolio_statement(read_accounts(spark, root, user_ids),
                                  read_trades(spark, root, user_ids, ledger=ledger), read_quotes(spark, root))


def sellable_positions(spark: SparkSession, root: str, user_ids=None, ledger: str | None = None) -> DataFrame:
    """Holdings each account could sell, with the current price."""
    return lg.sellable_positions(read_accounts(spark, root, user_ids),
                                 read_trades(spark, root, user_ids, ledger=ledger), read_quotes(spark, root))


def trade_history(spark: SparkSession, root: str, user_ids=None, ledger: str | None = None) -> DataFrame:
    """Every ledger entry as Bought/Sold with a per-account sequence number."""
    return lg.trade_history(read_trades(spark, root, user_ids, ledger=ledger))


def ledger_anomalies(spark: SparkSession, root: str, user_ids=None, ledger: str | None = None) -> DataFrame:
    """Accounts whose ledger breaks a validation rule."""
    return lg.ledger_anomalies(read_accounts(spark, root, user_ids), read_trades(spark, root, user_ids, ledger=ledger))


def account_ledger(spark: SparkSession, root: str, user_ids=None, symbols=None, ledger: str | None = None) -> DataFrame:
    """Each trade with the cash and holding it leaves. Cash counts all symbols, so ``symbols`` only picks rows."""
    rows = lg.account_ledger(read_accounts(spark, root, user_ids), read_trades(spark, root, user_ids, ledger=ledger))
    return rows if symbols is None else rows.filter(F.col("symbol").isin(list(symbols)))


def realized_gains(spark: SparkSession, root: str, user_ids=None, symbols=None, ledger: str | None = None) -> DataFrame:
    """Profit or loss of every sale against the account's oldest unsold purchases."""
    return lg.realized_gains(read_trades(spark, root, user_ids, symbols, ledger))


def settled_history(spark: SparkSession, root: str, user_ids=None) -> DataFrame:
    """Transaction history after the order log is settled: existing trades, then the orders that were accepted.

    ``user_ids`` answers for those accounts alone, from their own trades and orders.
    """
    outcome, _ = settle_order_log_job(spark, root, new_work_dir(spark, "settle"), append_ledger=False, user_ids=user_ids)
    return lg.settled_history(read_accounts(spark, root, user_ids), read_trades(spark, root, user_ids), spark.read.parquet(outcome))


def account_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Value of every account at each month's end, over the existing trades and the settled orders."""
    return lg.account_value_history(read_accounts(spark, root), ledger_rebuild(spark, root), read_quotes(spark, root))


def accounts_against_market(spark: SparkSession, root: str, index: str = "SPY") -> DataFrame:
    """All accounts ranked by what they gained after settlement, each beside the same money put into an index fund."""
    accounts, trades = read_accounts(spark, root), ledger_rebuild(spark, root)
    compared = comparison.against_index(lg.account_values(accounts, trades, read_quotes(spark, root)), accounts, trades,
                                        usable_bars(spark, root, [index]))
    path = f"{new_work_dir(spark, 'against-market')}/accounts"
    compared.write.parquet(path)
    return comparison.with_place(spark.read.parquet(path), "gain")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

POSITIONS_SQL = """
SELECT user_id, symbol, CAST(SUM(shares) AS BIGINT) AS shares, CAST(SUM(total) AS DECIMAL(38,4)) AS net_cost
FROM trades GROUP BY user_id, symbol HAVING SUM(shares) <> 0
"""

COST_BASIS_SQL = """
SELECT user_id, symbol, CAST(SUM(total) AS DOUBLE) / CAST(SUM(shares) AS DOUBLE) AS unit_cost
FROM trades GROUP BY user_id, symbol HAVING SUM(shares) <> 0
"""

CASH_BALANCES_SQL = """
SELECT a.user_id, a.opening_cash, CAST(COALESCE(t.tt, 0) AS DECIMAL(38,4)) AS traded_total,
       CAST(a.opening_cash - COALESCE(t.tt, 0) AS DECIMAL(38,4)) AS cash
FROM accounts a LEFT JOIN (SELECT user_id, SUM(total) AS tt FROM trades GROUP BY user_id) t USING (user_id)
"""

LATEST_QUOTES_SQL = f"WITH {LATEST_QUOTES_CTE} SELECT * FROM latest_q"

POSITION_VALUES_SQL = f"""
WITH {LATEST_QUOTES_CTE},
pos AS (SELECT user_id, symbol, SUM(shares) AS shares FROM trades GROUP BY 1, 2 HAVING SUM(shares) <> 0)
SELECT p.user_id, p.symbol, CAST(p.shares AS BIGINT) AS shares, q.price,
       CAST(p.shares * q.price AS DECIMAL(38,4)) AS market_value
FROM pos p LEFT JOIN latest_q q USING (symbol)
"""

ACCOUNT_VALUES_SQL = f"""
WITH {LATEST_QUOTES_CTE},
pos AS (SELECT user_id, symbol, SUM(shares) AS shares FROM trades GROUP BY 1, 2 HAVING SUM(shares) <> 0),
val AS (SELECT p.user_id, COUNT(*) AS n, SUM(p.shares * q.price) AS mv, COUNT(*) - COUNT(q.price) AS unpriced
        FROM pos p LEFT JOIN latest_q q USING (symbol) GROUP BY 1),
cash AS (SELECT a.user_id, a.opening_cash - COALESCE((SELECT SUM(total) FROM trades t WHERE t.user_id = a.user_id), 0)
         AS cash FROM accounts a)
SELECT c.user_id, CAST(c.cash AS DECIMAL(38,4)) AS cash, CAST(COALESCE(v.n, 0) AS BIGINT) AS open_positions,
       CAST(CASE WHEN COALESCE(v.unpriced, 0) > 0 THEN NULL ELSE COALESCE(v.mv, 0) END AS DECIMAL(38,4))
         AS positions_value,
       CAST(c.cash + CASE WHEN COALESCE(v.unpriced, 0) > 0 THEN NULL ELSE COALESCE(v.mv, 0) END AS DECIMAL(38,4))
         AS account_value
FROM cash c LEFT JOIN val v USING (user_id)
"""

_USD = "CASE WHEN {v} IS NULL THEN NULL ELSE '$' || format('{{:,.2f}}', CAST(round({v}, 2) AS DOUBLE)) END"


def _usd(v: str) -> str:
    return _USD.format(v=v)


# net_cost / shares rounded half away from zero in exact integer arithmetic (ten-thousandths over shares).
_CENTS_TEXT = ("'$' || format('{:,.2f}', (CASE WHEN v.net_cost * v.shares < 0 THEN -1 ELSE 1 END) * "
               "((2 * abs(CAST(v.net_cost * 10000 AS HUGEINT)) + 100 * abs(v.shares)) // (200 * abs(v.shares)))"
               " / 100.0)")

PORTFOLIO_STATEMENTS_SQL = f"""
WITH {LATEST_QUOTES_CTE},
pos AS (SELECT user_id, symbol, SUM(shares) AS shares, SUM(total) AS net_cost FROM trades
        WHERE user_id IN (SELECT user_id FROM accounts) GROUP BY 1, 2 HAVING SUM(shares) <> 0),
val AS (SELECT p.*, q.price, p.shares * q.price AS market_value FROM pos p LEFT JOIN latest_q q USING (symbol)),
tot AS (SELECT user_id, SUM(market_value) AS mv, COUNT(*) - COUNT(market_value) AS unpriced FROM val GROUP BY 1),
cash AS (SELECT a.user_id, a.opening_cash - COALESCE((SELECT SUM(total) FROM trades t WHERE t.user_id = a.user_id), 0)
         AS cash FROM accounts a)
SELECT v.user_id,
       CAST(row_number() OVER (PARTITION BY v.user_id ORDER BY v.net_cost DESC, v.symbol) AS INTEGER)
         AS position_rank,
       v.symbol, CAST(v.shares AS BIGINT) AS shares, CAST(v.net_cost AS DECIMAL(38,4)) AS net_cost,
       CAST(v.net_cost AS DOUBLE) / CAST(v.shares AS DOUBLE) AS unit_cost, v.price,
       CAST(v.market_value AS DECIMAL(38,4)) AS market_value, CAST(c.cash AS DECIMAL(38,4)) AS cash,
       CAST(c.cash + CASE WHEN t.unpriced > 0 THEN NULL ELSE t.mv END AS DECIMAL(38,4)) AS account_value,
       {_CENTS_TEXT} AS unit_cost_text,
       {_usd('v.market_value')} AS market_value_text,
       {_usd('c.cash + CASE WHEN t.unpriced > 0 THEN NULL ELSE t.mv END')} AS account_value_text
FROM val v JOIN cash c USING (user_id) JOIN tot t USING (user_id)
"""

SELLABLE_POSITIONS_SQL = f"""
WITH {LATEST_QUOTES_CTE},
pos AS (SELECT user_id, symbol, SUM(shares) AS shares, SUM(total) AS net_cost FROM trades
        WHERE user_id IN (SELECT user_id FROM accounts) GROUP BY 1, 2 HAVING SUM(shares) <> 0)
SELECT p.user_id, p.symbol, CAST(p.shares AS BIGINT) AS shares, q.price, {_usd('q.price')} AS price_text,
       CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.net_cost DESC, p.symbol) AS INTEGER) AS list_rank
FROM pos p LEFT JOIN latest_q q USING (symbol)
"""

TRADE_HISTORY_SQL = """
SELECT trade_id, user_id, symbol,
       CASE WHEN total < 0 AND shares < 0 THEN 'Sold' ELSE 'Bought' END AS action,
       CASE WHEN total < 0 AND shares < 0 THEN -shares ELSE shares END AS shares,
       CASE WHEN total < 0 AND shares < 0 THEN -total ELSE total END AS total,
       CAST(CASE WHEN total < 0 AND shares < 0 THEN -total ELSE total END AS DOUBLE)
         / CAST(CASE WHEN total < 0 AND shares < 0 THEN -shares ELSE shares END AS DOUBLE) AS unit_price,
       CAST(trade_date || ' ' || trade_time AS TIMESTAMP) AS trade_ts,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY CAST(trade_date || ' ' || trade_time AS TIMESTAMP),
                               trade_id) AS INTEGER) AS seq
FROM trades
"""

LEDGER_ANOMALIES_SQL = """
WITH ids AS (SELECT user_id FROM accounts UNION SELECT user_id FROM trades),
tt AS (SELECT user_id, SUM(total) AS tt, COUNT(*) FILTER (WHERE total = 0) AS free, COUNT(*) AS n FROM trades GROUP BY 1),
d AS (SELECT user_id, COUNT(*) AS nd FROM (SELECT DISTINCT user_id, symbol, shares, total, trade_date, trade_time
      FROM trades) GROUP BY 1),
s AS (SELECT user_id, COUNT(*) AS short FROM (SELECT user_id, symbol FROM trades GROUP BY 1, 2
      HAVING SUM(shares) < 0) GROUP BY 1),
f AS (
  SELECT i.user_id, a.user_id IS NULL AS unknown_account,
         COALESCE(a.user_id IS NOT NULL AND a.opening_cash - COALESCE(tt.tt, 0) < 0, FALSE) AS negative_cash,
         CAST(COALESCE(s.short, 0) AS BIGINT) AS short_positions, CAST(COALESCE(tt.free, 0) AS BIGINT) AS free_trades,
         CAST(COALESCE(tt.n, 0) - COALESCE(d.nd, 0) AS BIGINT) AS double_submits
  FROM ids i LEFT JOIN accounts a USING (user_id) LEFT JOIN tt USING (user_id) LEFT JOIN d USING (user_id)
  LEFT JOIN s USING (user_id))
SELECT * FROM f WHERE unknown_account OR negative_cash OR short_positions > 0 OR free_trades > 0 OR double_submits > 0
"""

ACCOUNT_LEDGER_SQL = """
SELECT t.trade_id, t.user_id, t.symbol, t.shares, t.total, t.trade_date, t.trade_time,
       CAST(a.opening_cash - SUM(t.total) OVER (PARTITION BY t.user_id ORDER BY trade_date, trade_time, trade_id)
            AS DECIMAL(38,4)) AS cash_after,
       CAST(SUM(t.shares) OVER (PARTITION BY t.user_id, t.symbol ORDER BY trade_date, trade_time, trade_id) AS BIGINT)
         AS shares_after
FROM trades t LEFT JOIN accounts a USING (user_id)
"""
