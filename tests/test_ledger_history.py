"""Account books, realised gains and month-end values against direct evaluation."""

import re
from collections import defaultdict, deque
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same, duck
from tickbook.operators import ledger as lg
from tickbook.plans import ledger
from tickbook.sources.schemas import TRADES


def _quotient(taken, total, shares):
    return (Decimal(taken) * total / Decimal(shares)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _gains(trades):
    """First in, first out, one trade at a time."""
    lots, out = defaultdict(deque), {}
    for t in sorted(trades, key=lambda t: (t.trade_date, t.trade_time, t.trade_id)):
        queue = lots[t.user_id, t.symbol]
        if t.shares > 0:
            queue.append([t.shares, t.total, t.shares])
            continue
        left, cost = -t.shares, Decimal(0)
        while left and queue:
            taken = min(left, queue[0][0])
            cost += _quotient(taken, queue[0][1], queue[0][2])
            queue[0][0] -= taken
            left -= taken
            if not queue[0][0]:
                queue.popleft()
        matched = -t.shares - left
        proceeds = _quotient(matched, t.total, t.shares)
        out[t.trade_id] = (-t.shares, matched, cost, proceeds, proceeds - cost)
    return out


def _assert_gains(trades):
    got = {r.trade_id: (r.sold_shares, r.matched_shares, r.cost, r.proceeds, r.gain)
           for r in lg.realized_gains(trades).collect()}
    assert got == _gains(trades.collect()) and got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gains_match_first_in_first_out(spark, folder):
    _assert_gains(ledger.read_trades(spark, data_dir(folder)))


def test_gains_of_partly_covered_sales(spark):
    # Made-up trades: sales before any purchase, across purchases and beyond the holding, some at the same second.
    shares = [-5, 3, 4, -5, -9, 7, -7, -1, 3, -1, -1, -1]
    rows = [(i, 1, "AB", n, (Decimal(10 * n) / 3).quantize(Decimal("0.0001")), "2025-01-01", f"00:00:{i // 3:02d}")
            for i, n in enumerate(shares)]
    rows += [(90, 1, "CD", 9_000_000_000_000_000, Decimal("33333333333333.3333"), "2025-01-02", "00:00:00"),
             (91, 1, "CD", -8_999_999_999_999_999, Decimal("-33333333333333.3331"), "2025-01-02", "00:00:00")]
    _assert_gains(spark.createDataFrame(rows, TRADES))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_ledger_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(ledger.account_ledger(spark, root), duck(root), ledger.ACCOUNT_LEDGER_SQL, ["trade_id"])


def test_chosen_accounts_give_the_same_rows_from_a_filtered_scan(spark):
    root = data_dir("sf0.001")
    full = ledger.account_ledger(spark, root).collect()
    users = [full[0].user_id, full[-1].user_id]
    some = ledger.account_ledger(spark, root, user_ids=users, symbols=["SPY", full[0].symbol])
    want = [r for r in full if r.user_id in users and r.symbol in ("SPY", full[0].symbol)]
    assert sorted(some.collect()) == sorted(want) and want
    one = ledger.portfolio_statements(spark, root, user_ids=users[:1])
    assert sorted(one.collect()) == sorted(r for r in ledger.portfolio_statements(spark, root).collect()
                                           if r.user_id == users[0])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(user_id,{users[0]})" in plan


MONTH_ENDS_SQL = r"""
WITH q AS (SELECT upper(trim(symbol)) AS symbol, ts, quote_id, price FROM quotes WHERE price IS NOT NULL),
m AS (SELECT DISTINCT last_day(CAST(trade_date AS DATE)) AS month_end FROM rebuilt),
pos AS (SELECT m.month_end, t.user_id, t.symbol, SUM(t.shares) AS shares
        FROM m JOIN rebuilt t ON CAST(t.trade_date AS DATE) <= m.month_end GROUP BY ALL HAVING SUM(t.shares) <> 0),
sym AS (SELECT DISTINCT month_end, symbol FROM pos),
pr AS (SELECT sym.month_end, sym.symbol, arg_max(q.price, (q.ts, q.quote_id)) AS price
       FROM sym JOIN q ON q.symbol = sym.symbol AND CAST(q.ts AS DATE) <= sym.month_end GROUP BY ALL),
v AS (SELECT month_end, user_id, COUNT(*) AS n, COUNT(price) AS priced, SUM(shares * price) AS mv
      FROM pos LEFT JOIN pr USING (month_end, symbol) GROUP BY ALL),
c AS (SELECT m.month_end, t.user_id, SUM(t.total) AS spent
      FROM m JOIN rebuilt t ON CAST(t.trade_date AS DATE) <= m.month_end GROUP BY ALL),
r AS (SELECT a.user_id, m.month_end, CAST(a.opening_cash - COALESCE(spent, 0) AS DECIMAL(38,4)) AS cash,
             CAST(COALESCE(n, 0) AS BIGINT) AS open_positions,
             CAST(CASE WHEN n > priced THEN NULL ELSE COALESCE(mv, 0) END AS DECIMAL(38,4)) AS positions_value
      FROM accounts a CROSS JOIN m LEFT JOIN v USING (user_id, month_end) LEFT JOIN c USING (user_id, month_end))
SELECT *, CAST(cash + positions_value AS DECIMAL(38,4)) AS account_value FROM r"""


SETTLED_HISTORY_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_id IS NOT NULL, part_time, id) AS seq
           FROM (SELECT r.*, CASE WHEN r.order_id IS NULL THEN r.trade_date || ' ' || r.trade_time
                                  ELSE strftime(o.ts, '%Y-%m-%d %H:%M:%S.%f') END AS part_time,
                        COALESCE(r.order_id, r.trade_id) AS id
                 FROM rebuilt r LEFT JOIN (SELECT DISTINCT order_id, ts FROM order_requests) o USING (order_id)))
SELECT l.user_id, seq, CASE WHEN order_id IS NULL THEN trade_id END AS trade_id, order_id, trade_date, trade_time, symbol,
       CASE WHEN total < 0 AND shares < 0 THEN 'Sold' ELSE 'Bought' END AS action,
       CAST(CASE WHEN total < 0 AND shares < 0 THEN -shares ELSE shares END AS BIGINT) AS shares,
       CASE WHEN total < 0 AND shares < 0 THEN -total ELSE total END AS total,
       CAST(total AS DOUBLE) / shares AS unit_price,
       CAST(a.opening_cash - SUM(total) OVER (PARTITION BY l.user_id ORDER BY seq) AS DECIMAL(38,4)) AS cash_after,
       CAST(SUM(shares) OVER (PARTITION BY l.user_id, symbol ORDER BY seq) AS DECIMAL(38,0)) AS shares_after
FROM l LEFT JOIN accounts a ON a.user_id = l.user_id"""


def _small_ledger(spark):
    """Two accounts, one of them without an accounts row, with trades over three months and one settled order."""
    accounts = spark.createDataFrame([(1, Decimal(1000)), (3, Decimal(50))], "user_id bigint, opening_cash decimal(18,4)")
    rows = [(i, 1 + i % 2, "AB"[i % 3 == 0], (-1) ** (i // 4) * (1 + i % 5), Decimal((-1) ** (i // 4) * (10 + i)),
             f"2024-0{1 + i % 3}-11", f"1{i % 4}:00:00") for i in range(40)]
    trades = spark.createDataFrame(
        rows, "trade_id bigint, user_id bigint, symbol string, shares bigint, total decimal(18,4), trade_date string, trade_time string")
    settled = spark.createDataFrame([(7, 1, datetime(2024, 5, 1, 9), "A", 2, Decimal(30), "accepted")],
                                    "order_id bigint, user_id bigint, ts timestamp, symbol string, shares bigint, "
                                    "total decimal(38,4), status string")
    return accounts, trades, settled


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_settled_history_shuffles_entries_twice_and_busy_accounts_in_slices(spark):
    accounts, trades, settled = _small_ledger(spark)
    history = lg.settled_history(accounts, trades, settled)
    # Besides the entries: three small ones for the offsets of busy accounts, two that count entries per account.
    assert _plan(history).count("Exchange hashpartitioning") <= 7
    rows = sorted(history.collect(), key=lambda r: (r.user_id, r.seq))
    assert rows == sorted(lg.settled_history(accounts, trades, settled, busy_entries=1).collect(), key=lambda r: (r.user_id, r.seq))
    assert len(rows) == 41 and {r.user_id for r in rows if r.cash_after is None} == {2}
    last = [r for r in rows if r.user_id == 1][-1]
    spent = sum(t.total for t in trades.filter("user_id = 1").collect()) + 30
    assert (last.order_id, last.seq, last.cash_after) == (7, 21, 1000 - spent)


def test_months_carried_forward_are_not_shuffled(spark):
    accounts, trades, _ = _small_ledger(spark)
    # A table whose size Spark knows, so that the few month-end prices are sent to the positions.
    quotes = spark.sql("""SELECT CAST(quote_id AS bigint) AS quote_id, symbol, CAST(ts AS timestamp) AS ts,
                                 CAST(price AS decimal(18,4)) AS price
                          FROM VALUES (1, 'A', '2024-01-02', 5), (2, 'B', '2024-02-02', 6) AS q(quote_id, symbol, ts, price)""")
    values = lg.account_value_history(accounts, trades, quotes)
    assert not re.search(r"Exchange hashpartitioning\(user_id#\d+L?, month_end#", _plan(values))
    rows = {(r.user_id, r.month_end.month): r for r in values.collect()}
    assert len(rows) == 6 and rows[3, 1].account_value == 50
    assert rows[1, 3].cash == 1000 - sum(t.total for t in trades.filter("user_id = 1").collect())
