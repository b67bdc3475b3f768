"""An account that follows every recommendation, against a plain walk over the same rows."""

import datetime as dt
import random

import pytest

from tests.conftest import data_dir
from tickbook.plans import models as pm

SCHEMA = "date date, symbol string, probability double, recommendation string, price double"


def _walk(rows, cash):
    held, latest, out = {}, {}, []
    for day, symbol, probability, advice, price in sorted(rows, key=lambda r: (r[0], r[1])):
        latest[symbol], status = price, "hold"
        if advice in ("STRONG BUY", "WEAK BUY"):
            status = "insufficient_cash" if price > cash else "accepted"
            change = 1
        elif advice == "SELL":
            status = "accepted" if held.get(symbol, 0) else "insufficient_shares"
            change = -1
        if status == "accepted":
            cash -= change * price
            held[symbol] = held.get(symbol, 0) + change
        value = cash + sum(n * latest[s] for s, n in held.items())
        out.append((day, symbol, probability, advice, price, status, cash, held.get(symbol, 0), value))
    return out


def _same(got, want):
    got = sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1]))
    assert len(got) == len(want) > 0
    for mine, other in zip(got, want):
        assert mine[:6] == other[:6] and mine[7] == other[7], (mine, other)
        assert (mine[6], mine[8]) == pytest.approx((other[6], other[8]), abs=1e-6)


@pytest.mark.parametrize("cash", [150, 10**6])
def test_account_equals_a_plain_walk(spark, cash):
    # Made-up recommendations: the smaller account runs out of cash, the larger one never does.
    pick = random.Random(cash)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=day), symbol, 0.5, pick.choice(["STRONG BUY", "WEAK BUY", "HOLD", "SELL", "SELL", None]),
             pick.randrange(1, 1000) / 16) for day in range(40) for symbol in "ABCD" if pick.random() < 0.8]
    want = _walk(rows, cash)
    assert {"hold", "accepted", "insufficient_shares"} <= {r[5] for r in want}
    assert ("insufficient_cash" in {r[5] for r in want}) == (cash == 150)
    _same(pm.follow(spark, spark.createDataFrame(rows, SCHEMA), cash).collect(), want)


def test_no_recommendations_give_no_rows(spark):
    assert pm.follow(spark, spark.createDataFrame([], SCHEMA), 10_000).count() == 0


def test_every_row_of_the_backtest_is_followed(spark):
    folds = {"start": 6000, "step": 1500, "min_rows": 7000, "n_trees": 4}
    root = data_dir("sf0.001")
    got = pm.follow_recommendations(spark, root, **folds).collect()
    assert len(got) == pm.walk_forward_backtest(spark, root, **folds).count()
    _same(got, _walk([tuple(r)[:5] for r in got], 10_000))
