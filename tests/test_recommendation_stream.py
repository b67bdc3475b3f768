"""Live recommendations: the final table depends on the landed bars alone, not on their order, batches or restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tickbook.operators.bars import clean_bars
from tickbook.sources.schemas import BARS
from tickbook.streaming import recommendations as sr

ENOUGH = 4


def _bar(symbol, day, close, volume=10):
    return (symbol, dt.date(2019, 11, 1) + dt.timedelta(days=day), None, None, None, close, volume, 0.0, 0.0)


def _newest_close(symbols, clean):
    """Stands in for a model: the newest close, or an error for a short history."""
    known = clean.groupBy("symbol").agg(F.count("*").alias("n"), F.max_by("close", "date").alias("newest"))
    short = F.coalesce("n", F.lit(0)) < ENOUGH
    return symbols.join(known, "symbol", "left").select(
        "symbol", F.when(~short, F.col("newest")).alias("probability"), F.when(~short, "HOLD").alias("recommendation"),
        F.when(short, "short").alias("error"))


def _land(spark, folder, *files):
    for rows in files:
        spark.createDataFrame(rows, BARS).coalesce(1).write.mode("append").parquet(str(folder))


def _run(spark, source, out, files_per_trigger=None):
    sr.run_recommendation_stream(spark, str(source), str(out), _newest_close, files_per_trigger)
    return {r.symbol: tuple(r)[1:] for r in sr.current_recommendations(spark, str(out)).collect()}


@pytest.fixture
def small_years(monkeypatch):
    monkeypatch.setattr(sr, "SCORED_BARS", ENOUGH)


def test_withdrawn_bars_take_recommendations_back(spark, tmp_path, small_years):
    source, out = tmp_path / "bars", tmp_path / "out"
    day = lambda n: dt.date(2019, 11, 1) + dt.timedelta(days=n)
    _land(spark, source, [_bar("AA", n, 1.0 + n) for n in (0, 70, 80)] + [_bar("BB", 5, 7.0), _bar("CC", 1, float("nan"))])
    assert _run(spark, source, out) == {"AA": (3, day(80), None, None, "short"), "BB": (1, day(5), None, None, "short")}
    # A late bar completes AA; an equal copy changes nothing; another version withdraws BB's only bar.
    _land(spark, source, [_bar("AA", 3, 9.0), _bar("AA", 80, 81.0), _bar("BB", 5, 7.5)])
    assert _run(spark, source, out) == {"AA": (4, day(80), 81.0, "HOLD", None)}
    # The bar stays withdrawn when its first version lands again, and AA's newest one falls away.
    _land(spark, source, [_bar("BB", 5, 7.0), _bar("AA", 80, 81.0, volume=None), _bar("AA", 4, 2.0)])
    assert _run(spark, source, out) == {"AA": (4, day(70), 71.0, "HOLD", None)}
    assert _run(spark, source, out) == {"AA": (4, day(70), 71.0, "HOLD", None)}


def test_batches_and_order_do_not_matter(spark, tmp_path, small_years):
    pick = random.Random(4)
    rows = [_bar(f"S{pick.randrange(6)}", pick.randrange(0, 500, 25), float(pick.choice([-1, 3, 3, 3, 4]))) for _ in range(150)]
    _land(spark, tmp_path / "bars", *[rows[i::4] for i in range(4)])
    whole = _run(spark, tmp_path / "bars", tmp_path / "whole")
    clean = clean_bars(spark.createDataFrame(rows, BARS))
    want = {r.symbol: (r.n, r.last) for r in clean.groupBy("symbol").agg(F.count("*").alias("n"), F.max("date").alias("last")).collect()}
    assert want and {symbol: row[:2] for symbol, row in whole.items()} == want
    assert _run(spark, tmp_path / "bars", tmp_path / "parts", 1) == whole
