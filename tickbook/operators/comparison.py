"""Accounts compared with an index fund and with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 200


def closes_by_day(days: DataFrame, bars: DataFrame) -> DataFrame:
    """``trade_date, close`` for every day in ``days``: the close of the newest bar up to it, NULL before the first bar.

    ``bars`` are those of one symbol, so both inputs have at most one row per calendar day.
    """
    closes = bars.select(F.date_format("date", "yyyy-MM-dd").alias("trade_date"), "close", F.lit(False).alias("asked"))
    both = days.select("trade_date", F.lit(None).cast("double").alias("close"), F.lit(True).alias("asked")).unionByName(closes)
    newest = F.last("close", ignorenulls=True).over(Window.partitionBy(F.lit(1)).orderBy("trade_date", "asked"))
    return both.withColumn("close", newest).filter("asked").select("trade_date", "close")


def against_index(values: DataFrame, accounts: DataFrame, trades: DataFrame, bars: DataFrame) -> DataFrame:
    """``user_id, account_value, gain, market_value`` of every account.

    ``market_value`` is what the account would be worth had every trade's money bought the index instead, in fractions of
    a share, at its newest close on that day; sales sell the index. It is NULL if the index has no close for a trade.
    ``values`` holds the accounts' cash and value, ``bars`` the usable bars of the index.
    """
    daily = trades.groupBy("user_id", "trade_date").agg(F.sum("total").cast("double").alias("spent"))
    # One row per calendar day at most.
    closes = F.broadcast(closes_by_day(trades.select("trade_date").distinct(), bars))
    held = (daily.join(closes, "trade_date", "left").groupBy("user_id")
            .agg(F.sum(F.col("spent") / F.col("close")).alias("units"), F.count_if(F.col("close").isNull()).alias("unpriced")))
    newest = F.broadcast(bars.agg(F.max_by("close", "date").alias("newest")).withColumn("priced", F.lit(True)))
    in_index = F.when(F.col("unpriced").isNull(), F.lit(0.0)).when(F.col("unpriced") == 0, F.col("units") * F.col("newest"))
    return (accounts.select("user_id", "opening_cash").join(values.select("user_id", "cash", "account_value"), "user_id")
            .join(held, "user_id", "left").withColumn("priced", F.lit(True)).join(newest, "priced", "left")
            .select("user_id", "account_value",
                    (F.col("account_value") - F.col("opening_cash")).cast("decimal(38,4)").alias("gain"),
                    F.round(F.col("cash").cast("double") + in_index, 2).alias("market_value")))


def _slice(column: str, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<double>"), lambda c: c < F.col(column).cast("double")))


def with_place(rows: DataFrame, column: str, name: str = "place") -> DataFrame:
    """Add each row's place by ``column``, greatest first; equal values share a place and NULL has none.

    Rows are counted per value, and values ranked inside slices between quantiles, so no task sees all of them. Reads
    ``rows`` more than once: pass a written table.
    """
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    share = [k / SLICES for k in range(1, SLICES)]
    cuts = counts.agg(F.percentile_approx(F.col(column).cast("double"), share)).first()[0] or []
    sliced = counts.withColumn("_slice", _slice(column, sorted(set(cuts))))
    above = Window.partitionBy(F.lit(1)).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    greater = Window.partitionBy("_slice").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per slice.
    offsets = F.broadcast(sliced.groupBy("_slice").agg(F.sum("_n").alias("_all"))
                          .select("_slice", F.coalesce(F.sum("_all").over(above), F.lit(0)).alias("_above")))
    places = sliced.join(offsets, "_slice").select(
        column, (F.col("_above") + F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).alias(name))
    return rows.join(places, column, "left").select(*rows.columns, name)
