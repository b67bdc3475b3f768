"""Lagged technical indicators of daily closes and the next-day label, for every symbol at once.

Conventions: per symbol in date order, ``t`` is the 0-based row number, ``C`` the close and ``V`` the volume.
Frames count rows, not days. Values that need more history than a symbol has at row ``t`` are NULL (Spark would
otherwise aggregate a partial frame). Most predictors end yesterday (``t-1``); trend, volatility and RSI end two
rows back, exactly as the models were specified.

Execution: the input must be clustered by symbol (``clean_bars`` does that with its single shuffle). The three
recursive averages (EMA-12, EMA-26 and the MACD signal) have no window-function form, so one grouped pandas
pass computes them per symbol over four narrow columns; every other indicator is a built-in window expression.
All windows share one partitioning and sort order, so no further shuffle or sort is planned. The 250- and
1,000-row means and all up-day counts use lags of running sums (exact decimals and integers) instead of sliding
frames, which Spark would re-aggregate row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbook.sources.schemas import PREDICTORS

HORIZONS = (2, 5, 60, 250, 1000)
LONG_HORIZONS = (250, 1000)
MOMENTUM_PERIODS = (5, 30)
VOLATILITY_PERIODS = (5, 30)
RSI_WINDOW = 14
BB_WINDOW, BB_K = 20, 2
EMA_FAST, EMA_SLOW, EMA_SIGNAL = 12, 26, 9
HUGE_CLOSE = 1e15  # closes from here on don't fit the exact running sums and are added to the windows that hold them

def _w():
    return Window.partitionBy("symbol").orderBy("date")


def _frame(a: int, b: int):
    return _w().rowsBetween(a, b)


def _running():
    return _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _div(a, b) -> F.Column:
    return F.try_divide(a, b)


# ---------------------------------------------------------------------------------------------------------------
# Recursive averages (grouped pandas pass)

_EMA_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal"]


def _ema_group(pdf):
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    close = pdf["close"].astype("float64")
    fast = close.ewm(span=EMA_FAST, adjust=False).mean()
    slow = close.ewm(span=EMA_SLOW, adjust=False).mean()
    macd = (fast - slow).shift(1)
    signal = macd.ewm(span=EMA_SIGNAL, adjust=False).mean()
    return pdf.assign(ema_12=fast.shift(1), ema_26=slow.shift(1), macd=macd, macd_signal=signal.shift(1))


def with_ema(bars: DataFrame) -> DataFrame:
    """Add ``ema_12``, ``ema_26`` (ending yesterday), ``macd`` and ``macd_signal`` per symbol; other columns pass
    through unchanged.

    ``E[0] = C[0]``, ``E[k] = a*C[k] + (1-a)*E[k-1]`` with ``a = 2/(span+1)``; ``macd[t] = E12[t-1] - E26[t-1]``
    and the signal is the span-9 average of ``macd`` from ``t = 1``, taken at ``t-1``. One group is one symbol's
    clean history, at most one row per calendar day. Applied to data already clustered by symbol (for example
    the output of the indicator windows) it adds no shuffle.
    """
    schema = T.StructType(list(bars.schema.fields) + [T.StructField(c, T.DoubleType()) for c in _EMA_COLUMNS])
    return bars.groupBy("symbol").applyInPandas(_ema_group, schema)


# ---------------------------------------------------------------------------------------------------------------
# Window indicators

def indicators(bars: DataFrame, with_recursive: bool = True) -> DataFrame:
    """All 25 predictors plus ``t``, ``tomorrow`` and ``target`` for every bar of ``symbol, date, close, volume``.

    Rows are never dropped here; see ``complete_rows``.
    """
    base = bars.select("symbol", "date", "close", "volume")
    c, v = F.col("close"), F.col("volume")
    _W = _w()
    level1 = base.select(
        "*",
        (F.row_number().over(_w()) - 1).alias("t"),
        F.lag(c, 1).over(_w()).alias("_c1"),
        F.lag(c, 2).over(_w()).alias("_c2"),
        F.lead(c, 1).over(_w()).alias("tomorrow"),
        *[F.lag(c, n + 1).over(_w()).alias(f"_cm{n}") for n in MOMENTUM_PERIODS],
        *[F.avg(c).over(_frame(-h, -1)).alias(f"_cavg{h}") for h in HORIZONS if h not in LONG_HORIZONS],
        F.sum(F.when(c < HUGE_CLOSE, c).otherwise(0).cast("decimal(38,18)")).over(_running()).alias("_csum"),
        F.lag(v, 1).over(_w()).alias("_v1"),
        F.avg(v).over(_frame(-5, -1)).alias("_vavg5"),
        F.count(v).over(_frame(-5, -1)).alias("_vcnt5"),
        F.avg(c).over(_frame(-BB_WINDOW, -1)).alias("_bbmid"),
        F.stddev_samp(c).over(_frame(-BB_WINDOW, -1)).alias("_bbsd"),
    )
    step = level1.select(
        "*",
        (_div(c, F.col("_c1")) - 1).alias("_r"),
        F.coalesce(c - F.col("_c1"), F.lit(0.0)).alias("_d"),
        F.coalesce((c > F.col("_c1")).cast("int"), F.lit(0)).alias("_up"),
    )
    level2 = step.select(
        "*",
        *[F.stddev_samp("_r").over(_frame(-n - 1, -2)).alias(f"_vol{n}") for n in VOLATILITY_PERIODS],
        F.sum(F.greatest(F.col("_d"), F.lit(0.0))).over(_frame(-RSI_WINDOW - 1, -2)).alias("_gain"),
        F.sum(F.greatest(-F.col("_d"), F.lit(0.0))).over(_frame(-RSI_WINDOW - 1, -2)).alias("_loss"),
        F.sum("_up").over(_running()).alias("_ups"),
        F.collect_list(F.when(c >= HUGE_CLOSE, F.struct("t", "close"))).over(_running()).alias("_huge"),
    )
    level3 = level2.select(
        "*",
        *[F.lag("_csum", k).over(_w()).alias(f"_csum_l{k}") for k in sorted({1, *[h + 1 for h in LONG_HORIZONS]})],
        *[F.lag("_ups", k, 0).over(_w()).alias(f"_ups_l{k}") for k in sorted({2, *[h + 2 for h in HORIZONS]})],
    )
    t = F.col("t")
    out = {}
    for h in HORIZONS:
        if h in LONG_HORIZONS:
            mean = ((F.col("_csum_l1") - F.coalesce(F.col(f"_csum_l{h + 1}"), F.lit(0))) / F.lit(h)).cast("double")
            inside = F.filter("_huge", lambda bar: (bar["t"] >= t - h) & (bar["t"] < t))
            mean = F.when(F.size("_huge") == 0, mean).otherwise(
                mean + F.aggregate(inside, F.lit(0.0), lambda total, bar: total + bar["close"] / h))
        else:
            mean = F.col(f"_cavg{h}")
        out[f"close_ratio_{h}"] = F.when(t >= h, _div(F.col("_c1"), mean))
        out[f"trend_{h}"] = F.when(t >= h, (F.col("_ups_l2") - F.col(f"_ups_l{h + 2}")).cast("double"))
    return1 = _div(F.col("_c1"), F.col("_c2")) - 1
    out["return1"] = return1
    out["volume_ratio_5"] = F.when((t >= 5) & (F.col("_vcnt5") == 5), _div(F.col("_v1").cast("double"),
                                                                           F.col("_vavg5")))
    out["volume_force"] = F.col("_v1").cast("double") * F.abs(return1)
    for n in MOMENTUM_PERIODS:
        out[f"momentum_{n}"] = _div(F.col("_c1"), F.col(f"_cm{n}")) - 1
    for n in VOLATILITY_PERIODS:
        out[f"volatility_{n}"] = F.when(t >= n + 2, F.col(f"_vol{n}"))
    g, l_ = F.col("_gain") / RSI_WINDOW, F.col("_loss") / RSI_WINDOW
    out["rsi_14"] = F.when(t < RSI_WINDOW, F.lit(None).cast("double")).when(l_ > 0, 100 - 100 / (1 + g / l_)).when(g > 0, F.lit(100.0))
    mid, sd = F.col("_bbmid"), F.col("_bbsd")
    full = t >= BB_WINDOW
    out["bb_middle"] = F.when(full, mid)
    out["bb_upper"] = F.when(full, mid + BB_K * sd)
    out["bb_lower"] = F.when(full, mid - BB_K * sd)
    out["bb_width"] = F.when(full, _div((mid + BB_K * sd) - (mid - BB_K * sd), mid))
    target = F.when(F.col("tomorrow").isNotNull(), (F.col("tomorrow") > c).cast("int"))
    keep = ["symbol", "date", "close", "volume", "t", "tomorrow"]
    windowed = level3.select(*keep, target.alias("target"), *[out[p].cast("double").alias(p) for p in out])
    if not with_recursive:
        return windowed
    # The recursive averages come last: the windows keep the symbol clustering, so the grouped pass needs no
    # shuffle of its own.
    ema = with_ema(windowed).withColumn("macd_histogram", F.col("macd") - F.col("macd_signal"))
    return ema.select(*keep, "target", "ema_12", "ema_26", *PREDICTORS)


def next_day_label(bars: DataFrame) -> DataFrame:
    """``tomorrow = C[t+1]`` and ``target = 1`` when it is strictly higher; both NULL on the newest bar."""
    nxt = F.lead("close", 1).over(_w())
    return bars.select("symbol", "date", "close", nxt.alias("tomorrow")).withColumn(
        "target", F.when(F.col("tomorrow").isNotNull(), (F.col("tomorrow") > F.col("close")).cast("int")))


def complete_rows(features: DataFrame, require_label: bool = True) -> DataFrame:
    """Rows whose 25 predictors (and, when ``require_label``, target) are all present."""
    cond = F.lit(True)
    for p in PREDICTORS + (["target"] if require_label else []):
        cond = cond & F.col(p).isNotNull()
    return features.filter(cond)


def complete_days(bars: DataFrame, require_label: bool = True) -> DataFrame:
    """``symbol, date, tomorrow, target`` of the rows :func:`complete_rows` keeps, without the recursive averages.

    Those are never NULL once the other predictors are there, so counting rows needs no Python step.
    """
    windowed = indicators(bars, with_recursive=False)
    cond = F.lit(True)
    for p in [p for p in PREDICTORS if p in windowed.columns] + (["target"] if require_label else []):
        cond = cond & F.col(p).isNotNull()
    return windowed.filter(cond).select("symbol", "date", "tomorrow", "target")


def newest_bars(clean: DataFrame, n: int) -> DataFrame:
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (clean.select("symbol", "date", "close", "volume", F.row_number().over(newest_first).alias("_rk"))
            .filter(F.col("_rk") <= n).drop("_rk"))


FEATURE_COLUMNS = ["symbol", "date", "close", "volume", "tomorrow", "target"] + PREDICTORS


def build_features(clean: DataFrame, since: str | None = "1990-01-01", require_label: bool = True) -> DataFrame:
    """The labelled training table: bars since ``since`` (``t`` restarts there), 25 predictors, complete rows."""
    bars = clean if since is None else clean.filter(F.col("date") >= F.lit(since).cast("date"))
    return complete_rows(indicators(bars), require_label).select(*FEATURE_COLUMNS)


def latest_feature_rows(clean: DataFrame, n: int = 1100, require_label: bool = False) -> DataFrame:
    """Per symbol, the newest bar with all 25 predictors computed from its newest ``n`` bars, ready to score.

    ``require_label=True`` selects the one-day-stale convention instead: the newest bar that still has a next
    bar (and so a label) is scored.
    """
    feats = indicators(newest_bars(clean, n))
    if require_label:
        labelled = complete_rows(feats, require_label=True)
        newest = labelled.withColumn("_last", F.max("date").over(Window.partitionBy("symbol"))) \
            .filter(F.col("date") == F.col("_last"))
    else:
        newest = complete_rows(feats.filter(F.col("tomorrow").isNull()), require_label=False)
    return newest.select("symbol", F.col("date").alias("as_of"), "close", *PREDICTORS)
