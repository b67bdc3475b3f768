"""Daily bar operators: cleaning, rejects, clipping, trailing windows and the 90-day change.

Every per-symbol step runs on data hash-partitioned by ``symbol`` once, in ``clean_bars``: the duplicate check,
the per-symbol windows here and the indicator windows downstream all reuse that partitioning. Before it, exact
copies are collapsed by a whole-row aggregate with a map-side combine, so the bar pipeline has two shuffles and
neither can gather one symbol's repeated rows in a single task. A symbol's clean history has at most one row per calendar day, which bounds every
per-symbol partition and window frame (about 11,000 rows for 42 years) no matter how large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions import signed_percent_text

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]
CLEAN_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def bad_close() -> F.Column:
    c = F.col("close")
    return c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf")) | (c <= 0)


def classify_bars(bars: DataFrame, symbols=None) -> DataFrame:
    """Distinct landed rows with their copy count and the reason they are unusable (NULL when usable).

    Rows equal in all nine columns count once (Spark groups NULL with NULL and NaN with NaN). A (symbol, date)
    with more than one distinct row is ``duplicate_key``; otherwise a NULL, NaN, infinite, zero or negative close
    is ``bad_close``.
    """
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin(list(symbols)))
    # Exact copies collapse map-side first (the aggregate is keyed by the whole row, so even a symbol with a
    # flood of repeated rows spreads over tasks); only distinct rows are then clustered by symbol, once, for the
    # duplicate-key check and every per-symbol window downstream.
    # The per-symbol stage runs ~25 window expressions per row; an explicit partition count keeps adaptive
    # execution from coalescing it into a few tasks when the distinct rows are few.
    n = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                .repartition(n, "symbol"))
    per_key = Window.partitionBy("symbol", "date")
    versions = F.count(F.lit(1)).over(per_key)
    return distinct.withColumn(
        "reason", F.when(versions > 1, "duplicate_key").when(bad_close(), "bad_close"))


def clean_bars(bars: DataFrame, symbols=None) -> DataFrame:
    """Usable bars: unique per (symbol, date) with a finite positive close; dividends and splits dropped."""
    return classify_bars(bars, symbols).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def bar_rejects(bars: DataFrame, symbols=None) -> DataFrame:
    """The distinct landed rows ``clean_bars`` drops, with the reason and how many copies landed."""
    return classify_bars(bars, symbols).filter(F.col("reason").isNotNull()).select(
        *BAR_COLUMNS, "reason", "copies")


def clip_history(clean: DataFrame, since: str = "1990-01-01") -> DataFrame:
    """Clean bars on or after ``since`` (the training period), close and volume only."""
    return clean.filter(F.col("date") >= F.lit(since).cast("date")).select("symbol", "date", "close", "volume")


def trailing_window(clean: DataFrame, days: int = 90) -> DataFrame:
    """Bars within ``days`` calendar days of each symbol's own newest bar, both ends included."""
    last = F.max("date").over(Window.partitionBy("symbol"))
    return (clean.select("symbol", "date", "close", last.alias("_last"))
            .filter(F.col("date") >= F.date_sub("_last", days))
            .drop("_last"))


def period_change(clean: DataFrame, days: int = 90) -> DataFrame:
    """First and last close of the trailing window, percent change and direction (no change counts as up)."""
    w = (trailing_window(clean, days)
         .groupBy("symbol")
         .agg(F.min("date").alias("first_date"), F.min_by("close", "date").alias("first_close"),
              F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close")))
    pct = F.lit(100.0) * (F.col("last_close") - F.col("first_close")) / F.col("first_close")
    return (w.withColumn("change_pct", pct)
            .withColumn("direction", F.when(F.col("change_pct") >= 0, "up").otherwise("down"))
            .withColumn("change_text", signed_percent_text("change_pct"))
            .select("symbol", "first_date", "first_close", "last_date", "last_close", "change_pct", "direction",
                    "change_text"))


def last_n_bars(clean: DataFrame, n: int = 1100) -> DataFrame:
    """Each symbol's ``n`` newest bars (all when fewer), ``bar_rank`` 1 for the newest."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (clean.select("symbol", "date", "close", "volume", F.row_number().over(newest_first).alias("bar_rank"))
            .filter(F.col("bar_rank") <= n)
            .withColumn("bar_rank", F.col("bar_rank").cast("int")))
