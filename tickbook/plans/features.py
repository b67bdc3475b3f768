"""Indicator and feature jobs: the next-day label, each predictor family, the training table, the rows to score,
the fold plan, class weights and the per-symbol history status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import evaluation as ev
from tickbook.operators import indicators as ind
from tickbook.operators.quotes import normalize_symbol
from tickbook.plans.market import _CLASSIFIED_BARS, usable_bars
from tickbook.plans.sql_common import norm
from tickbook.session import new_work_dir, work_root
from tickbook.sources import read_quotes


def _family(spark: SparkSession, root: str, columns: list[str], recursive: bool = False) -> DataFrame:
    feats = ind.indicators(usable_bars(spark, root), with_recursive=recursive)
    return feats.select("symbol", "date", *columns)


def next_day_label(spark: SparkSession, root: str) -> DataFrame:
    """Next bar's close and whether it rose, for every clean bar."""
    return ind.next_day_label(usable_bars(spark, root))


def close_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's close over its trailing 2/5/60/250/1000-bar means."""
    return _family(spark, root, [f"close_ratio_{h}" for h in ind.HORIZONS])


def up_day_trends(spark: SparkSession, root: str) -> DataFrame:
    """Up days in trailing 2/5/60/250/1000-bar windows ending two bars back."""
    return _family(spark, root, [f"trend_{h}" for h in ind.HORIZONS])


def lagged_return(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's one-bar return."""
    return _family(spark, root, ["return1"])


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's volume over its five-bar mean."""
    return _family(spark, root, ["volume_ratio_5"])


def volume_force(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's volume times the size of yesterday's return."""
    return _family(spark, root, ["volume_force"])


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Five- and thirty-bar momentum ending yesterday."""
    return _family(spark, root, ["momentum_5", "momentum_30"])


def volatility(spark: SparkSession, root: str) -> DataFrame:
    """Five- and thirty-bar return volatility ending two bars back."""
    return _family(spark, root, ["volatility_5", "volatility_30"])


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar RSI from simple mean gains and losses, ending two bars back."""
    return _family(spark, root, ["rsi_14"])


def close_ema(spark: SparkSession, root: str) -> DataFrame:
    """Twelve- and twenty-six-bar exponential averages of the close, ending yesterday."""
    return ind.with_ema(usable_bars(spark, root).select("symbol", "date", "close")).select(
        "symbol", "date", "ema_12", "ema_26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram ending yesterday."""
    return (ind.with_ema(usable_bars(spark, root).select("symbol", "date", "close"))
            .select("symbol", "date", "macd", "macd_signal", (F.col("macd") - F.col("macd_signal"))
                    .alias("macd_histogram")))


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bar Bollinger bands at two deviations and their relative width, ending yesterday."""
    return _family(spark, root, ["bb_middle", "bb_upper", "bb_lower", "bb_width"])


def build_feature_table(spark: SparkSession, root: str, since: str = "1990-01-01",
                        require_label: bool = True) -> DataFrame:
    """The labelled training table of every symbol, written keyed by (symbol, date) and read back."""
    path = new_work_dir(spark, "features") + "/features"
    write_feature_table(ind.build_features(usable_bars(spark, root), since, require_label), path)
    return spark.read.parquet(path)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write features clustered by symbol and sorted by date, predictors in their fixed order."""
    (features.select(*ind.FEATURE_COLUMNS).repartition("symbol").sortWithinPartitions("symbol", "date")
     .write.parquet(path))


def feature_table(spark: SparkSession, root: str, since: str = "1990-01-01") -> DataFrame:
    """The training table as a lazy plan (no write)."""
    return ind.build_features(usable_bars(spark, root), since)


_WRITTEN_FEATURES: dict = {}


def written_feature_table(spark: SparkSession, root: str, since: str = "1990-01-01") -> DataFrame:
    """The training table written once per session and data folder under the work folder, then read back.

    Model jobs fit many forests on it; reading a written table cuts the lineage, so a lost executor recomputes
    from the table rather than from the raw bars.
    """
    key = (work_root(spark), root, since)
    if key not in _WRITTEN_FEATURES:
        path = new_work_dir(spark, "features") + "/features"
        write_feature_table(feature_table(spark, root, since), path)
        _WRITTEN_FEATURES[key] = path
    return spark.read.parquet(_WRITTEN_FEATURES[key])


def latest_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Newest bar of each symbol with its 25 predictors from the last 1,100 bars."""
    return ind.latest_feature_rows(usable_bars(spark, root))


def _labelled_days(clean: DataFrame) -> DataFrame:
    """Symbol, date and target of every row of the training table."""
    return ind.complete_days(clean.filter(F.col("date") >= F.lit("1990-01-01").cast("date")))


def walk_forward_folds(spark: SparkSession, root: str, start: int = 2500, step: int = 250,
                       min_rows: int = 3000) -> DataFrame:
    """Expanding-window fold plan per symbol over the training table."""
    return ev.walk_forward_folds(_labelled_days(usable_bars(spark, root)), start, step, min_rows)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced up/down class weights per symbol over the training table."""
    return ev.class_weights(_labelled_days(usable_bars(spark, root)))


def history_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each known symbol has enough history for a prediction and for a backtest."""
    clean = usable_bars(spark, root)
    counts = clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_count"))
    quoted = (read_quotes(spark, root).select(normalize_symbol("symbol").alias("symbol"))
              .filter(F.col("symbol").isNotNull()))
    symbols = counts.select("symbol").unionByName(quoted).distinct()
    labelled = _labelled_days(clean).groupBy("symbol").agg(F.count(F.lit(1)).alias("labelled_rows"))
    latest = (ind.complete_days(ind.newest_bars(clean, 1100), require_label=False).filter(F.col("tomorrow").isNull())
              .select("symbol", F.lit(True).alias("has_features")))
    out = (symbols.join(counts, "symbol", "left").join(labelled, "symbol", "left").join(latest, "symbol", "left")
           .select("symbol", F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
                   F.coalesce("labelled_rows", F.lit(0)).cast("bigint").alias("labelled_rows"),
                   F.coalesce("has_features", F.lit(False)).alias("has_features")))
    return out.select("symbol", "bar_count", (F.col("bar_count") > 0).alias("has_bars"),
                      (F.least(F.col("bar_count"), F.lit(1100)) < 1000).alias("short_history"),
                      "has_features", "labelled_rows", (F.col("labelled_rows") > 3000).alias("backtest_eligible"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests. The recursive averages have no SQL window form and are tested against a
# direct recurrence instead.

def _indicator_sql(source: str) -> str:
    """Window definitions of every non-recursive predictor over a ``clean`` CTE named ``source``."""
    return f"""
b0 AS (SELECT symbol, date, close, volume, row_number() OVER w - 1 AS t, lag(close) OVER w AS c1,
              lag(close, 2) OVER w AS c2, lead(close) OVER w AS tomorrow,
              close / lag(close) OVER w - 1 AS r, COALESCE(close - lag(close) OVER w, 0) AS d,
              CASE WHEN close > lag(close) OVER w THEN 1 ELSE 0 END AS up
       FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY date)),
b1 AS (SELECT *,
  CASE WHEN t >= 2 THEN c1 / AVG(close) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) END AS close_ratio_2,
  CASE WHEN t >= 2 THEN CAST(SUM(up) OVER (w ROWS BETWEEN 3 PRECEDING AND 2 PRECEDING) AS DOUBLE) END AS trend_2,
  CASE WHEN t >= 5 THEN c1 / AVG(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS close_ratio_5,
  CASE WHEN t >= 5 THEN CAST(SUM(up) OVER (w ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) AS DOUBLE) END AS trend_5,
  CASE WHEN t >= 60 THEN c1 / AVG(close) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) END AS close_ratio_60,
  CASE WHEN t >= 60 THEN CAST(SUM(up) OVER (w ROWS BETWEEN 61 PRECEDING AND 2 PRECEDING) AS DOUBLE) END AS trend_60,
  CASE WHEN t >= 250 THEN c1 / AVG(close) OVER (w ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) END AS close_ratio_250,
  CASE WHEN t >= 250 THEN CAST(SUM(up) OVER (w ROWS BETWEEN 251 PRECEDING AND 2 PRECEDING) AS DOUBLE) END AS trend_250,
  CASE WHEN t >= 1000 THEN c1 / AVG(close) OVER (w ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING) END
    AS close_ratio_1000,
  CASE WHEN t >= 1000 THEN CAST(SUM(up) OVER (w ROWS BETWEEN 1001 PRECEDING AND 2 PRECEDING) AS DOUBLE) END
    AS trend_1000,
  c1 / c2 - 1 AS return1,
  CASE WHEN t >= 5 AND COUNT(volume) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) = 5
       THEN lag(volume) OVER w / NULLIF(AVG(volume) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) END
    AS volume_ratio_5,
  lag(volume) OVER w * abs(c1 / c2 - 1) AS volume_force,
  c1 / lag(close, 6) OVER w - 1 AS momentum_5,
  c1 / lag(close, 31) OVER w - 1 AS momentum_30,
  CASE WHEN t >= 7 THEN stddev_samp(r) OVER (w ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) END AS volatility_5,
  CASE WHEN t >= 32 THEN stddev_samp(r) OVER (w ROWS BETWEEN 31 PRECEDING AND 2 PRECEDING) END AS volatility_30,
  SUM(greatest(d, 0)) OVER (w ROWS BETWEEN 15 PRECEDING AND 2 PRECEDING) / 14 AS g,
  SUM(greatest(-d, 0)) OVER (w ROWS BETWEEN 15 PRECEDING AND 2 PRECEDING) / 14 AS l,
  CASE WHEN t >= 20 THEN AVG(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS bb_middle,
  CASE WHEN t >= 20 THEN stddev_samp(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS bb_sd
  FROM b0 WINDOW w AS (PARTITION BY symbol ORDER BY date)),
feat AS (SELECT *,
  CASE WHEN t < 14 THEN NULL WHEN l > 0 THEN 100 - 100 / (1 + g / l) WHEN g > 0 THEN 100.0 END AS rsi_14,
  bb_middle + 2 * bb_sd AS bb_upper, bb_middle - 2 * bb_sd AS bb_lower,
  ((bb_middle + 2 * bb_sd) - (bb_middle - 2 * bb_sd)) / bb_middle AS bb_width,
  CASE WHEN tomorrow IS NOT NULL THEN CAST(tomorrow > close AS INTEGER) END AS target
  FROM b1)"""


def _family_sql(columns: list[str]) -> str:
    return f"WITH {_CLASSIFIED_BARS}, {_indicator_sql('clean')} SELECT symbol, date, {', '.join(columns)} FROM feat"


NEXT_DAY_LABEL_SQL = f"WITH {_CLASSIFIED_BARS}, {_indicator_sql('clean')} SELECT symbol, date, close, tomorrow, target FROM feat"
CLOSE_RATIOS_SQL = _family_sql([f"close_ratio_{h}" for h in ind.HORIZONS])
UP_DAY_TRENDS_SQL = _family_sql([f"trend_{h}" for h in ind.HORIZONS])
LAGGED_RETURN_SQL = _family_sql(["return1"])
VOLUME_RATIO_SQL = _family_sql(["volume_ratio_5"])
VOLUME_FORCE_SQL = _family_sql(["CAST(volume_force AS DOUBLE) AS volume_force"])
MOMENTUM_SQL = _family_sql(["momentum_5", "momentum_30"])
VOLATILITY_SQL = _family_sql(["volatility_5", "volatility_30"])
RSI_SQL = _family_sql(["rsi_14"])
BOLLINGER_BANDS_SQL = _family_sql(["bb_middle", "bb_upper", "bb_lower", "bb_width"])


# Labelled complete rows of the training table. The recursive MACD terms are defined from row 2 on, which the
# 1,000-row warm-up always passes, so completeness is decided by the window predictors and the label.
_FEATURE_ROWS = f"""{_CLASSIFIED_BARS},
clipped AS (SELECT * FROM clean WHERE date >= DATE '1990-01-01'),
{_indicator_sql('clipped')},
ft AS (SELECT * FROM feat WHERE target IS NOT NULL AND close_ratio_1000 IS NOT NULL AND trend_1000 IS NOT NULL
       AND return1 IS NOT NULL AND volume_ratio_5 IS NOT NULL AND volume_force IS NOT NULL AND momentum_30 IS NOT NULL
       AND volatility_30 IS NOT NULL AND rsi_14 IS NOT NULL AND bb_width IS NOT NULL AND close_ratio_2 IS NOT NULL
       AND close_ratio_5 IS NOT NULL AND close_ratio_60 IS NOT NULL AND close_ratio_250 IS NOT NULL
       AND trend_2 IS NOT NULL AND trend_5 IS NOT NULL AND trend_60 IS NOT NULL AND trend_250 IS NOT NULL
       AND momentum_5 IS NOT NULL AND volatility_5 IS NOT NULL AND bb_middle IS NOT NULL)"""

CLASS_WEIGHTS_SQL = f"""WITH {_FEATURE_ROWS}
SELECT symbol, COUNT(*) AS n, COUNT(*) FILTER (WHERE target = 1) AS n_up, COUNT(*) FILTER (WHERE target = 0) AS n_down,
       COUNT(*) / NULLIF(2.0 * COUNT(*) FILTER (WHERE target = 1), 0) AS weight_up,
       COUNT(*) / NULLIF(2.0 * COUNT(*) FILTER (WHERE target = 0), 0) AS weight_down
FROM ft GROUP BY symbol"""


def walk_forward_folds_sql(start: int = 2500, step: int = 250, min_rows: int = 3000) -> str:
    return f"""WITH {_FEATURE_ROWS},
r AS (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS rn,
             COUNT(*) OVER (PARTITION BY symbol) AS n FROM ft),
folds AS (SELECT DISTINCT symbol, n, CAST(FLOOR((rn - {start}) / {step}) AS INTEGER) AS fold FROM r
          WHERE rn >= {start} AND n > {min_rows})
SELECT f.symbol, f.fold, CAST({start} + f.fold * {step} AS BIGINT) AS train_rows,
       (SELECT COUNT(*) FROM r WHERE r.symbol = f.symbol AND r.rn >= {start} + f.fold * {step}
          AND r.rn < {start} + (f.fold + 1) * {step}) AS test_rows,
       (SELECT MIN(date) FROM r WHERE r.symbol = f.symbol) AS train_first_date,
       (SELECT MAX(date) FROM r WHERE r.symbol = f.symbol AND r.rn < {start} + f.fold * {step}) AS train_last_date,
       (SELECT MIN(date) FROM r WHERE r.symbol = f.symbol AND r.rn >= {start} + f.fold * {step}) AS test_first_date,
       (SELECT MAX(date) FROM r WHERE r.symbol = f.symbol AND r.rn < {start} + (f.fold + 1) * {step}) AS test_last_date
FROM folds f"""


WALK_FORWARD_FOLDS_SQL = walk_forward_folds_sql()

HISTORY_STATUS_SQL = f"""WITH {_FEATURE_ROWS},
cnt AS (SELECT symbol, COUNT(*) AS bar_count FROM clean GROUP BY symbol),
syms AS (SELECT symbol FROM cnt UNION
         SELECT {norm('symbol')} FROM quotes WHERE {norm('symbol')} IS NOT NULL),
lab AS (SELECT symbol, COUNT(*) AS labelled_rows FROM ft GROUP BY symbol),
recent AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM clean)
           WHERE rk <= 1100),
{_indicator_sql('recent').replace('b0 AS', 'rb0 AS').replace('FROM b0', 'FROM rb0').replace('b1 AS', 'rb1 AS')
    .replace('FROM b1', 'FROM rb1').replace('feat AS', 'rfeat AS')},
latest AS (SELECT DISTINCT symbol FROM rfeat WHERE tomorrow IS NULL AND close_ratio_1000 IS NOT NULL
           AND trend_1000 IS NOT NULL AND volume_ratio_5 IS NOT NULL AND volume_force IS NOT NULL
           AND volatility_30 IS NOT NULL AND rsi_14 IS NOT NULL AND bb_width IS NOT NULL AND momentum_30 IS NOT NULL
           AND return1 IS NOT NULL)
SELECT s.symbol, CAST(COALESCE(c.bar_count, 0) AS BIGINT) AS bar_count, COALESCE(c.bar_count, 0) > 0 AS has_bars,
       LEAST(COALESCE(c.bar_count, 0), 1100) < 1000 AS short_history, l.symbol IS NOT NULL AS has_features,
       CAST(COALESCE(lab.labelled_rows, 0) AS BIGINT) AS labelled_rows,
       COALESCE(lab.labelled_rows, 0) > 3000 AS backtest_eligible
FROM syms s LEFT JOIN cnt c USING (symbol) LEFT JOIN lab USING (symbol) LEFT JOIN latest l USING (symbol)"""
