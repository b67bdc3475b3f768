"""Market data jobs: bar cleaning and rejects, history windows, 90-day summaries, quote payload ingestion and the
per-symbol report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import bars as b
from tickbook.operators import quotes as q
from tickbook.plans.sql_common import LATEST_QUOTES_CTE, norm
from tickbook.session import new_work_dir
from tickbook.sources import read_bars, read_quote_payloads, read_quotes


def usable_bars(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Usable daily bars: unique per symbol and date with a finite positive close."""
    return b.clean_bars(read_bars(spark, root), symbols)


def load_bars(spark: SparkSession, root: str, symbols=None, out_dir: str | None = None) -> DataFrame:
    """Write the usable bars and, with their reasons, the rejected ones; return the usable bars as written."""
    clean_path, _ = load_bars_job(spark, root, out_dir or new_work_dir(spark, "bars"), symbols)
    return spark.read.parquet(clean_path)


def bar_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unusable bar rows with their reason and copy count."""
    return b.bar_rejects(read_bars(spark, root))


def load_bars_job(spark: SparkSession, root: str, out_dir: str, symbols=None) -> tuple[str, str]:
    """Write the clean bars and the rejected rows as two tables under ``out_dir``; returns their paths.

    Both come from one classification of the landed rows, which is written once and then split.
    """
    stage = f"{out_dir}/bars_classified"
    b.classify_bars(read_bars(spark, root), symbols).write.parquet(stage)
    classified = spark.read.parquet(stage)
    clean_path, rejects_path = f"{out_dir}/bars_clean", f"{out_dir}/bar_rejects"
    (classified.filter(F.col("reason").isNull()).select(*b.CLEAN_COLUMNS)
     .repartition("symbol").sortWithinPartitions("symbol", "date").write.parquet(clean_path))
    (classified.filter(F.col("reason").isNotNull()).select(*b.BAR_COLUMNS, "reason", "copies")
     .write.parquet(rejects_path))
    return clean_path, rejects_path


def clip_history(spark: SparkSession, root: str, since: str = "1990-01-01") -> DataFrame:
    """Clean bars of the training period, from ``since`` on."""
    return b.clip_history(usable_bars(spark, root), since)


def trailing_90_day_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last 90 calendar days of clean closes."""
    return b.trailing_window(usable_bars(spark, root), 90)


def ninety_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Price change of each symbol over its last 90 calendar days."""
    return b.period_change(usable_bars(spark, root), 90)


def scoring_history(spark: SparkSession, root: str, n: int = 1100) -> DataFrame:
    """Each symbol's newest ``n`` clean bars."""
    return b.last_n_bars(usable_bars(spark, root), n)


def ingest_quote_payloads_job(spark: SparkSession, root: str, out_dir: str) -> tuple[str, str]:
    """Parse all payloads once; write the quotes table and the quarantine table under ``out_dir``."""
    stage = f"{out_dir}/payloads_classified"
    q.classify_quote_payloads(read_quote_payloads(spark, root)).write.parquet(stage)
    classified = spark.read.parquet(stage)
    quotes_path, quarantine_path = f"{out_dir}/quotes", f"{out_dir}/quote_quarantine"
    (classified.filter(F.col("reason").isNull())
     .select("payload_id", F.col("quote_symbol").alias("symbol"), "ts", "name", "price", "price_missing")
     .write.parquet(quotes_path))
    (classified.filter(F.col("reason").isNotNull())
     .select("payload_id", "symbol", "ts", "body", "reason").write.parquet(quarantine_path))
    return quotes_path, quarantine_path


def ingest_quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-parse the quote payloads into quotes (written with their quarantine) and return the quotes."""
    quotes_path, _ = ingest_quote_payloads_job(spark, root, new_work_dir(spark, "quote-ingest"))
    return spark.read.parquet(quotes_path)


def quote_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The payloads that give no quote, with the first reason that applies."""
    return q.quote_payload_rejects(read_quote_payloads(spark, root))


def symbol_report(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """One line per quoted symbol, or one of ``symbols``: current quote plus its 90-day summary (NULL without history)."""
    return symbol_report_of(q.latest_quotes(read_quotes(spark, root), symbols), b.period_change(usable_bars(spark, root, symbols)))


def symbol_report_of(latest: DataFrame, change: DataFrame) -> DataFrame:
    return (latest.select("symbol", "name", "price", F.col("ts").alias("quote_ts"))
            .join(change.select("symbol", "first_close", "last_close", "last_date", "change_pct", "direction"),
                  "symbol", "left"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_CLASSIFIED_BARS = """
d AS (SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, COUNT(*) AS copies
      FROM bars GROUP BY ALL),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY symbol, date) AS versions FROM d),
c AS (SELECT *, CASE WHEN versions > 1 THEN 'duplicate_key'
                     WHEN close IS NULL OR isnan(close) OR isinf(close) OR close <= 0 THEN 'bad_close' END AS reason
      FROM k),
clean AS (SELECT symbol, date, open, high, low, close, volume FROM c WHERE reason IS NULL)"""

LOAD_BARS_SQL = f"WITH {_CLASSIFIED_BARS} SELECT * FROM clean"

BAR_REJECTS_SQL = f"""WITH {_CLASSIFIED_BARS}
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, reason, CAST(copies AS BIGINT) AS copies
FROM c WHERE reason IS NOT NULL"""

CLIP_HISTORY_SQL = f"""WITH {_CLASSIFIED_BARS}
SELECT symbol, date, close, volume FROM clean WHERE date >= DATE '1990-01-01'"""

_TRAILING = """
tw AS (SELECT symbol, date, close FROM (SELECT *, MAX(date) OVER (PARTITION BY symbol) AS last FROM clean)
       WHERE date >= last - INTERVAL 90 DAY)"""

TRAILING_90_DAY_BARS_SQL = f"WITH {_CLASSIFIED_BARS}, {_TRAILING} SELECT * FROM tw"

_CHANGE = """
ch AS (SELECT symbol, MIN(date) AS first_date, arg_min(close, date) AS first_close, MAX(date) AS last_date,
              arg_max(close, date) AS last_close FROM tw GROUP BY symbol),
chg AS (SELECT *, 100.0 * (last_close - first_close) / first_close AS change_pct FROM ch)"""

NINETY_DAY_CHANGE_SQL = f"""WITH {_CLASSIFIED_BARS}, {_TRAILING}, {_CHANGE}
SELECT symbol, first_date, first_close, last_date, last_close, change_pct,
       CASE WHEN change_pct >= 0 THEN 'up' ELSE 'down' END AS direction, printf('%+.2f%%', change_pct) AS change_text
FROM chg"""

SCORING_HISTORY_SQL = f"""WITH {_CLASSIFIED_BARS}
SELECT * FROM (SELECT symbol, date, close, volume,
                      CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS bar_rank
               FROM clean) WHERE bar_rank <= 1100"""

SYMBOL_REPORT_SQL = f"""WITH {LATEST_QUOTES_CTE}, {_CLASSIFIED_BARS}, {_TRAILING}, {_CHANGE}
SELECT q.symbol, q.name, q.price, q.ts AS quote_ts, c.first_close, c.last_close, c.last_date, c.change_pct,
       CASE WHEN c.change_pct IS NULL THEN NULL WHEN c.change_pct >= 0 THEN 'up' ELSE 'down' END AS direction
FROM latest_q q LEFT JOIN chg c USING (symbol)"""

_PAYLOADS = f"""
p AS (
  SELECT payload_id, symbol, ts, body, {norm('symbol')} AS qsym,
         CASE WHEN body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN CAST(body AS JSON) END AS j
  FROM quote_payloads),
pc AS (
  SELECT *,
    CASE WHEN qsym IS NULL THEN 'no_symbol'
         WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN j IS NULL THEN 'bad_json'
         WHEN json_type(j, '$.chart.result') IS DISTINCT FROM 'ARRAY'
              OR json_array_length(j, '$.chart.result') = 0 THEN 'no_result'
         WHEN json_type(j, '$.chart.result[0].meta') IS DISTINCT FROM 'OBJECT' THEN 'no_meta' END AS reason,
    json_type(j, '$.chart.result[0].meta.shortName') AS name_t,
    json_type(j, '$.chart.result[0].meta.regularMarketPrice') AS price_t
  FROM p)"""

INGEST_QUOTE_PAYLOADS_SQL = f"""WITH {_PAYLOADS}
SELECT payload_id, qsym AS symbol, ts,
       CASE WHEN name_t = 'VARCHAR' THEN json_extract_string(j, '$.chart.result[0].meta.shortName') ELSE qsym END
         AS name,
       CASE WHEN price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(j, '$.chart.result[0].meta.regularMarketPrice') AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS price,
       price_t IS NULL OR price_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS price_missing
FROM pc WHERE reason IS NULL"""

QUOTE_PAYLOAD_REJECTS_SQL = f"""WITH {_PAYLOADS}
SELECT payload_id, symbol, ts, body, reason FROM pc WHERE reason IS NOT NULL"""
