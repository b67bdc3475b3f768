"""Readers and writers of the landed tables.

Each reader applies the table's explicit schema and any caller filters before anything else, so Catalyst pushes
the filters and the column pruning of later steps into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.session import ensure_utc
from tickbook.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table by name with its explicit schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _isin(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    if values is None:
        return df
    return df.filter(F.col(column).isin(list(values)))


def read_accounts(spark: SparkSession, root: str, user_ids=None, usernames=None) -> DataFrame:
    """Accounts, optionally only some ids or exact (case-sensitive) usernames."""
    return _isin(_isin(read_table(spark, root, "accounts"), "user_id", user_ids), "username", usernames)


def read_trades(spark: SparkSession, root: str, user_ids=None, symbols=None, ledger: str | None = None) -> DataFrame:
    """The trade ledger, optionally only some accounts or symbols (as stored).

    ``ledger`` names a rebuilt ledger table to read in place of the landed one.
    """
    ensure_utc(spark)
    trades = spark.read.parquet(ledger) if ledger else read_table(spark, root, "trades")
    return _isin(_isin(trades, "user_id", user_ids), "symbol", symbols)


def read_bars(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Daily bars as landed, optionally only some symbols (as stored)."""
    return _isin(read_table(spark, root, "bars"), "symbol", symbols)


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def read_quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_payloads")


def read_order_requests(spark: SparkSession, root: str, user_ids=None) -> DataFrame:
    """The order log as received, optionally only some accounts."""
    return _isin(read_table(spark, root, "order_requests"), "user_id", user_ids)


def read_signups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signups")


def read_closures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "closures")


def append_trades(trades: DataFrame, path: str) -> None:
    """Append ledger rows, partitioned by trade date so readers prune by date.

    Rows are range-partitioned on (trade_date, trade_id) first: each task writes a contiguous run of dates, so
    a date gets one or a few files instead of one per task, and a heavy date still spreads over several tasks.
    """
    (trades.repartitionByRange("trade_date", "trade_id")
     .write.mode("append").partitionBy("trade_date").parquet(path))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a table as a new snapshot folder; callers pass a folder that is new for this run."""
    df.write.mode("errorifexists").parquet(path)
