"""Live portfolio valuation: positions and their market value kept current as trades and quotes arrive.

Trades and quotes land as two streams, unioned into one event stream. Each micro-batch folds its trades into
the running (user, symbol) sums and its quotes into the current quote per symbol (newest (ts, quote_id) wins,
so late quotes never regress), then refreshes the positions it touched in the output table and deletes the ones
that closed. Running sums, current quotes and the output are bucketed tables of which a batch rewrites only the buckets
it touches. Each version derives only from the one before and the batch, so a batch that runs again after a restart
gives the same version instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators.quotes import priced_quotes
from tickbook.sources.schemas import QUOTES, TRADES
from tickbook.streaming.keyed_table import KeyedTable
from tickbook.streaming.sinks import stream_path

SUMS_SCHEMA = "user_id bigint, symbol string, shares bigint, net_cost decimal(38,4)"
QUOTE_SCHEMA = "symbol string, ts timestamp, quote_id bigint, price decimal(18,4)"
OUT_SCHEMA = ("user_id bigint, symbol string, shares bigint, net_cost decimal(38,4), price decimal(18,4), "
              "market_value decimal(38,4)")

# A symbol's positions lie in one bucket per group of users, so that a busy symbol is not a single task. A table keeps the
# numbers that it was started with.
SYMBOL_GROUPS = 16
USER_GROUPS = 4


def _symbol_group():
    return F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).cast("int")


def _position_bucket():
    return _symbol_group() * USER_GROUPS + F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).cast("int")


def _positions(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/positions", OUT_SCHEMA, _position_bucket())


def _events(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    t = trades.select(F.lit("trade").alias("kind"), "user_id", "symbol", "shares", "total",
                      F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("bigint").alias("quote_id"),
                      F.lit(None).cast("decimal(18,4)").alias("price"))
    q = priced_quotes(quotes).select(F.lit("quote").alias("kind"), F.lit(None).cast("bigint").alias("user_id"),
                                     "symbol", F.lit(None).cast("bigint").alias("shares"),
                                     F.lit(None).cast("decimal(18,4)").alias("total"), "ts", "quote_id", "price")
    return t.unionByName(q)


def run_portfolio_stream(spark: SparkSession, trades_source: str, quotes_source: str, out_dir: str,
                         max_files_per_trigger: int | None = None):
    def read(schema, path):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(stream_path(path))

    events = _events(read(TRADES, trades_source), read(QUOTES, quotes_source))
    sums = KeyedTable(spark, f"{out_dir}/_sums", SUMS_SCHEMA, _position_bucket())
    current = KeyedTable(spark, f"{out_dir}/_quotes", QUOTE_SCHEMA, _symbol_group())
    positions = _positions(spark, out_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        trades, quotes = batch.filter(F.col("kind") == "trade"), batch.filter(F.col("kind") == "quote")
        traded = {r[0] for r in trades.select(_position_bucket()).distinct().collect()}
        quoted = {r[0] for r in quotes.select(_symbol_group()).distinct().collect()}

        added = trades.select("user_id", "symbol", "shares", F.col("total").cast("decimal(38,4)").alias("net_cost"))
        sums.replace(batch_id, sums.read(batch_id - 1, traded).unionByName(added).groupBy("user_id", "symbol").agg(
            F.sum("shares").alias("shares"), F.sum("net_cost").cast("decimal(38,4)").alias("net_cost")), traded)
        newest = (current.read(batch_id - 1, quoted).unionByName(quotes.select("symbol", "ts", "quote_id", "price"))
                  .groupBy("symbol").agg(F.max(F.struct("ts", "quote_id", "price")).alias("q")))
        current.replace(batch_id, newest.select("symbol", "q.*"), quoted)

        touched = traded | {group * USER_GROUPS + k for group in quoted for k in range(USER_GROUPS)}
        prices = current.read(batch_id, {bucket // USER_GROUPS for bucket in touched}).select("symbol", "price")
        refreshed = (sums.read(batch_id, touched).filter(F.col("shares") != 0).join(prices, "symbol", "left")
                     .withColumn("market_value", (F.col("shares") * F.col("price")).cast("decimal(38,4)")))
        positions.replace(batch_id, refreshed.select([c.split(" ")[0] for c in OUT_SCHEMA.split(", ")]), touched)
        batch.unpersist()

    query = (events.writeStream.foreachBatch(fold).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Open positions as of the newest finished micro-batch."""
    table = _positions(spark, out_dir)
    return table.read(table.latest())
