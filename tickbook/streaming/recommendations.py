"""Live recommendations: each symbol's next-day recommendation kept current as daily bars land, in any order.

Landed bars are kept one row per symbol and date. An equal row changes nothing; a different one withdraws the bar for good,
also after it was used. The bars lie in buckets by year and group of symbols, so a day's bars rewrite one year instead of
the whole history. A small table of bars per symbol and year tells which years a prediction needs. Only symbols with new
bars are predicted again. Every table's version derives from the one before and the batch alone, so a batch that runs again
after a restart gives the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbook.operators.bars import BAR_COLUMNS, CLEAN_COLUMNS, bad_close
from tickbook.sources.schemas import BARS
from tickbook.streaming.keyed_table import KeyedTable
from tickbook.streaming.sinks import stream_path

BAR_SCHEMA = T.StructType([*BARS.fields, T.StructField("withdrawn", T.BooleanType())])
YEAR_SCHEMA = "symbol string, year int, clean_bars bigint, last_date date"
OUT_SCHEMA = "symbol string, clean_bars bigint, last_date date, probability double, recommendation string, error string"

SYMBOL_GROUPS = 16  # a table keeps the number that it was started with
SCORED_BARS = 1100  # the newest bars that a prediction reads


def _group():
    return F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).cast("int")


def _year_bucket(year):
    return year * SYMBOL_GROUPS + _group()


def merge_bars(known: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per symbol and date; ``withdrawn`` once different rows have landed for it."""
    rows = known.unionByName(landed.select(*BAR_COLUMNS, F.lit(False).alias("withdrawn"))).distinct()
    values = [c for c in BAR_COLUMNS if c not in ("symbol", "date")]
    return (rows.groupBy("symbol", "date")
            .agg(F.min(F.struct(*values)).alias("bar"), (F.max("withdrawn") | (F.count(F.lit(1)) > 1)).alias("withdrawn"))
            .select("symbol", "date", "bar.*", "withdrawn"))


def _recommendations(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/recommendations", OUT_SCHEMA, _group())


def run_recommendation_stream(spark: SparkSession, source: str, out_dir: str,
                              predict: Callable[[DataFrame, DataFrame], DataFrame],
                              max_files_per_trigger: int | None = None):
    """Process the bar files present now and return the finished query; a restart continues with unseen files.

    ``predict`` takes symbols and their clean bars, of which it gets at least the newest ``SCORED_BARS``, and returns
    ``symbol, probability, recommendation, error``. Bars without a symbol or date are left out. A symbol whose last clean
    bar is withdrawn leaves the result.
    """
    reader = spark.readStream.schema(BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(stream_path(source)).filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    bars = KeyedTable(spark, f"{out_dir}/_bars", BAR_SCHEMA, _year_bucket(F.year("date")))
    years = KeyedTable(spark, f"{out_dir}/_years", YEAR_SCHEMA, _group())
    current = _recommendations(spark, out_dir)

    def clean(version: int, buckets) -> DataFrame:
        return bars.read(version, buckets).filter(~F.col("withdrawn") & ~bad_close()).select(*CLEAN_COLUMNS)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = {row[0] for row in batch.select(_year_bucket(F.year("date"))).distinct().collect()}
        groups = {bucket % SYMBOL_GROUPS for bucket in touched}
        symbols = batch.select("symbol").distinct()
        bars.replace(batch_id, merge_bars(bars.read(batch_id - 1, touched), batch), touched)

        counted = clean(batch_id, touched).groupBy("symbol", F.year("date").alias("year")).agg(
            F.count(F.lit(1)).alias("clean_bars"), F.max("date").alias("last_date"))
        kept = years.read(batch_id - 1, groups).filter(~_year_bucket(F.col("year")).isin(list(touched)))
        years.replace(batch_id, kept.unionByName(counted), groups)

        changed = years.read(batch_id, groups).join(symbols, "symbol", "left_semi")
        newer = Window.partitionBy("symbol").orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, -1)
        needed = (changed.withColumn("newer", F.coalesce(F.sum("clean_bars").over(newer), F.lit(0)))
                  .filter(F.col("newer") < SCORED_BARS).select(_year_bucket(F.col("year"))).distinct().collect())
        totals = changed.groupBy("symbol").agg(F.sum("clean_bars").alias("clean_bars"), F.max("last_date").alias("last_date"))
        history = clean(batch_id, {row[0] for row in needed}).join(symbols, "symbol", "left_semi")
        fresh = totals.join(predict(totals.select("symbol"), history), "symbol", "left").select(
            "symbol", "clean_bars", "last_date", "probability", "recommendation", "error")
        others = current.read(batch_id - 1, groups).join(symbols, "symbol", "left_anti")
        current.replace(batch_id, others.unionByName(fresh), groups)
        batch.unpersist()

    query = (landed.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The recommendation of every symbol with clean bars, as of the newest finished micro-batch."""
    table = _recommendations(spark, out_dir)
    return table.read(table.latest())
