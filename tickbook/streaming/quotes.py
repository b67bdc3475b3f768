"""Streaming quote jobs: payload ingestion and the current quote per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.operators import quotes as q
from tickbook.sources.schemas import QUOTE_PAYLOADS, QUOTES
from tickbook.streaming.sinks import (latest_version, read_batches, read_version, stream_path, write_batch,
                                      write_version)

PARSED_SCHEMA = ("payload_id bigint, symbol string, ts timestamp, name string, price decimal(18,4), "
                 "price_missing boolean")
QUARANTINE_SCHEMA = "payload_id bigint, symbol string, ts timestamp, body string, reason string"
LATEST_SCHEMA = "symbol string, quote_id bigint, ts timestamp, name string, price decimal(18,4)"



def run_quote_payload_ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Parse payload files as they land under ``source``; append quotes and quarantined payloads per batch.

    Runs until the files present now are processed (``availableNow``) and returns the finished query. Progress
    is checkpointed under ``out_dir``; a restart continues with unseen files only.
    """
    reader = spark.readStream.schema(QUOTE_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(source))

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = q.classify_quote_payloads(batch).persist()
        write_batch(classified.filter(F.col("reason").isNull())
                    .select("payload_id", F.col("quote_symbol").alias("symbol"), "ts", "name", "price",
                            "price_missing"), f"{out_dir}/quotes", batch_id)
        write_batch(classified.filter(F.col("reason").isNotNull())
                    .select("payload_id", "symbol", "ts", "body", "reason"), f"{out_dir}/quarantine", batch_id)
        classified.unpersist()

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingested_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quotes", PARSED_SCHEMA)


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def run_latest_quote_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Keep the current quote per symbol as ticks land (late and re-delivered ticks included).

    The per-symbol maximum of (ts, quote_id) is a streaming aggregation whose state is checkpointed; each batch
    upserts the symbols it changed into a versioned current-quote table, so an older late tick can never
    replace a newer quote and a replayed batch rewrites the same version.
    """
    reader = spark.readStream.schema(QUOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    best = (q.priced_quotes(reader.parquet(stream_path(source))).groupBy("symbol")
            .agg(F.max(F.struct("ts", "quote_id", "name", "price")).alias("q"))
            .select("symbol", "q.quote_id", "q.ts", "q.name", "q.price"))
    table = f"{out_dir}/current_quotes"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        previous = read_version(spark, table, batch_id - 1, LATEST_SCHEMA)
        merged = previous.join(changed.select("symbol"), "symbol", "left_anti").unionByName(changed)
        write_version(merged, table, batch_id)

    query = (best.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_version(spark, f"{out_dir}/current_quotes", LATEST_SCHEMA)
