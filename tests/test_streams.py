"""Streams equal their batch counterparts when the input lands in several files, is processed in several
micro-batches, and the query is stopped and restarted from its checkpoint in between."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbook.operators import ledger, quotes as q
from tickbook.sources import read_quote_payloads, read_quotes, read_trades
from tickbook.streaming import portfolio as sp
from tickbook.streaming import quotes as sq

ROOT = data_dir("odd")


def _land(table: str, parts: int, folder: str, sort_by: list[str] | None = None) -> list[str]:
    """Split one table into ``parts`` files, returned in landing order."""
    df = pq.read_table(os.path.join(ROOT, f"{table}.parquet")).to_pandas()
    if sort_by:
        df = df.sort_values(sort_by, kind="stable")
    chunks = [df.iloc[len(df) * k // parts: len(df) * (k + 1) // parts] for k in range(parts)]
    files = []
    for k, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        chunk.to_parquet(path, index=False)
        files.append(path)
    return files


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


def _staged_run(spark, table, run, parts=4):
    """Land the first half of the files, run, land the rest, run again from the same checkpoint."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    stash = tempfile.mkdtemp(prefix="stash-", dir="/tmp")
    files = _land(table, parts, stash, ["received_ts", "order_id"] if table == "order_requests" else None)
    for f in files[: parts // 2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run(landing, out)
    for f in files[parts // 2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run(landing, out)
    return out


def test_payload_stream_equals_bulk_ingest(spark):
    out = _staged_run(spark, "quote_payloads",
                      lambda src, o: sq.run_quote_payload_ingest(spark, src, o, max_files_per_trigger=1))
    good, bad = q.split_quote_payloads(read_quote_payloads(spark, ROOT))
    cols = ["payload_id", "symbol", "ts", "name", "price", "price_missing"]
    assert _rows(sq.ingested_quotes(spark, out), cols) == _rows(good, cols)
    assert _rows(sq.ingested_rejects(spark, out), ["payload_id", "reason"]) == _rows(bad, ["payload_id", "reason"])


def test_latest_quote_stream_equals_batch(spark):
    out = _staged_run(spark, "quotes",
                      lambda src, o: sq.run_latest_quote_stream(spark, src, o, max_files_per_trigger=1))
    cols = ["symbol", "quote_id", "ts", "name", "price"]
    assert _rows(sq.current_quotes(spark, out), cols) == _rows(q.latest_quotes(read_quotes(spark, ROOT)), cols)


def test_portfolio_stream_equals_batch(spark):
    landing_t, landing_q = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    stash_t, stash_q = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    out = tempfile.mkdtemp(prefix="pf-", dir="/tmp")
    ft, fq = _land("trades", 4, stash_t), _land("quotes", 4, stash_q)
    for k in range(4):
        os.link(ft[k], os.path.join(landing_t, os.path.basename(ft[k])))
        os.link(fq[k], os.path.join(landing_q, os.path.basename(fq[k])))
        if k in (1, 3):
            sp.run_portfolio_stream(spark, landing_t, landing_q, out, max_files_per_trigger=1)
    trades, quotes = read_trades(spark, ROOT), read_quotes(spark, ROOT)
    want = ledger.value_positions(ledger.positions(trades), q.current_prices(quotes))
    cols = ["user_id", "symbol", "shares", "net_cost", "price", "market_value"]
    assert _rows(sp.current_positions(spark, out), cols) == _rows(want, cols)


class _State:
    """One account's state between calls, as Spark hands it over."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value
