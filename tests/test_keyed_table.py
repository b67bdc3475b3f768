"""Bucketed tables of the streams: untouched buckets stay, old ones go, and repeated batches change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tickbook.streaming.keyed_table import KeyedTable

SCHEMA = "id long, value string"


def _table(spark, path):
    return KeyedTable(spark, str(path), SCHEMA, (F.col("id") % 4).cast("int"))


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _content(table, version, buckets=None):
    return sorted(tuple(r) for r in table.read(version, buckets).collect())


def _buckets(path):
    return sorted(os.path.join(d, b) for d in os.listdir(path / "data") for b in os.listdir(path / "data" / d) if "=" in b)


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert table.latest() == -1 and _content(table, -1) == []
    table.replace(0, _rows(spark, (1, "a"), (2, "b"), (5, None)), {1, 2})
    first = _buckets(tmp_path)
    table.replace(1, _rows(spark, (1, "c")), {1})
    assert _content(table, 1) == [(1, "c"), (2, "b")]
    assert _content(table, 1, {2, 3}) == [(2, "b")]
    assert set(first) < set(_buckets(tmp_path)) and len(_buckets(tmp_path)) == 3
    # A bucket that loses its last row disappears; what version 1 no longer names is removed.
    table.replace(2, _rows(spark), {2})
    assert _content(table, 2) == [(1, "c")] and _content(table, 1) == [(1, "c"), (2, "b")]
    assert len(_buckets(tmp_path)) == 2
    table.replace(3, _rows(spark), set())
    assert _content(table, 3) == [(1, "c")] and table.latest() == 3


def test_a_restart_repeats_no_batch_and_starts_from_the_last_commit(spark, tmp_path):
    _table(spark, tmp_path).replace(0, _rows(spark, (1, "a")), {1})
    again = _table(spark, tmp_path)
    again.replace(0, _rows(spark, (1, "a"), (1, "a")), {1})
    assert _content(again, 0) == [(1, "a")]
    # Rows that a stopped run left without a commit are not read.
    _rows(spark, (3, "lost")).write.parquet(f"{tmp_path}/data/1-stopped/bucket=3")
    assert again.latest() == 0
    again.replace(1, _rows(spark, (3, "kept")), {3})
    assert _content(again, 1) == [(1, "a"), (3, "kept")]
    with pytest.raises(FileNotFoundError):
        again.read(7)
