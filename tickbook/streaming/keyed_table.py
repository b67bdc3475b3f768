"""A table of keyed rows in hash buckets, of which a micro-batch rewrites only those that it touches.

Layout under the table's root:
  ``data/<version>-<id>/bucket=<n>/``  the buckets that one version wrote anew
  ``commits/v=<version>-<id>/``        where each bucket's current rows lie, one row per bucket

A version exists once its commit is complete, so readers never see half a batch. A batch that runs again after a failure
either finds its version committed or starts from the one before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from tickbook.streaming.sinks import matching_paths, remove_path


class KeyedTable:
    """``bucket`` gives a row's bucket number. It must not change while the table is in use."""

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: Column):
        self._spark, self._root, self._schema, self._bucket = spark, root, schema, bucket
        self._written: set[tuple[int, str]] = set()

    def _commits(self, version: int | str = "*") -> list[str]:
        found = matching_paths(self._spark, f"{self._root}/commits/v={version}-*/_SUCCESS")
        return sorted(path.rsplit("/", 1)[0] for path in found)

    def _places(self, version: int) -> dict[int, str]:
        if version < 0:
            return {}
        commits = self._commits(version)
        if not commits:
            raise FileNotFoundError(f"{self._root} has no version {version}")
        rows = self._spark.read.schema("bucket int, folder string").parquet(commits[0]).collect()
        return {row["bucket"]: row["folder"] for row in rows}

    def _path(self, bucket: int | str, folder: str) -> str:
        return f"{self._root}/data/{folder}/bucket={bucket}"

    def latest(self) -> int:
        """The newest committed version, -1 before the first."""
        return max((int(path.rsplit("v=", 1)[1].split("-")[0]) for path in self._commits()), default=-1)

    def read(self, version: int, buckets=None) -> DataFrame:
        """Rows of a version, or of some of its buckets only."""
        places = self._places(version)
        paths = [self._path(b, folder) for b, folder in sorted(places.items()) if buckets is None or b in buckets]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, version: int, rows: DataFrame, buckets) -> None:
        """Commit ``version``: ``rows`` are all rows of ``buckets``; other buckets stay as in the version before.

        Buckets that this object wrote and that neither version names any more are removed.
        """
        if self._commits(version):
            return
        before = self._places(version - 1)
        places = {b: folder for b, folder in before.items() if b not in buckets}
        if buckets:
            folder = f"{version}-{uuid.uuid4().hex[:12]}"
            rows.withColumn("bucket", self._bucket).repartition("bucket").write.partitionBy("bucket").parquet(
                f"{self._root}/data/{folder}")
            filled = matching_paths(self._spark, self._path("*", folder))
            fresh = {int(path.rsplit("=", 1)[1]): folder for path in filled}
            places |= fresh
            self._written |= fresh.items()
        (self._spark.createDataFrame(list(places.items()), "bucket int, folder string").coalesce(1)
         .write.parquet(f"{self._root}/commits/v={version}-{uuid.uuid4().hex[:12]}"))
        unused = self._written - places.items() - before.items()
        for bucket, folder in unused:
            remove_path(self._spark, self._path(bucket, folder))
        self._written -= unused
