"""Model registry: fitted forests saved by symbol with their predictor order, plus a ``models`` table.

Layout under the registry root (any Hadoop-compatible folder):
  ``blobs/batch=<id>/``   the serialised forests saved in that batch (Parquet, many symbols to a file)
  ``models/batch=<id>/``  one row per saved model: symbol, location (its file), predictors, sizes, saved_at
A symbol saved more than once resolves to its newest entry. Writers only add new batch folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickbook.sources.schemas import PREDICTORS

_BLOB_SCHEMA = "symbol string, train_rows bigint, up_rows bigint, num_trees int, model binary"
ENTRY_SCHEMA = ("symbol string, location string, predictors array<string>, num_trees int, train_rows bigint, "
                "up_rows bigint, saved_at timestamp")


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def save(self, models: DataFrame, predictors: list[str] = PREDICTORS) -> str:
        """Save ``symbol, train_rows, up_rows, num_trees, model`` rows as a new batch; returns the batch id."""
        batch = f"b{uuid.uuid4().hex[:12]}"  # the letter keeps the folder's value text when it is read back
        blob_dir = f"{self.root}/blobs/batch={batch}"
        models.write.parquet(blob_dir)
        # An explicit schema keeps an empty batch (nothing could be trained) readable.
        saved = self.spark.read.schema(_BLOB_SCHEMA).parquet(blob_dir)
        entries = saved.select(
            "symbol", F.col("_metadata.file_path").alias("location"),
            F.array(*[F.lit(p) for p in predictors]).alias("predictors"), F.col("num_trees").cast("int"),
            "train_rows", "up_rows", F.current_timestamp().alias("saved_at"))
        entries.write.parquet(f"{self.root}/models/batch={batch}")
        return batch

    def entries(self) -> DataFrame:
        """The models table, newest entry per symbol."""
        try:
            all_entries = self.spark.read.parquet(f"{self.root}/models")
        except AnalysisException:
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        newest = Window.partitionBy("symbol").orderBy(F.col("saved_at").desc(), F.col("batch").desc())
        return (all_entries.withColumn("_rk", F.row_number().over(newest)).filter(F.col("_rk") == 1)
                .select(*[c.split(" ")[0] for c in ENTRY_SCHEMA.split(", ")]))

    def models(self, wanted: DataFrame | None = None) -> DataFrame:
        """``symbol, model`` of the newest saved forest per symbol, or only for the ``symbol`` values of ``wanted``.

        Reads only the files that hold them, however many batches were ever saved.
        """
        parts = r"batch=([^/]+)/([^/]+)$"
        current = self.entries().select("symbol", F.regexp_extract("location", parts, 1).alias("batch"),
                                        F.regexp_extract("location", parts, 2).alias("file"))
        if wanted is not None:
            current = current.join(wanted.select("symbol").distinct(), "symbol", "left_semi")
        files = [f"{self.root}/blobs/batch={row.batch}/{row.file}" for row in current.select("batch", "file").distinct().collect()]
        if not files:
            return self.spark.createDataFrame([], "symbol string, model binary")
        saved = self.spark.read.schema(_BLOB_SCHEMA).parquet(*files).select("symbol", "model", F.col("_metadata.file_name").alias("file"))
        return saved.join(current, ["symbol", "file"]).select("symbol", "model")
