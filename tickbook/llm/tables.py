"""Intermediate tables on shared storage: they cut long lineages and survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickbook.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder of the session's shared work folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
