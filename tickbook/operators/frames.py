"""Generic frame operators shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_row(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``by`` key.

    Written as a ``max`` over a struct led by the order columns: a partial aggregate, reduced map-side before
    the shuffle, so a hot key never gathers its rows in one place (a ranking window would sort them all).
    Ties on the full order tuple keep one row.
    """
    rest = [c for c in df.columns if c not in by and c not in order]
    best = df.groupBy(*by).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)
