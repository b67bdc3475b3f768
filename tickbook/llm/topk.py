"""Exact search for the vectors with the largest inner products, with distances to pivots ruling candidates out.

The distances of a query and a candidate to the same pivot differ by at most the distance between the two. The
largest difference over many pivots therefore bounds that distance from below and, as the lengths are known, the
inner product from above. Candidates are evaluated from the highest bound down until no bound reaches the k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

PIVOTS = 16
QUERY_ROWS = 512
CANDIDATE_ROWS = 100_000


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of numbers, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), lengths),
         np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return rows


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - pivot) ** 2).sum(1)) for pivot in pivots])


def nearest(queries, query_ids, rows, ids, pivots, k):
    """Yield ``(query id, ids, scores)`` of each query's k best rows, its own left out, ties to smaller ids."""
    lengths, table = (rows ** 2).sum(1), _distances(rows, pivots).astype(np.float32)
    own = _distances(queries, pivots).astype(np.float32)
    if max(lengths.max(initial=0), (queries ** 2).sum(1).max(initial=0)) < 1 << 24:
        rows, queries = rows.astype(np.float32), queries.astype(np.float32)  # still exact, and half as much to read
    for number, (query, query_id) in enumerate(zip(queries, query_ids)):
        apart = np.abs(table[0] - own[0, number])
        for distances, distance in zip(table[1:], own[1:, number]):
            np.maximum(apart, np.abs(distances - distance), out=apart)
        both = lengths + float(query @ query)
        bound = (both - apart ** 2) / 2 + 1e-5 * both + 0.5  # the last terms cover rounding
        bound[ids == query_id] = -np.inf
        left, step = len(rows) - int((ids == query_id).sum()), 8 * k
        seen, scores, ceiling = np.zeros(0, np.int64), np.zeros(0), np.inf
        while left > 0:
            if len(scores) >= k:  # all that can still reach the k-th score
                floor = np.partition(scores, len(scores) - k)[len(scores) - k]
                chosen = np.flatnonzero((bound >= floor) & (bound < ceiling))
                left = 0
            else:
                chosen = np.argpartition(-bound, min(step, left) - 1)[:min(step, left)]
                ceiling = bound[chosen].min()
                chosen = np.flatnonzero((bound >= ceiling) & (bound > -np.inf))
                left = left - len(chosen)
            seen = np.concatenate([seen, chosen])
            # Reading all rows in a line is quicker than picking out a large part of them.
            fresh = (rows @ query)[chosen] if 4 * len(chosen) > len(rows) else rows[chosen] @ query
            scores = np.concatenate([scores, fresh])
        best = np.lexsort((ids[seen], -scores))[:k]
        yield query_id, ids[seen[best]], scores[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, vector: str = "vector",
                       pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` other rows with the largest inner product.

    ``vector`` holds whole numbers; sums must stay below 2**53. Null vectors and null components take no part; shorter
    vectors count as filled up with zeros. Ties go to the smaller id; with fewer than ``k`` other rows all are given.
    Queries meet the rows in tiles of bounded size, so neither side has to fit anywhere as a whole. Repeated ids are
    separate candidates, none of them for a query of that id. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("v"), is_query.alias("query")).where(
        F.col("v").isNotNull() & F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
    found = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("queries"),
                     F.max(F.size("v")).alias("width")).first()
    width = found["width"] or 0
    chosen = rows.select("v", F.xxhash64("vec_id").alias("h")).orderBy("h").limit(pivots).collect()
    points = np.array([[*r["v"], *[0.0] * (width - len(r["v"]))] for r in chosen] or [[0.0] * width])
    tall, wide = found["queries"] // QUERY_ROWS + 1, found["n"] // CANDIDATE_ROWS + 1
    down, across = F.pmod(F.xxhash64("vec_id"), F.lit(tall)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(wide))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = rows.where("query").select("vec_id", "v", F.lit(True).alias("query"), down.cast("int").alias("down"),
                                       every(wide).alias("across"))
    given = rows.select("vec_id", "v", F.lit(False).alias("query"), every(tall).alias("down"),
                        across.cast("int").alias("across"))

    def search(tile: pa.Table) -> pa.Table:
        asks, ids = tile["query"].to_numpy(), tile["vec_id"].to_numpy()
        matrix = _matrix(tile["v"], width)
        parts = list(nearest(matrix[asks], ids[asks], matrix[~asks], ids[~asks], points, k)) if not asks.all() else []
        return pa.table({
            "query_id": np.concatenate([np.zeros(0, np.int64), *(np.full(len(p[1]), p[0]) for p in parts)]),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)]),
            "score": np.concatenate([np.zeros(0), *(p[2] for p in parts)]).astype(np.int64)})

    tiles = asked.unionByName(given).repartition(tall * wide, "down", "across").groupBy("down", "across")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
