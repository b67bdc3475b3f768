"""Bounded samples of labelled documents, brought together once to fit a model inside one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FIT_ROWS = 40_000


def labelled_sample(docs: DataFrame, labels: DataFrame, rating, max_rows: int = FIT_ROWS) -> DataFrame:
    """``(text, rating)`` of at most about ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a rating or without an id are left out. The chosen labels are few by construction, so they are
    broadcast and the documents are read without a shuffle.
    """
    known = labels.select(F.col("doc_id").alias("_id"), rating.cast("int").alias("rating")).dropna().distinct()
    share = max_rows / max(known.count(), max_rows)
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return (docs.select(F.col("doc_id").alias("_id"), "text")
            .join(F.broadcast(chosen), "_id").select("text", "rating"))


def fit_once(sample: DataFrame, features: Callable, fit: Callable):
    """``fit(feature hashes, counts per row, ratings)`` over a bounded sample; features are made where the rows are.

    ``features`` maps a string column to hashes and the index of each row's first hash. Returns what ``fit`` returns.
    """
    def extract(batches):
        for batch in batches:
            hashes, first = features(batch.column("text"))
            yield pa.record_batch([pa.array(np.diff(first)), batch.column("rating").cast(pa.int32()), pa.array(
                [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["n", "rating", "hashes"])

    def learn(batches):
        rows = pa.Table.from_batches(list(batches), schema=pa.schema(
            [("n", pa.int64()), ("rating", pa.int32()), ("hashes", pa.binary())]))
        # Batches arrive in any order; sorted rows make every fit on the same sample give the same model.
        rows = rows.sort_by([("n", "ascending"), ("rating", "ascending"), ("hashes", "ascending")])
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
        model = fit(hashes, rows["n"].to_numpy(), rows["rating"].to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = sample.mapInArrow(extract, "n long, rating int, hashes binary").repartition(1)
    model = found.mapInArrow(learn, "model binary").first()
    # Spark runs no task at all for an empty sample.
    return pickle.loads(model["model"]) if model else fit(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def informative(hashes: np.ndarray, counts: np.ndarray, positive: np.ndarray, min_rows: int, least: float) -> np.ndarray:
    """Frequent hashes whose share of positive rows is at least ``least`` standard errors off the overall share."""
    values, place, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    share = positive.mean() if len(positive) else 0.0
    hits = np.bincount(place, np.repeat(positive, counts).astype(float), len(values))
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return values[(seen >= min_rows) & (np.abs(hits - seen * share) >= least * spread)]


def positions(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted vocabulary, or -1."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == hashes, place, -1)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's entries along the first axis; rows without entries sum to 0."""
    sums = np.zeros((len(first), *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        sums[filled] = np.add.reduceat(values, first[filled], axis=0, dtype=np.float64)
    return sums[:-1]


class Adagrad:
    """Per-coordinate step sizes for sparse updates, with an optional pull of small weights to zero."""

    def __init__(self, weights: np.ndarray, rate: float, pull: float = 0.0):
        self.weights, self.rate, self.pull, self._seen = weights, rate, pull, np.full_like(weights, 1e-6)

    def step(self, at, gradient: np.ndarray) -> None:
        self._seen[at] += gradient ** 2
        pace = self.rate / np.sqrt(self._seen[at])
        moved = self.weights[at] - pace * gradient
        self.weights[at] = np.sign(moved) * np.maximum(np.abs(moved) - pace * self.pull, 0) if self.pull else moved


def mini_batches(places: np.ndarray, first: np.ndarray, size: int, seed: int = 1):
    """Fixed random batches of rows: ``(rows, entries, row of each entry, distinct places, order, cuts)``.

    ``order`` and ``cuts`` sum entries by distinct place with one ``reduceat``; batches without entries are kept.
    """
    rows = np.random.default_rng(seed).permutation(len(first) - 1)
    for begin in range(0, len(rows), size):
        chosen = np.sort(rows[begin:begin + size])
        counts = first[chosen + 1] - first[chosen]
        own = np.concatenate([[0], np.cumsum(counts)])
        entries = places[np.arange(own[-1]) - np.repeat(own[:-1], counts) + np.repeat(first[chosen], counts)]
        order = np.argsort(entries, kind="stable")
        distinct, cuts = np.unique(entries[order], return_index=True)
        yield chosen, entries, own, distinct, order, cuts
