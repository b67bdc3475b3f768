"""Toxicity scores from a factorization machine over the distinct words of a text.

Besides a weight per word, every word has a short vector; the product of two words' vectors weighs their occurring
together, so an insult next to a group's name can count for more than either alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from tickbook.llm.text import FOLDED, WORD_BYTES, SpanHasher, split_words, text_slices
from tickbook.llm.training import (FIT_ROWS, Adagrad, fit_once, informative, labelled_sample, mini_batches, positions,
                                   row_sums)

FACTORS = 4
EPOCHS = 15
MIN_ROWS = 4
PAIR_WORDS = 2048
PAIR_ERRORS = 8.0


def distinct_words(column) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the case-folded words of each text, and the index of each text's first one."""
    found, counts = [], []
    for _, _, data, offsets in text_slices(column):
        starts, ends, first = split_words(data, offsets, WORD_BYTES)
        hashes = SpanHasher(data, FOLDED)(starts, ends)
        for begin, end in zip(first[:-1], first[1:]):
            row = np.sort(hashes[begin:end])
            row = row[np.concatenate([[True], row[1:] != row[:-1]])] if len(row) else row
            found.append(row)
            counts.append(len(row))
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _known_terms(vocabulary, hashes, first):
    places = positions(vocabulary, hashes)
    kept = np.concatenate([[0], np.cumsum(places >= 0)])
    return places[places >= 0], kept[first]


def _margin(model, places, first):
    vectors = model["vectors"][places]
    sums = row_sums(vectors, first)
    pairs = 0.5 * ((sums ** 2).sum(1) - row_sums((vectors ** 2).sum(1), first))
    return model["bias"][0] + row_sums(model["weights"][places], first) + pairs, sums


def _sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_pairs(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray, most: int = PAIR_WORDS) -> np.ndarray:
    """Words that tell the classes apart only beside another word, among the ``most`` frequent ones.

    A pair tells if the texts holding both words are toxic more often than those of either word, or less often than
    those of either, by ``PAIR_ERRORS`` standard errors. That is strict, as there are millions of pairs.
    """
    words, seen = np.unique(hashes, return_counts=True)
    words = np.sort(words[np.argsort(-seen, kind="stable")[:most]])
    places, own = _known_terms(words, hashes, first)
    both, hits = (np.zeros((len(words), len(words)), np.float32) for _ in range(2))
    for begin in range(0, len(toxic), 4096):
        part = own[begin:begin + 4097]
        held = np.zeros((len(part) - 1, len(words)), np.float32)
        held[np.repeat(np.arange(len(held)), np.diff(part)), places[part[0]:part[-1]]] = 1
        both += held.T @ held
        marked = held[toxic[begin:begin + 4096] > 0]
        hits += marked.T @ marked
    alone = np.diag(hits) / np.maximum(np.diag(both), 1)
    nearest = np.clip(hits / np.maximum(both, 1), np.minimum.outer(alone, alone), np.maximum.outer(alone, alone))
    usual = np.clip(nearest, 0.01, 0.99)
    far = np.abs(hits - both * usual) > PAIR_ERRORS * np.sqrt(np.maximum(both, 1) * usual * (1 - usual))
    np.fill_diagonal(far, False)
    return words[far.any(1)]


def fit_machine(hashes: np.ndarray, counts: np.ndarray, toxic: np.ndarray, factors: int = FACTORS,
                epochs: int = EPOCHS, min_rows: int = MIN_ROWS) -> dict:
    """Fit weights and vectors of the words that tell the classes apart, alone or in pairs, by mini-batch steps on the
    logistic loss."""
    first = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    vocabulary = np.union1d(informative(hashes, counts, toxic > 0, min_rows, 2.0), telling_pairs(hashes, first, toxic))
    places, first = _known_terms(vocabulary, hashes, first)
    rng = np.random.default_rng(7)
    model = {"vocabulary": vocabulary, "weights": np.zeros(len(vocabulary)), "bias": np.array([-1.0]),
             "vectors": rng.normal(0, 0.01, (len(vocabulary), factors))}
    weights, bias = Adagrad(model["weights"], 0.5, 1e-4), Adagrad(model["bias"], 0.1)
    vectors = Adagrad(model["vectors"], 0.05, 1e-4)
    batches = list(mini_batches(places, first, 256))
    for _ in range(epochs):
        for rows, entries, own, distinct, order, cuts in batches:
            margin, sums = _margin(model, entries, own)
            error = (_sigmoid(margin) - (toxic[rows] > 0)) / len(rows)
            bias.step(slice(None), np.array([error.sum()]))
            if not len(entries):
                continue
            each = np.repeat(np.arange(len(rows)), np.diff(own))
            pull = error[each]
            slope = pull[:, None] * (sums[each] - model["vectors"][entries])
            weights.step(distinct, np.add.reduceat(pull[order], cuts))
            vectors.step(distinct, np.add.reduceat(slope[order], cuts, axis=0))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> dict:
    """A model of ``labels.toxic`` from at most about ``max_rows`` labelled documents.

    Without any labelled document the model knows no word and scores every text alike, below one half.
    """
    return fit_once(labelled_sample(docs, labels, F.col("toxic"), max_rows), distinct_words, fit_machine)


def toxicity(text: Column, model: dict) -> Column:
    """Probability that a text is toxic, from 0 to 1, over its whole length. Null and empty texts get the base rate."""
    shared = {k: v.astype(np.float32) if k != "vocabulary" else v for k, v in model.items()}

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for begin, end, _, _ in text_slices(texts):
            hashes, first = distinct_words(texts[begin:end])
            parts.append(_sigmoid(_margin(shared, *_known_terms(shared["vocabulary"], hashes, first))[0]))
        return pa.array(np.concatenate(parts), pa.float64())

    return score(text)
