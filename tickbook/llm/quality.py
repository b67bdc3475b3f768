"""Graded quality of texts from an ordinal regression: one set of word weights shared by ordered grade thresholds.

A text is described by its distinct words and by which word shapes (``Aa``, ``A!``, ``a.%``) and immediate
repetitions make up at least a half, a quarter, an eighth or a sixteenth of its words. The fitted score of a text
lies on one line with the thresholds, so one model gives the probability of reaching each grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickbook.llm.text import (EXACT, FOLDED, VISIBLE_BYTES, WORD_BYTES, SpanHasher, mix, row_of, split_words,
                               text_slices)
from tickbook.llm.training import (FIT_ROWS, Adagrad, fit_once, informative, labelled_sample, mini_batches, positions,
                                   row_sums)

EPOCHS = 15
MIN_ROWS = 4
SHARES = (2, 4, 8, 16)
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")
_REPEATED = np.uint64(0x51ED270B)


def _shapes(data, offsets, starts, ends):
    """Hash of each word's character classes, runs of one class written once."""
    classes = _SHAPE[data]
    changes = np.ones(len(data), bool)
    changes[1:] = classes[1:] != classes[:-1]
    changes[starts] = True
    place = np.concatenate([[0], np.cumsum(changes)])
    return SpanHasher(classes[changes], EXACT)(place[starts], place[ends])


def _slice_features(data, offsets):
    starts, ends, first = split_words(data, offsets, VISIBLE_BYTES)
    hasher, rows, counts = SpanHasher(data, FOLDED), row_of(first), np.diff(first)
    words = hasher(starts, ends)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    shapes = np.concatenate([_shapes(data, offsets, starts, ends), np.full(int(again.sum()), _REPEATED)])
    shape_rows = np.concatenate([rows, rows[again]])
    letters, stops, own = split_words(data, offsets, WORD_BYTES)
    plain = hasher(letters, stops)
    for row, (begin, end) in enumerate(zip(own[:-1], own[1:])):
        yield row, plain[begin:end]
    order = np.lexsort((shapes, shape_rows))
    shapes, shape_rows = shapes[order], shape_rows[order]
    if len(shapes):
        cuts = np.flatnonzero(np.concatenate([[True], (shapes[1:] != shapes[:-1]) | (shape_rows[1:] != shape_rows[:-1])]))
        seen, owner, shape = np.diff(np.append(cuts, len(shapes))), shape_rows[cuts], shapes[cuts]
        for share in SHARES:
            wide = seen * share >= counts[owner]
            marks = mix(shape[wide] + np.uint64(share))
            for row, mark in zip(owner[wide], marks):
                yield row, mark[None]


def text_features(column) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature hashes of each text, sorted, and the index of each text's first one."""
    found, counts = [], []
    for begin, end, data, offsets in text_slices(column):
        rows = [[] for _ in range(end - begin)]
        for row, hashes in _slice_features(data, offsets):
            rows[row].append(hashes)
        for parts in rows:
            row = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
            found.append(row)
            counts.append(len(row))
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _below(thresholds, score):
    """Probability of a grade at or under each threshold, for each score."""
    return 1 / (1 + np.exp(-np.clip(thresholds[None, :] - score[:, None], -30, 30)))


def fit_ordinal(hashes: np.ndarray, counts: np.ndarray, grades: np.ndarray, epochs: int = EPOCHS,
                min_rows: int = MIN_ROWS) -> dict:
    """Fit shared weights and ordered thresholds by mini-batch steps on the likelihood of the grades 0, 1, ..."""
    top = max(int(grades.max(initial=1)), 1)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(
        informative(hashes, counts, grades >= k, min_rows, 2.0) for k in range(1, top + 1))]))
    places = positions(vocabulary, hashes)
    kept = np.concatenate([[0], np.cumsum(places >= 0)])
    first = kept[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    places = places[places >= 0]
    model = {"vocabulary": vocabulary, "weights": np.zeros(len(vocabulary)), "thresholds": np.linspace(-2, -1, top)}
    weights, thresholds = Adagrad(model["weights"], 0.5, 1e-4), Adagrad(model["thresholds"], 0.1)
    batches = list(mini_batches(places, first, 256))
    for _ in range(epochs):
        for rows, entries, own, distinct, order, cuts in batches:
            below = _below(model["thresholds"], row_sums(model["weights"][entries], own))
            edges = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
            each, grade = np.arange(len(rows)), np.clip(grades[rows], 0, top)
            lower, upper = edges[each, grade], edges[each, grade + 1]
            chance = np.maximum(upper - lower, 1e-9)
            slope = np.zeros((len(rows), top + 2))
            slope[each, grade + 1] = -upper * (1 - upper) / chance
            slope[each, grade] += lower * (1 - lower) / chance
            thresholds.step(slice(None), slope[:, 1:-1].mean(0))
            model["thresholds"].sort()
            if len(entries):
                pull = np.repeat((1 - lower - upper) / len(rows), np.diff(own))
                weights.step(distinct, np.add.reduceat(pull[order], cuts))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, grade: Column, max_rows: int = FIT_ROWS) -> dict:
    """A model of the integer ``grade`` (0 is worst) from at most about ``max_rows`` labelled documents.

    Without labelled documents every text gets the same expected grade.
    """
    return fit_once(labelled_sample(docs, labels, grade, max_rows), text_features, fit_ordinal)


def quality(text: Column, model: dict) -> Column:
    """``struct<expected_grade, top_probability>`` of each whole text; null and empty texts are judged as wordless."""
    @arrow_udf("struct<expected_grade: double, top_probability: double>")
    def grade(texts: pa.Array) -> pa.Array:
        above = [np.zeros((0, len(model["thresholds"])))]
        for begin, end, _, _ in text_slices(texts):
            hashes, first = text_features(texts[begin:end])
            places = positions(model["vocabulary"], hashes)
            known = np.where(places >= 0, model["weights"][places] if len(model["weights"]) else 0.0, 0.0)
            above.append(1 - _below(model["thresholds"], row_sums(known, first)))
        above = np.concatenate(above)
        return pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, -1])],
                                          ["expected_grade", "top_probability"])

    return grade(text)
