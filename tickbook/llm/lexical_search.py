"""Ranked full-text search that reads each term's documents from the highest impact down, and stops when it may.

No document is looked up: what has been read of the lists gives every document a lowest and a highest possible score.
Reading goes on until these intervals settle which documents are among the best, how they tie and what they score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickbook.llm.tables import stored

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # ASCII letters and digits, and all beyond ASCII
QUERY_BYTES = 8 << 20
FIRST_READ = 64
TASK_POSTINGS = 250_000
NO_HITS = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def terms(text: str | None) -> Iterator[bytes]:
    """Terms of a text in order, with only A-Z in lower case."""
    return (found[0] for found in TERM.finditer((text or "").encode().lower()))


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Queries with the count of each of their terms, in blocks of bounded size."""
    block, size = [], 0
    for row in queries.select("item_id", "text").dropna().toLocalIterator():
        block.append((row["item_id"], Counter(terms(row["text"]))))
        size += len(row["text"].encode())
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    yield block


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: a document's number of terms, and which of the given ones it holds how often."""
    def index(batches):
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text"):
                counts = Counter(terms(text.as_py()))
                lengths.append(counts.total())
                found.append([(vocabulary[term], times) for term, times in counts.items() if term in vocabulary])
            lists = lambda k: pa.array([[pair[k] for pair in row] for row in found], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), lists(0), lists(1)],
                                  ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        index, "doc_id long, n long, terms array<int>, times array<int>")


def best_documents(lists: list[tuple[int, np.ndarray, np.ndarray]], ids: np.ndarray, k: int, floor: int = 1):
    """Places and scores of the ``k`` documents with the highest sums, ties to smaller ids, all at least ``floor``.

    Each list is a weight, document places and their values from the highest down; a place stands once in a list. The
    read part doubles each time. An unread entry of a list weighs at most as much as the next one to be read.
    """
    lowest, depth, step = np.zeros(len(ids), np.int64), 0, FIRST_READ
    while True:
        known, open_ = np.zeros(len(ids), np.int64), 0
        for weight, places, values in lists:
            lowest[places[depth:depth + step]] += weight * values[depth:depth + step]
            if depth + step < len(places):
                ahead = weight * int(values[depth + step])
                known[places[:depth + step]] += ahead
                open_ += ahead
        depth, step = depth + step, depth + step
        bar = max(floor, int(np.partition(lowest, -k)[-k])) if len(ids) >= k else floor
        missing = open_ - known
        if open_ == 0 or not ((missing > 0) & (lowest + missing >= bar)).any():
            break
    kept = np.flatnonzero(lowest >= bar)
    kept = kept[np.lexsort((ids[kept], -lowest[kept]))[:k]]
    return kept, lowest[kept]


def _search_block(docs: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    """``item_id, doc_id, score`` of at least the ``k`` best documents of each query."""
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*(counts for _, counts in block))))}
    index = stored(index_documents(docs, vocabulary), "terms")
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms"), F.sum(F.size("terms")).alias("postings")).first()
    holders = {row["term"]: row["count"] for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    n_docs, n_terms = total["docs"], max(total["terms"] or 0, 1)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[number] + 1)))
              for term, number in vocabulary.items() if number in holders}
    asked = [(item, [(vocabulary[term], times * weight[term]) for term, times in counts.items() if weight.get(term)])
             for item, counts in block]

    def search(batches):
        best = {}  # what this task has found so far; it bars weaker documents of later batches
        for batch in batches:
            ids, lengths = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
            found, times = batch.column("terms"), batch.column("times").flatten().to_numpy().astype(np.int64)
            places = np.repeat(np.arange(len(ids)), np.diff(found.offsets.to_numpy()))
            found = found.flatten().to_numpy()
            mean = 100 - 25 + 25 * lengths * n_docs // n_terms
            values = 1_000_000_000 * times // (1000 * times + 12 * mean[places])
            order = np.lexsort((-values, found))
            cuts = np.searchsorted(found[order], np.arange(len(vocabulary) + 1))
            places, values = places[order], values[order]
            for item, (_, wanted) in enumerate(asked):
                lists = [(w, places[cuts[t]:cuts[t + 1]], values[cuts[t]:cuts[t + 1]]) for t, w in wanted if cuts[t] < cuts[t + 1]]
                if lists:
                    old_ids, old_scores = best.get(item, NO_HITS)
                    rows, scores = best_documents(lists, ids, k, int(old_scores[-1]) if len(old_scores) == k else 1)
                    ids_now, scores = np.append(old_ids, ids[rows]), np.append(old_scores, scores)
                    top = np.lexsort((ids_now, -scores))[:k]
                    best[item] = ids_now[top], scores[top]
        for item, (rows, scores) in best.items():
            yield pa.record_batch([pa.array([asked[item][0]] * len(rows), pa.int64()), pa.array(rows), pa.array(scores)],
                                  ["item_id", "doc_id", "score"])

    tasks = (total["postings"] or 0) // TASK_POSTINGS + 1
    return index.where(F.size("terms") > 0).coalesce(tasks).mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query, ties to smaller ids.

    A document's score adds up, over the query's terms with repeats, the term's rarity times how much the document is
    about it: whole numbers after BM25 with k1 = 1.2 and b = 0.25. Only scores above 0 count, so a query can have fewer
    than ``k`` documents or none. Null and empty texts match nothing and don't count as documents; rows without an id
    are left out. Repeated ids are separate rows. Other columns are ignored.

    Documents are searched in parallel parts with statistics of all of them, and the parts' best are merged. Queries
    pass in blocks of bounded size.
    """
    blocks = [_search_block(docs, block, k) for block in _query_blocks(queries)]
    found = blocks[0]
    for block in blocks[1:]:
        found = found.unionByName(block)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
