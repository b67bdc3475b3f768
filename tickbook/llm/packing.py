"""Packing of documents into training sequences of fixed length, without look-alikes in one sequence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickbook.llm.ngram_join import similar_documents
from tickbook.llm.tables import stored
from tickbook.llm.text import VISIBLE_BYTES, split_words, text_slices

CAPACITY = 2048
PER_SOURCE = 3
BLOCK_BYTES = 24 << 20
SEPARATOR = b"\n\n"
SEQUENCES = ("sequence_id string, n_words int, doc_ids array<bigint>, first_words array<int>, "
             "word_counts array<int>, text string")


class OpenSequences:
    """Sequences with room left, ordered by their residual length.

    Every sequence carries one bitmap of the duplicate clusters in it and one per allowed use of a source. The bitmap
    ``_rooms`` marks the residuals that occur, so the next larger residual is found with one shift.
    """

    def __init__(self, capacity: int, per_source: int):
        self._capacity, self._per_source = capacity, per_source
        self._rooms, self._by_room = 0, defaultdict(list)
        self.contents: list[list[int]] = []

    def _successors(self, length: int) -> Iterator[int]:
        rooms = self._rooms >> length
        room = length
        while rooms:
            step = (rooms & -rooms).bit_length()
            room += step - 1
            yield room
            rooms >>= step
            room += 1

    def _take(self, length: int, source: int, cluster: int):
        """Remove and return the tightest sequence that fits and holds neither the cluster nor too much of the source."""
        for room in self._successors(length):
            waiting = self._by_room[room]
            for k in range(len(waiting) - 1, -1, -1):
                _, clusters, sources = waiting[k]
                if not clusters & cluster and not sources[-1] & source:
                    found = waiting.pop(k)
                    if not waiting:
                        self._rooms &= ~(1 << room)
                    return room, found
        self.contents.append([])
        return self._capacity, (len(self.contents) - 1, 0, (0,) * self._per_source)

    def add(self, item: int, length: int, source: int, cluster: int) -> None:
        room, (number, clusters, sources) = self._take(length, source, cluster)
        self.contents[number].append(item)
        layers = list(sources)
        layers[next(k for k, layer in enumerate(layers) if not layer & source)] |= source
        if room > length:
            self._by_room[room - length].append((number, clusters | cluster, tuple(layers)))
            self._rooms |= 1 << (room - length)


def _pieces(texts, capacity: int):
    """Row, first word, word count and bytes of every piece of at most ``capacity`` words, in text order."""
    for begin, _, data, offsets in text_slices(texts):
        starts, ends, first = split_words(data, offsets, VISIBLE_BYTES)
        raw = data.tobytes()
        for row, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            for at in range(low, high, capacity):
                last = min(at + capacity, high)
                yield begin + row, at - low, last - at, raw[starts[at]:ends[last - 1]]


def _pack_block(block: pa.Table, capacity: int, per_source: int) -> pa.RecordBatch:
    ids, pieces = block["doc_id"].to_pylist(), list(_pieces(block["text"], capacity))
    sources = block["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_pylist()
    clusters, bits = [0] * len(ids), 0
    for kind in ("letters", "component"):
        filled = np.flatnonzero(block[kind].is_valid().to_numpy())
        groups, seen = np.unique(block[kind].drop_null().to_numpy(), return_inverse=True, return_counts=True)[1:]
        shared = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[groups]
        for row, bit in zip(filled[shared >= 0].tolist(), shared[shared >= 0].tolist()):
            clusters[row] |= 1 << (bits + bit)
        bits += int((seen > 1).sum())
    sequences = OpenSequences(capacity, per_source)
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k][2], ids[pieces[k][0]] or 0, pieces[k][1])):
        row, _, length, _ = pieces[k]
        sequences.add(k, length, 1 << sources[row], clusters[row])
    rows = [[pieces[k] for k in content] for content in sequences.contents]
    return pa.record_batch([
        pa.array([f"{ids[row[0][0]]}:{row[0][1]}" for row in rows], pa.string()),
        pa.array([sum(p[2] for p in row) for row in rows], pa.int32()),
        pa.array([[ids[p[0]] for p in row] for row in rows], pa.list_(pa.int64())),
        pa.array([[p[1] for p in row] for row in rows], pa.list_(pa.int32())),
        pa.array([[p[2] for p in row] for row in rows], pa.list_(pa.int32())),
        pa.array([SEPARATOR.join(p[3] for p in row) for row in rows], pa.binary()).cast(pa.string()),
    ], ["sequence_id", "n_words", "doc_ids", "first_words", "word_counts", "text"])


def pack_sequences(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Best-fit packing of ``doc_id, text, source`` rows into sequences of at most ``capacity`` words.

    Longer texts are cut between words into pieces; every word of every text is in exactly one sequence. One sequence
    never holds two documents of one duplicate cluster (near copies as in :func:`similar_documents`, or texts equal but
    for case, digits and punctuation) and at most ``per_source`` pieces of one source, so a long text's pieces lie in
    different sequences. Null and wordless texts have no piece; null sources count as one source. Rows are dealt out by id, which spreads a large source or group
    of copies evenly, and are packed in blocks of bounded size. A sequence is named after its first piece
    (``doc_id:first word``). Other columns are ignored.
    """
    letters = F.regexp_replace(F.lower("text"), r"[\s\p{Punct}\d]+", "")
    rows = docs.select("doc_id", "source", "text", F.xxhash64(F.coalesce(letters, F.lit(""))).alias("letters"))
    groups = similar_documents(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component"))
    copies = stored(groups.join(groups.groupBy("component").count().where("count > 1"), "component").select(
        "doc_id", "component"), "copies")

    def pack(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield _pack_block(pa.Table.from_batches(waiting), capacity, per_source)
                waiting, size = [], 0
        if waiting:
            yield _pack_block(pa.Table.from_batches(waiting), capacity, per_source)

    # The join keeps the rows where they are, so the texts move only once. Sorted rows give the same blocks, and so the
    # same sequences, when a lost task runs again.
    placed = rows.repartition("doc_id").join(copies.hint("shuffle_hash"), "doc_id", "left")
    return placed.sortWithinPartitions("doc_id", "letters", "source", "text").mapInArrow(pack, SEQUENCES)
