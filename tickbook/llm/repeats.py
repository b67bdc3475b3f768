"""Byte strings that occur earlier in the corpus, removed wherever they repeat.

Every string of the minimum length has an anchor: the place in it whose next few bytes hash lowest. Equal strings
have equal anchors, so the texts around equal anchors are all that has to be compared. Where those surroundings are
equal as a whole, only the first is kept. Different surroundings of one anchor are joined into one text, and intervals
of its Burrows-Wheeler transform are extended backwards breadth-first: each pass finds where the common prefixes of
one more byte end. It stops at the minimum length; what is still together then repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from tickbook.llm.suffixes import suffix_order
from tickbook.llm.tables import stored
from tickbook.llm.text import SpanHasher, mix, text_bytes, text_slices

MIN_BYTES = 100
ANCHOR_BYTES = 32
BLOCK_BYTES = 60_000
END = 255  # no byte of UTF-8 text


def anchored_strings(data: np.ndarray, offsets: np.ndarray, length: int):
    """``(anchor hash, hash of all covered bytes, first start, last start)`` of runs of strings with one anchor."""
    sizes, gram = np.diff(offsets), min(ANCHOR_BYTES, length)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[:-1][sizes >= length], 1)
    np.add.at(inside, offsets[1:][sizes >= length] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts
    hasher, places = SpanHasher(data), np.arange(len(data) - gram + 1)
    grams = hasher(places, places + gram)
    least = (grams >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    width, reach = 1, length - gram + 1
    while width < reach:  # the lowest hash, and its first place, of ever wider stretches
        step = min(width, reach - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last, anchors = starts[cuts], starts[np.append(cuts[1:], len(starts)) - 1], anchors[cuts]
    around = hasher(first, last + length) ^ mix((anchors - first).astype(np.uint64))
    return grams[anchors], around, first, last


class Steps:
    """Backward steps through a transformed text: where the suffixes start that put a letter before those from p on.

    Occurrences are counted with one bitmap per letter and a running total per 64 positions.
    """

    def __init__(self, last: np.ndarray, letters: int):
        words = len(last) // 64 + 1
        padded = np.full(words * 64, letters, last.dtype)
        padded[:len(last)] = last
        self._bits = np.stack([np.packbits(padded == k, bitorder="little").view(np.uint64) for k in range(letters)], axis=1)
        self._before = np.zeros((words, letters), np.int32)
        np.cumsum(np.bitwise_count(self._bits[:-1]), axis=0, out=self._before[1:])
        self._before += np.concatenate([[0], np.cumsum(np.bincount(last, minlength=letters))[:-1]]).astype(np.int32)

    def __call__(self, places: np.ndarray) -> np.ndarray:
        word, ahead = places >> 6, (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return (self._before[word] + np.bitwise_count(self._bits[word] & ahead[:, None])).ravel()


def repeat_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix positions in order, and a group number that suffixes share if their first ``length`` symbols are equal."""
    count, order = len(symbols), suffix_order(symbols, length)
    letters, codes = np.unique(symbols, return_inverse=True)
    steps = Steps(codes[order - 1].astype(np.uint8), len(letters))
    bounds, stamp = np.zeros(count + 1, bool), np.empty(count + 1, np.int32)
    fresh = np.array([0, count])
    bounds[fresh] = True
    for _ in range(length):
        found = []
        for part in range(0, len(fresh), 4096):
            reached = steps(fresh[part:part + 4096])
            reached = reached[~bounds[reached]]
            bounds[reached] = True
            stamp[reached] = np.arange(len(reached))
            found.append(reached[stamp[reached] == np.arange(len(reached))])
        fresh = np.concatenate(found)
        if not len(fresh):
            break
    return order, np.cumsum(bounds[:-1])


def later_repeats(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int):
    """``(document, first byte, end)`` of what repeats an earlier string of the given texts, run by run."""
    symbols = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    order, groups = repeat_groups(symbols, length)
    owner = np.searchsorted(begins, order, "right") - 1
    whole = order + length <= begins[owner] + sizes[owner]
    order, groups, owner = order[whole], groups[whole], owner[whole]
    place = order - begins[owner] + starts[owner]
    ranked = np.lexsort((place, docs[owner], groups))
    later = np.zeros(len(ranked), bool)
    later[1:] = groups[ranked][1:] == groups[ranked][:-1]
    found = np.sort(order[ranked[later]])
    if not len(found):
        return (np.zeros(0, np.int64),) * 3
    owner = np.searchsorted(begins, found, "right") - 1
    cuts = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])]))
    ends = found[np.append(cuts[1:], len(found)) - 1] + length
    owner, found = owner[cuts], found[cuts]
    shift = starts[owner] - begins[owner]
    return docs[owner], found + shift, ends + shift


def _reach_bits(length: int) -> int:
    """Low bits of a place, which hold how far the strings around one anchor start apart."""
    return max(8, length.bit_length())


def _anchors(length: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, end, data, offsets in text_slices(batch.column("text")):
                anchor, around, first, last = anchored_strings(data, offsets, length)
                row = np.searchsorted(offsets, first, "right") - 1
                docs, place = ids[begin:end][row], (first - offsets[row]) << _reach_bits(length) | (last - first)
                order = np.lexsort((place, docs, around, anchor))
                copy = np.zeros(len(order), bool)  # has an earlier equal in this slice
                copy[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (around[order[1:]] == around[order[:-1]])
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)), pa.array(docs),
                                       pa.array(place), pa.array(copy)], ["anchor", "around", "doc_id", "place", "copy"])
    return run


def _classify(batches):
    """Of rows sorted by anchor, surroundings and place: drop lone anchors, mark repeats of equal surroundings.

    Only one row is held back: the first of an anchor that has had one kind of surroundings so far.
    """
    held, before = None, (None, None)
    for batch in batches:
        copies = batch.column("copy")
        yield _marked(batch.filter(copies), copies.filter(copies))
        table = pa.Table.from_batches(([] if held is None else [held]) + [batch.filter(pc.invert(copies))])
        if not len(table):
            continue
        anchor, around = table["anchor"].to_numpy(), table["around"].to_numpy()
        goes_on = held is None and anchor[0] == before[0]  # an anchor known to have several surroundings
        new = np.concatenate([[not goes_on], anchor[1:] != anchor[:-1]])
        other = new | np.concatenate([[around[0] != before[1]], around[1:] != around[:-1]])
        group = np.cumsum(new) - new[0]
        several = np.bincount(group, other) > 1
        several[0] |= goes_on
        rows = table.combine_chunks().to_batches()[0]
        held = None if several[-1] else rows.slice(int(np.searchsorted(group, group[-1])), 1)
        before = anchor[-1], around[-1]
        kept = ~other | several[group]
        yield _marked(rows.filter(pa.array(kept)), pa.array(~other[kept]))


def _marked(rows: pa.RecordBatch, repeat: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([*(rows.column(c) for c in ("anchor", "doc_id", "place")), repeat],
                           ["anchor", "doc_id", "place", "repeat"])


def _compare(length: int):
    def spans(rows):
        texts = [row[3] for row in rows]
        docs, first, end = later_repeats(texts, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), length)
        return pa.record_batch([pa.array(docs), pa.array(first), pa.array(end)], ["doc_id", "first", "end"])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "first", "bytes"))):
                if rows and row[0] != rows[-1][0]:
                    if size >= BLOCK_BYTES:
                        yield spans(rows)
                        rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield spans(rows)
    return run


def find_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """``doc_id, spans``: the bytes of each text covered by a string of ``length`` bytes that also starts earlier.

    Texts are UTF-8 bytes. Earlier means in a document with a smaller id, or further ahead in the same one; both may
    overlap. Spans ``<first, end>`` count bytes from 0, are merged and ordered, and their end is exclusive. Only
    documents with such bytes are listed: texts that are null or shorter than ``length`` never are, nor are rows
    without an id. Ids are to be unique. Other columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = texts.mapInArrow(_anchors(length), "anchor long, around long, doc_id long, place long, copy boolean")
    # Known copies need not meet their first, so they spread over all tasks.
    meeting = F.when(F.col("copy"), F.xxhash64("doc_id", "place")).otherwise(F.col("anchor"))
    met = stored(anchors.repartition(meeting).sortWithinPartitions("anchor", "around", "doc_id", "place").mapInArrow(
        _classify, "anchor long, doc_id long, place long, repeat boolean"), "anchors")
    bits = _reach_bits(length)
    first, reach = F.shiftright("place", bits), F.col("place").bitwiseAND((1 << bits) - 1) + length
    unclear = met.where("NOT repeat").select("anchor", "doc_id", first.alias("first"), reach.alias("reach"))
    around = unclear.join(texts, "doc_id").select("anchor", "doc_id", "first", F.substring(
        F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), F.col("reach").cast("int")).alias("bytes"))
    compared = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(length), "doc_id long, first long, end long")
    found = met.where("repeat").select("doc_id", first.alias("first"), (first + reach).alias("end")).unionByName(compared)
    order = Window.partitionBy("doc_id").orderBy("first", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("first") > before), 1).otherwise(0)
    run = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    merged = found.withColumn("starts", starts).withColumn("run", run).groupBy("doc_id", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("spans"))


@arrow_udf(BinaryType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Bytes of each text outside its spans. The cut may part a character, so the result is binary."""
    data, offsets = text_bytes(texts)
    data, kept = data.tobytes(), []
    for row, cuts in enumerate(spans.to_pylist()):
        at, end, parts = int(offsets[row]), int(offsets[row + 1]), []
        for cut in cuts or ():
            parts.append(data[at:offsets[row] + cut["first"]])
            at = int(offsets[row]) + cut["end"]
        kept.append(b"".join([*parts, data[at:end]]))
    return pa.array(kept, pa.binary())
