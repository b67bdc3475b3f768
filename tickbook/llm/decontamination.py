"""Benchmark passages in training texts, found with a full-text index of each shard of the training data.

Each shard of documents becomes one string of word numbers. Its suffix array gives the Burrows-Wheeler transform,
kept as a wavelet matrix; all test phrases are then searched backwards at once, and the places they occur at are
read off a sample of suffix positions. Words that no test phrase holds can't be part of a match, so only runs of
known words are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tickbook.llm.suffixes import suffix_order
from tickbook.llm.text import FOLDED, WORD_BYTES, SpanHasher, row_of, split_words, text_bytes, text_slices
from tickbook.llm.training import positions

WINDOW = 10
SHARD_BYTES = 1 << 20
PHRASE_BYTES = 8 << 20
SAMPLE_RATE = 8


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self._levels = []
        for bit in reversed(range(max(int(largest).bit_length(), 1))):
            ones = (symbols >> bit) & 1
            ahead = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
            self._levels.append((bit, ahead, len(symbols) - int(ahead[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        begins = np.zeros_like(ends)
        for bit, ahead, zeros in self._levels:
            one = (symbols >> bit) & 1 == 1
            begins = np.where(one, zeros + ahead[begins], begins - ahead[begins])
            ends = np.where(one, zeros + ahead[ends], ends - ahead[ends])
        return ends - begins


class PhraseIndex:
    """FM-index of a string whose runs end with the symbol 0, which is part of no phrase."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self._last = symbols[order - 1]
        self._matrix = WaveletMatrix(self._last, largest)
        self._begins = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        starts = np.zeros(len(symbols), bool)
        starts[1:] = symbols[:-1] == 0
        starts[::SAMPLE_RATE] = True  # run starts too, so that no walk crosses a 0
        self._sampled = np.where(starts[order], order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) suffix that begins with each phrase; rows are padded with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._last))
        for symbols in phrases.T[::-1]:
            live = np.flatnonzero((symbols > 0) & (low < high))
            if len(live):
                wanted = symbols[live]
                low[live] = self._begins[wanted] + self._matrix.rank(wanted, low[live])
                high[live] = self._begins[wanted] + self._matrix.rank(wanted, high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text position of each suffix: step back through the text until a sampled position is met."""
        found, steps, at = np.full(len(suffixes), -1), 0, suffixes.copy()
        open_ = np.arange(len(suffixes))
        while len(open_):
            known = self._sampled[at]
            found[open_[known >= 0]] = known[known >= 0] + steps
            open_, at = open_[known < 0], at[known < 0]
            at = self._begins[self._last[at]] + self._matrix.rank(self._last[at], at)
            steps += 1
        return found


class Phrases:
    """All windows of one block of test items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes, first = [np.zeros(0, np.uint64)], [0]
        for _, _, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
            starts, ends, own = split_words(data, offsets, WORD_BYTES)
            first.extend((own[1:] + first[-1]).tolist())
            hashes.append(SpanHasher(data, FOLDED)(starts, ends))
        self.vocabulary, words = np.unique(np.concatenate(hashes), return_inverse=True)
        rows = []
        for item, (begin, end) in enumerate(zip(first[:-1], first[1:])):
            size = min(window, end - begin)
            for at in range(begin, end - size + 1 if size else begin):
                rows.append((*([0] * (window - size)), *(words[at:at + size] + 1), item))
        rows = np.array(rows, np.int64).reshape(-1, window + 1)
        self.windows, place = np.unique(rows[:, :-1], axis=0, return_inverse=True)
        order = np.argsort(place, kind="stable")
        self.owners, self.owned = rows[order, -1], np.searchsorted(place[order], np.arange(len(self.windows) + 1))
        self.sizes = (self.windows > 0).sum(1)
        self.names = np.array([name for name, _ in items], object)


def _matches(phrases: Phrases, data: np.ndarray, offsets: np.ndarray):
    """Word spans ``(document, first, last)`` and pairs ``(document, item)`` of all phrase occurrences in a shard."""
    starts, ends, first = split_words(data, offsets, WORD_BYTES)
    counts, none = np.diff(first), (np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64))
    if not len(starts) or not len(phrases.windows):
        return counts, *none
    rows = row_of(first)
    words = positions(phrases.vocabulary, SpanHasher(data, FOLDED)(starts, ends)) + 1
    breaks = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (words[1:] == 0) | (words[:-1] == 0)]))
    lengths = np.diff(np.append(breaks, len(words)))
    kept = (words[breaks] > 0) & (lengths >= phrases.sizes.min())
    breaks, lengths = breaks[kept], lengths[kept] + 1
    if not len(breaks):
        return counts, *none
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(breaks, lengths)
    symbols = words[np.minimum(places, len(words) - 1)]
    symbols[np.cumsum(lengths) - 1] = 0
    index = PhraseIndex(symbols, len(phrases.vocabulary))
    low, high = index.search(phrases.windows)
    hit = np.repeat(np.arange(len(low)), high - low)
    suffixes = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]
    begin = places[index.locate(suffixes)]
    spans = np.column_stack([rows[begin], begin - first[rows[begin]], begin - first[rows[begin]] + phrases.sizes[hit]])
    many = np.diff(phrases.owned)[hit]
    owner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(phrases.owned[hit], many)
    return counts, spans, np.unique(np.column_stack([np.repeat(rows[begin], many), phrases.owners[owner]]), axis=0)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint and non-adjacent spans that cover the same words."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """Test items in blocks of bounded size, at least one block; items without text are left out."""
    block, size, full = [], 0, 0
    for row in benchmark.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        block.append((None if row["item_id"] is None else str(row["item_id"]), row["text"]))
        size += len(row["text"].encode())
        if size >= PHRASE_BYTES:
            yield block
            block, size, full = [], 0, full + 1
    if block or not full:
        yield block


MATCHES = "n_words bigint, spans array<struct<first: int, last: int>>, items array<string>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Columns of ``docs`` plus ``matches``: its word count, the word spans that occur in the benchmark, their items.

    Words are runs of letters and digits, compared without ASCII case. A span is covered by occurrences of ``window``
    consecutive words of an item, or of a shorter item as a whole; spans are merged and their end is exclusive. Null
    and empty texts have no words and no match; items without words match nothing. Passages of items without an id
    count in the spans, but have no entry in the list of items. ``docs`` must not have a column
    ``matches``; any other column is kept. The benchmark passes in blocks of bounded size, each searched in all texts.
    """
    plain, place = docs.schema, docs.columns.index("text")
    found = T.StructType([*plain.fields, T.StructField("matches", T.StructType.fromDDL(MATCHES))])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    def search(shared, earlier: bool):
        def run(batches):
            phrases = shared.value
            for batch in batches:
                before = batch.column(batch.num_columns - 1).to_pylist() if earlier else [None] * batch.num_rows
                out = []
                for _, _, data, offsets in text_slices(batch.column(place), SHARD_BYTES):
                    counts, spans, items = _matches(phrases, data, offsets)
                    shard = [{"n_words": n, "spans": [], "items": []} for n in counts.tolist()]
                    for row, first, last in spans.tolist():
                        shard[row]["spans"].append((first, last))
                    for row, item in items.tolist():
                        if phrases.names[item] is not None:
                            shard[row]["items"].append(phrases.names[item])
                    out.extend(shard)
                for old, new in zip(before, out):
                    if old:
                        new["spans"] += [(s["first"], s["last"]) for s in old["spans"]]
                        new["items"] += old["items"]
                    new["spans"] = [{"first": a, "last": b} for a, b in merge_spans(new["spans"])]
                    new["items"] = sorted(set(new["items"]))
                columns = batch.columns[:-1] if earlier else batch.columns
                yield pa.record_batch([*columns, pa.array(out, kind)], found.names)
        return run

    for number, block in enumerate(_blocks(benchmark)):
        shared = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))
        docs = docs.mapInArrow(search(shared, number > 0), found)
    return docs


@arrow_udf(T.StringType())
def without_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the given word spans; what stands between two removed words goes with them."""
    cut = pc.greater(pc.fill_null(pc.list_value_length(spans), 0), 0)
    cleaned = []
    for row in np.flatnonzero(cut.to_numpy(zero_copy_only=False)):
        data, offsets = text_bytes(texts[row:row + 1])
        starts, ends, _ = split_words(data, offsets, WORD_BYTES)
        edges = [0, *(edge for span in spans[row].as_py() for edge in (starts[span["first"]], ends[span["last"] - 1])), len(data)]
        cleaned.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
    return pc.replace_with_mask(texts.cast(pa.string()), cut, pa.array(cleaned, pa.string()))
