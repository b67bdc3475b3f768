"""Documents that share most of their word shingles, joined into groups.

Equal sets are one case first. Sets that may be similar enough are brought together by min-hash bands, which miss a
pair at the threshold with a probability below one in a million. Each such bundle is then joined exactly with a
signature tree: its nodes hold the OR of their members' token bitmaps and the range of their sizes, and two nodes are
only compared further if their members could overlap enough and are not all connected yet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickbook.llm.graph import connected_components
from tickbook.llm.tables import stored
from tickbook.llm.text import FOLDED, VISIBLE_BYTES, SpanHasher, mix, shingle_sets, split_words, text_slices

SHINGLE = 5
PERCENT = 80
BANDS, BAND_ROWS = 40, 5
TILE_SHINGLES = 4_000_000
FAN = 16
BITS = 1024
_rng = np.random.default_rng(11)
_MULTIPLIERS = _rng.integers(1, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_WEIGHTS = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def text_shingles(column, size: int = SHINGLE):
    """``(first row, last row, hashes, index of each text's first hash)`` of consecutive slices of a string column."""
    for begin, end, data, offsets in text_slices(column):
        starts, ends, first = split_words(data, offsets, VISIBLE_BYTES)
        yield begin, end, *shingle_sets(SpanHasher(data, FOLDED)(starts, ends), first, size)


def band_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per band of min-hashes, for every non-empty set."""
    filled, short = first[:-1][np.diff(first) > 0], (hashes >> np.uint64(32)).astype(np.uint32)
    if not len(filled):
        return np.zeros((0, BANDS), np.uint64)
    least = np.stack([np.minimum.reduceat(short * m, filled) for m in _MULTIPLIERS], axis=1).astype(np.uint64)
    bands = (mix(least + np.uint64(1)).reshape(-1, BANDS, BAND_ROWS) * _BAND_WEIGHTS).sum(2, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64))


class Groups:
    """Union of linked members; every group is known by its first member."""

    def __init__(self, count: int):
        self._above = list(range(count))

    def root(self, k: int) -> int:
        while self._above[k] != k:
            self._above[k] = self._above[self._above[k]]
            k = self._above[k]
        return k

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self._above[max(a, b)] = min(a, b)

    def labels(self) -> np.ndarray:
        return np.array([self.root(k) for k in range(len(self._above))])


class SignatureTree:
    """Levels of nodes over sets, from single sets up to a few nodes; each node has ``FAN`` children in a row."""

    def __init__(self, sets: list[np.ndarray]):
        bitmaps = np.zeros((len(sets), BITS // 8), np.uint8)
        for row, members in zip(bitmaps, sets):
            bits = np.zeros(BITS, bool)
            bits[members % np.uint64(BITS)] = True
            row[:] = np.packbits(bits)
        bitmaps, sizes = bitmaps.view(np.uint64), np.array([len(s) for s in sets])
        # Members beyond the set bits: so many can overlap without a bit of their own.
        self.levels = [(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(1).astype(np.int64))]
        while len(bitmaps) > FAN:
            bitmaps, least, most, spare = self.levels[-1]
            cuts = np.arange(0, len(bitmaps), FAN)
            bitmaps = np.bitwise_or.reduceat(bitmaps, cuts)
            self.levels.append((bitmaps, np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts),
                                np.maximum.reduceat(spare, cuts)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether the largest possible overlap of two nodes' members could be enough for their smallest sizes."""
        bitmaps, least, most, spare = self.levels[level]
        shared = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(1).astype(np.int64) + np.minimum(spare[a], spare[b])
        overlap = np.minimum(shared, np.minimum(most[a], most[b]))
        return (100 + percent) * overlap >= percent * (least[a] + least[b])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    merged = np.concatenate([a, b])
    merged.sort(kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each non-empty sorted set, the index of the first set that it reaches over links."""
    if len(sets) == 2:
        return np.array([0, 0 if similar(*sets, percent) else 1])
    order = sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k])))  # likely partners side by side
    ordered, groups = [sets[k] for k in order], Groups(len(sets))
    tree = SignatureTree(ordered)
    for k in range(1, len(ordered)):  # first each set with its forerunner and with the first of its leaf
        for near in {k - 1, k - k % FAN, 0} - {k}:
            if groups.root(k) != groups.root(near) and similar(ordered[k], ordered[near], percent):
                groups.link(k, near)
    top = len(tree.levels) - 1
    waiting = [(top, *np.triu_indices(len(tree.levels[top][0])))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > 1 << 14:
            waiting += [(level, a[:1 << 14], b[:1 << 14]), (level, a[1 << 14:], b[1 << 14:])]
            continue
        labels = groups.labels()
        cuts = np.arange(0, len(labels), FAN ** level)
        low, high = np.minimum.reduceat(labels, cuts), np.maximum.reduceat(labels, cuts)
        joined = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        keep = np.flatnonzero(~joined)
        keep = keep[tree.may_link(level, a[keep], b[keep], percent)]
        a, b = a[keep], b[keep]
        if level == 0:
            for x, y in zip(a.tolist(), b.tolist()):
                if groups.root(x) != groups.root(y) and similar(ordered[x], ordered[y], percent):
                    groups.link(x, y)
        elif len(a):
            children = np.arange(FAN)
            left = np.repeat(a * FAN, FAN * FAN) + np.tile(np.repeat(children, FAN), len(a))
            right = np.repeat(b * FAN, FAN * FAN) + np.tile(np.tile(children, FAN), len(b))
            count = len(tree.levels[level - 1][0])
            real = (left <= right) & (right < count) & (left < count)
            waiting.append((level - 1, left[real], right[real]))
    found, first = groups.labels(), {}
    for place, k in enumerate(order):
        first[found[place]] = min(first.get(found[place], k), k)
    result = np.empty(len(sets), np.int64)
    result[order] = [first[label] for label in found]
    return result


def _sketch(batches):
    for batch in batches:
        for begin, end, hashes, first in text_shingles(batch.column("text")):
            counts, bands = np.diff(first), band_hashes(hashes, first).view(np.int64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xABCDEF)), dtype=np.uint64)])
            which = np.cumsum(counts > 0)
            rows = [bands[k - 1] if n else None for k, n in zip(which, counts)]
            yield pa.record_batch([
                batch.column("doc_id")[begin:end], pa.array(counts), pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_hash", "bands"])


def _link_tiles(batches):
    """Links inside each tile of a partition that is sorted by tile; only one tile is held at a time."""
    key, ids, sets = None, [], []

    def links():
        roots = link_sets(sets) if len(sets) > 1 else np.zeros(len(sets), np.int64)
        return pa.record_batch([pa.array([ids[k] for k in roots], pa.int64()), pa.array(ids, pa.int64())], ["a", "b"])

    for batch in batches:
        tiles = list(zip(*(batch.column(c).to_pylist() for c in ("bundle", "low", "high"))))
        docs = batch.column("doc_id").to_pylist()
        for begin, end, hashes, first in text_shingles(batch.column("text")):
            for row in range(begin, end):
                if tiles[row] != key:
                    if ids:
                        yield links()
                    key, ids, sets = tiles[row], [], []
                ids.append(docs[row])
                sets.append(hashes[first[row - begin]:first[row - begin + 1]].copy())
    if ids:
        yield links()


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by a shingle similarity of at least 80 %.

    A document's set holds its distinct sequences of five words (runs of visible bytes, ASCII case ignored), or its
    whole word sequence if that is shorter. The similarity of two sets is their intersection over their union, and
    ``component_id`` is the smallest ``doc_id`` reached over links. Null, empty and blank texts have an empty set and
    stay alone. Rows with the same id count as one document, rows without an id link nothing. Other columns are
    ignored. A bundle beyond ``TILE_SHINGLES`` is cut into blocks that meet pairwise, so no task holds it whole.
    """
    sketches = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_hash long, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).where("doc_id IS NOT NULL"), "classes")
    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where(
        F.col("a") < F.col("last")).select("band", "a")
    bundles = connected_components(bands.join(shared, "band").select("a", F.col("doc_id").alias("b")))

    members = bundles.join(classes.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), F.col("node") == F.col("doc_id"))
    parts = members.groupBy("component").agg((F.sum("n") / TILE_SHINGLES).cast("int").alias("extra"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("extra") + 1).cast("int")
    tiles = members.join(parts, "component").select(
        "doc_id", F.col("component").alias("bundle"), block.alias("block"), F.explode(F.sequence(F.lit(0), "extra")).alias("other"))
    tiles = tiles.select("doc_id", "bundle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    gathered = tiles.join(texts, "doc_id").repartition("bundle", "low", "high").sortWithinPartitions("bundle", "low", "high")
    links = connected_components(gathered.mapInArrow(_link_tiles, "a long, b long"))

    reached = classes.select("set_hash", "n_shingles", F.col("doc_id").alias("node")).join(links, "node", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "node").alias("component"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return sketches.drop("bands").join(reached, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce(alone, "component", "doc_id").alias("component_id"))
