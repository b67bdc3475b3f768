"""Alignment of a byte-level tokenizer's tokens with sentence pieces over whole documents, and how usual each link is.

Tokens are byte intervals. Sorted by start, with the running maximum of their ends, they fall into groups wherever a
token starts at or after that maximum: there both tokenizers have a token end. Within a group every token of one side is
linked to every token of the other. Spaces after visible text cut both tokenizations, so words are aligned once a batch.

Every batch becomes a numbered block. Links are counted per block before they are added up over the corpus, and a block
gets back only the counts of its own links, so that neither a frequent link nor the table of all links gathers anywhere.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tickbook.llm.sentence_pieces import processor
from tickbook.llm.spaced_words import MARK, gather, grouped, spaced_words
from tickbook.llm.tables import stored
from tickbook.llm.text import text_slices

# How byte-level vocabularies split a text before merging, and the letters that they write for unprintable bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
LINE_WORDS = 256  # distinct words that are tokenized as one string
BLOCK_BYTES = 4 << 20


@lru_cache(maxsize=4)
def byte_tokenizer(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level BPE from its JSON description, and the length of each token in bytes.

    Entries are numbered in the order of their merges, so ids serve as merge ranks. Special tokens are left out: their
    strings are ordinary text.
    """
    described = json.loads(vocabulary)
    special = {token["content"] for token in described["added_tokens"]}
    letters = {chr(byte): byte for byte in PRINTABLE}
    letters |= {chr(256 + k): byte for k, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
    ranks = {bytes(letters[c] for c in token): number
             for token, number in described["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


@lru_cache(maxsize=4)
def piece_bytes(model: bytes) -> list[bytes]:
    """What each piece stands for in a text, for models that segment words apart and spell unknown letters in bytes."""
    library, apart = processor(model)
    if not apart or not library.is_byte(library.piece_to_id("<0x00>")):
        raise ValueError("the sentence piece model must keep texts as they are and have a piece for every byte")
    names = library.id_to_piece(list(range(library.get_piece_size())))
    return [bytes([int(name[3:5], 16)]) if library.is_byte(k) else name.replace(MARK, " ").encode()
            for k, name in enumerate(names)]


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group of each interval; groups are runs of intervals that overlap, directly or through others."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(starts), np.int64)
    groups[order] = np.cumsum(np.append(False, starts[order][1:] >= reach[:-1]))[:len(starts)]
    return groups


def _joined(names: pa.Array, first: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), names), separator)


class WordLinks:
    """Tokens, groups and links of a list of distinct words, each with the space in front of it.

    Words with a literal marker, which pieces spell as a space, and the empty word have none.
    """

    def __init__(self, words: list[str], vocabulary: bytes, model: bytes):
        encoding, sizes = byte_tokenizer(vocabulary)
        self.inexact = np.array([MARK in word for word in words], bool)
        used = [word for word in words if word and MARK not in word]
        alone = [k for k, word in enumerate(used) if word[0].isspace() or word[-1].isspace()]
        cuts = sorted({*range(0, len(used), LINE_WORDS), *alone, *(k + 1 for k in alone), len(used)})
        lines = [" ".join(used[i:j]) for i, j in pairwise(cuts)]
        a, _ = grouped([encoding.encode_ordinary(" " + line) for line in lines])
        b, _ = grouped(processor(model)[0].encode(lines, num_threads=1))
        ends_a, ends_b = np.cumsum(sizes[a]), np.cumsum(np.array([len(piece) for piece in piece_bytes(model)])[b])
        widths = np.where(self.inexact, 0, pc.binary_length(pa.array(words, pa.string())).to_numpy() + 1)
        widths[[not word for word in words]] = 0
        bounds = np.append(0, np.cumsum(widths))
        first_a, first_b = np.searchsorted(ends_a, bounds, "right"), np.searchsorted(ends_b, bounds, "right")
        groups = coalesce_intervals(np.concatenate([np.append(0, ends_a)[:-1], np.append(0, ends_b)[:-1]]),
                                    np.concatenate([ends_a, ends_b]))
        in_a, in_b = groups[:len(a)], groups[len(a):]
        count = int(groups.max(initial=-1)) + 1
        begin_a, begin_b = (np.searchsorted(side, np.arange(count + 1)) for side in (in_a, in_b))
        partners, first = gather(b, begin_b, in_a)
        self.links = np.repeat(a, np.diff(first)) * len(piece_bytes(model)) + partners
        self.first_link = first[first_a]
        own = np.append(in_a, count)[first_a]
        self.n_a, self.n_b, self.n_groups, self.n_links = (np.diff(x) for x in (first_a, first_b, own, self.first_link))
        sides = [_joined(pa.array(ids).cast(pa.string()), begins, ",") for ids, begins in ((a, begin_a), (b, begin_b))]
        self.groups = _joined(pc.binary_join_element_wise(*sides, "|"), own, ";")


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum over each row of a grouped array."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[first])


FIELDS = [("doc_id", pa.int64()), ("block", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
          ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
          ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
ALIGNED = ("doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<long>, times array<int>")


def _align(texts: pa.Array, vocabulary: bytes, model: bytes, describe: Callable[[str], str]) -> list[pa.Array]:
    """Everything about the documents of one block but their ids and the block's number."""
    words, index, first = spaced_words(texts)
    known = WordLinks(words, vocabulary, model)
    bad = _sums(known.inexact[index], first) > 0
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    index = index[~bad[rows]]
    first = np.append(0, np.cumsum(np.where(bad, 0, np.diff(first))))
    pairs, code = np.unique(known.links, return_inverse=True)
    links, begins = gather(code, known.first_link, index)
    links += np.repeat(np.arange(len(texts)) * len(pairs), np.diff(begins[first]))
    found, times = np.unique(links, return_counts=True)
    cuts = np.searchsorted(found, np.arange(len(texts) + 1) * len(pairs))
    groups = _joined(known.groups.take(pa.array(index)), first, ";")
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
    return [*(pa.array(_sums(counts[index], first)) for counts in (known.n_a, known.n_b, known.n_groups, known.n_links)),
            pa.array([describe(text) if text else "" for text in groups.to_pylist()], pa.string()),
            lists(pairs[found % len(pairs)] if len(pairs) else found, pa.int64()), lists(times, pa.int32())]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def align_tokens(docs: DataFrame, vocabulary: bytes, model: bytes,
                 describe: Callable[[str], str] = str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every document.

    ``vocabulary`` is the JSON description of a byte-level BPE, applied to a space and the text; ``model`` a sentence
    piece model that adds that space itself. ``groups`` lists the groups in order, as ``a1,a2|b1;a3|b2,b3`` with the ids
    of both sides, after ``describe``, which can shorten it to a digest before it is stored. An id pair's count is the
    number of documents that hold it linked. ``count_sum`` adds up the counts of a document's links, ``n_best`` counts
    its links that have the highest count of all pairs with their first id.

    Null and empty texts, and those that the pieces don't spell byte by byte, have no tokens: zeros and an empty string.
    Repeated ids are separate documents; other columns are ignored.
    """
    def align(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end, _, _ in text_slices(batch.column("text"), BLOCK_BYTES):
                columns = _align(batch.column("text")[begin:end], vocabulary, model, describe)
                ids = batch.column("doc_id")[begin:end].cast(pa.int64())
                yield pa.record_batch([ids, pa.array(np.full(end - begin, number)), *columns], schema=pa.schema(FIELDS))
                number += 1

    pieces = len(piece_bytes(model))
    aligned = stored(docs.select("doc_id", "text").mapInArrow(align, ALIGNED), "aligned")
    local = aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").count()
    local = stored(local, "block-links")
    counts = local.groupBy("link").agg(F.sum("count").alias("count")).withColumn("a", F.expr(f"link div {pieces}"))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    known = counts.join(best, "a").select("link", "count", (F.col("count") == F.col("best")).alias("best"))
    known = local.select("block", "link").join(known, "link")

    def total(block: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(values["link"].to_numpy())
        links = block["links"].combine_chunks()
        times = block["times"].combine_chunks().flatten().to_numpy()
        place = order[np.searchsorted(values["link"].to_numpy(), links.flatten().to_numpy(), sorter=order)]
        first = np.append(0, np.cumsum(np.diff(links.offsets.to_numpy())))
        best = _sums(times * values["best"].to_numpy()[place], first)
        sums = _sums(times * values["count"].to_numpy()[place], first)
        kept = block.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(sums)).append_column(
            "groups", block["groups"])

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
