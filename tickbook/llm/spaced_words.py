"""Distinct words of a batch of texts with the white space around them, so that work per word is done once.

Subword tokenizers never join what stands on both sides of a space that follows a visible character. A text cut there
can be tokenized word by word, and most words of a batch are repeats.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARK = "▁"  # stands for a space inside sentence pieces; one in a text looks like a space to them
BATCH_BYTES = 8 << 20
_SPACE = rf"[\s\v\x1c-\x1f\x{{85}}\p{{Z}}{MARK}]"


def spaced_words(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``words, index, first``: the distinct words, the word at each place, and each text's first place.

    A text equals its words joined by one space each. Words begin and end with a visible character, except that white
    space beyond a single space stays inside a word, with the visible text on both sides of it. A null or empty text is
    one empty word; no other text has one.
    """
    parts = pc.split_pattern(pc.fill_null(column.cast(pa.large_string()), ""), " ")
    first = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64))
    coded = parts.flatten().dictionary_encode()
    words, index = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    if not len(index):
        return words, index, first
    begins_open, ends_open = (pc.match_substring_regex(coded.dictionary, pattern).to_numpy(zero_copy_only=False)
                              for pattern in (f"^(?:$|{_SPACE})", f"(?:^|{_SPACE})$"))
    joined = np.zeros(len(index), bool)
    joined[1:] = begins_open[index[1:]] | ends_open[index[:-1]]
    joined[first[:-1]] = False
    if not joined.any():
        return words, index, first
    starts = np.flatnonzero(~joined)
    ends = np.append(starts[1:], len(index))
    merged, known = index[starts], {}
    for place in np.flatnonzero(ends - starts > 1).tolist():
        word = " ".join([words[k] for k in index[starts[place]:ends[place]].tolist()])
        merged[place] = known.setdefault(word, len(words) + len(known))
    return words + list(known), merged, np.searchsorted(starts, first)


def gather(values: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of the given rows of a grouped array, one row after the other, and where each row then begins."""
    sizes = (first[1:] - first[:-1])[rows]
    begins = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return values[np.arange(begins[-1]) + np.repeat(first[rows] - begins[:-1], sizes)], begins


def grouped(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as one array, and where each list begins in it."""
    first = np.append(0, np.cumsum([len(x) for x in lists], dtype=np.int64))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(first[-1])), first
