"""SentencePiece ids of whole texts and back, with each distinct word of a batch segmented once.

If no piece of a model reaches from a visible character over a white-space marker, words are segmented independently of
each other. The distinct words then go through the library once, and their ids are put together by position.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickbook.llm.spaced_words import BATCH_BYTES, MARK, gather, grouped, spaced_words
from tickbook.llm.text import text_slices

DECODED_ROWS = 256


@lru_cache(maxsize=4)
def processor(model: bytes) -> tuple[SentencePieceProcessor, bool]:
    """The model, loaded once per process, and whether it segments every word by itself."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, across = spec.normalizer_spec, re.compile(f"[^{MARK}]{MARK}")
    apart = (rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
             and not rules.remove_extra_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
             and spec.trainer_spec.model_type == spec.trainer_spec.BPE
             and not any(across.search(piece.piece) for piece in spec.pieces))
    return SentencePieceProcessor(model_proto=model), apart


def read_model(path: str) -> bytes:
    """A model file's content, which travels with the job, so that executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def _encode(texts: pa.Array, model: bytes, end: bool) -> pa.Array:
    library, apart = processor(model)
    tail = [library.eos_id()] if end else []
    out = [pa.array([], pa.list_(pa.int32()))]
    for begin, stop, _, _ in text_slices(texts, BATCH_BYTES):
        part = texts[begin:stop]
        if apart:
            words, index, first = spaced_words(part)
        else:
            words, index = [text or "" for text in part.to_pylist()], np.arange(len(part))
            first = np.arange(len(part) + 1)
        ids, own = grouped([*library.encode(words, num_threads=1), tail])
        index = np.insert(index, first[1:], len(words))  # the end id follows a text as if it were one more word
        ids, begins = gather(ids.astype(np.int32), own, index)
        begins = begins[first + np.arange(len(first))]
        out.append(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(out)


def _decode(lists: pa.Array, model: bytes) -> pa.Array:
    library, out = processor(model)[0], [pa.array([], pa.string())]
    for begin in range(0, len(lists), DECODED_ROWS):
        part = lists[begin:begin + DECODED_ROWS]
        ids = part.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy()).tolist()
        texts = library.decode([ids[a:b] for a, b in zip([0, *ends], ends)], num_threads=1)
        out.append(pc.if_else(part.is_valid(), pa.array(texts, pa.string()), None))
    return pa.concat_arrays(out)


def piece_ids(text: Column, model: bytes, end: bool = True) -> Column:
    """Ids of each whole text, with the model's end id last if ``end``. Null and empty texts have no other id.

    Models that normalise texts or have pieces across white space get every text as a whole.
    """
    return arrow_udf(lambda texts: _encode(texts, model, end), "array<int>")(text)


def text_of_ids(ids: Column, model: bytes) -> Column:
    """The text that the model's pieces spell; control ids add nothing, null lists give null."""
    return arrow_udf(lambda lists: _decode(lists, model), "string")(ids)


def round_trip(text: Column, model: bytes, end: bool = True) -> Column:
    """``ids`` as from :func:`piece_ids` and ``decoded``, the text that they spell, in one pass over the texts."""

    @arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, model, end)
        return pa.StructArray.from_arrays([ids, _decode(ids, model)], ["ids", "decoded"])

    return both(text)
