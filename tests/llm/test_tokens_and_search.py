"""Tokenizers against their libraries over whole texts, their alignment and ranked search against direct evaluation."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickbook.llm import lexical_search, queries
from tickbook.llm.sentence_pieces import piece_ids, processor, round_trip, text_of_ids
from tickbook.llm.spaced_words import spaced_words
from tickbook.llm.token_alignment import align_tokens, coalesce_intervals

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTE_PAIRS = queries.tokenizer_file(queries.PIECES), queries.tokenizer_file(queries.BYTE_PAIRS)
# Made-up texts that are hard to cut into words: literal markers, control strings, runs of spaces and rare characters.
HARD = ["a▁b", " ▁ ", "</s> <0x0A> <|endoftext|>", "  two  spaces ", "\t\n x \n", " ", "don't 've　wide", "é" * 50 + "\x00 🙂 ",
        " lead", "x\u0085 y", "end\n "]


@pytest.fixture(scope="module")
def mixed(spark, docs, texts):
    rows = [(1000 + k, text) for k, text in enumerate(HARD * 2)]
    every = docs.select("doc_id", "text", F.lit("x").alias("ids"), F.lit(1).alias("block"), F.lit(2).alias("n")).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    return every.repartition(4), dict([*enumerate(texts), *rows])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("ab▁ \n\t　é"), max_size=6))
def test_texts_are_their_words_joined_by_spaces(texts):
    words, index, first = spaced_words(pa.array(texts, pa.string()))
    library = SentencePieceProcessor(model_proto=PIECES)
    assert len(set(words)) == len(words)
    for text, begin, end in zip(texts, first[:-1], first[1:]):
        own = [words[k] for k in index[begin:end]]
        assert " ".join(own) == (text or "")
        assert [k for word in own for k in library.encode(word)] == library.encode(text or "")


def test_pieces_of_whole_texts(mixed):
    table, texts = mixed
    library = SentencePieceProcessor(model_proto=PIECES)
    assert processor(PIECES)[1]
    coded = table.select("doc_id", round_trip(F.col("text"), PIECES).alias("both"), piece_ids(F.col("text"), PIECES, False).alias("bare"))
    rows = coded.select("*", text_of_ids(F.col("bare"), PIECES).alias("again")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["both"]["ids"] == ids and row["bare"] == ids[:-1]
        assert row["both"]["decoded"] == row["again"] == library.decode(ids)
    assert table.select(text_of_ids(F.lit(None).cast("array<int>"), PIECES)).distinct().collect() == [(None,)]


def test_coalesced_intervals():
    starts, ends = np.array([0, 3, 5, 0, 2, 5, 6]), np.array([3, 5, 7, 2, 5, 6, 7])
    assert coalesce_intervals(starts, ends).tolist() == [0, 0, 1, 0, 0, 1, 1]
    assert len(coalesce_intervals(starts[:0], ends[:0])) == 0


def aligned(text, tokenizer, library):
    """Groups of a text by the definition: cut wherever a token of both sides ends."""
    if not text:
        return []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False), library.encode(text)
    spelled = [bytes([int(p[3:5], 16)]) if library.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, library.id_to_piece(b))]
    if b"".join(spelled) != (" " + text).encode():
        return []
    ends_a = np.cumsum([len(token) for token in a.tokens])  # one letter stands for one byte
    ends_b = np.cumsum([len(piece) for piece in spelled])
    cuts = np.intersect1d(ends_a, ends_b)
    split = lambda ids, ends: np.split(np.array(ids), np.searchsorted(ends, cuts[:-1], "right"))
    return [(x.tolist(), y.tolist()) for x, y in zip(split(a.ids, ends_a), split(b, ends_b))]


def test_alignment_of_two_tokenizers(mixed):
    table, texts = mixed
    tokenizer, library = Tokenizer.from_file(os.path.join(FOLDER, queries.BYTE_PAIRS)), SentencePieceProcessor(model_proto=PIECES)
    tokenizer.encode_special_tokens = True
    groups = {doc: aligned(text, tokenizer, library) for doc, text in texts.items()}
    links = {doc: Counter((x, y) for a, b in own for x in a for y in b) for doc, own in groups.items()}
    count = Counter(link for own in links.values() for link in own)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    got = {row["doc_id"]: row for row in align_tokens(table, BYTE_PAIRS, PIECES).collect()}
    assert got.keys() == texts.keys() and sum(bool(own) for own in groups.values()) > len(texts) // 2
    for doc, own in groups.items():
        row = got[doc]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        assert row["n_links"] == links[doc].total()
        assert row["count_sum"] == sum(n * count[link] for link, n in links[doc].items())
        assert row["n_best"] == sum(n for link, n in links[doc].items() if count[link] == best[link[0]])


def rank(texts, query, k):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = lambda text: Counter(word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    docs = {doc: counts for doc, text in texts.items() if (counts := counted(text))}
    holders, length, scores = Counter(t for c in docs.values() for t in c), sum(c.total() for c in docs.values()), []
    for doc, counts in docs.items():
        m = 75 + 25 * counts.total() * len(docs) // length
        scores.append((-sum(
            times * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[term] + 1)))
            * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * m))
            for term, times in counted(query).items() if counts[term]), doc))
    return [(doc, -score) for score, doc in sorted(scores)[:k] if score]


@pytest.mark.parametrize("query_bytes,first_read", [(8 << 20, 64), (1, 1)])
def test_ranked_search(spark, mixed, monkeypatch, query_bytes, first_read):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    table, texts = mixed
    asked = {1: texts[12], 2: "TIE tie word", 3: None, 4: "...", 5: "nowhere", 6: "é 7", 7: texts[13][:90] + " amber1 amber1"}
    items = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    got = {}
    for row in lexical_search.rank_documents(table, items, 4).orderBy("item_id", "rank").collect():
        got.setdefault(row["item_id"], []).append((row["doc_id"], row["score"]))
        assert row["rank"] == len(got[row["item_id"]])
    assert got == {item: want for item, query in asked.items() if (want := rank(texts, query, 4))}
    assert len(got) >= 4


def test_best_documents_equal_full_sums():
    rng = np.random.default_rng(4)
    for size in (1, 5, 3000):
        ids, full, lists = rng.permutation(size * 2)[:size], np.zeros(size, np.int64), []
        for weight in (1, 3, 3, 9):
            places, values = rng.permutation(size)[:rng.integers(0, size + 1)], rng.integers(1, 30, size)
            values = -np.sort(-values[:len(places)])
            full[places] += weight * values
            lists.append((weight, places, values))
        want = [k for k in np.lexsort((ids, -full)) if full[k] > 0][:20]
        places, scores = lexical_search.best_documents(lists, ids, 20)
        assert places.tolist() == want and scores.tolist() == full[want].tolist()
        bar = int(full.max())
        assert lexical_search.best_documents(lists, ids, 20, bar + 1)[0].tolist() == []


def test_queries_give_digests(spark, tmp_path, mixed):
    table, texts = mixed
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(5, "amber1 birch2")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    library, digest = SentencePieceProcessor(model_proto=PIECES), lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in queries.piece_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
    groups = {row["doc_id"]: row["groups"] for row in align_tokens(table, BYTE_PAIRS, PIECES).collect()}
    assert {row["doc_id"]: row["groups_sha256"] for row in queries.token_links(spark, str(tmp_path)).collect()} == {
        doc: digest(text) if text else "" for doc, text in groups.items()}
    assert queries.ranked_documents(spark, str(tmp_path)).columns == ["item_id", "rank", "doc_id", "score"]


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([(1, "amber")], "item_id long, text string")
    assert lexical_search.rank_documents(no_docs, items).count() == 0
    assert lexical_search.rank_documents(no_docs, items.where("false")).count() == 0
    assert align_tokens(no_docs, BYTE_PAIRS, PIECES).count() == 0
    assert no_docs.select(round_trip(F.col("text"), PIECES)).count() == 0
