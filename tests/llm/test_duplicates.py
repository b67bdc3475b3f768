"""Near-duplicates, repeated bytes, recurring lines and benchmark passages against direct evaluation."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickbook.llm.decontamination import find_passages, without_passages
from tickbook.llm.line_templates import drop_recurring_lines
from tickbook.llm.ngram_join import link_sets, similar, similar_documents
from tickbook.llm.repeats import _classify, find_repeats, without_spans
from tickbook.llm.suffixes import suffix_order


def fold(text):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(sets):
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            union = len(sets[a] | sets[b])
            if union and 100 * len(sets[a] & sets[b]) >= 80 * union:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_similar_documents(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    sets = [shingles(t) for t in texts]
    assert got == {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, components(sets)))}
    assert max(Counter(c for _, c in got.values()).values()) >= 4


def test_signature_tree_finds_every_link_of_a_large_bundle():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 1 << 62, 120).astype(np.uint64))
    sets = []
    for k in range(400):
        kept = base[rng.random(len(base)) > rng.choice([0.02, 0.12, 0.5])]
        sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 62, k % 9 + 1).astype(np.uint64)])))
    want = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if want[a] != want[b] and similar(sets[a], sets[b], 80):
                old, new = max(want[a], want[b]), min(want[a], want[b])
                want = [new if x == old else x for x in want]
    assert link_sets(sets).tolist() == want


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_bytes(docs, texts, length):
    cut = docs.select("doc_id", "text").join(find_repeats(docs, length), "doc_id", "left")
    got = {r["doc_id"]: bytes(r["kept"]) for r in cut.select("doc_id", without_spans("text", "spans").alias("kept")).collect()}
    seen = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                keep[at:at + length] = False
            seen.add(part)
        assert got[k] == np.frombuffer(data, np.uint8)[keep].tobytes(), k


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_anchors_are_classified_alike_however_the_rows_are_cut(size):
    rng = np.random.default_rng(size)
    rows = sorted((int(a), int(a * 10 + rng.integers(0, 1 + a % 3)), k, k % 5) for k, a in enumerate(rng.integers(0, 60, 200)))
    kinds, seen, want = {}, set(), []
    for anchor, around, *_ in rows:
        kinds.setdefault(anchor, set()).add(around)
    for anchor, around, doc, place in rows:
        if (anchor, around) in seen or len(kinds[anchor]) > 1:
            want.append((anchor, doc, place, (anchor, around) in seen))
        seen.add((anchor, around))
    names = ["anchor", "around", "doc_id", "place", "copy"]
    batches = [pa.record_batch([pa.array(c) for c in zip(*((*r, False) for r in rows[k:k + size]))], names)
               for k in range(0, len(rows), size)]
    assert sorted(tuple(r.values()) for out in _classify(batches) for r in out.to_pylist()) == sorted(want)


@pytest.mark.parametrize("text", ["", "a", "banana", "mississippi" * 9, "aaaaaaaa"])
def test_suffix_order(text):
    data = np.frombuffer(text.encode(), np.uint8)
    assert suffix_order(data).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_benchmark_passages(spark, docs, texts):
    passage = texts[12].split("\n")[1]
    items = [(1, passage), (2, "tie TIE"), (3, None), (4, "..."), (5, passage[:200]), (10, "nowhere to be found")]
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*docs.columns, "matches"]
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(fold(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    rows = {r["doc_id"]: r for r in found.withColumn("clean", without_passages("text", "matches.spans")).collect()}
    for k, text in enumerate(texts):
        words, hit, names = word.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    names |= owners
        match = rows[k]["matches"]
        assert (match["n_words"], match["items"]) == (len(words), sorted(names))
        assert {w for s in match["spans"] for w in range(s["first"], s["last"])} == hit
        if not hit:
            assert rows[k]["clean"] == text
        else:
            assert word.findall(fold(rows[k]["clean"])) == [w for at, w in enumerate(words) if at not in hit]


def test_benchmark_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "before amber birch after")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "amber birch"), (7, "after")], "item_id long, text string")
    match = find_passages(docs, items).first()["matches"]
    assert [tuple(s) for s in match["spans"]] == [(1, 4)] and match["items"] == ["7"]


def test_recurring_lines(spark):
    notice = "Read on {} of {} under the terms that hold for all readers of this site"
    # Made-up texts: one notice with changing numbers and names in each, and a line of its own.
    texts = [f"Own line number {'abcdefghijkl'[k]} says this\n{notice.format(k, 'May' if k % 2 else 'June')}\n" for k in range(12)]
    rows = [(k, t, "x") for k, t in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, template string")
    got = {r["doc_id"]: r for r in drop_recurring_lines(docs, min_docs=5).collect()}
    assert got[0]["text"] == texts[0] and got[12]["text"] is None and got[13]["text"] == ""
    for k in range(1, 12):
        assert got[k]["text"] == texts[k].split("\n")[0] + "\n" and got[k]["dropped_lines"] == 1
        assert got[k]["template"] == "x"
    assert all(r["dropped_lines"] == 0 for r in drop_recurring_lines(docs, min_docs=13).collect())


def test_recurring_lines_with_names_side_by_side_and_in_short_lines(spark):
    # Made-up names; some are frequent on their own, and no two neighbouring lines share both parts.
    first, last = ["Anna", "Peter", "Maria"], ["Smith", "Jones", "Brown", "Young"]
    names = [f"{first[k % 3]} {last[k % 4]}" for k in range(24)] + [f"Rare{c} Name{c}" for c in "abcdef"]
    texts = [f"Posted by {n} to the notice board of the town library\nWritten by {n}\nText {'abcdefghij'[k % 10] * (k + 1)} stays here"
             for k, n in enumerate(names)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert got == {k: t if k == 0 else t.split("\n")[2] for k, t in enumerate(texts)}


def test_passages_stay_in_one_document_and_copies_stay_whole(spark):
    # Made-up texts: two long passages, each in unlike documents, and near copies of a document with one of them.
    one, two = (" ".join(f"{name}{k}" for k in range(60)) for name in ("amber", "birch"))
    own = [" ".join(f"own{d}x{k}" for k in range(40)) for d in range(4)]
    texts = [f"{one}\n{own[0]}", f"{one}\n{own[0]} edited", f"{own[1]}\n{one}", f"{two}\n{own[2]}", f"{two}\n{own[3]}\n{one}",
             f"{one} more\n{own[3][:50]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: own[1], 3: texts[3], 4: own[3], 5: texts[5]}


def test_answers_tables_and_near_copies_stay_whole(spark):
    # Made-up texts: short answers and rows of numbers that recur in form only, and copies with one line changed in each.
    words = "amber birch cedar dune ember fjord grove heron islet jetty knoll larch".split()
    sums = [f"What {w} makes of {w}s\nAnswer: {7 * k}\n{k}.5 1 {10 * k}\nx = {k}\n}}" for k, w in enumerate(words)]
    lines = [f"line {a} holds the words {b} {c} and {a}{c} in this order" for a in words[:4] for b in words[:5] for c in words[5:7]]
    copies = ["\n".join([*lines[:k], f"this one says {w} instead", *lines[k + 1:]]) for k, w in enumerate(words)]
    docs = spark.createDataFrame(list(enumerate(sums + copies)), "doc_id long, text string").withColumn("text_lines", F.lit("x"))
    got = drop_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == sums + copies and {r["text_lines"] for r in got} == {"x"}
    assert similar_documents(docs).where("doc_id = component_id").count() == len(sums) + 1


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_documents(no_docs), find_repeats(no_docs), drop_recurring_lines(no_docs), find_passages(no_docs, items)):
        assert result.count() == 0
