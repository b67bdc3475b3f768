"""Lines that recur across documents with changing details, such as notices, headers and form text.

Lines run down a tree of fixed depth: by their number of words, then by their leading words, and end in templates in
which variable fields are left open. Words with a digit are always variable. Of the words after the leading ones,
each line has two templates: one leaves every other word open, the other one the rest, so two lines share a template
whenever the fields in which they differ all lie on one side. A template is a hash, so templates are counted with
plain aggregates and no branch of the tree has to fit in one task.

Fields may also stand side by side or in short lines. In branches with enough lines, each word is therefore counted at
its position, and a line gets further templates that leave its rarest words open, up to half of them. A short line says
something else if an ordinary word changes, so only its capitalised words can be open, and the others belong to its branch.

A template must keep enough words with letters, more so if numbers are open, or answers, tables and code would match.

Long lines are passages of text rather than notices: they count as soon as a second document repeats one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickbook.llm.ngram_join import similar_documents
from tickbook.llm.tables import stored
from tickbook.llm.text import EXACT, VISIBLE_BYTES, SpanHasher, mix, row_of, split_words, text_slices

MIN_DOCS = 10
LEADING = 2
FIXED, FIXED_BESIDE_NUMBERS = 2, 4  # least words with letters in a template without and with open numbers
OPEN_FROM = 10  # shorter lines have too few words to leave half of them open
PASSAGE_WORDS = 50  # longer lines are passages
BITS = 1 << 24  # branches or words that share a bit cost time, but change no result
_UPPER = np.array([chr(k).isupper() for k in range(1 << 11)])  # all characters of one or two bytes
_FIELD = np.uint64(0x5851F42D4C957F2D)
_KINDS = np.zeros(256, np.int64)  # letters count in the lower half, digits in the upper one
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[48:58] = 1 << 32


def _digits_and_letters(data, starts, ends):
    """Whether each word has digits, and whether it has letters."""
    seen = np.concatenate([[0], np.cumsum(_KINDS[data])])
    held = seen[ends] - seen[starts]
    return held >= 1 << 32, held & (1 << 32) - 1 > 0


def _capitalised(data, starts):
    head, tail = data[starts].astype(np.int64), data[np.minimum(starts + 1, len(data) - 1)].astype(np.int64)
    return _UPPER[np.where(head < 128, head, np.where(head < 224, (head & 31) << 6 | tail & 63, 0))]


def _lines(data: np.ndarray, offsets: np.ndarray):
    """Document and number of each line with words, the index of its first word, and each word's hash and kind.

    Kinds: 0 other words, 1 capitalised, 2 with a digit. Last, whether a word has letters and no digit.
    """
    breaks = np.flatnonzero(data == 10) + 1
    bounds = np.unique(np.concatenate([offsets, breaks]))
    filled = bounds if len(bounds) > 1 else np.array([0, 0])
    starts, ends, first = split_words(data, filled, VISIBLE_BYTES)
    busy = np.flatnonzero(np.diff(first))
    begin = filled[busy]
    document = np.searchsorted(offsets, begin, "right") - 1
    number = np.searchsorted(breaks, begin, "right") - np.searchsorted(breaks, offsets[document], "right")
    digits, letters = _digits_and_letters(data, starts, ends)
    return (document, number, np.append(first[busy], len(starts)), SpanHasher(data, EXACT)(starts, ends),
            np.where(digits, 2, _capitalised(data, starts)), letters & ~digits)


def _least_fixed(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words with letters a template of each line must keep."""
    return np.where(np.maximum.reduceat(kinds, first[:-1]) == 2, FIXED_BESIDE_NUMBERS, FIXED)


def _placed(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def line_templates(data: np.ndarray, offsets: np.ndarray):
    """``(document, line number, template, passage, branch)`` of all lines with words.

    A line has one or two templates, and its branch in its first row only (-1 elsewhere). A template that would keep too
    few words is 0.
    ``passage`` is a hash of the whole line, digits included, in the first row of a long line and 0 elsewhere.
    """
    document, number, first, hashes, kinds, letters = _lines(data, offsets)
    if not len(document):
        return document, number, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64)
    size, lines = np.diff(first), row_of(first)
    place = np.arange(len(hashes)) - first[lines]
    placed = _placed(np.where(kinds == 2, _FIELD, hashes), place)
    templates = []
    for side in (0, 1):
        constant = (place < LEADING) | (place % 2 == side) | (size[lines] < OPEN_FROM)
        total = np.add.reduceat(np.where(constant, placed, np.uint64(0)), first[:-1])
        fixed = np.add.reduceat((constant & letters).astype(np.int64), first[:-1]) >= _least_fixed(kinds, first)
        templates.append(np.where(fixed, mix(total + size.astype(np.uint64) * np.uint64(4) + np.where(
            size < OPEN_FROM, 2, side).astype(np.uint64)), np.uint64(0)))
    passage = np.where(size > PASSAGE_WORDS, mix(np.add.reduceat(_placed(hashes, place), first[:-1])), np.uint64(0))
    both = (size >= OPEN_FROM) & (templates[1] != 0)
    rest = np.zeros(both.sum(), np.uint64)
    return (np.concatenate([document, document[both]]), np.concatenate([number, number[both]]),
            np.concatenate([templates[0], templates[1][both]]), np.concatenate([passage, rest]),
            np.concatenate([_branches(placed, kinds, place, first), rest.astype(np.int64) - 1]))


def _branches(placed: np.ndarray, kinds: np.ndarray, place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of each line's branch, by its word count and leading words, or all ordinary words of a short line."""
    size = np.diff(first)
    fixed = (place < LEADING) | (kinds == 0) & np.repeat(size < OPEN_FROM, size)
    total = np.add.reduceat(np.where(fixed, placed, np.uint64(0)), first[:-1])
    return mix(total + size.astype(np.uint64)).view(np.int64) & (1 << 62) - 1


def _marks(numbers: DataFrame) -> np.ndarray:
    """Bitmap of fixed size that marks the column ``number``; it rules most other numbers out before any shuffle."""
    marks = np.zeros(BITS // 8, np.uint8)
    bit = numbers.select((F.pmod("number", F.lit(BITS)) + 1).alias("bit"))
    for bucket, bits in bit.groupBy(F.bitmap_bucket_number("bit")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
        marks[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def _marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    bit = numbers % BITS
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _open_templates(docs: DataFrame, lines: DataFrame, min_docs: int) -> DataFrame:
    """``doc_id, line, template`` with the rarest words of each line left open, for lines in branches of enough lines.

    The words that a template keeps are at least as frequent in their branch as the template itself. So each line is
    cut at every frequency that its own words have: one of these cuts parts the fields from the rest. Words with a digit
    are open from the start, and at most half of the others are opened. Only lines whose words are frequent enough for
    that, as far as a bitmap can tell, are compared word by word.
    """
    busy = _marks(lines.where("branch >= 0").groupBy("branch").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where(
        (F.col("n") >= min_docs) & (F.col("a") < F.col("b"))).select(F.col("branch").alias("number")))

    def find(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for begin, end, data, offsets in text_slices(batch.column("text")):
                document, number, first, hashes, kinds, letters = _lines(data, offsets)
                if not len(document):
                    continue
                place = np.arange(len(hashes)) - first[row_of(first)]
                placed = _placed(np.where(kinds == 2, _FIELD, hashes), place)
                branch = _branches(placed, kinds, place, first)
                chosen = _marked(busy, branch)
                keep = np.repeat(chosen, np.diff(first)) & letters
                slots = mix(placed + np.repeat(branch.astype(np.uint64), np.diff(first)))[keep]
                bounds = np.concatenate([[0], np.cumsum(keep)])[first]
                bounds = np.append(bounds[:-1][chosen], bounds[-1]).astype(np.int32)
                yield pa.record_batch([
                    ids[begin:end].take(pa.array(document[chosen])), pa.array(number[chosen].astype(np.int32)),
                    pa.array(_least_fixed(kinds, first)[chosen].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(slots.view(np.int64)))],
                    ["doc_id", "line", "least", "slots"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    words = stored(docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        find, f"doc_id {kind}, line int, least int, slots array<long>"), "branch-words")
    frequent = stored(words.select(F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_docs), "frequent-words")
    known = _marks(frequent.select(F.col("slot").alias("number")))

    def sift(batches):
        for batch in batches:
            slots, first = batch.column("slots").flatten().to_numpy(), batch.column("slots").offsets.to_numpy()
            first = first - first[0]
            hit = _marked(known, slots)
            seen = np.concatenate([[0], np.cumsum(hit)])
            size, found = np.diff(first), np.diff(seen[first])
            likely = (2 * found >= size) & (found >= batch.column("least").to_numpy())
            hit &= np.repeat(likely, size)
            bounds = np.append(0, np.cumsum(np.where(likely, found, 0)[likely])).astype(np.int32)
            kept = pa.array(likely)
            yield pa.record_batch([*(batch.column(c).filter(kept) for c in ("doc_id", "line", "least")), pa.array(
                size[likely].astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(slots[hit]))],
                ["doc_id", "line", "least", "size", "slots"])

    single = words.mapInArrow(sift, f"doc_id {kind}, line int, least int, size int, slots array<long>").select(
        "doc_id", "line", "least", "size", F.explode("slots").alias("slot"))
    # Rows with the same id may hold different lines of one number; their words then count together.
    counted = single.join(frequent, "slot").groupBy("doc_id", "line", "least", "size").agg(
        F.collect_set(F.struct("slot", "n")).alias("words")).where(2 * F.size("words") >= F.col("size"))
    cuts = counted.select("doc_id", "line", "least", "size", "words", F.explode(F.array_distinct("words.n")).alias("cut"))
    kept = F.array_sort(F.transform(F.filter("words", lambda w: w["n"] >= F.col("cut")), lambda w: w["slot"]))
    return cuts.select("doc_id", "line", "least", "size", kept.alias("kept")).where(
        (2 * F.size("kept") >= F.col("size")) & (F.size("kept") >= F.col("least"))).select(
        "doc_id", "line", F.xxhash64("kept").alias("template"))


def _recurring(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, _dropped``: which of the ``found`` lines go, given ``doc_id, lines, template, least``.

    A template counts once per group of near copies, and goes everywhere but in the group of its first document if enough
    groups have it. So copies stay whole and can still be recognised and removed as copies, instead of leaving their few
    changed lines behind as documents of their own.
    """
    found = stored(found, "recurring-lines")
    groups = similar_documents(docs.select("doc_id", "text").join(found.select("doc_id").distinct(), "doc_id", "left_semi"))
    found = found.join(groups.groupBy("doc_id").agg(F.min("component_id").alias("component")), "doc_id")
    wide = found.groupBy("template", "least", "component").agg(F.min("doc_id").alias("doc_id")).groupBy("template", "least").agg(
        F.count("*").alias("n"), F.min_by("component", "doc_id").alias("keeper")).where(F.col("n") >= F.col("least"))
    return found.join(wide, ["template", "least"]).where(F.col("component") != F.col("keeper")).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_dropped"))


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with every line removed whose template occurs in at least ``min_docs`` documents.

    A line of more than ``PASSAGE_WORDS`` words goes from the second document on that has it word for word. Near copies
    count as one document. Lines of few words besides their numbers, such as answers and rows of tables, always stay.

    The document with the smallest id and its near copies keep their lines of a template, so no content disappears
    altogether, and every document stays, if need be with an empty text. Lines are parted by line feeds; blank lines have no template and
    stay. Null texts stay null. Rows with the same id count as one document. Other columns pass unchanged; ``docs``
    must not have a column ``dropped_lines``, which is added: how many lines went.
    """
    def find(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for begin, end, data, offsets in text_slices(batch.column("text")):
                document, number, template, passage, branch = line_templates(data, offsets)
                yield pa.record_batch([ids[begin:end].take(pa.array(document)), pa.array(number.astype(np.int32)),
                                       pa.array(template.view(np.int64)), pa.array(passage.view(np.int64)),
                                       pa.array(branch)], ["doc_id", "line", "template", "passage", "branch"])

    lines = stored(docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line int, template long, passage long, branch long"),
        "line-templates")
    templates = lines.where("template != 0").select("doc_id", "line", "template").unionByName(
        stored(_open_templates(docs, lines, min_docs), "open-templates")).withColumn("least", F.lit(min_docs))
    passages = lines.where("passage != 0").select("doc_id", "line", F.col("passage").alias("template"), F.lit(2).alias("least"))
    every = templates.unionByName(passages)
    recurring = every.groupBy("template", "least").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where(
        (F.col("n") >= F.col("least")) & (F.col("a") < F.col("b"))).select("template", "least")
    found = every.join(recurring, ["template", "least"]).groupBy("template", "least", "doc_id").agg(
        F.collect_set("line").alias("lines"))
    dropped, split = _recurring(docs, found), F.split("text", "\n")
    gone, parts = _free_name(docs, "dropped_places"), _free_name(docs, "text_lines")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone), lambda k: F.element_at(F.col(parts), k + 1))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return (docs.join(dropped.withColumnRenamed("_dropped", gone), "doc_id", "left")
            .withColumn(parts, F.when(F.col(gone).isNotNull(), split))
            .select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns),
                    F.coalesce(F.size(gone), F.lit(0)).alias("dropped_lines")))
