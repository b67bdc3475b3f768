"""Each operator applied to the whole tables of a corpus folder, with a compact digest of what it finds.

A corpus folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickbook.llm import chat, decontamination, lexical_search, line_templates, ngram_join, packing, quality, repeats
from tickbook.llm import sentence_pieces, sharding, token_alignment, topk
from tickbook.llm import toxicity as tox

NEIGHBOURS = 20
QUERY_EVERY = 20
VECTOR_SCALE = 64
PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, whose labels no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict:
    return tox.train_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from training."""
    docs = table(spark, folder, "documents")
    score = tox.toxicity(F.col("text"), toxicity_model(docs, table(spark, folder, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = decontamination.find_passages(table(spark, folder, "documents").select("doc_id", "text"),
                                          table(spark, folder, "benchmark")).select("doc_id", "matches.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches, by inner product of scaled whole numbers, for every twentieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return topk.top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and of what its loss mask covers, read back from the formatted text."""
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        F.array_join(chat.loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_sequences(table(spark, folder, "documents"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly the same number of bytes."""
    return sharding.assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def lines_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = docs.join(repeats.find_repeats(docs), "doc_id", "left")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(F.col("spans").isNotNull(), F.size("spans")), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(repeats.without_spans("text", "spans"), 256).alias("kept_sha256"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and the probability of the best one; likely best ones are selected.

    Grades: 0 poor text, 1 sound but toxic, 2 sound and clean.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = quality.train_quality(docs, labels.where(~held_out()), grade)
    return docs.select("doc_id", held_out().alias("held_out"), quality.quality(F.col("text"), model).alias("q")).select(
        "doc_id", "held_out", "q.*", (F.col("q.top_probability") >= 0.5).alias("selected"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), NEIGHBOURS)


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    """A vocabulary file's content, from the given folder or the one that ``TOKENIZER_DIR`` names."""
    return sentence_pieces.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's sentence piece ids, end id included, and of the text that they decode to."""
    coded = sentence_pieces.round_trip(F.col("text"), tokenizer_file(PIECES, tokenizers))
    return table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How byte-level tokens and sentence pieces line up in every document, and how usual their links are."""
    return token_alignment.align_tokens(
        table(spark, folder, "documents"), tokenizer_file(BYTE_PAIRS, tokenizers), tokenizer_file(PIECES, tokenizers),
        token_alignment.sha256_hex).withColumnRenamed("groups", "groups_sha256")
