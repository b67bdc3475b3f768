"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate and pack.

Every stage takes the session, the documents that its predecessor kept and the corpus folder. All but the last return
documents with the same columns. Each result is written to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickbook.llm import decontamination, line_templates, ngram_join, packing, toxicity
from tickbook.llm.queries import table, toxicity_model
from tickbook.llm.tables import stored

TOXIC_FROM = 0.5


def _with_text(docs: DataFrame, changed: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with a new text and, if there is one, its new character count."""
    fresh = changed if text is None else changed.withColumn("text", text)
    return (fresh.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else fresh).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model does not call toxic."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(docs, table(spark, sf_dir, "labels")))
    return docs.where(score < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents; every document stays."""
    return _with_text(docs, line_templates.drop_recurring_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = ngram_join.similar_documents(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; every document stays.

    The passages are written before they are cut, so that a task never runs the Python workers of both steps at once.
    """
    found = stored(decontamination.find_passages(docs, table(spark, sf_dir, "benchmark")), "passages")
    return _with_text(docs, found, decontamination.without_passages("text", "matches.spans"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
