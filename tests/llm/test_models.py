"""Text classifiers: accuracy on held-out rows, defined scores for odd texts, and fits without any label."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS, sentence
from tickbook.llm.quality import quality, train_quality
from tickbook.llm.toxicity import toxicity, train_toxicity


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up texts: every third one holds an insult, every fifth one is shouted junk."""
    rng, rows = random.Random(1), []
    for k in range(900):
        words = sentence(rng, rng.randrange(5, 60)).split()
        if k % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["numbskull", "Dimwit!", "OAF"]))
        text = " ".join(words)
        rows.append((k, text.upper().replace(" ", "!! ") if k % 5 == 0 else text, int(k % 3 == 0), int(k % 5 > 0)))
    rows += [(1000 + k, text, None, None) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_of_held_out_texts(graded):
    model = train_toxicity(graded.select("doc_id", "text"), graded.where("doc_id % 4 > 0"))
    scored = graded.where("doc_id % 4 = 0").withColumn("score", toxicity(F.col("text"), model))
    right = scored.where("toxic IS NOT NULL").agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    assert scored.where("score BETWEEN 0 AND 1").count() == scored.count()


def test_toxicity_of_words_that_matter_only_in_pairs(spark):
    """Made-up texts that are toxic if they hold exactly one of two words, so neither word tells anything alone."""
    rng, rows = random.Random(5), []
    for k in range(4000):
        pair = [word for word in ("clown", "circus") if rng.random() < 0.5]
        words = sentence(rng, rng.randrange(5, 40)).split() + pair
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(len(pair) == 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 4 > 0"))
    right = (toxicity(F.col("text"), model) >= 0.5) == (F.col("toxic") == 1)
    assert docs.where("doc_id % 4 = 0").agg(F.avg(right.cast("int"))).first()[0] > 0.9


def test_quality_grades_of_held_out_texts(graded):
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = train_quality(graded.select("doc_id", "text"), graded.where("doc_id % 4 > 0"), grade)
    scored = graded.where("doc_id % 4 = 0").select(grade.alias("grade"), quality(F.col("text"), model).alias("q"))
    near = F.abs(F.col("q.expected_grade") - F.col("grade")) < 0.5
    assert scored.where("grade IS NOT NULL").agg(F.avg(near.cast("int"))).first()[0] > 0.93
    assert scored.where("q.top_probability BETWEEN 0 AND 1").count() == scored.count()


def test_models_without_labels_score_all_texts_alike(graded):
    none = graded.where("false")
    tox, grades = train_toxicity(graded, none), train_quality(graded, none, F.col("quality"))
    scores = graded.select(toxicity(F.col("text"), tox).alias("t"), quality(F.col("text"), grades).alias("q")).distinct()
    assert scores.count() == 1 and scores.first()["t"] < 0.5
