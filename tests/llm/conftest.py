import random

import pytest

# Made-up words; few enough that sentences share many of them.
WORDS = "amber birch cedar dune ember fjord grove heron islet jetty knoll larch marsh oasis plume quartz ridge".split()
ODD_TEXTS = [None, "", "  \n\t ", "word", "tie tie tie", "tie tie tie", "é" * 40 + " naïve Ünïcode\x00end", "7 8 9"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


def make_texts(seed: int = 3) -> list[str | None]:
    """Odd texts, fresh ones, near and exact copies, one passage in many texts and one very long text."""
    rng = random.Random(seed)
    texts: list[str | None] = list(ODD_TEXTS)
    passage = sentence(rng, 60)
    for _ in range(12):
        text = sentence(rng, rng.randrange(20, 120))
        texts += [text, text, text.replace(text.split()[5], "edited", 1), text.upper()]
        texts.append(f"{sentence(rng, 8)}\n{passage}\n{sentence(rng, 8)}")
    texts.append("\n".join(sentence(rng, 50) for _ in range(400)) + "\n" + passage)
    return texts


@pytest.fixture(scope="session")
def texts():
    return make_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves, and null values in them."""
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", None, "x", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, shard string, "
                                       "component_id long").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
