import os
import random

import pytest

COLUMNS = "doc_id long, text string, hash string, fp long, component long, samples int, content string, id string"


def odd_texts():
    """Texts made up for the tests: missing, empty, blank, repeated, endless and mixed ones."""
    rng = random.Random(5)
    words = ["the", "of", "río", "straße", "naïve", "日本語", "it's", "42", "a@b.co", "x" * 30, "😀", "é"]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(40)]
    return [None, "", " ", "\n\t ", "a", "A b", "a  b", "ab", "x" * 70_000, "1." * 9_000, "word " * 20_000, *prose, prose[0], prose[0] + " ", prose[1]]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(odd_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The odd texts as a table with extra columns, whose names operators use inside."""
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
