import random

import pytest

from tradeledger.llm.tokens import vocabulary_path


@pytest.fixture
def vocabulary():
    return vocabulary_path()


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: few words, so that they share many passages, and every odd kind of row."""
    draw = random.Random(5)
    words = ["a", "b", "Cé", "4", "x-y", "中文", "  ", "\n", "<|im_end|>", "the"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(120)]
    long = " ".join(draw.choice(words) for _ in range(20_000))
    copies = [(200 + i, texts[3]) for i in range(40)]
    return [*enumerate(texts), *copies, (500, None), (501, ""), (502, "?!"), (503, long), (7, texts[7]), (None, "a b c")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with columns whose names clash with those of results."""
    rows = [(i, t, "s", 1, 2, 0.5) for i, t in odd_texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, key int, links int, score double"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
