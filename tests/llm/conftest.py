import random

import pytest
from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    # Names that the operators use themselves.
    T.StructField("id", T.LongType()), T.StructField("score", T.StringType()), T.StructField("runs", T.StringType()),
])

#: Null and empty texts, blanks, one word, a null id, a repeated row, other scripts, a very long word and a long text.
ODD = [
    (900, None), (901, ""), (902, " \n\t "), (903, "word"), (None, "a text without an id. It has two sentences."),
    (904, "twice the same row"), (904, "twice the same row"), (905, "日本語のテキスト。😀 ñandú"), (906, "x" * 70_000),
    (907, "one two three four. " * 3_000),
]


@pytest.fixture
def make_docs(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "s", 1, "score", "runs") for i, t in rows], DOCS).repartition(3)
    return make


@pytest.fixture
def odd():
    return list(ODD)


@pytest.fixture
def prose():
    """Invented sentences of random syllables: ``prose(seed, words)``."""
    syllables = "ka to mi ren sol va du pe lin gor sta bu ne fi ra".split()

    def make(seed, words):
        r = random.Random(seed)
        out, left = [], words
        while left > 0:
            n = min(left, r.randint(4, 12))
            out.append(" ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n)).capitalize() + ".")
            left -= n
        return " ".join(out)
    return make
