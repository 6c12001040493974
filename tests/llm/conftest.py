import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("source", StringType()), StructField("size", StringType()),
                     StructField("row", LongType())])


def texts(seed: int = 7) -> list[tuple]:
    """Invented rows: plain texts, copies, near copies, shared passages and odd cases.

    The columns ``size`` and ``row`` only test that names used inside don't clash.
    """
    rng = random.Random(seed)
    words = ["river", "stone", "lamp", "Ember", "quiet", "north", "paper", "glass", "été", "moss", "copper", "field"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    passage = prose(70)
    rows = [prose(rng.randrange(20, 150)) for _ in range(40)]
    rows += rows[:5] * 2 + [rows[0] + " ", rows[1].replace(" ", "\n")]
    rows += [" ".join(w if k % 60 else "changed" for k, w in enumerate(rows[i].split(" "))) for i in range(20)]
    rows += [f"{prose(30)}\n{passage}\n{prose(30)}" for _ in range(6)]
    rows += [None, None, "", "", " ", "\n\n", "one", "ONE", "two words", "a b c d e", "a b c d e f", "x" * 49, "x" * 60,
             "x" * 3000, "ab " * 400, "日本 ▁ 語\n\n\t  é", "line\nline\n line\nline", "<|endoftext|> it's ² Σ ΑΣ"]
    found = [(i, t, f"site{i % 7}" if i % 11 else None, "s", i) for i, t in enumerate(rows)]
    return found + [(None, rows[3], "site0", None, None), (None, "no id here", None, None, None), found[2], found[2]]


@pytest.fixture(scope="session")
def rows():
    return texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
