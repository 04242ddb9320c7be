"""A local Spark session and small made-up documents for the text operators."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="text-tests-"))
    yield session


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, score double"


def rows(texts):
    return [(i, t, None, None, None, "clash", 1.0) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def texts():
    """Invented prose with copies, near copies, shared passages and odd rows."""
    dice = random.Random(5)
    words = ["".join(dice.choice("abcdeéèß") for _ in range(dice.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(dice.choice(words) for _ in range(n))
    passage = prose(60)
    out = [prose(dice.randint(1, 200)) for _ in range(25)]
    out += [out[3], out[3], out[4] + " " + prose(3), f"{prose(30)}\n{passage}  {prose(20)}", f"{passage} {passage}"]
    base = prose(150).split()
    for _ in range(6):  # near copies of one text
        copy = list(base)
        copy[dice.randrange(150)] = "Changed"
        out.append(" ".join(copy))
    odd = [None, "", " \n\t", "one", "one", "two words", "TWO words", "a" * 3000, "ab " * 900, "x\x00y é ü", prose(20_000)]
    return out + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
