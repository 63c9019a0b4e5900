"""Small document tables that the text tests build themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

WORDS = [a + b + c for a in ("ka", "mo", "ti", "re") for b in ("lu", "se", "no", "") for c in ("n", "ra", "x", "do")]


def prose(seed: int, n: int) -> str:
    """Made-up prose: random words in sentences."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if draw.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Rows with nulls, empty and long texts, repeated rows and near copies; all made up for the tests."""
    base = prose(1, 200)
    near = base.split(" ")
    near[100] = "changed"
    passage = prose(2, 90)
    return [
        (5, base),
        (3, base),
        (3, base),
        (9, " ".join(near)),
        (None, base),
        (7, None),
        (1, ""),
        (2, " \n\t "),
        (4, "two words"),
        (6, "Two  WORDS"),
        (8, prose(3, 120) + " " + passage + " é€ " + prose(4, 60)),
        (10, prose(5, 30) + "\n" + passage + " 日本 " + prose(6, 20)),
        (11, prose(7, 20_000)),
        (12, "same line here\n" * 80),
        (13, "x" * 3_000),
    ]


@pytest.fixture(scope="session")
def documents(spark: SparkSession, odd_texts):
    """The odd rows with further columns, one of which has a name that the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", n, "kept") for n, (i, t) in enumerate(odd_texts)],
        "doc_id long, text string, lang string, spans int, node string",
    ).repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
