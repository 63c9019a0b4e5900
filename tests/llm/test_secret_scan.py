"""Spans of credentials against plain regular expressions; every credential here is made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from treeline.llm import secret_scan

ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
WORDS = "the boat went out to sea again and nobody on the shore could tell when it would return".split()


def by_patterns(text: str) -> list[tuple[int, str, int]]:
    """The spans that the three patterns find."""
    assigned = [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
    access = [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    numbers = [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(assigned + access + numbers, key=lambda s: (s[0], ("assign", "access", "hex").index(s[1])))


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(13)
    parts = [
        'password = "hunter2hunter2"', "secret=token:abcdefghijklmnop", "API_KEY: 'short'", "token=api_key=abcdefghijkl",
        "AKIA" + "Z" * 14, "AKIAAKIA" + "Z" * 9, "deadbeefdeadbeef", "éé日本", "0123456789abcdef0", "passwd:abc", "\n", " ",
        "Token : 0123456789abcdef",
    ]
    mixed = [" ".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(80)]
    return [None, "", *mixed, "deadbeefdeadbeef " * 3_000, "".join(parts)]


def test_patterns_equal_plain_regular_expressions(spark, texts):
    rows = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, random string")
    found = {r.doc_id: r for r in secret_scan.scan(rows.repartition(4)).collect()}
    for n, text in enumerate(texts):
        spans = by_patterns(text or "")
        assert found[n].patterns == ",".join(f"{k}:{a}:{b}" for a, k, b in spans), text
        assert [found[n].n_assign, found[n].n_access, found[n].n_hex] == [
            sum(k == kind for _, k, _ in spans) for kind in ("assign", "access", "hex")
        ]
        assert set(found[n].patterns.split(",")) <= set(found[n].spans.split(","))


def test_random_tokens_are_found_and_readable_ones_are_not(spark):
    draw = random.Random(5)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=48)) for _ in range(100)]
    names = [f"{draw.choice(WORDS)}_{draw.choice(WORDS)}_{draw.choice(WORDS)}_of_{1900 + n}" for n in range(100)]
    long_names = [n for n in names if len(n) >= 16]
    tokens = keys + long_names
    rows = [(n, f"{prose(draw, 300)} {t} {prose(draw, 300)}") for n, t in enumerate(tokens)]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"))
    reported = {r.doc_id for r in found.where(F.col("spans") != "").collect()}
    true = len([n for n in reported if n < len(keys)])
    assert true >= 80
    assert len(reported) - true <= 0.1 * len(reported)


def test_an_empty_table(spark):
    assert secret_scan.scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
