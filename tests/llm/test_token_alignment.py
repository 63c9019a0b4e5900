"""Alignments against a search through all pairs of tokens; all texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from treeline.llm import token_alignment as ta

TEXTS = [
    "The quick brown foxes' anti-establishment 12345 views.",
    "naïve café 日本語 \U0001f600 <|endoftext|> </s>\n\n  two  spaces \t",
    "a",
    " ",
    None,
    "",
    "a mark ▁ that one side reads as a space",
    "repeated words repeated words",
    "repeated words repeated words",
    "long text, " * 9_000 + "x" * 3_000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, texts):
    ends = np.cumsum([len(texts[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def by_all_pairs(text, files):
    """(A spans, B spans, groups, links) of a text by comparing every token with every other."""
    json_file, model_file = files
    tokenizer = Tokenizer.from_file(json_file)
    tokenizer.encode_special_tokens = True
    a_texts, b_texts = ta.ByteTokens(json_file).texts, ta.PieceTokens(model_file).texts
    a = spans(tokenizer.encode(" " + text, add_special_tokens=False).ids, a_texts) if text else []
    b = spans(SentencePieceProcessor(model_file=model_file).encode(text), b_texts) if text else []
    data = (" " + text).encode() if text else b""
    if any(b"".join(t[i] for _, _, i in s) != data for s, t in ((a, a_texts), (b, b_texts))):
        a = b = []
    cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    inside = lambda s, lo, hi: ",".join(str(i) for _, e, i in s if lo < e <= hi)
    groups = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
    links = [(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)]
    return a, b, len(cuts), groups, links


def test_alignments_equal_those_of_all_pairs(spark, files):
    short = [t for t in TEXTS if len(t or "") < 1000]
    documents = spark.createDataFrame([(n, t, n) for n, t in enumerate(short)], "doc_id long, text string, link int")
    found = {r.doc_id: r for r in ta.score_alignments(ta.align_documents(documents.repartition(3), *files)).collect()}
    expected = [by_all_pairs(t, files) for t in short]
    counts = Counter(x for e in expected for x in e[4])
    most: Counter = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    assert len(found) == len(short)
    for n, (a, b, n_groups, groups, links) in enumerate(expected):
        row = found[n]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), n_groups, len(links)), short[n]
        assert row.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[x] == most[x[1]] for x in links)
        assert row.count_sum == sum(counts[x] for x in links)


def test_ids_equal_those_of_both_libraries_in_a_long_text(files):
    aligner = ta.Aligner(ta.ByteTokens(files[0]), ta.PieceTokens(files[1]))
    whole = list(aligner.align([TEXTS[-1]]))[0]
    in_parts = [x for block in ta._blocks([TEXTS[-1]]) for x in aligner.align([p for _, p in block])]
    assert len(in_parts) > 1
    assert b"".join(x[4] for x in in_parts) == whole[4]
    assert sum(x[3] for x in in_parts) == whole[3]


def test_byte_ids_equal_the_libraries_on_documents(data_root, spark, files):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(" " + (t or ""), add_special_tokens=False).ids for t in texts]
    assert ta.ByteTokens(files[0]).encode([t or "" for t in texts]) == expected


def test_an_empty_table(spark, files):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert ta.score_alignments(ta.align_documents(documents, *files)).collect() == []
