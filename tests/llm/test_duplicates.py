"""Similar documents and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from treeline.llm import ngram_join, repeated_text
from treeline.llm.components import connect
from treeline.llm.suffix_order import sort_suffixes


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_groups_equal_brute_force(documents, odd_texts):
    sets = [(i, shingles(t)) for i, t in odd_texts]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(s), least[g]) for (i, s), g in zip(sets, group))
    assert Counter(map(tuple, ngram_join.group_documents(documents).collect())) == expected


def test_one_document_of_each_group_stays(documents):
    kept = ngram_join.keep_one_a_group(documents)
    assert kept.columns == documents.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[3] and not ids[5] and not ids[9]
    assert ids[4] and not ids[6]
    assert ids[1] and ids[2] and ids[7] and ids[None] and ids[8] and ids[10]


def test_near_copies_without_ids_are_linked(spark):
    """A made-up chain whose middle text has no id: its ends are similar to it, not to each other."""
    words = prose(44, 200).split()
    first, last = (" ".join([*words[:at], *prose(at, 20).split(), *words[at + 20 :]]) for at in (30, 130))
    rows = [(4, first), (None, " ".join(words)), (None, " ".join(words)), (6, last)]
    found = ngram_join.group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {4} and len(found) == 4


def test_repeated_ids_lose_only_copies(spark):
    """Made-up rows: one delivered twice, and an id with both a copy of another text and a text of its own."""
    a, b, c = (prose(seed, 100) for seed in (41, 42, 43))
    rows = spark.createDataFrame([(1, a), (1, a), (2, b), (3, b), (3, c)], "doc_id long, text string")
    kept = ngram_join.keep_one_a_group(rows)
    assert sorted(map(tuple, kept.collect())) == [(1, a), (2, b), (3, c)]


def test_texts_stay_in_place_while_few_rows_go(spark):
    """Made-up rows, two of them copies: the texts are not dealt out again to drop one."""
    a, b = prose(45, 100), prose(46, 100)
    rows = spark.createDataFrame([(1, a), (2, a), (3, b)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngram_join.keep_one_a_group(rows)
        assert sorted(map(tuple, kept.collect())) == [(1, a), (3, b)]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connect(spark.createDataFrame(links, "a long, b long")).collect()
    groups: dict[int, set[int]] = {}
    for row in found:
        groups.setdefault(row["component"], set()).add(row["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140))]


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        kept = bytes(b for b, g in zip(d, gone) if not g)
        rows.append((len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("hot", [2_000, 1])
def test_removed_passages_equal_brute_force(documents, odd_texts, monkeypatch, hot):
    """Both ways of finding repeats: sorting an anchor's stretches, and counting those of a crowded one."""
    monkeypatch.setattr(repeated_text, "HOT_STRETCHES", hot)
    expected = Counter((i, *r) for (i, _), r in zip(odd_texts, without_repeats([t for _, t in odd_texts], 400)))
    rows = repeated_text.measure_repeats(documents).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == expected
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in rows)


def test_remaining_texts_keep_whole_characters_and_columns(documents):
    rest = repeated_text.remove_repeats(documents)
    assert rest.columns == documents.columns
    rows = {r["doc_id"]: r for r in rest.collect()}
    assert rows[5]["text"] == "" and rows[7]["text"] is None
    assert "é€" in rows[8]["text"] and "日本" in rows[10]["text"] and rows[8]["node"] == "kept"


def test_passages_of_over_50_short_words_are_removed(spark):
    """Made-up texts that share 51 words or 50, both under 400 bytes."""
    long, short = (" ".join(prose(seed, n).split()) for seed, n in ((21, 51), (22, 50)))
    assert len(long) < 400
    own = [prose(seed, 40) for seed in range(30, 36)]
    texts = [f"{own[0]} {long} {own[1]}", f"{long}\n{own[2]}", f"{own[3]} {short} {own[4]}", f"{own[5]} é {short}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rest = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_repeated_passages(spark, rows, "").collect()}
    assert rest == {0: f"{own[0]}  {own[1]}", 1: f"\n{own[2]}", 2: texts[2], 3: texts[3]}


def test_each_task_that_finds_passages_has_one_python_worker(spark, monkeypatch, capsys):
    """A second worker in a task would keep its memory while the suffixes are sorted."""
    plans, write = [], repeated_text.materialize

    def explained(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return write(df)

    monkeypatch.setattr(repeated_text, "materialize", explained)
    shared = prose(40, 60)
    rows = spark.createDataFrame([(i, f"{prose(41 + i, 40)} {shared}") for i in range(2)], "doc_id long, text string")
    rows = repeated_text.materialize(rows)
    plans.clear()
    repeated_text.remove_repeats(rows, words=51).collect()
    workers = [plan.count("MapInArrow") for plan in plans]
    assert max(workers) == 1 and sum(workers) >= 4


def test_shards_are_bounded_and_keep_anchors_whole(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 100)
    rows = [(anchor, stretch, b"x" * 30) for stretch in range(5) for anchor in range(6) if stretch < 2 or anchor == 3]
    shards = list(repeated_text._shards(rows))
    assert [row for shard in shards for row in shard] == sorted(rows)
    assert [{row[0] for row in shard} for shard in shards] == [{0}, {1}, {2}, {3}, {4}, {5}]


def test_suffix_order_equals_sorting():
    draw = random.Random(5)
    for _ in range(400):
        text = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 40))]
        text = text + text[: draw.randint(0, len(text))] + [0]
        order, common = sort_suffixes(np.array(text, np.uint16), 1_000)
        suffixes = sorted(text[i:] for i in range(len(text)))
        assert [text[i:] for i in order] == suffixes
        for n, (a, b) in enumerate(zip(suffixes, suffixes[1:]), 1):
            assert common[n] == next(k for k, (x, y) in enumerate(zip(a + [-1], b)) if x != y)


def test_empty_tables(nothing):
    assert ngram_join.group_documents(nothing).count() == 0
    assert repeated_text.measure_repeats(nothing).count() == 0


@pytest.mark.parametrize("size", [1, 5, 300, 5_000])
def test_parities_rule_out_no_similar_sets_and_most_others(size):
    draw = np.random.default_rng(size)
    whole = draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64)

    def may_link(x, y):
        return ngram_join._sets_may_link(len(x), len(y), ngram_join._parities(x).tobytes(), ngram_join._parities(y).tobytes())

    for shared in range(0, size + 1, max(size // 20, 1)):
        for more in (0, size // 3):
            x, y = whole[:size], whole[size - shared : 2 * size - shared - more]
            if ngram_join.similar(x, y):
                assert may_link(x, y) and may_link(y, x)
    if size >= 300:
        assert not may_link(whole[:size], whole[size:])
