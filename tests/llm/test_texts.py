"""Fingerprints, pieces, tokens, shards, packing, pages, toxicity and quality on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.conftest import prose
from treeline.llm import (
    packing,
    page_text,
    phrase_fingerprints,
    piece_encoding,
    quality_rules,
    shard_tree,
    token_counts,
    toxicity,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_fingerprints_follow_the_next_document(documents, odd_texts):
    rows = sorted(((i is None, i or 0, t or "") for i, t in odd_texts))
    expected = Counter()
    for (_, i, text), (_, _, after) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        edited = text[: len(text) - k] + after[:k]
        expected[i, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    found = phrase_fingerprints.compare_with_edits(documents).collect()
    assert Counter((r["doc_id"] or 0, r["n_chars"], r["edited_sha256"]) for r in found) == expected
    long = next(r for r in found if r["doc_id"] == 11)
    assert 0.45 < long["near_edited"] < 1 and long["near_next"] < 0.1
    same = {r["fingerprint"] for r in found if r["doc_id"] in (3, 5, None)}
    assert len(same) == 1


def test_phrases_do_not_depend_on_the_offset():
    parser, shared = phrase_fingerprints.PhraseParser(), prose(8, 3_000)
    moved = parser.fingerprints([shared.encode(), (prose(9, 7) + shared).encode(), prose(10, 3_000).encode()])
    near = phrase_fingerprints.likeness(moved[[0, 0]], moved[[1, 2]])
    assert near[0] > 0.9 and near[1] < 0.2


def test_pieces_decode_to_the_text(documents, odd_texts, model_file):
    encoded = piece_encoding.encode_documents(documents, model_file)
    assert encoded.filter("not decodes").count() == 0
    decoded = piece_encoding.decode_documents(encoded, model_file).collect()
    assert Counter(map(tuple, decoded)) == Counter((i, t or "") for i, t in odd_texts)


def test_piece_ids_are_the_library_s(spark, data_root, odd_texts, model_file):
    model, processor = piece_encoding.PieceModel(model_file), SentencePieceProcessor(model_file=model_file)
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()
    texts = [r["text"] for r in rows] + [t for _, t in odd_texts] + ["a   b", "  x", "▁", "日本語\U0001f600", "tab\t\tq\n\n", "\0a"]
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == processor.encode([t or "" for t in texts])


def test_shared_prefixes_do_not_change_the_pieces(model_file):
    model = piece_encoding.PieceModel(model_file)
    words = [piece_encoding.MARK + w for w in re.findall(r"\w+", prose(3, 300))] + ["▁", "▁é€", "▁▁▁x"]
    together = model.encode_words(words)
    for word in set(words):
        assert together[word] == model.encode_words([word])[word]
        assert "".join(model.merge(word)) == word


def test_empty_tables_give_empty_results(nothing, spark, model_file):
    assert piece_encoding.encode_documents(nothing, model_file).collect() == []
    assert token_counts.token_counts(nothing, model_file).collect() == []
    assert phrase_fingerprints.compare_with_edits(nothing).collect() == []
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_headlines_outside_the_article_stay(spark):
    page = "<div><h1>Headline {0}</h1><article><p>Text of page {0} goes on.</p></article></div>"
    pages = [(i, f"http://c.example.com/{i}", page.format(i)) for i in range(5)]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Headline {i}\nText of page {i} goes on." for i in range(5)}


def test_menus_and_notices_without_telling_names_are_found_by_the_template(spark):
    page = (
        "<div class='x1'><div class='q7'><p>Home</p><p>All topics</p></div><div class='k2'><p>Story {0} begins.</p>"
        "<div class='z9'><p>Written for our readers.</p></div><p>Story {0} ends.</p></div></div>"
    )
    pages = [(i, f"http://d.example.com/{i}", page.format(i)) for i in range(6)]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Story {i} begins.\nStory {i} ends." for i in range(6)}
    # The template is what tells them apart.
    assert "Home" in page_text.main_text(page.format(1), None)


def test_token_count_rows(documents, odd_texts, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    expected = Counter()
    for i, text in odd_texts:
        n = len(processor.encode(text or ""))
        expected[i, len((text or "").encode()), n, n > 4096] += 1
    assert Counter(map(tuple, token_counts.token_counts(documents, model_file).collect())) == expected


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    rows = shard_tree.assign_shards(spark.range(8_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16) and r["size"] == 3
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(350 < len(s) < 650 for s in slots.values())


def test_shards_of_odd_rows(documents, odd_texts, nothing):
    assert shard_tree.assign_shards(documents).count() == len(odd_texts)
    assert shard_tree.assign_shards(nothing).count() == 0


def test_every_token_is_packed_once(documents, odd_texts, model_file):
    rows = packing.pack(documents, model_file).collect()
    processor = SentencePieceProcessor(model_file=model_file)
    assert sum(r["length"] for r in rows) == sum(len(processor.encode(t or "")) + 1 for _, t in odd_texts)
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"], r["capacity"]].append((r["offset"], r["length"]))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), parts in bins.items():
        used = sum(n for _, n in parts)
        assert capacity == min(c for c in packing.CAPACITIES if c >= used)
        assert [a for a, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]


def test_packing_keeps_large_ids_beside_null_ones(spark, nothing, model_file):
    large = 1152921504606846977
    rows = spark.createDataFrame([(large, "one text"), (None, "another"), (large + 1, None)], "doc_id long, text string")
    assert Counter(r["doc_id"] for r in packing.pack(rows, model_file).collect()) == {large: 1, None: 1, large + 1: 1}
    assert packing.pack(nothing, model_file).collect() == []


def test_sequences_hold_the_tokens_of_their_documents(spark, model_file):
    texts = {1: prose(1, 9_000), 2: "", 3: "two words", 4: prose(4, 300)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = packing.pack(rows, model_file, (64, 4096)).cache()
    sequences = {r["sequence_id"]: r for r in packing.fill_sequences(rows, packed, model_file).collect()}
    assert all(len(r["tokens"]) <= r["capacity"] for r in sequences.values())
    processor = SentencePieceProcessor(model_file=model_file)
    for i, text in texts.items():
        pieces = sorted((r["start"], r["sequence_id"], r["offset"], r["length"]) for r in packed.collect() if r["doc_id"] == i)
        tokens = [t for _, s, at, n in pieces for t in sequences[s]["tokens"][at : at + n]]
        assert tokens == [*processor.encode(text), processor.eos_id()]


def least_cost(lengths: tuple[int, ...], capacities: tuple[int, ...]) -> float:
    """The least cost over all ways to put the items into sequences."""
    best = float("inf")

    def place(i: int, used: list[int]) -> None:
        nonlocal best
        if i == len(lengths):
            best = min(best, sum(packing.sequence_cost(min(c for c in capacities if c >= u)) for u in used))
            return
        for b in range(len(used) + 1):
            more = [*used, 0] if b == len(used) else list(used)
            more[b] += lengths[i]
            if more[b] <= max(capacities):
                place(i + 1, more)

    place(0, [])
    return best


def test_packing_is_close_to_the_best_of_all_packings():
    draw, exact = random.Random(6), 0
    capacities = (100, 200, 400)
    for _ in range(60):
        lengths = tuple(draw.randrange(5, 260) for _ in range(draw.randrange(1, 7)))
        _, _, sizes = packing.best_fit(lengths, capacities)
        cost, least = sum(map(packing.sequence_cost, sizes)), least_cost(lengths, capacities)
        assert least <= cost * (1 + 1e-9) and cost <= 1.35 * least
        exact += cost <= least * (1 + 1e-9)
    assert exact >= 50


def test_longer_sequences_open_where_they_waste_less():
    lengths = [2_100] * 700
    _, _, sizes = packing.best_fit(lengths)
    assert sum(lengths) > 0.75 * sum(sizes)


PAGE = (
    "<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
    "<div class='ad'>Buy</div><div class='story'><h1>Title {0}</h1><p>First&nbsp;&amp; <b>bold</b>\n text {0}<p>Second {0}"
    "<script>var a='<p>no</p>'</script></div><div id='comments'><p>Nice {0}</p></div><footer>Bye</footer></body></html>"
)


def test_page_text_is_the_slot_that_varies(spark):
    pages = [(i, f"http://a.example.com/{i}", PAGE.format(i)) for i in range(6)]
    pages += [(7, None, None), (8, "x", ""), (9, "http://b.example.com/", "<article>One<br>two<p>three</article>")]
    found = {r["page_id"]: r for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert found[2]["text"] == "Title 2\nFirst & bold text 2\nSecond 2"
    assert found[9]["text"] == "One two\nthree" and found[7]["text"] == "" and found[8]["n_chars"] == 0


def texts_of(spark, *htmls: str) -> list[str]:
    rows = [(i, f"http://c.example.com/{i}", html) for i, html in enumerate(htmls)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found)]


@pytest.mark.parametrize(
    "around",
    [
        "<body class='has-sidebar'><article>{}</article><div class='sidebar'>More</div>",
        "<body><div class='right-sidebar'><article>{}</article><div class='sidebar'>More</div></div>",
        "<body><div class='right-sidebar'><div class='post' id='post-{}'>{}</div><div class='sidebar'>More</div></div>",
        "<body><div class='no-comments'>{}</div><div class='sidebar'>More</div>",
    ],
)
def test_names_of_surrounding_elements_do_not_hide_the_text(spark, around):
    told = [f"Made-up story {prose(i, 30)}" for i in range(5)]
    pages = [around.replace("post-{}", f"post-{i}").replace("{}", text) for i, text in enumerate(told)]
    assert texts_of(spark, *pages) == told


def test_no_part_of_the_text_is_lost_for_being_short(spark):
    parts = [(prose(i, 10), prose(i + 50, 60)) for i in range(5)]
    page = "<body><div class='post'><div class='intro'>{}</div><div class='text'>{}</div></div></body>"
    assert texts_of(spark, *(page.format(*p) for p in parts)) == ["\n".join(p) for p in parts]


def test_text_that_stands_on_every_page_is_left_out(spark):
    """A made-up notice inside each article, under a name that says nothing."""
    told = [prose(i, 40) for i in range(8)]
    page = "<body><article><p>{}</p><div class='x1'>Read us daily.</div></article></body>"
    assert texts_of(spark, *map(page.format, told)) == told
    assert texts_of(spark, page.format(told[0]), page.format(told[0])) == [f"{told[0]}\nRead us daily."] * 2


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    """Made-up documents in which one invented word marks the toxic ones."""
    rows = [(i, prose(i, 60) + (". You zargle now. " if i % 4 == 0 else ". ") + prose(i + 999, 40)) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score_documents(documents, labels).filter("held_out").collect()
    assert scored and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in scored)
    model = toxicity.fit(documents, labels)
    found = toxicity.offending_sentences(documents.filter("doc_id < 8"), model).collect()
    assert {(r["doc_id"], r["sentence"]) for r in found} == {(0, "You zargle now"), (4, "You zargle now")}


def test_toxicity_without_usable_labels(documents, nothing, odd_texts):
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    rows = toxicity.score_documents(documents, labels).collect()
    assert len(rows) == len(odd_texts) and {r["score"] for r in rows} == {0.0}
    assert toxicity.score_documents(nothing, labels).count() == 0


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_brute_force(documents, odd_texts, nothing):
    rows = quality_rules.judge(documents).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter((i, *counts(t)) for i, t in odd_texts)
    for r in rows:
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
    assert quality_rules.judge(nothing).count() == 0
    assert quality_rules.keep_good(documents).columns == documents.columns
