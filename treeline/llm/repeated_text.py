"""Remove every stretch of text that occurs elsewhere, by suffix sorting in shards.

A byte goes if it lies in a string of ``length`` bytes that starts at another place too,
in the same document or another.  Such a string is found where suffixes that are
neighbours in sorted order have that many bytes in common.

The suffixes of a corpus do not fit on one machine, and most of them have no partner.
So each possible start is first assigned to an anchor: the 64-byte string within its
``length`` bytes with the least hash.  Equal strings have equal anchors at equal places,
so starts whose anchor occurs once in the corpus are done, and starts with the same
anchor can be sorted apart from all others.  Spark's disk-backed shuffle brings the
stretches around each repeated anchor together in shards of bounded size, equal
stretches only once, and each shard is sorted by induction
(:mod:`treeline.llm.suffix_order`).  An anchor with very many different stretches is not
gathered: the strings of its stretches are counted by an aggregation instead.

Passages can also be measured in words, whose lengths in bytes differ.  Each word then
stands as a code of fixed size, and the same search runs over the codes.

Defined results: null and short texts lose nothing; repeated rows count as documents of
their own, so long repeated texts go entirely; a text's result depends on the texts
alone, so null or repeated ids and other columns are harmless; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.suffix_order import sort_suffixes
from treeline.llm.text_arrays import SequenceHasher, byte_numbers, joined_bytes, text_slices, word_bounds
from treeline.plans.sizing import broadcast_if_small, materialize

LENGTH = 400
ANCHOR_BYTES = 64
SLICE_BYTES = 1 << 19
# Sorting takes about 120 times a shard's bytes of memory.
SHARD_BYTES = 1 << 19
TASK_BYTES = 1 << 20
# An anchor with more different stretches than this is counted, not gathered.
HOT_STRETCHES = 2_000
MAX_BROADCAST_TEXTS = 500_000
# Low bits of a number that hold a place within a slice, below the hash that is compared.
PLACE_BITS = 30
WORD = re.compile(rb"[^\x20\x09-\x0d]+")
# Bytes of a word's code.
CODE_BYTES = 4

# From texts to the bytes that are searched; it runs in the task that searches them.
Encode = Callable[[list[bytes]], list[bytes]]


def _text_id(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


class Anchors:
    """Assigns the possible starts of many texts to anchors."""

    def __init__(self, length: int) -> None:
        self.length, self.hash, self.numbers = length, SequenceHasher(), byte_numbers()

    def stretches(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Runs of starts with one anchor: text, first start, end of the last string, anchor and stretch hash."""
        data, offsets = joined_bytes(texts)
        count = np.maximum(np.diff(offsets) - self.length + 1, 0)
        if not count.any():
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        sums = self.hash.sums(self.numbers[data])
        at = np.arange(len(data) - ANCHOR_BYTES + 1)
        keys = self.hash.between(sums, at, at + ANCHOR_BYTES)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = _least_in_window((keys & ~low) | at.astype(np.uint64), self.length - ANCHOR_BYTES + 1)
        owner = np.repeat(np.arange(len(texts)), count)
        starts = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + offsets[owner]
        anchors = (least[starts] & low).astype(np.int64)
        new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        ends, owner = last + self.length, owner[new]
        shape = self.hash.between(sums, first, ends).view(np.int64)
        return owner, first - offsets[owner], ends - offsets[owner], keys[anchors[new]].view(np.int64), shape


def _find_stretches(texts: DataFrame, length: int, encode: Encode) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                owner, *values = anchors.stretches(encode(part.column(1).cast(pa.binary()).to_pylist()))
                names = ("first", "end", "anchor", "stretch")
                yield pa.record_batch(
                    {"text_id": part.column(0).take(pa.array(owner)), **dict(zip(names, map(pa.array, values), strict=True))}
                )

    return texts.mapInArrow(run, "text_id binary, first long, end long, anchor long, stretch long")


def _cut_out(texts: DataFrame, holders: DataFrame, encode: Encode) -> DataFrame:
    """The bytes of one copy of each stretch; ``holders`` has the stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 0, SLICE_BYTES)):
            found = encode(part.column("text").cast(pa.binary()).to_pylist())
            rows = [
                (s["anchor"], s["stretch"], s["hot"], text[s["first"] : s["end"]])
                for text, stretches in zip(found, part.column("stretches").to_pylist(), strict=True)
                for s in stretches
            ]
            kinds = {"anchor": pa.int64(), "stretch": pa.int64(), "hot": pa.bool_(), "bytes": pa.binary()}
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns, strict=True)})

    holders = broadcast_if_small(holders, MAX_BROADCAST_TEXTS, derived=True)
    found = texts.join(holders, "text_id").select("text", "stretches")
    return found.mapInArrow(run, "anchor long, stretch long, hot boolean, bytes binary")


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each of the different stretches the starts of its strings that occur in another place."""
    text = np.frombuffer(b"".join(s + b"\0" for s in stretches) + b"\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum([len(s) + 1 for s in stretches])
    text[ends - 1] = 1
    text[-1] = 0
    order, common = sort_suffixes(text, length)
    long = np.append(common >= length, False)
    repeated = np.zeros(len(text), bool)
    repeated[order] = long[:-1] | long[1:]
    # Later starts have no whole string before the stretch ends.
    first = ends - [len(s) + 1 for s in stretches]
    return [np.flatnonzero(repeated[a : a + len(s) - length + 1]) for s, a in zip(stretches, first, strict=True)]


def _runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Consecutive starts as ranges, the last one included."""
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return [
        {"low": int(a), "high": int(b)}
        for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)], strict=True)
    ]


RANGES = "anchor long, stretch long, ranges array<struct<low: long, high: long>>"


def _shards(rows: list[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Stretches in shards of bounded size; only an anchor that is larger by itself exceeds it."""
    shard, size = [], 0
    for _, same in groupby(sorted(rows), key=lambda row: row[0]):
        same = list(same)
        more = sum(len(row[2]) for row in same)
        if shard and size + more > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard, size = shard + same, size + more
    if shard:
        yield shard


def _sort_shards(pieces: DataFrame, length: int, n_tasks: int) -> DataFrame:
    """The repeated starts of the stretches, from sorting each shard's suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True)]
        for part in _shards(rows):
            found = [
                (anchor, stretch, _runs(starts))
                for (anchor, stretch, _), starts in zip(part, repeated_starts([r[2] for r in part], length), strict=True)
                if len(starts)
            ]
            kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            columns = list(zip(*found, strict=True)) if found else [[]] * 3
            yield pa.record_batch(
                {
                    "anchor": pa.array(columns[0], pa.int64()),
                    "stretch": pa.array(columns[1], pa.int64()),
                    "ranges": pa.array(columns[2], kind),
                }
            )

    return pieces.select("anchor", "stretch", "bytes").repartition(n_tasks, "anchor").mapInArrow(run, RANGES)


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated starts of the stretches, from counting their strings across all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, numbers = SequenceHasher(), byte_numbers()
        for part in (p for batch in batches for p in text_slices(batch, 2, SLICE_BYTES)):
            data, offsets = joined_bytes(part.column("bytes").to_pylist())
            count = np.diff(offsets) - length + 1
            owner = np.repeat(np.arange(len(count)), count)
            low = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            starts = low + offsets[owner]
            strings = hasher(numbers[data], starts, starts + length)
            take = pa.array(owner)
            yield pa.record_batch(
                {
                    "anchor": part.column("anchor").take(take),
                    "stretch": part.column("stretch").take(take),
                    "low": pa.array(low),
                    "string": pa.array(strings.view(np.int64)),
                }
            )

    strings = materialize(
        pieces.select("anchor", "stretch", "bytes").mapInArrow(run, "anchor long, stretch long, low long, string long")
    )
    several = materialize(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string"))
    at = Window.partitionBy("anchor", "stretch").orderBy("low")
    return (
        strings.join(several, "string")
        .withColumn("island", F.col("low") - F.row_number().over(at))
        .groupBy("anchor", "stretch", "island")
        .agg(F.min("low").alias("low"), F.max("low").alias("high"))
        .groupBy("anchor", "stretch")
        .agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    )


def find_repeats(texts: DataFrame, length: int = LENGTH, encode: Encode = list) -> DataFrame:
    """``texts`` (text_id, text) to each repeated text id's spans (from, to) of repeated bytes.

    Given ``encode``, the spans are those of the encoded texts.
    """
    stretches = materialize(_find_stretches(texts, length, encode))
    anchors = stretches.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("stretch") != F.max("stretch")).alias("differ"),
    )
    anchors = materialize(anchors.filter("n > 1").select("anchor", "differ"))
    stretches = materialize(stretches.join(anchors, "anchor"))

    different = materialize(
        stretches.groupBy("anchor", "stretch").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("differ").alias("differ"),
            F.min(F.struct("text_id", "first", "end")).alias("held"),
        )
    )
    crowded = materialize(
        different.filter("differ").groupBy("anchor").count().filter(F.col("count") > HOT_STRETCHES).select("anchor")
    )
    to_sort = different.filter("differ").join(crowded.withColumn("hot", F.lit(True)), "anchor", "left")
    holders = to_sort.groupBy("held.text_id").agg(
        F.collect_list(
            F.struct("anchor", "stretch", "held.first", "held.end", F.coalesce("hot", F.lit(False)).alias("hot"))
        ).alias("stretches")
    )
    pieces = materialize(_cut_out(texts, holders, encode).dropDuplicates(["anchor", "stretch"]))
    size = pieces.filter("not hot").agg(F.sum(F.length("bytes"))).first()[0] or 0
    ranges = _sort_shards(pieces.filter("not hot"), length, size // TASK_BYTES + 1)
    if not crowded.isEmpty():
        ranges = ranges.union(_count_strings(pieces.filter("hot"), length))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), (F.col("held.end") - F.col("held.first") - length).alias("high")))
    decided = materialize(
        different.join(ranges, ["anchor", "stretch"], "left")
        .select("anchor", "stretch", F.when(F.col("copies") > 1, whole).otherwise(F.col("ranges")).alias("ranges"))
        .filter("ranges is not null")
    )
    return (
        stretches.join(decided, ["anchor", "stretch"])
        .select("text_id", "first", F.explode("ranges").alias("r"))
        .select("text_id", F.struct((F.col("first") + F.col("r.low")).alias("low"), (F.col("first") + F.col("r.high") + length).alias("high")).alias("span"))
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )


class WordCodes:
    """Puts a code in place of each word, and nothing between them."""

    def __init__(self) -> None:
        self.hash, self.numbers = SequenceHasher(), byte_numbers()

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        data, offsets = joined_bytes(texts)
        starts, ends = word_bounds(data, offsets)
        codes = self.hash(self.numbers[data], starts, ends).astype(np.uint32).tobytes()
        cuts = np.searchsorted(starts, offsets) * CODE_BYTES
        return [codes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _bytes_of_words(text: bytes, spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans of word codes as spans of the text, from the first whole word to the last."""
    words = [m.span() for m in WORD.finditer(text)]
    return [
        {"low": words[-(-s["low"] // CODE_BYTES)][0], "high": words[s["high"] // CODE_BYTES - 1][1]} for s in spans
    ]


def merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for span in spans:
        if joined and span["low"] <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], span["high"])
        else:
            joined.append((span["low"], span["high"]))
    return joined


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text less its spans."""
    starts, ends = [0, *[b for _, b in spans]], [*[a for a, _ in spans], len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends, strict=True))


def _with_spans(documents: DataFrame, text_column: str, length: int, words: int | None = None) -> DataFrame:
    """``documents`` in a struct column ``row``, with the spans of repeated bytes and, given ``words``, of word codes."""
    texts = documents.select(_text_id(F.col(text_column)).alias("text_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    spans = materialize(find_repeats(texts, length))
    if words:
        of_words = materialize(find_repeats(texts, words * CODE_BYTES, WordCodes()))
        spans = materialize(spans.join(of_words.withColumnRenamed("spans", "word_spans"), "text_id", "full"))
    # While few texts have spans, all texts stay where they are.
    spans = broadcast_if_small(spans, MAX_BROADCAST_TEXTS)
    return documents.select(F.struct("*").alias("row"), _text_id(F.col(text_column)).alias("text_id")).join(
        spans, "text_id", "left"
    )


def measure_repeats(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its bytes, the bytes and spans removed, the digest of what is left, and its text.

    A cut can fall inside a character; the digest then has the rest of its bytes, the text does not.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = _with_spans(source, "text", length).select("row.doc_id", "row.text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1, SLICE_BYTES)):
            texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
            spans = [merged(s or []) for s in part.column(2).to_pylist()]
            kept = [without(t, s) for t, s in zip(texts, spans, strict=True)]
            yield pa.record_batch(
                {
                    "doc_id": part.column(0),
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "n_removed": pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
                    "n_spans": pa.array(map(len, spans), pa.int64()),
                    "kept_sha256": pa.array([sha256(k).hexdigest() for k in kept], pa.string()),
                    "text": pa.array([k.decode(errors="ignore") for k in kept], pa.string()),
                }
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, text_column: str = "text", words: int | None = None
) -> DataFrame:
    """``documents`` with the repeated stretches taken out of their texts, whole characters at a time.

    Given ``words``, every passage of at least that many words that occurs elsewhere goes too,
    however few bytes it has.
    """

    def cut(text: str, spans: list[dict[str, int]] | None, word_spans: list[dict[str, int]] | None) -> str:
        data = text.encode()
        both = [*(spans or ()), *_bytes_of_words(data, word_spans or ())]
        return without(data, merged(sorted(both, key=lambda s: s["low"]))).decode(errors="ignore")

    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array, word_spans: pa.Array) -> pa.Array:
        # One text at a time, so that a batch is held no more often than Arrow does.
        rows = ([value.as_py() for value in row] for row in zip(texts, spans, word_spans, strict=True))
        return pa.array((t if s is None and w is None else cut(t, s, w) for t, s, w in rows), texts.type)

    found = _with_spans(documents, text_column, length, words)
    if not words:
        found = found.withColumn("word_spans", F.lit(None).cast(found.schema["spans"].dataType))
    columns = [F.col("row")[c].alias(c) for c in documents.columns]
    columns[documents.columns.index(text_column)] = rest(F.col("row")[text_column], "spans", "word_spans").alias(text_column)
    return found.select(*columns)
