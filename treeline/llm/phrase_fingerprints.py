"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases where deterministic coin tossing says so: each symbol is
labelled by the lowest bit in which it differs from the one before, a few times over,
which leaves labels below six; phrases start at the local minima.  A cut depends on a
handful of neighbouring symbols only, so equal stretches of two texts are cut alike,
wherever they stand.  Each phrase is named by a hash of its symbols, and the names are
parsed again, level by level, into phrases of some 3, 9 and 27 bytes.

The fingerprint samples the names of the upper levels: each of its slots holds the
least name that falls to it.  The likeness of two fingerprints is the share of slots in
use that agree, an estimate of how many phrases the texts have in common.

Defined results: a null text counts as empty; empty texts have the fingerprint of all
empty slots, and two of them are alike; equal texts have equal fingerprints; an empty
table gives an empty result.  Where texts are compared with the next one, documents
with equal ids follow each other by text, and null ids come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.text_arrays import SequenceHasher, byte_numbers, joined_bytes, mix

# Slots that sample the phrases of each level.
SLOTS = {2: 32, 3: 96}
COIN_TOSSES = 4
SLICE_BYTES = 1 << 20
# Documents are put in order in blocks of about this many, and in a bounded number of blocks.
ROWS_PER_BLOCK = 4_000
MAX_BLOCKS = 10_000


class PhraseParser:
    """Fingerprints many texts at once."""

    def __init__(self) -> None:
        self.hash = SequenceHasher()
        self.byte_names = byte_numbers()

    def parse(self, names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The names of the next level's phrases; ``first`` marks where each text begins."""
        new = first.copy()
        new[1:] |= names[1:] != names[:-1]
        at = np.flatnonzero(new)
        run = np.diff(at, append=len(names)).astype(np.uint64)
        names, first = names[at], first[at]
        names = np.where(run > 1, mix(names + run), names)

        label = names
        for _ in range(COIN_TOSSES):
            differs = np.ones_like(label)
            differs[1:] = label[1:] ^ label[:-1]
            differs[first] = 1
            bit = np.bitwise_count((differs & (~differs + differs.dtype.type(1))) - differs.dtype.type(1))
            label = (2 * bit + ((label >> bit) & label.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
        last = np.append(first[1:], True)
        start = first.copy()
        start[1:] |= (label[1:] < label[:-1]) & (np.append(label[2:] > label[1:-1], True) | last[1:])
        starts = np.flatnonzero(start)
        return self.hash(names, starts, np.append(starts[1:], len(names))), first[starts]

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        """One row of slots a text; 0 is an empty slot."""
        data, offsets = joined_bytes(texts)
        filled = np.flatnonzero(np.diff(offsets))
        slots = np.zeros((len(texts), sum(SLOTS.values())), np.uint16)
        if not len(filled):
            return slots
        first = np.zeros(len(data), bool)
        first[offsets[filled]] = True
        names, used = self.byte_names[data], 0
        for level in range(1, max(SLOTS) + 1):
            names, first = self.parse(names, first)
            if width := SLOTS.get(level):
                key = mix(names + np.uint64(level))
                least = np.full(len(filled) * width, np.iinfo(np.uint64).max)
                np.minimum.at(least, (np.cumsum(first) - 1) * width + (key % np.uint64(width)).astype(np.int64), key)
                kept = np.where(least == np.iinfo(np.uint64).max, 0, mix(least) % np.uint64(0xFFFF) + np.uint64(1))
                slots[filled, used : used + width] = kept.reshape(-1, width)
                used += width
        return slots


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the slots used by either fingerprint that agree, row by row; 1 where both are empty."""
    used = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(used == 0, 1.0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(used, 1))


def _hex(slots: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in slots]


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its fingerprint."""
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PhraseParser()
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(_hex(parser.fingerprints(texts)))})

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, fingerprint string")


def with_next_document(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) in order within blocks, each block followed by the next one's first row.

    The last block is followed by the very first row.  Rows that only follow are marked
    ``follows``; each partition holds whole blocks.
    """
    blocks = min(documents.count() // ROWS_PER_BLOCK + 1, MAX_BLOCKS)
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    cuts = documents.select(F.col("doc_id").cast("double").alias("at")).approxQuantile("at", shares, 0.2 / blocks)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    placed = (
        Bucketizer(splits=splits, inputCol="at", outputCol="block", handleInvalid="keep")
        .transform(documents.withColumn("at", F.col("doc_id").cast("double")))
        .withColumn("block", F.coalesce("block", F.lit(float(len(splits)))))
        .drop("at")
    )
    least = placed.groupBy("block").agg(F.min("doc_id").alias("least"))
    heads = (
        placed.join(F.broadcast(least.withColumnRenamed("block", "at")), F.col("at") == F.col("block"))
        .filter(F.col("doc_id").eqNullSafe(F.col("least")))
        .groupBy("block")
        .agg(F.min(F.struct("doc_id", "text")).alias("head"))
    )
    # At most MAX_BLOCKS + 1 numbers; the texts stay where they are.
    order = Window.orderBy("block")
    before = F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy()))
    follows = heads.join(F.broadcast(least.select("block", before.alias("before"))), "block").select(
        "head.doc_id", "head.text", F.col("before").alias("block"), F.lit(True).alias("follows")
    )
    return (
        placed.withColumn("follows", F.lit(False))
        .unionByName(follows)
        # By range, each task gets about one block; by hash, some would get several.
        .repartitionByRange(blocks, "block")
        .sortWithinPartitions("block", "follows", F.col("doc_id").asc_nulls_last(), "text")
    )


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and their likeness.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    source = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PhraseParser()
        ids: list = []
        texts: list[str] = []
        follows: list[bool] = []

        def finished() -> pa.RecordBatch:
            """The held rows but the last, which the one before it may still need."""
            keep = [n - n // 4 for n in map(len, texts[:-1])]
            edited = [
                (t[:k] + after[: len(t) - k]).encode() for t, after, k in zip(texts, texts[1:], keep, strict=False)
            ]
            own, changed = parser.fingerprints([t.encode() for t in texts]), parser.fingerprints(edited)
            rows = pa.record_batch(
                {
                    "doc_id": pa.array(ids[:-1], kind),
                    "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                    "edited_sha256": pa.array([sha256(e).hexdigest() for e in edited], pa.string()),
                    "fingerprint": pa.array(_hex(own[:-1]), pa.string()),
                    "edited_fingerprint": pa.array(_hex(changed), pa.string()),
                    "near_edited": pa.array(likeness(own[:-1], changed), pa.float64()),
                    "near_next": pa.array(likeness(own[:-1], own[1:]), pa.float64()),
                }
            )
            return rows.filter(pa.array([not f for f in follows[:-1]], pa.bool_()))

        held, kind = 0, None
        for batch in batches:
            kind = batch.column(0).type
            for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                for column, value in zip((ids, texts, follows), row, strict=True):
                    column.append(value)
                held += len(row[1])
                if held >= SLICE_BYTES:
                    yield finished()
                    del ids[:-1], texts[:-1], follows[:-1]
                    held = len(texts[0])
        if len(ids) > 1:
            yield finished()

    kind = source.schema["doc_id"].dataType.simpleString()
    return (
        with_next_document(source)
        .select("doc_id", "text", "follows")
        .mapInArrow(
            compare,
            f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )
