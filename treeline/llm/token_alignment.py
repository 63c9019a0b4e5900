"""Align the tokens that two tokenizers make of the same texts.

One is a byte-level BPE, the other a SentencePiece model; both encode the text behind a
single space.  Tokens overlap where they share bytes of the text, and the connected groups of
overlapping tokens are the smallest stretches that both cut out alike.  Every token points to
the overlapping token that reaches farthest right.  Doubling these pointers, for all tokens
of many texts at once, takes each token to the last one of its group, which names it.

:func:`align_documents` gives each text's groups and links, :func:`count_links` how often two
ids overlap in the corpus, and :func:`score_alignments` how the links of each text fare by those counts.

A long text is encoded and aligned in parts, cut before a single space, where both tokenizers
start a new token.  The counts of id pairs are broadcast while they are few and joined by a
shuffle beyond that; two vocabularies bound their number.

Defined results: null and empty texts have no tokens, nor have texts that the tokens of
either side do not spell out byte for byte; repeated rows and null ids are texts like others,
and their links count each time; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from treeline.llm.token_counts import parts
from treeline.plans.sizing import broadcast_if_small, materialize

# How a byte-level BPE of this kind splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARK = "▁"
# Characters aligned at once.
BLOCK_CHARS = 1 << 19
# Pairs of ids that are broadcast; each takes some 50 bytes in a join table.
BROADCAST_PAIRS = 1_000_000
ID_BITS = 32


class ByteTokens:
    """A byte-level BPE from its JSON file: ids, and the bytes of each id."""

    def __init__(self, json_file: str) -> None:
        with open(json_file, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        # The vocabulary writes each byte as a printable character: itself, or one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.texts = [b""] * (max(ranks.values()) + 1)
        for text, i in ranks.items():
            self.texts[i] = text
        self._encoding = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text behind a space; strings of special tokens are plain text."""
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece model: ids, and the bytes of each id."""

    def __init__(self, model_file: str) -> None:
        self._model = SentencePieceProcessor(model_file=model_file)
        ids = range(self._model.get_piece_size())
        self.texts = [
            bytes([int(self._model.id_to_piece(i)[3:5], 16)])
            if self._model.is_byte(i)
            else self._model.id_to_piece(i).replace(MARK, " ").encode()
            for i in ids
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; the model puts the space before it."""
        return self._model.encode(texts, num_threads=1)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the last B token of its group, from where the tokens end."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(n, n + len(ends_b))
    to = np.concatenate([n + over_a, np.where(ends_a[over_b] > ends_b, over_b, own) if n else own])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:n] - n, to[n:] - n
        to = farther


class Aligner:
    """Groups and links between the tokens of two tokenizers."""

    def __init__(self, a: ByteTokens, b: PieceTokens) -> None:
        self.a, self.b = a, b
        self.lengths = [np.array([len(t) for t in side.texts], np.int64) for side in (a, b)]
        # Each id as written within a group and at the end of its side.
        names = [f"{i}{end}".encode() for side, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(side.texts))]
        self.names = np.array(names, object)

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        exact = []
        for n, text in enumerate(texts):
            data = b" " + text.encode()
            exact.append(
                b"".join(map(self.a.texts.__getitem__, ids_a[n])) == data
                and b"".join(map(self.b.texts.__getitem__, ids_b[n])) == data
            )
            if not exact[-1]:
                ids_a[n], ids_b[n] = [], []
        return ids_a, ids_b, exact

    def align(self, texts: list[str]) -> Iterator[tuple[bool, int, int, int, bytes, np.ndarray]]:
        """For each text: whether both sides spell it out, its tokens in A and B, its groups, those written out, its links."""
        ids_a, ids_b, exact = self._encode(texts)
        flat = lambda ids: np.fromiter((i for of_text in ids for i in of_text), np.int64, sum(map(len, ids)))
        offsets = lambda ids: np.cumsum([0, *map(len, ids)])
        a, b, at_a, at_b = flat(ids_a), flat(ids_b), offsets(ids_a), offsets(ids_b)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a, last_b = group_ends(ends_a, ends_b)

        # Links: from the B token over a token's first byte to the one over its last.
        first = np.searchsorted(ends_b, ends_a - self.lengths[0][a], "right")
        n_links = np.searchsorted(ends_b, ends_a) - first + 1
        at_links = np.concatenate([[0], np.cumsum(n_links)])
        linked_b = np.arange(at_links[-1]) + np.repeat(first - at_links[:-1], n_links)
        links = (b[linked_b] << ID_BITS) + np.repeat(a, n_links)

        # Written out, a group's A tokens come before its B tokens.
        is_last_b = last_b == np.arange(len(b))
        is_last_a = np.append(last_a[1:] != last_a[:-1], True)[: len(a)]
        groups = np.cumsum(is_last_b)
        order = np.argsort(np.concatenate([2 * last_a, 2 * last_b + 1]), kind="stable")
        n_a, n_b = len(self.a.texts), len(self.b.texts)
        written = self.names[np.concatenate([a + n_a * is_last_a, 2 * n_a + b + n_b * is_last_b])[order]].tolist()
        for n in range(len(texts)):
            (a0, a1), (b0, b1) = at_a[n : n + 2], at_b[n : n + 2]
            n_groups = int(groups[b1 - 1] - (groups[b0 - 1] if b0 else 0)) if b1 > b0 else 0
            yield exact[n], a1 - a0, b1 - b0, n_groups, b"".join(written[a0 + b0 : a1 + b1]), links[at_links[a0] : at_links[a1]]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[tuple[int, str]]]:
    """The parts of all texts, each with the number of its text, in blocks of bounded size."""
    block, held = [], 0
    for n, text in enumerate(texts):
        for part in parts(text) if text else ():
            block.append((n, part))
            held += len(part)
            if held >= BLOCK_CHARS:
                yield block
                block, held = [], 0
    yield block


def align_documents(
    documents: DataFrame, json_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its tokens on both sides, its groups and its links.

    ``groups`` holds ``a1,a2|b1;a3|b2`` and so on, the ids of each group in order; ``links`` an
    element per overlap, the second side's id in its upper 32 bits and the first's in the lower.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(json_file), PieceTokens(model_file))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [[True, 0, 0, 0, [], []] for _ in texts]
            start = 0
            for block in _blocks(texts):
                for (n, _), part in zip(block, aligner.align([p for _, p in block]), strict=True):
                    row = found[n]
                    row[0] &= part[0]
                    for i in (1, 2, 3):
                        row[i] += part[i]
                    row[4].append(part[4])
                    row[5].append(part[5])
                # Rows before the last text of the block are complete.
                end = block[-1][0] if block else start
                yield _rows(batch, start, end, found)
                start = end
            yield _rows(batch, start, len(texts), found)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>"
    )


def _rows(batch: pa.RecordBatch, start: int, end: int, found: list) -> pa.RecordBatch:
    """The results of the texts from ``start`` up to ``end``, which are let go of."""
    some = [row if row[0] else [False, 0, 0, 0, [], []] for row in found[start:end]]
    found[start:end] = [None] * (end - start)
    links = [np.concatenate(row[5]) if row[5] else np.zeros(0, np.int64) for row in some]
    offsets = np.cumsum([0, *map(len, links)])
    counts = {name: pa.array([int(row[i]) for row in some], pa.int64()) for i, name in enumerate(("n_a", "n_b", "n_groups"), 1)}
    return pa.record_batch(
        {
            "doc_id": batch.column(0).slice(start, end - start),
            **counts,
            "n_links": pa.array(np.diff(offsets), pa.int64()),
            "groups": pa.array([b"".join(row[4])[:-1].decode() for row in some], pa.string()),
            "links": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *links]))
            ),
        }
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how many links hold each pair of ids, and whether no other pair of its B id has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    # One B id has at most as many rows here as the other vocabulary has ids.
    most = F.max("n").over(Window.partitionBy(F.shiftright("link", ID_BITS)))
    return counts.select("link", "n", (F.col("n") == most).cast("long").alias("best"))


def score_alignments(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align_documents` without groups and links, with a digest of the groups and link scores.

    ``n_best`` counts the links whose pair is the commonest of its B id, and ``count_sum`` adds up
    the counts of the pairs over all links.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    rows = materialize(aligned.select(F.monotonically_increasing_id().alias("row"), *columns, digest, "links"))
    pairs = broadcast_if_small(count_links(rows), BROADCAST_PAIRS, derived=True)
    scores = (
        rows.select("row", F.explode("links").alias("link"))
        .join(pairs, "link")
        .groupBy("row")
        .agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    )
    scored = rows.drop("links").join(scores, "row", "left")
    return scored.select(
        *columns, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )
