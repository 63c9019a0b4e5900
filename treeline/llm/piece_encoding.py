"""Encode texts into the pieces of a public SentencePiece merge model, and decode them.

A merge model joins neighbouring pieces, the best-ranked pair first, until no pair makes a
piece.  The result can be built from the left: of all pieces that end at a place, only one can be
the last piece of the text up to there, the one that merging would have kept apart from the
piece before it.  So each prefix needs one forward value, its last piece, as in a Viterbi search.

Texts are cut into marked words, each with the marks for the spaces before it; no piece holds
a mark after another character, so the pieces of the words make up those of the text.  The
distinct words of a batch are sorted, which lays them out as a trie, and walked
depth-first: a word keeps the forward values of the prefix that it shares with the word
before.

The ids are those of the library.  Characters without a piece become their UTF-8 bytes, so decoding gives back the exact
text; only a mark that the text itself contains comes back as a space.  Defined results: null and empty texts have no pieces and decode to an empty
text; every row gives one row, repeated rows and other columns change nothing; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from treeline.llm.text_arrays import text_slices

MARK = "▁"
# A marked word: the marks before it, and all characters up to the next mark.
WORD = re.compile(f"{MARK}+[^{MARK}]*")
BATCH_BYTES = 8 << 20
# The score of neighbours that make no piece.
NO_PIECE = float("-inf")


class PieceModel:
    """The pieces, ranks and byte pieces of a model file."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {text: model.get_score(i) for text, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b""] * len(ids)
        self.trie: dict = {}
        for text, i in self.ids.items():
            node = self.trie
            for char in text:
                node = node.setdefault(char, {})
            # With the pieces before it that are known to stay apart from it or not.
            node["piece"] = text, {}
            self.texts[i] = text.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best-ranked pair first and leftmost among equals."""
        pieces, score = list(text), self.scores.get
        pairs = [score(a + b, NO_PIECE) for a, b in pairwise(pieces)]
        while pairs and (best := max(pairs)) > NO_PIECE:
            at = pairs.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            del pairs[at]
            # Only the pairs beside the new piece are other ones now.
            if at:
                pairs[at - 1] = score(pieces[at - 1] + pieces[at], NO_PIECE)
            if at < len(pairs):
                pairs[at] = score(pieces[at] + pieces[at + 1], NO_PIECE)
        return pieces

    def stays(self, before: str, piece: str) -> bool:
        """Whether merging leaves these two neighbours as they are; ``before`` is empty at the start of a word."""
        return self.merge(before + piece) == [p for p in (before, piece) if p]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The pieces of each distinct marked word."""
        root, ids_of = self.trie, self.ids
        found: dict[str, list[int]] = {}
        before = ""
        # For each prefix: its last piece, where that starts, and the starts from which a longer
        # piece may still come, each with its place in the trie.
        last, back, growing = [""], [0], [[(0, root)]]
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], back[shared + 1 :], growing[shared + 1 :]
            for end in range(shared, len(word)):
                char, longer = word[end], []
                chosen, start = None, end
                for at, node in growing[end]:
                    node = node.get(char)
                    if node:
                        longer.append((at, node))
                        if chosen is None and "piece" in node:
                            piece, known = node["piece"]
                            stays = known.get(last[at])
                            if stays is None:
                                stays = known[last[at]] = self.stays(last[at], piece)
                            if stays:
                                chosen, start = piece, at
                longer.append((end + 1, root))
                # A character without a piece is never merged.
                last.append(char if chosen is None else chosen)
                back.append(start)
                growing.append(longer)
            ids, end = [], len(word)
            while end:
                if last[end] in ids_of:
                    ids.append(ids_of[last[end]])
                else:
                    ids += [self.bytes[b] for b in reversed(last[end].encode())]
                end = back[end]
            found[word] = ids[::-1]
            before = word
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of each text, with the model's leading space."""
        words = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts.to_pylist()]
        coded = self.encode_words({w for of_text in words for w in of_text})
        return pa.array([[i for w in of_text for i in coded[w]] for of_text in words], pa.list_(pa.int32()))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the leading space that encoding added."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode(errors="replace")


def encode_documents(
    documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its piece ids, their number, and whether they decode to the text."""
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            for part in text_slices(batch, 1, BATCH_BYTES):
                pieces = model.encode(part.column(1))
                ids, ends = pieces.flatten().to_numpy().tolist(), pc.list_value_length(pieces).to_numpy().cumsum()
                decoded = (model.decode(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False))
                exact = [d == (t or "") for d, t in zip(decoded, part.column(1).to_pylist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": part.column(0),
                        "n_pieces": pc.list_value_length(pieces).cast(pa.int64()),
                        "decodes": pa.array(exact, pa.bool_()),
                        "pieces": pieces,
                    }
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, n_pieces long, decodes boolean, pieces array<int>")


def decode_documents(
    encoded: DataFrame, model_file: str, id_column: str = "doc_id", pieces_column: str = "pieces"
) -> DataFrame:
    """One row per row of piece ids: its text."""
    source = encoded.select(F.col(id_column).alias("doc_id"), F.col(pieces_column).alias("pieces"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            texts = [model.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(decode, f"doc_id {kind}, text string")
