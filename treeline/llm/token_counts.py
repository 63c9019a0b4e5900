"""Token counts of whole texts with a public SentencePiece model.

The library encodes lists of texts; only the lengths leave the function.  Rows reach
it in lists of about equal bytes, and a long text is encoded in parts: a part ends
before a single space between two other characters, where no piece can reach across,
because pieces hold the space mark only at their start and encoding a part adds the
mark that the dropped space stood for.

Defined results: null and empty texts have 0 tokens; every row gives one row, repeated
rows and other columns change nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

LIST_BYTES = 1 << 20
PART_CHARS = 1 << 14
SPACES = " ▁"


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each but the first without its leading space."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut >= 0 and (text[cut - 1] in SPACES or text[cut + 1 : cut + 2] in ("", *SPACES)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def count_tokens(texts: list[str | None], processor: SentencePieceProcessor) -> list[int]:
    """The number of tokens of each text."""
    counts = [0] * len(texts)
    waiting: list[str] = []
    owners: list[int] = []
    held = 0

    def encode() -> None:
        for owner, ids in zip(owners, processor.encode(waiting, num_threads=1), strict=True):
            counts[owner] += len(ids)
        waiting.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in parts(text or ""):
            waiting.append(part)
            owners.append(i)
            held += len(part)
            if held >= LIST_BYTES:
                encode()
                held = 0
    encode()
    return counts


def token_counts(
    documents: DataFrame,
    model_file: str,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens and whether they exceed ``limit``."""
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_bytes": pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                    "n_tokens": pa.array(count_tokens(texts, processor), pa.int64()),
                }
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
