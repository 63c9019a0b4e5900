"""Pack documents into training sequences of several permitted lengths, counted in tokens.

A document takes its tokens and one end mark.  Spark deals the documents into groups of about
equal number, and the permitted lengths are chosen for each group as a whole: every mix of
them is tried, and the one whose sequences cost least in total is taken.  Within a mix, the
longest document comes first and goes into the open sequence with the least room that still fits it.
Where none fits, a sequence is opened with the length that costs least for the tokens that the
remaining documents can fill it with.  At the end every sequence shrinks to the smallest
permitted length that holds its contents.  A document longer than the longest sequence is cut into
pieces that fill whole sequences, and a rest.

Only ids and lengths are moved to pack; :func:`fill_sequences` then writes the token ids of each
sequence.  Defined results: null and empty texts have length 1 (their end mark); repeated rows and
null ids are packed like any others; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import chain, combinations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from treeline.llm.token_counts import parts, token_counts
from treeline.plans.sizing import materialize

CAPACITIES = (1024, 2048, 4096, 8192)
ROWS_PER_GROUP = 20_000
# Cost of one sequence: a fixed part, its length, and attention growing with its square.
FIXED_COST = 64
ATTENTION_SCALE = 1 << 15


def sequence_cost(capacity: int) -> float:
    return FIXED_COST + capacity + capacity * capacity / ATTENTION_SCALE


def _filled(capacity: int, first: int, negated: list[int], at: int) -> int:
    """The tokens in a sequence of an item of length ``first`` and the longest that fit of the items from ``at`` on."""
    room = capacity - first
    while (at := bisect_left(negated, -room, at)) < len(negated):
        room += negated[at]
        at += 1
    return capacity - room


def _fit(lengths: Sequence[int], order: list[int], opened: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each item, and the used length of each bin, with bins of the lengths ``opened``."""
    negated = [-lengths[i] for i in order]
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    used: list[int] = []
    room: list[tuple[int, int]] = []
    for n, i in enumerate(order, 1):
        length = lengths[i]
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            fits = opened[bisect_left(opened, length) :]
            cost = lambda c: sequence_cost(c) / _filled(c, length, negated, n)
            free, b = min(fits, key=cost) if len(fits) > 1 else fits[0], len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += length
        if free > length:
            insort(room, (free - length, b))
    return bins, offsets, used


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each item, and the capacity of each bin; no item exceeds the largest capacity."""
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    # The longest item must fit.
    mixes = chain.from_iterable(combinations(sizes, n) for n in range(1, len(sizes) + 1))
    best = None
    for mix in mixes:
        if lengths and mix[-1] < lengths[order[0]]:
            continue
        bins, offsets, used = _fit(lengths, order, mix)
        shrunk = [sizes[bisect_left(sizes, u)] for u in used]
        cost = sum(map(sequence_cost, shrunk))
        if best is None or cost < best[0]:
            best = cost, (bins, offsets, shrunk)
    return best[1]


def pack(
    documents: DataFrame,
    model_file: str,
    capacities: Sequence[int] = CAPACITIES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: document, first token, length, sequence, place in it, sequence length."""
    longest = max(capacities)
    counted = token_counts(documents, model_file, id_column=id_column, text_column=text_column)
    lengths = materialize(counted.select("doc_id", (F.col("n_tokens") + 1).alias("total")))
    starts = F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(longest).cast("long"))
    pieces = lengths.select("doc_id", "total", F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length")
    )
    groups = lengths.count() // ROWS_PER_GROUP + 1

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, sizes = best_fit(rows.column("length").to_pylist(), capacities)
        first = TaskContext.get().partitionId() << 32
        for name, values in (
            ("sequence_id", [first + b for b in bins]), ("offset", offsets), ("capacity", [sizes[b] for b in bins])
        ):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        yield from rows.to_batches()

    kind = lengths.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, sequence_id long, offset long, capacity long"
    return pieces.repartition(groups).mapInArrow(pack_group, schema)


def fill_sequences(
    documents: DataFrame, packed: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(sequence_id, capacity, tokens): the token ids of each sequence, an end mark after each document.

    Documents are told apart by id here, so ids must not be null or repeated.
    """
    pieces = packed.select(F.col("doc_id").alias("_doc"), "start", "length", "sequence_id", "offset", "capacity")
    source = documents.join(pieces, F.col(id_column) == F.col("_doc")).select(
        F.col(text_column).alias("text"), "start", "length", "sequence_id", "offset", "capacity"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            tokens = []
            for text, start, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                ids = [i for part in model.encode(list(parts(text or ""))) for i in part] + [model.eos_id()]
                tokens.append(ids[start : start + length])
            columns = {name: batch.column(name) for name in ("sequence_id", "offset", "capacity")}
            yield pa.record_batch({**columns, "tokens": pa.array(tokens, pa.list_(pa.int32()))})

    encoded = source.mapInArrow(encode, "sequence_id long, offset long, capacity long, tokens array<int>")
    # A sequence holds no more tokens than its capacity.
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("offset", "tokens"))), lambda p: p["tokens"])
    return encoded.groupBy("sequence_id", "capacity").agg(F.flatten(in_order).alias("tokens"))
