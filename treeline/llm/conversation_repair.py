"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, the assistant last; an empty one is sound too.  Turns may be kept, given
another role, deleted or inserted.  Blank turns and repeats of an earlier turn must go, and
keeping a turn that breaks off has a cost.

The cheapest edits come from a dynamic program over four states, the role of the last turn
written.  Its backward pass holds the cost vectors of every sqrt(n)-th turn alone; the walk
forward computes those of one block at a time again and takes the first edit in ASCII order
(delete, insert, keep, rerole) that still leads to the least cost.

Spark sorts each conversation so that a task meets short notes on all its turns first and
then the turns themselves.  The notes take a byte a turn, as the list of edits does, and the
texts pass by one at a time, so a conversation of any length needs no more memory than that.

Defined results: turns are taken in ascending order, those without a number first; turns
with equal numbers by role and then by the MD5 of their text; null roles and texts count as
empty; a null conversation id is an id like others; repeated rows are repeated turns; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, islice, pairwise
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

SPACE = r"\x20\x09-\x0D"
# Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# States: nothing written yet, or the role of the last turn written.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after a user or assistant turn is written where one may follow.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NEVER = float("inf")
END = (0, NEVER, NEVER, 0)
OUT_ROWS = 1000

Costs = tuple[float, float, float, float]


def note(fault: int, initial: str) -> int:
    """What the edits depend on in a turn, as one byte: its fault and the initial of its role."""
    return fault << 2 | INITIALS.get(initial, 0)


def _kept_state(state: int, role: int) -> int | None:
    """The state after a turn of this role is kept, or None where it may not stand."""
    if role == SYSTEM:
        return SYSTEM if state == START else None
    return role if role == NEXT[state] else None


def _through(state: int, turn: int, after: Costs) -> Iterator[tuple[str, float, int]]:
    """The edits that deal with the turn: initial, total cost from here on, and next state."""
    fault, role = turn >> 2, turn & 3
    yield "D", DELETE_COST + after[state], state
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        kept = _kept_state(state, role)
        if kept is not None:
            yield "K", extra + after[kept], kept
        yield "R", extra + RELABEL_COST + after[NEXT[state]], NEXT[state]


def _with_inserts(costs: list[float]) -> Costs:
    """Least costs when turns may be inserted first; two in a row lead from any state to all it can reach."""
    once = [min(c, INSERT_COST + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT_COST + once[NEXT[s]]) for s, c in enumerate(once))


def _before(turn: int, after: Costs) -> Costs:
    """The cost vector before a turn, from the one after it."""
    return _with_inserts([min(cost for _, cost, _ in _through(s, turn, after)) for s in range(4)])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost, and the initials of the ASCII-least edits of that cost, for the notes of all turns."""
    n = len(turns)
    block = isqrt(n) + 1
    known: dict[tuple[int, Costs], Costs] = {}

    def before(turn: int, after: Costs) -> Costs:
        # Vectors differ by a constant from a few that return again and again.
        least = min(after)
        key = turn, tuple(c - least for c in after)
        if key not in known:
            known[key] = _before(*key)
        return tuple(c + least for c in known[key])

    costs = _with_inserts(list(END))
    checkpoints = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = before(turns[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    total, state, edits = int(costs[START]), START, ""
    for start in range(0, n + 1, block):
        end = min(start + block, n)
        vectors = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            vectors.append(before(turns[i], vectors[-1]))
        walked = []
        for i in range(start, end):
            here, after = vectors[end - i], vectors[end - i - 1]
            while True:
                options = [*_through(state, turns[i], after), ("I", INSERT_COST + here[NEXT[state]], NEXT[state])]
                edit, _, state = min(o for o in options if o[1] == here[state])
                walked.append(edit)
                if edit != "I":
                    break
        edits += "".join(walked)
    while state not in (START, ASSISTANT):
        edits += "I"
        state = NEXT[state]
    return total, edits


class _Conversation:
    """One conversation as its notes and then its turns arrive."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.notes = bytearray()
        self.first = self.last = None
        self.different = 0
        self.edits: str | None = None
        self.cost = self.at = 0
        self.state = START

    def add_note(self, value: int, turn: int | None) -> None:
        self.notes.append(value)
        if turn is not None:
            self.different += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn

    def _inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at, self.state = self.at + 1, NEXT[self.state]
            yield "I", ROLES[self.state], ""

    def repaired(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns written in place of the next one; a deleted turn gives none."""
        if self.edits is None:
            self.cost, self.edits = cheapest_edits(bytes(self.notes))
        yield from self._inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "R":
            self.state = NEXT[self.state]
            yield edit, ROLES[self.state], text
        elif edit == "K":
            self.state = INITIALS[role[0]]
            yield edit, role, text

    def rest(self) -> Iterator[tuple[str, str, str]]:
        """The turns inserted after the last one."""
        yield from self._inserted()

    def summary(self) -> dict:
        faults: Counter[int] = Counter()
        for value, n in Counter(self.notes).items():
            faults[value >> 2] += n
        pairs = Counter(pairwise(self.notes)).items()
        return {
            "gaps": self.last - self.first + 1 - self.different if self.different else 0,
            "blank": faults[BLANK],
            "duplicate": faults[DUPLICATE],
            "truncated": faults[TRUNCATED],
            "illegal": sum(n for (a, b), n in pairs if (a & 3, b & 3) not in FOLLOWS),
            "cost": self.cost,
            "audit": self.edits,
        }


def _notes_then_turns(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's notes and after them its turns, both in order, in one partition."""
    turns = conversations.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("text_key", F.md5("text"))
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.asc_nulls_first("turn"))
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    truncated = ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    notes = (
        turns.select(
            "conv_id", "turn", "role", "text_key",
            F.when(blank, BLANK).when(truncated, TRUNCATED).otherwise(SOUND).alias("fault"),
        )
        .withColumn("copy", F.row_number().over(same))
        .withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    )
    both = notes.select("conv_id", F.lit(0).alias("part"), "turn", "role", "text_key", "copy", "fault", F.lit("").alias("text"))
    both = both.unionByName(turns.withColumns({"part": F.lit(1), "copy": F.lit(0), "fault": F.lit(0)}))
    order = ["conv_id", "part", F.asc_nulls_first("turn"), "role", "text_key", "copy"]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "part", "turn", "role", "fault", "text")


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple[str, str, str] | None]]:
    """Every repaired turn with its conversation, and (conversation, None) at the end of each."""
    held = None
    for batch in batches:
        for conv_id, part, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held is None or held.conv_id != conv_id:
                if held is not None:
                    yield from ((held, t) for t in held.rest())
                    yield held, None
                held = _Conversation(conv_id)
            if part == 0:
                held.add_note(note(fault, role[:1]), turn)
            else:
                yield from ((held, t) for t in held.repaired(role, text))
    if held is not None:
        yield from ((held, t) for t in held.rest())
        yield held, None


def _map_conversations(
    source: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], columns: dict[str, pa.DataType]
) -> DataFrame:
    """A table of the rows made from the streamed conversations, each with its ``conv_id`` and the given columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([first.schema.field("conv_id"), *columns.items()])
            made = rows(chain([first], batches))
            while some := list(islice(made, OUT_ROWS)):
                yield pa.RecordBatch.from_pylist(some, schema)

    kind = source.schema["conv_id"].dataType.simpleString()
    types = ", ".join(f"{name} {'long' if pa.types.is_integer(t) else 'string'}" for name, t in columns.items())
    return source.mapInArrow(apply, f"conv_id {kind}, {types}")


def repair_turns(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: (conv_id, place from 0, role, text, edit) for each turn they hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        place = 0
        for held, written in _streamed(batches):
            if written is None:
                place = 0
            else:
                edit, role, text = written
                yield {"conv_id": held.conv_id, "place": place, "role": role, "text": text, "edit": edit}
                place += 1

    columns = {"place": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
    return _map_conversations(_notes_then_turns(conversations, conv_id, turn, role, text), rows, columns)


def audit_repairs(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest of its repaired form.

    The digest is the SHA-256 of the repaired turns as ``role:text`` lines.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        digest, between = sha256(), ""
        for held, written in _streamed(batches):
            if written is None:
                yield {"conv_id": held.conv_id, **held.summary(), "repaired_sha256": digest.hexdigest()}
                digest, between = sha256(), ""
            else:
                digest.update(f"{between}{written[1]}:{written[2]}".encode())
                between = "\n"

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    columns = dict.fromkeys(counts, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}
    return _map_conversations(_notes_then_turns(conversations, conv_id, turn, role, text), rows, columns)
