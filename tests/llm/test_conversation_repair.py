"""Repairs of conversations against a search through all edits; all turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from treeline.llm import conversation_repair as cr

SOUND_ROLES = re.compile(r"(s?(ua)+)?\Z")


def brute_force(turns: list[tuple[int, str]]) -> tuple[int, str]:
    """Cheapest and then ASCII-least edits among all, for (fault, role initial) of each turn."""
    best = (3 * len(turns), "D" * len(turns))

    def extend(i: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and SOUND_ROLES.match(roles):
            best = min(best, (cost, edits))
        if inserted < 2:
            for role in "ua":
                extend(i, roles + role, cost + 2, edits + "I", inserted + 1)
        if i < len(turns):
            fault, role = turns[i]
            extend(i + 1, roles, cost + 3, edits + "D", 0)
            if fault in (cr.SOUND, cr.TRUNCATED):
                more = fault == cr.TRUNCATED
                extend(i + 1, roles + role, cost + more, edits + "K", 0)
                for other in "ua":
                    extend(i + 1, roles + other, cost + more + 2, edits + "R", 0)

    extend(0, "", 0, "", 0)
    return best


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(11)
    for _ in range(150):
        turns = [(draw.choice([0, 0, 0, 1, 2, 3]), draw.choice("suuaaat")) for _ in range(draw.randrange(6))]
        notes = bytes(cr.note(*t) for t in turns)
        assert cr.cheapest_edits(notes) == brute_force(turns), turns


def test_a_long_conversation_takes_blocks_of_its_square_root():
    notes = bytes(cr.note(cr.SOUND, r) for r in "s" + "ua" * 20_000 + "u")
    assert cr.cheapest_edits(notes) == (2, "K" * 40_002 + "I")


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 4, "user", "One."), (2, 4, "user", "One."), (2, 6, "assistant", "cut of"), (2, None, "user", " \t"),
        (3, 0, "assistant", "Only an answer."),
        (None, 0, "user", None), (None, 1, None, "No role."),
        (4, 0, "user", "Long. " * 50_000), (4, 1, "assistant", "Done!\n"),
    ]
    return spark.createDataFrame(
        [(*r, n) for n, r in enumerate(rows)], "conv_id long, turn long, role string, text string, place int"
    ).repartition(4)


def test_summaries_and_repaired_turns(conversations):
    found = {r.conv_id: r for r in cr.audit_repairs(conversations).collect()}
    values = lambda i: (*found[i][1:7], found[i].audit)
    assert values(1) == (0, 0, 0, 0, 0, 0, "KKK")
    # The blank turn without a number comes first, then two equal turns and one that breaks off.
    assert values(2) == (1, 1, 1, 1, 2, 7, "DKDK")
    assert values(3) == (0, 0, 0, 0, 0, 2, "IK")
    assert values(4) == (0, 0, 0, 0, 0, 0, "KK")
    assert values(None) == (0, 1, 0, 0, 1, 6, "DD")
    turns: dict = {}
    for r in cr.repair_turns(conversations).orderBy("place").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id, row in found.items():
        assert row.repaired_sha256 == sha256("\n".join(turns.get(conv_id, [])).encode()).hexdigest()
    assert turns[3] == ["user:", "assistant:Only an answer."]


def test_an_empty_table(conversations):
    assert cr.audit_repairs(conversations.limit(0)).collect() == []
    assert cr.repair_turns(conversations.limit(0)).collect() == []
