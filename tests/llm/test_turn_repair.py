from __future__ import annotations

import heapq
import random

import pytest

from paylens.llm import turn_repair
from paylens.llm.turn_repair import cheapest_edits, repair_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_search(roles: str, found: str) -> tuple[int, str]:
    """The least (cost, audit), by trying all edits in the order of their cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(roles) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(3, "I", i, NEXT[last])]
        if i < len(roles):
            steps.append((4, "D", i + 1, last))
            if found[i] not in "bd":
                cut = 3 * (found[i] == "t")
                steps.append((3 + cut, "R", i + 1, NEXT[last]))
                if roles[i] == NEXT[last] or (roles[i] == "s" and last == ""):
                    steps.append((cut, "K", i + 1, roles[i]))
        for price, letter, place, role in steps:
            heapq.heappush(heap, (cost + price, audit + letter, place, role))


@pytest.mark.parametrize("block", [3, 256])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(4000):
        n = rng.randint(0, 12)
        roles, found = ("".join(rng.choice(letters) for _ in range(n)) for letters in ("uuuaaas ", "-----tbd"))
        assert cheapest_edits(roles, found) == by_search(roles, found), (roles, found)


def test_a_long_conversation():
    rng = random.Random(4)
    roles = "s" + "".join("ua"[i % 2] for i in range(3000) if rng.random() > 0.05)
    found = "".join(rng.choice("-------tbd") for _ in roles)
    assert cheapest_edits(roles, found) == by_search(roles, found)


def test_repaired_conversations(spark):
    # Made-up chats with known damage.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \t"),
        (None, None, None, None), (None, 7, "assistant", "é?\n"),
    ]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], f"{SCHEMA}, audit string")
    lost = spark.createDataFrame([(9,), (9,), (1,)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_turns(docs, conversations=lost).collect()}
    assert set(found) == {1, 2, 9, None}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(found[2]) == (2, 1, 1, 1, 2, 14, "KDRD")
    assert [tuple(m) for m in found[2].repaired] == [("user", "One."), ("assistant", "Two")]
    assert counts(found[9]) == (0, 0, 0, 0, 0, 0, "") and found[9].repaired == []
    assert counts(found[None]) == (0, 1, 0, 0, 1, 7, "DIK")
    assert repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0
