"""Repairs conversations whose turns were lost, repeated, emptied, cut short or given a wrong role.

A sound conversation is an optional system message, then user and assistant in turn. Its messages are
aligned to that pattern at each length that could be cheapest, by Wagner and Fischer's table of edit
costs. A longer pattern ends in each shorter one, so one table holds all lengths. A quick repair gives
an incumbent cost, and only the diagonals within its reach are filled in (Ukkonen's band). The audits
of all cheapest lengths are then traced side by side and the first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
UNREACHABLE = 1 << 28
#: Rows of the cost table that are kept at a time, unless a conversation is so long that more are better.
BLOCK = 256

REPAIR = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def faults(messages: list[tuple[str, str]]) -> str:
    """The first fault of each message: ``b``lank, ``d``uplicate, ``t``runcated, or ``-`` for none."""
    seen, found = set(), []
    for message in messages:
        text = message[1].rstrip(SPACE)
        found.append("b" if not text else "d" if message in seen else "-" if text[-1] in ".!?" else "t")
        seen.add(message)
    return "".join(found)


def incumbent(roles: str) -> int:
    """The cost of a repair that adds a missing turn wherever two don't fit, and gives odd roles anew."""
    led = roles.startswith("s")
    wanted, cost = "u", 0
    for role in roles[led:]:
        if role not in "ua":
            cost, role = cost + REROLE, wanted
        elif role != wanted:
            cost += INSERT
        wanted = "u" if role == "a" else "a"
    return cost + INSERT * (wanted == "a") + 2 * INSERT * (led and len(roles) == 1)


class Alignment:
    """The cheapest edits that turn a string of role initials into ``(s?(ua)+)?``.

    ``costs[i, 0, j]`` is the cost of turning the roles from ``i`` on into the last ``k`` of ``...uaua``,
    where ``j`` counts diagonals: ``k`` is ``j - below`` more than the roles left. ``costs[i, 1, j]`` is
    the same with an ``s`` before them. ``drops`` are the costs of deleting each role.
    """

    def __init__(self, roles: str, drops: list[int]):
        self.roles, self.drops, self.size = roles, drops, len(roles)
        reach = incumbent(roles)
        self.below = int(np.searchsorted(np.cumsum(sorted(drops)), reach, "right")) + 2
        self.places = np.arange(self.below + reach // INSERT + 3, dtype=np.int32)
        self.step = max(BLOCK, isqrt(self.size))
        last = np.full((2, len(self.places)), UNREACHABLE, np.int32)
        last[0, self.below :] = INSERT * (self.places[self.below :] - self.below)
        self.ends, self.costs = {self.size: last}, last[None]
        self.first = self.size
        for first in range((self.size - 1) // self.step * self.step, -1, -self.step):
            self._fill(first)
            self.ends[first] = self.costs[0]

    def _length(self, i: int, j: np.ndarray) -> np.ndarray:
        return j - self.below + self.size - i

    def _fill(self, first: int) -> None:
        """Fill in the rows from ``first`` to the next kept one."""
        last = min(first + self.step, self.size)
        self.first, self.costs = first, np.empty((last - first + 1, 2, len(self.places)), np.int32)
        self.costs[-1] = self.ends[last]
        for i in range(last - 1, first - 1, -1):
            after, row = self.costs[i + 1 - first], self.costs[i - first]
            left = self._length(i, self.places)
            row[:, :-1], row[:, -1] = after[:, 1:] + self.drops[i], UNREACHABLE
            fitted = after[0] + REROLE * (self.roles[i] != np.where(left % 2 == 0, "u", "a"))
            plain = np.where(left > 0, np.minimum(row[0], fitted), np.where(left == 0, row[0], UNREACHABLE))
            row[0] = np.minimum.accumulate(plain - INSERT * self.places) + INSERT * self.places
            if self.roles[i] == "s":
                row[1, :-1] = np.minimum(row[1, :-1], after[0, 1:])

    def audit(self) -> tuple[int, str]:
        """The least cost, and the first in ASCII order of the audits that have it."""
        if not self.size:
            return 0, ""
        left = self._length(0, self.places)
        whole = (left % 2 == 0) & (left >= np.array([[0], [2]]))
        ends = np.where(whole, self.costs[0], UNREACHABLE)
        best = int(ends.min())
        plain, led = (np.flatnonzero(row == best) for row in ends)
        i, letters = 0, []
        while i < self.size or not (self._length(i, plain) == 0).any():
            if i < self.size and i == self.first + len(self.costs) - 1:
                self._fill(i)
            letter, plain, led = self._step(i, plain, led)
            letters.append(letter)
            i += letter != "I"
        return best, "".join(letters)

    def _step(self, i: int, plain: np.ndarray, led: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        """The least next letter of the audits that are level so far, and the diagonals of those with it."""
        none = np.zeros(0, np.int64)
        row, left = self.costs[i - self.first], self._length(i, plain)
        if i < self.size:
            after = self.costs[i + 1 - self.first]
            dropped = [d[row[m, d] == after[m, d + 1] + self.drops[i]] + 1 for m, d in enumerate((plain, led))]
            if len(dropped[0]) or len(dropped[1]):
                return "D", *dropped
        added = plain[(left > 0) & (row[0, plain] == row[0, plain - 1] + INSERT)] - 1
        if len(added):
            return "I", added, none
        fits = self.roles[i] == np.where(left % 2 == 0, "u", "a")
        kept = plain[(left > 0) & fits & (row[0, plain] == after[0, plain])]
        opened = led[row[1, led] == after[0, led + 1]] + 1 if self.roles[i] == "s" else none
        if len(kept) or len(opened):
            return "K", np.concatenate((kept, opened)), none
        return "R", plain[(left > 0) & (row[0, plain] == after[0, plain] + REROLE)], none


def cheapest_edits(roles: str, found: str) -> tuple[int, str]:
    """Cost and audit of the edits of all messages, given their role initials and ``faults``."""
    staying = [i for i, fault in enumerate(found) if fault not in "bd"]
    drops = [DELETE - CUT * (found[i] == "t") for i in staying]
    cost, audit = Alignment("".join(roles[i] for i in staying), drops).audit()
    # Required deletions go where they come in ASCII order: before any insertion at the same place.
    letters, place = [], 0
    for letter in audit:
        while place < len(found) and found[place] in "bd":
            letters.append("D")
            place += 1
        letters.append(letter)
        place += letter != "I"
    letters += "D" * (len(found) - place)
    return cost + DELETE * (len(found) - len(staying)) + CUT * found.count("t"), "".join(letters)


def apply_edits(messages: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The messages after the edits of an audit."""
    repaired, rest = [], iter(messages)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        repaired.append((role, text))
    return repaired


def examine(rows: list[dict]) -> dict:
    """Faults and repair of one conversation, its messages in order."""
    messages = [(row["role"] or "", row["text"] or "") for row in rows]
    turns = {row["turn"] for row in rows} - {None}
    found, roles = faults(messages), "".join(role[:1] or " " for role, _ in messages)
    cost, audit = cheapest_edits(roles, found)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "blank": found.count("b"),
        "duplicate": found.count("d"),
        "truncated": found.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(messages, audit)],
    }


def repair_turns(turns: DataFrame, key: str = "conv_id", conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and repaired messages of each conversation of ``turns (key, turn, role, text)``.

    ``gaps`` counts the turn numbers missing between the first and the last. Each message counts under
    its first fault: ``blank``, ``duplicate`` (role and text as earlier) or ``truncated`` (no final stop).
    ``illegal`` counts neighbours whose roles don't follow each other. ``audit`` names the edits in order:
    ``K``eep, ``R``erole (costs 3), ``D``elete (4, required for blank and duplicate messages) and
    ``I``nsert an empty message (3); a truncated message that stays costs 3 more.

    Messages follow ``turn``, NULL first, then role and text. A NULL role or text is empty. Rows with a
    NULL key are one conversation. Keys of ``conversations`` without any turn left are reported too,
    with an empty repair. A conversation is handled in one piece: its memory grows with the width of the
    band times the square root of its length.
    """
    rows = turns.select(key, F.struct("turn", "role", "text").alias("_row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(key).distinct(), allowMissingColumns=True)
    grouped = rows.groupBy(key).agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    schema = f"{grouped.select(key).schema.simpleString()[7:-1].replace(':', ' ', 1)}, {REPAIR}"
    fields = pa.struct([(n, pa.string()) for n in ("role", "text")])
    types = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    types |= {"audit": pa.string(), "repaired": pa.list_(fields)}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                found = [examine(rows) for rows in part.column(1).to_pylist()]
                columns = [pa.array([f[name] for f in found], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [key, *types])

    return grouped.mapInArrow(repair, schema)
