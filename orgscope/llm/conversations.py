"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn,
or nothing at all. Turns can be kept, given another role or deleted, and empty turns inserted. A
Viterbi search reads the turns in order and keeps, for every state that a conversation can be in, the
cheapest edits that lead there. These survivors form a tree of back pointers. Edits that nothing
refers to any more are dropped, and those that all survivors share are certain and leave at once, so
a conversation of any length needs memory only for the stretch that is still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgscope.llm.corpus import WORD

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of leaving a truncated turn in
ROLES = {"u": "user", "a": "assistant"}

#: What follows each state on a role's initial: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (NOTHING, ASSISTANT)


def mark_faults(turns: DataFrame) -> DataFrame:
    """Add the first fault of each turn: blank, duplicate (an earlier turn has its role and text) or truncated.

    A null text is blank. Duplicates are found by role and text, which spreads even the longest
    conversation over many tasks.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return turns.select("conv_id", "turn", "role", "text").withColumn(
        "fault",
        F.when(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED),
    )


class Step(NamedTuple):
    """What can be done at one turn: from a state to another, turns inserted before it, its edit and new role."""

    start: int
    end: int
    cost: int
    initials: str
    inserted: str
    edit: str
    role: str


@lru_cache(maxsize=None)
def insertions(state: int) -> tuple[tuple[int, str], ...]:
    """The states that inserted turns lead to, with the initials of their roles; none at all first."""
    out = {state: ""}
    for start in (reached := [state]):
        for role in ROLES:
            end = FOLLOWS.get((start, role))
            if end is not None and end not in out:
                out[end] = out[start] + role
                reached.append(end)
    return tuple(out.items())


@lru_cache(maxsize=1024)
def steps(initial: str, fault: str | None) -> tuple[Step, ...]:
    """Everything that can be done at a turn with this role and fault."""
    out = []
    for start in range(4):
        for state, inserted in insertions(start):
            moves = [(state, DELETE, "")]
            if fault not in (BLANK, DUPLICATE):
                moves += [(FOLLOWS.get((state, initial)), KEEP, ""), *((FOLLOWS.get((state, r)), REROLE, r) for r in ROLES)]
            for end, edit, role in moves:
                if end is not None:
                    cost = COST[INSERT] * len(inserted) + COST[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                    out.append(Step(start, end, cost, INSERT[0] * len(inserted) + edit[0], inserted, edit, role))
    return tuple(out)


@lru_cache(maxsize=None)
def replacement_cost(other: int, state: int) -> float:
    """At most how much more everything to come costs from ``other`` than from ``state``.

    Turns can be inserted to get from one to the other. An assistant turn may be followed by all that may
    follow a system turn, and by all that may come first but a system turn, which can be deleted.
    """
    reached = dict(insertions(other))
    costs = [COST[INSERT] * len(reached[state])] if state in reached else []
    if state in (NOTHING, SYSTEM) and ASSISTANT in reached:
        costs.append(COST[INSERT] * len(reached[ASSISTANT]) + (COST[DELETE] if state == NOTHING else 0))
    return min(costs, default=float("inf"))


@dataclass(eq=False)
class Edit:
    """One turn's edit in the tree of back pointers, with the edits that refer to it."""

    before: Edit | None = None
    inserted: str = ""
    edit: str = ""
    role: str = ""
    turn: tuple = ()
    referring: list[Edit] = field(default_factory=list)


class Survivor(NamedTuple):
    """The cheapest edits that lead to a state, and their place in the order of all survivors' initials."""

    cost: int
    rank: int
    last: Edit


class Repair:
    """Finds the cheapest edits of one conversation; of equally cheap ones, those whose initials sort first.

    Two survivors' initials are as good as compared in full, however long they have been open: all have
    one edit for each turn, so their order after a turn follows from their order before it and that
    turn's initials.
    """

    def __init__(self) -> None:
        self.certain = Edit()
        self.survivors = {NOTHING: Survivor(0, 0, self.certain)}

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[Edit]:
        """Take the next turn; gives the edits that have become certain."""
        best: dict[int, tuple] = {}
        for step in steps(initial, fault):
            before = self.survivors.get(step.start)
            if before:
                found = (before.cost + step.cost, before.rank, step.initials, step)
                if step.end not in best or found < best[step.end]:
                    best[step.end] = found
        # a survivor that another one can replace at less cost will never be the cheapest
        best = {s: b for s, b in best.items() if all(o[0] + replacement_cost(t, s) >= b[0] for t, o in best.items())}
        order = sorted({found[1:3] for found in best.values()})
        after = {}
        for state, (cost, rank, initials, step) in best.items():
            before = self.survivors[step.start].last
            last = Edit(before, step.inserted, step.edit, step.role, turn)
            before.referring.append(last)
            after[state] = Survivor(cost, order.index((rank, initials)), last)
        for old in self.survivors.values():
            self._drop(old.last)
        self.survivors = after
        return self._emit()

    def _drop(self, last: Edit) -> None:
        while not last.referring and last is not self.certain:
            last.before.referring.remove(last)
            last = last.before

    def _emit(self) -> Iterator[Edit]:
        while len(self.certain.referring) == 1:
            self.certain = self.certain.referring[0]
            self.certain.before = None
            yield self.certain

    def finish(self) -> Iterator[Edit]:
        """End the conversation; gives the edits that are left, turns inserted at the end last."""
        ends = [
            (s.cost + COST[INSERT] * len(inserted), s.rank, inserted, state)
            for state, s in self.survivors.items()
            for end, inserted in insertions(state)
            if end in SOUND_ENDS
        ]
        _, _, inserted, chosen = min(ends)
        for state, survivor in self.survivors.items():
            if state != chosen:
                self._drop(survivor.last)
        yield from self._emit()
        if inserted:
            yield Edit(inserted=inserted)


REPAIRED = "conv_id long, place long, edit string, turn long, role string, fault string, new_role string, text string"
OUTPUT_ROWS = 1000


def _repair(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns arrive one after the other."""
    names = [c.split()[0] for c in REPAIRED.split(",")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
    rows: list[tuple] = []

    def full(least: int) -> Iterator[pa.RecordBatch]:
        if len(rows) >= least:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()

    def write(conversation: int | None, edits: Iterator[Edit]) -> None:
        nonlocal place
        for edit in edits:
            for role in edit.inserted:
                rows.append((conversation, place, INSERT, None, None, None, ROLES[role], ""))
                place += 1
            if edit.edit:
                turn, role, text, fault = edit.turn
                new = None if edit.edit == DELETE else ROLES.get(edit.role, role)
                rows.append((conversation, place, edit.edit, turn, role, fault, new, text))
                place += 1

    repair, current, place = None, None, 0
    for part in parts:
        for conversation, turn, role, text, fault in zip(*(c.to_pylist() for c in part.columns)):
            if repair is None or conversation != current:
                if repair is not None:
                    write(current, repair.finish())
                repair, current, place = Repair(), conversation, 0
            write(current, repair.add((turn, role, text, fault), (role or "")[:1], fault))
            yield from full(OUTPUT_ROWS)
    if repair is not None:
        write(current, repair.finish())
        yield from full(1)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row for each turn, in order.

    Reads conv_id, turn, role and text. Turns are taken by ``turn`` (nulls first), then role and text. Keeping a
    turn costs nothing, another role 1, deleting it 2, inserting an empty one 5 and leaving in a truncated one 5;
    blank and duplicate turns must go. Returns conv_id, place, edit, the turn as it was with its fault,
    new_role (null if deleted) and text. Rows with a null conv_id are one conversation, and a null role
    is none that can be kept. Within a partition, conversations lie one after the other and in order.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    dealt = mark_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return dealt.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repair, REPAIRED)


SUMMARY = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string"""


def _summarize(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SUMMARY.split(",")]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    current, counts, audit, digest, turns, last, kept = None, None, [], None, None, None, 0

    def row() -> pa.RecordBatch:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        values = [current, gaps, *(counts[x] for x in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")), "".join(audit), digest.hexdigest()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

    for part in parts:
        for conversation, place, edit, turn, role, fault, new_role, text in zip(*(c.to_pylist() for c in part.columns)):
            if place == 0:
                if counts is not None:
                    yield row()
                current, counts = conversation, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
                audit, digest, turns, last, kept = [], sha256(), None, None, 0
            audit.append(edit[0])
            counts["cost"] += COST[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
            if edit != INSERT:
                if fault:
                    counts[fault] += 1
                initial = (role or "")[:1]
                counts["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                if turn is not None:
                    first, latest, distinct = turns or (turn, None, 0)
                    turns = (first, turn, distinct + (turn != latest))
            if edit != DELETE:
                digest.update((f"\n{new_role}:{text}" if kept else f"{new_role}:{text}").encode())
                kept += 1
    if counts is not None:
        yield row()


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, what its repair costs and does, and a digest of it.

    gaps counts the turn numbers missing between the first and the last; illegal, the neighbouring roles that may not
    follow each other; audit holds the initials of the edits in order; repaired_sha256 is of the repaired
    turns as lines of ``role:text``.
    """
    return repair_conversations(turns).mapInArrow(_summarize, SUMMARY)
