"""Conversation repair against a search of all edits, on made-up turns."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest

from orgscope.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        stripped = (text or "").strip(" \t\n\r\x0b\x0c")
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


INSERTED = [(0, "", []), *((5, "I", [(role, "")]) for role in ("user", "assistant"))]


def cheapest(rows):
    """The least cost and, of all edits with it, the first audit: tries every edit of every turn."""
    options = []
    for (_, role, text), fault in zip(rows, faults(rows)):
        extra = 5 * (fault == "truncated")
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", [(role, text)]), *((1 + extra, "R", [(r, text)]) for r in ("user", "assistant"))]
        options += [INSERTED, own]
    parts = [*options, INSERTED]
    found = []
    for choice in itertools.product(*parts):
        turns = [t for c in choice for t in c[2]]
        if re.fullmatch(r"(s?(ua)+)?", "".join((r or "")[:1] or "-" for r, _ in turns)):
            found.append((sum(c[0] for c in choice), "".join(c[1] for c in choice), "\n".join(f"{r}:{t}" for r, t in turns)))
    return min(found)


def made_up(rng, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "and so", "", " \n", None, "Well then.\t", "é."]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(length)]


def in_order(rows):
    return sorted(rows, key=lambda r: [(x is not None, x or (0 if isinstance(x, int) else "")) if x is not None else (False,) for x in r])


def test_equals_trying_all_edits(spark):
    rng = random.Random(2)
    talks = {i: made_up(rng, n) for i, n in enumerate([1, 2, 3, 4] * 30)}
    rows = [(i, *r, "clash") for i, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in cv.summarize_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(got) == set(talks)
    for i, talk in talks.items():
        talk = in_order(talk)
        cost, audit, text = cheapest(talk)
        turns = [t for t, _, _ in talk if t is not None]
        pairs = [(a or "")[:1] + (b or "")[:1] for (_, a, _), (_, b, _) in zip(talk, talk[1:])]
        r = got[i]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, sha256(text.encode()).hexdigest()), talk
        assert r["gaps"] == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults(talk).count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


@pytest.fixture
def cheap_insertions(monkeypatch):
    def forget():
        cv.steps.cache_clear()
        cv.replacement_cost.cache_clear()

    with monkeypatch.context() as patch:
        patch.setitem(cv.COST, "Insert", 0.5)
        forget()
        yield
    forget()


def test_inserted_turns(cheap_insertions):
    repair = cv.Repair()
    edits = [e for i, role in enumerate("uua") for e in repair.add((i,), role, None)] + [*repair.finish()]
    assert [(e.inserted, e.edit) for e in edits] == [("", "Keep"), ("a", "Keep"), ("", "Keep")]


def test_certain_edits_leave_early():
    repair, held = cv.Repair(), 0
    for i in range(20_000):
        held += 1 - sum(1 for _ in repair.add((i,), "ua"[i % 2], None))
        assert held <= 10
    assert sum(1 for _ in repair.finish()) == held


def test_a_long_conversation_that_stays_open():
    repair = cv.Repair()
    edits = [e for i in range(50_001) for e in repair.add((i,), "u", None)] + [*repair.finish()]
    assert "".join(e.edit[0] for e in edits) == "D" + "KR" * 25_000


def test_empty_and_null(spark):
    assert cv.summarize_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None), (7, 1, "user", "Hello there.", None), (7, 2, "assistant", "x" * 3_000_000 + ".", None)]
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["audit"]) for r in cv.summarize_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: (0, 1, "D"), 7: (0, 0, "KK")}
