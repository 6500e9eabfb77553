"""Near-copies against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from orgscope.llm.near_copies import least_shared, near_copies


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """Each document's set size and the smallest document that links lead to, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 85 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def edited(rng, words, edits):
    """The words with some replaced by made-up ones."""
    out = list(words)
    for at in rng.sample(range(len(out)), edits):
        out[at] = f"new{rng.randrange(10**9)}"
    return out


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))  # made-up words
    texts = [None, "", " \n\t ", "one", "ONE", "one two three four", "One two three four", "é É"]
    passage = [word() for _ in range(80)]  # which many documents share
    for size in (8, 20, 45, 60, 64, 70, 120, 400, 3000):
        base = [word() for _ in range(size)]
        texts += [" ".join(edited(rng, base, edits)) for edits in (0, 0, *(max(1, round(size * x)) for x in (0.005, 0.01, 0.015, 0.02, 0.03)))]
        texts += [" ".join(base[: round(size * x)]) for x in (0.83, 0.86, 0.9)]
    texts += [" ".join([*passage, *(word() for _ in range(extra))]) for extra in (1, 2, 5, 10, 14, 15, 16, 20, 40) for _ in range(4)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    texts = [texts[i] for i in order]
    docs = spark.createDataFrame([(i, "clash", t) for i, t in enumerate(texts)], "doc_id long, id string, text string").repartition(3)
    assert found(near_copies(docs)) == groups(texts)


def test_large_group_of_near_copies(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(edited(rng, base, rng.randint(1, 4))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(near_copies(docs)) == groups(texts)


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (None, None), (3, "a b"), (2, "A b"), (2, "a b")]])
def test_odd_rows(spark, rows):
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {None: (None, None), 3: (2, False), 2: (2, True)}
    assert len(got) == len(rows)
    assert all((r["component_id"], r["kept"]) == expected[r["doc_id"]] for r in got)


def test_a_long_text(spark):
    text = "".join(f"word{i % 99991} " for i in range(1_000_000))
    docs = spark.createDataFrame([(1, text), (2, text + "more")], "doc_id long, text string")
    assert found(near_copies(docs)) == {1: (99991, 1, True), 2: (99992, 1, False)}


def test_least_shared_grows_with_the_sketch():
    assert [least_shared(k) for k in (48, 64, 96)] == [23, 34, 57]
