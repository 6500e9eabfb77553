"""Groups of accounts that share forked names, against comparing all accounts with each other."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from orgscope.operators import shared_names
from orgscope.operators.shared_names import account_groups
from orgscope.session import materialize

CATALOG = "org string, name string, fork boolean"


def groups(spark, rows):
    return {r["org"]: (r["component"], r["size"]) for r in account_groups(spark.createDataFrame(rows, CATALOG)).collect()}


def expected(rows):
    """Every account's group, by comparing all pairs of accounts."""
    held, near = {}, {org: {org} for org, _, _ in rows}
    for org, name, fork in rows:
        if name is not None and fork is not None:
            names = held.setdefault(org, {})
            names[name] = names.get(name, False) or fork
    for a, b in combinations(held, 2):
        if sum(held[a][n] or held[b][n] for n in held[a].keys() & held[b].keys()) >= 2:
            merged = near[a] | near[b]
            for org in merged:
                near[org] = merged
    return {org: (min(group), len(group)) for org, group in near.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_comparing_all_accounts(spark, seed):
    draw = random.Random(seed)
    rows = []
    for org in range(40):
        # a few accounts have very many names, most only some
        names = draw.sample(range(150), 60 if org < 3 else draw.randint(1, 6))
        rows += [(f"o{org:02}", draw.choice([f"n{n}", f"n{n % 20}"]), draw.random() < 0.3) for n in names]
    rows += [("o05", None, True), ("o06", "n1", None), ("alone", None, None), *rows[:20]]
    found = groups(spark, rows)
    assert found == expected(rows)
    assert len({component for component, _ in found.values()}) > 1


def test_accounts_that_the_first_steps_leave_outside(spark, monkeypatch):
    monkeypatch.setattr(shared_names, "FIRST_NAMES", 2)
    monkeypatch.setattr(shared_names, "MEMBERS_COMPARED", (1,))
    draw = random.Random(4)
    rows = [(f"o{org:02}", f"n{n}", draw.random() < 0.2) for org in range(60) for n in draw.sample(range(40), draw.randint(2, 6))]
    assert groups(spark, rows) == expected(rows)


def test_work_grows_with_names_not_with_their_pairs(spark, monkeypatch):
    written = {}

    def counted(df, label):
        table = materialize(df, label)
        written[label] = written.get(label, 0) + table.count()
        return table

    monkeypatch.setattr(shared_names, "materialize", counted)
    draw = random.Random(5)
    rows = [(f"o{org:03}", f"n{n}", draw.random() < 0.3) for org in range(200) for n in draw.sample(range(100), 60)]
    assert set(groups(spark, rows).values()) == {("o000", 200)}
    assert sum(written.values()) < 3 * len(rows)


def test_which_side_forked(spark):
    rows = [("a", "x", True), ("a", "y", False), ("b", "x", True), ("b", "y", False)]  # y has no fork on either side
    assert groups(spark, rows) == {"a": ("a", 1), "b": ("b", 1)}
    assert groups(spark, [*rows, ("c", "x", False), ("c", "y", True)]) == {org: ("a", 3) for org in "abc"}


def test_two_names_that_thousands_of_accounts_share(spark):
    rows = [(f"o{n:05}", name, n == 7) for n in range(5000) for name in ("docs", "website")]
    assert set(groups(spark, rows).values()) == {("o00000", 5000)}


def test_no_accounts(spark):
    assert groups(spark, []) == {}
