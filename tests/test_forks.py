"""Parents, origins and spread of forks, on made-up repositories."""

from __future__ import annotations

import datetime as dt

import pytest

from orgscope.operators import forks as fk
from orgscope.schemas import FORK_PARENTS


def answer(name, parent, day=1):
    return (name, parent, dt.datetime(2026, 11, day))


@pytest.fixture
def parents(spark):
    return lambda *answers: fk.latest_parents(spark.createDataFrame(list(answers), FORK_PARENTS))


def origins(links):
    return {r["full_name"]: (r["origin"], r["steps"]) for r in fk.fork_origins(links).collect()}


def test_latest_answer_counts(parents):
    links = parents(
        answer("a/x", "old/x"), answer("a/x", "new/x", 2), answer("a/x", "new/x", 2),
        answer("b/x", "p/x"), answer("b/x", None, 2),  # deleted upstream
        answer("c/x", None), answer("c/x", "P/x"), answer("c/x", "p/x"),
    )
    assert {tuple(r) for r in links.collect()} == {("a/x", "new/x"), ("c/x", "p/x")}


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 8, 9, 40])
def test_chains_of_any_length(parents, length):
    chain = [answer(f"o/{n}", f"o/{n - 1}") for n in range(1, length + 1)]
    circle = [answer("c/1", "c/2"), answer("c/2", "c/3"), answer("c/3", "c/1"), answer("into/circle", "c/1"), answer("self/x", "self/x")]
    assert origins(parents(*chain, *circle)) == {f"o/{n}": ("o/0", n) for n in range(1, length + 1)}


def test_no_forks_and_only_circles(parents):
    assert origins(parents()) == {}
    assert origins(parents(answer("a/x", "b/x"), answer("b/x", "a/x"))) == {}


def test_spread_and_suggestions(spark, parents):
    links = parents(answer("a/x", "Up/x"), answer("b/x", "a/x"), answer("b/y", "up/y"), answer("gone/x", "a/x"), answer("u/z", "Up/x"))
    rows = [("a", "a/x"), ("a", "a/x"), ("b", "b/x"), ("b", "b/y"), ("u", "u/z"), ("c", "up/y")]
    catalog = spark.createDataFrame(rows, "org string, full_name string")
    spread = fk.fork_spread(catalog, fk.fork_origins(links))
    assert {tuple(r) for r in spread.collect()} == {("Up/x", 3, 3, 2, False), ("up/y", 1, 1, 1, True)}
    listed = spark.createDataFrame([("a",), ("b",)], "handle string")
    assert [tuple(r) for r in fk.unlisted_upstreams(catalog, links, listed).collect()] == [("up", 2, 2, 2)]
