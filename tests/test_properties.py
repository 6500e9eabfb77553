"""Properties checked against brute-force Python definitions on generated input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orgscope.functions import derive_handle, name_words
from orgscope.operators import reports as rp
from tests.test_operators import catalog_of, repo

# Characters a registry URL may carry: letters in both cases, separators, and every
# kind of white space Python strips (plus a zero-width space, which it does not).
ALPHABET = "aBcXyZ09-_./:?=" + " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0 　​" + "éÄ東"


def python_handle(url):
    return (url or "").split("/")[-1].lower().strip()


@settings(max_examples=200, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=40))
def test_handle_matches_python_definition(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(derive_handle("url")).collect()]
    assert got == [python_handle(u) for u in urls]


@settings(max_examples=50, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab-_.C", max_size=10), min_size=1, max_size=30))
def test_name_words_match_python_definition(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(name_words("name")).collect()]
    assert got == [[w for w in re.split(r"[-_.]", n.lower()) if w] for n in names]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 40), st.booleans()), min_size=1, max_size=60))
def test_monthly_series_is_contiguous_and_sums_to_rows(spark, rows):
    start = dt.datetime(2018, 1, 31, 23, 59, 59)
    repos = [repo(org, f"n{i}", fork=fork, created=start + dt.timedelta(days=31 * m)) for i, (org, m, fork) in enumerate(rows)]
    series = rp.new_repos_by_month(catalog_of(spark, repos)).collect()
    assert sum(r["count"] for r in series) == len(rows)
    months = [dt.date(int(r["created_at"][:4]), int(r["created_at"][5:]), 1) for r in series]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1
