"""Operator edge cases on small rows built here (all names, URLs and pages are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orgscope.functions import derive_handle, homepage_host, parse_timestamp, topics_from_text, topics_text
from orgscope.functions.columns import is_json_array
from orgscope.operators import catalog as cat
from orgscope.operators import lookups as lk
from orgscope.operators import pages as pg
from orgscope.operators import registry as reg
from orgscope.operators import reports as rp
from orgscope.plans.prefix import prefix_report
from orgscope.schemas import ACCOUNT_LOOKUPS, ACCOUNT_REGISTRY, LISTING_PAGES, REGISTRY_PROPOSALS, REPO_CATALOG
from orgscope.sources import files

T0 = dt.datetime(2026, 11, 2, 8, 0, 0)


def registry_of(spark, urls, orgs=None):
    orgs = orgs or [f"Org {i}" for i in range(len(urls))]
    return spark.createDataFrame([(o, "Newsroom", u) for o, u in zip(orgs, urls)], ACCOUNT_REGISTRY)


def repo(org="a", name="r", fork=False, stars=1, created=None, updated=None, pushed=None, **kw):
    created = created or dt.datetime(2020, 1, 1)
    row = {
        "org": org, "name": name, "full_name": f"{org}/{name}", "homepage": None, "description": None,
        "language": None, "created_at": created, "updated_at": updated or created, "pushed_at": pushed,
        "fork": fork, "stargazers_count": stars, "watchers_count": stars, "forks_count": 0,
        "open_issues_count": 0, "license": None, "topics": [],
    }
    row.update(kw)
    return row


def catalog_of(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in REPO_CATALOG.fields) for r in rows], REPO_CATALOG)


def record(i, name=None, created="2020-01-01T00:00:00Z"):
    return {
        "id": i, "name": name or f"r{i}", "full_name": f"x/{name or f'r{i}'}", "fork": False, "homepage": None,
        "description": None, "language": None, "created_at": created, "updated_at": created, "pushed_at": None,
        "stargazers_count": 0, "watchers_count": 0, "forks_count": 0, "open_issues_count": 0,
        "license": None, "topics": [],
    }


def page(handle, page_no, body, status=200, kind="org", minutes=0):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (handle, kind, page_no, status, T0 + dt.timedelta(minutes=minutes), text)


def pages_of(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


# --- handles and registry -------------------------------------------------------------

def test_derive_handle_forms(spark):
    urls = ["h://x/AbC ", "h://x/a\t", "Bare", "h://x/a?tab=R", None, "h://x/a/", "h://x/\u00a0Nbsp\u2003", "h://x/q\x1f"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(derive_handle("url")).collect()]
    assert got == ["abc", "a", "bare", "a?tab=r", "", "", "nbsp", "q"]


def test_empty_handle_reported_before_duplicates(spark):
    registry = registry_of(spark, ["h://x/a/", "h://x/a/", None, "h://x/B", "h://y/b "])
    counts = {r["rule"]: r["violations"] for r in reg.registry_violations(registry).collect()}
    assert counts == {"empty_handle": 2, "duplicate_handle": 2}
    with pytest.raises(reg.RegistryError, match="empty handle"):
        reg.require_valid_registry(registry)
    assert sorted(r["url"] or "" for r in reg.find_empty_handles(registry).collect()) == ["", "h://x/a/"]


def test_duplicate_handles_collide_across_case_and_space(spark):
    registry = registry_of(spark, ["h://x/A", "h://y/a "])
    with pytest.raises(reg.RegistryError, match="several rows"):
        reg.require_valid_registry(registry)
    assert [tuple(r) for r in reg.find_duplicate_handles(registry).collect()] == [("a", 2)]


def test_same_organization_under_two_handles_passes(spark):
    registry = registry_of(spark, ["h://x/one", "h://x/two"], orgs=["Same Name", "Same Name"])
    reg.require_valid_registry(registry)
    rows = reg.repeated_organization_names(registry).collect()
    assert [(r["organization"], r["rows"], r["handles"]) for r in rows] == [("Same Name", 2, ["one", "two"])]


def test_screen_proposals_order_of_rules(spark):
    registry = registry_of(spark, ["h://x/listed"])
    t = dt.datetime(2024, 1, 1)
    proposals = spark.createDataFrame(
        [
            (1, t, "A", "Newsroom", "h://x/"),
            (2, t, "B", "Newsroom", "h://x/LISTED"),
            (3, t + dt.timedelta(days=1), "C", "Newsroom", "h://x/new"),
            (4, t, "D", "Newsroom", "h://y/New "),
            (5, t, "E", "Newsroom", "h://z/new"),
        ],
        REGISTRY_PROPOSALS,
    )
    got = {r["proposal_id"]: r["decision"] for r in reg.screen_proposals(proposals, registry).collect()}
    assert got == {1: "empty_handle", 2: "already_listed", 3: "repeated", 4: "accepted", 5: "repeated"}
    merged = reg.merge_proposals(registry, proposals)
    assert sorted(r["handle"] for r in merged.collect()) == ["listed", "new"]


# --- lookups ----------------------------------------------------------------------------------

def lookups_of(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_LOOKUPS)


def test_resolution_kinds(spark):
    rows = []
    for handle, org, user in [("o", 200, 200), ("u", 404, 200), ("n", 404, 404), ("e", 403, 200)]:
        rows += [(handle, "org", org, T0), (handle, "user", user, T0)]
    handles = spark.createDataFrame([(h,) for h in "ouneM"], "handle string")
    got = {r["handle"]: r["kind"] for r in lk.resolve_accounts(handles, lookups_of(spark, rows)).collect()}
    assert got == {"o": "org", "u": "user", "n": "unknown", "e": "error", "M": "error"}


def test_latest_lookup_retry_tie_and_double_landing(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        ("r", "org", 500, T0), ("r", "org", 200, later), ("r", "org", 200, later),
        ("t", "org", 200, later), ("t", "org", 404, later),
    ]
    got = {r["handle"]: (r["status"], r["attempts"]) for r in lk.latest_lookups(lookups_of(spark, rows)).collect()}
    assert got == {"r": (200, 2), "t": (None, 2)}


# --- pages ------------------------------------------------------------------------------------

def kept(spark, rows):
    return sorted((r["handle"], r["page"]) for r in pg.truncate_pages(pages_of(spark, rows)).collect())


def test_truncate_pages_cases(spark):
    full = [record(i) for i in range(3)]
    assert kept(spark, [page("a", 1, full), page("a", 2, "{}", 403), page("a", 3, full)]) == [("a", 1)]
    assert kept(spark, [page("b", 1, full), page("b", 2, []), page("b", 3, full)]) == [("b", 1)]
    assert kept(spark, [page("c", 1, full[:1]), page("c", 2, full), page("c", 3, [])]) == [("c", 1), ("c", 2)]
    assert kept(spark, [page("d", 1, full), page("d", 3, full)]) == [("d", 1)]
    assert kept(spark, [page("e", 2, full)]) == []
    assert kept(spark, [page("f", 1, full), page("f", 2, '[{"id": 1, "na')]) == [("f", 1)]
    assert kept(spark, [page("g", 1, full), page("g", 2, full)]) == [("g", 1), ("g", 2)]


def test_retries_replace_and_ties_break(spark):
    full = [record(i) for i in range(2)]
    rows = [
        page("a", 1, full), page("a", 2, None, 502, minutes=0), page("a", 2, full, minutes=5),
        page("b", 1, full), page("b", 1, full),
        page("c", 1, full), page("c", 2, full, minutes=1), page("c", 2, [record(9)], minutes=1),
    ]
    assert kept(spark, rows) == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    judged = pg.judge_pages(pages_of(spark, rows))
    failed = {r["handle"]: tuple(r)[2:] for r in pg.failed_listings(judged).collect()}
    assert failed == {"c": (2, 1, 200)}
    quarantined = [(r["handle"], r["page"], r["reason"]) for r in pg.quarantine_bad_pages(judged).collect()]
    assert quarantined == [("c", 2, "tie")]


def test_failed_listing_reports_gaps_and_status(spark):
    full = [record(i) for i in range(2)]
    rows = [
        page("gap", 1, full), page("gap", 3, full),
        page("late", 2, full),
        page("bad", 1, full), page("bad", 2, '{"message": "rate limit"}', 403),
        page("ok", 1, full), page("ok", 2, []),
        page("open", 1, full),
    ]
    got = {r["handle"]: tuple(r)[2:] for r in pg.failed_listings(pg.judge_pages(pages_of(spark, rows))).collect()}
    assert got == {"gap": (2, 1, None), "late": (1, 0, None), "bad": (2, 1, 403)}


def test_flatten_keeps_text_and_positions(spark):
    recs = [record(1, "a"), dict(record(2, "b"), homepage="", license={"key": "mit", "name": "MIT License"},
                                  pushed_at=None, topics=["maps", "open-data"])]
    flat = pg.flatten_pages(pg.truncate_pages(pages_of(spark, [page("h", 1, recs)])))
    rows = sorted(flat.collect(), key=lambda r: r["position"])
    assert [(r["position"], r["name"], r["homepage"], r["license_name"], r["topics"]) for r in rows] == [
        (1, "a", None, None, []), (2, "b", "", "MIT License", ["maps", "open-data"])
    ]
    assert rows[0]["created_at"] == "2020-01-01T00:00:00Z"


def test_prefix_report_is_literal_and_keeps_order(spark):
    names = ["kit_a", "kit_", "kitxa", "Kit_a", "my-kit_a", "kit_b"]
    p1 = [record(i, n) for i, n in enumerate(names[:3])]
    p2 = [record(i + 10, n) for i, n in enumerate(names[3:])]
    rows = [page("acct", 1, p1, kind="user"), page("acct", 2, p2, kind="user"), page("acct", 1, p2, kind="org")]
    got = [r["name"] for r in prefix_report(pages_of(spark, rows), "acct", "kit_").collect()]
    assert got == ["kit_a", "kit_", "kit_b"]
    failed_first = [page("acct", 1, "{}", 500, kind="user")]
    assert prefix_report(pages_of(spark, failed_first), "acct", "kit_").count() == 0


# --- reports ------------------------------------------------------------------------------------

def test_org_report_rules(spark):
    rows = [
        repo("forks", "f1", fork=True),
        repo("nulls", None, stars=None),
        repo("named", "null", stars=3),
        repo("named", "None", stars=4, updated=dt.datetime(2024, 2, 24)),
        repo("named", "x", fork=None, stars=100),
    ]
    got = {r["org"]: tuple(r)[1:] for r in rp.org_report(catalog_of(spark, rows)).collect()}
    assert got == {"named": (2, 7, dt.datetime(2024, 2, 24)), "nulls": (0, 0, dt.datetime(2020, 1, 1))}


def test_new_repos_by_month_fills_gaps_on_utc_edges(spark):
    rows = [repo("a", "x", fork=True, created=dt.datetime(2023, 11, 30, 23, 59, 59)),
            repo("a", "y", created=dt.datetime(2024, 2, 1))]
    got = [tuple(r) for r in rp.new_repos_by_month(catalog_of(spark, rows)).collect()]
    assert got == [("2023-11", 1), ("2023-12", 0), ("2024-01", 0), ("2024-02", 1)]


def test_empty_inputs_give_typed_empty_results(spark):
    empty = spark.createDataFrame([], REPO_CATALOG)
    report = rp.org_report(empty)
    assert report.count() == 0 and report.columns == ["org", "repo_count", "stargazers_count", "latest_update"]
    assert rp.new_repos_by_month(empty).count() == 0
    assert pg.truncate_pages(spark.createDataFrame([], LISTING_PAGES)).count() == 0


def test_top_starred_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [repo(rnd.choice("abc") if i % 3 else "hot", f"n{rnd.randint(0, 300)}", stars=rnd.randint(0, 20),
                 fork=rnd.random() < 0.2) for i in range(2000)]
    df = catalog_of(spark, rows)
    got = sorted(tuple(r) for r in rp.top_starred_repos_per_org(df, buckets=8).collect())
    expected = []
    distinct = {(r["org"], r["name"], r["full_name"], r["stargazers_count"]) for r in rows if r["fork"] is False}
    for org in {d[0] for d in distinct}:
        mine = sorted((d for d in distinct if d[0] == org), key=lambda d: (-d[3], d[1], d[2]))[:5]
        expected += [(org, i + 1, d[1], d[2], d[3]) for i, d in enumerate(mine)]
    assert got == sorted(expected)


def test_star_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [repo(rnd.choice("ab"), f"n{i}", stars=rnd.randint(0, 5)) for i in range(300)]
    got = {(r["org"], r["name"]): (r["star_rank"], r["star_share"]) for r in rp.star_rank_within_org(catalog_of(spark, rows)).collect()}
    for r in rows:
        same = [x for x in rows if x["org"] == r["org"]]
        rank = 1 + sum(1 for x in same if x["stargazers_count"] > r["stargazers_count"])
        total = sum(x["stargazers_count"] for x in same)
        share = r["stargazers_count"] / total if total else None
        assert got[(r["org"], r["name"])] == (rank, share)


def test_series_laws(spark):
    rnd = random.Random(11)
    rows = [repo("o" + str(rnd.randint(0, 4)), f"n{i}", created=dt.datetime(2010 + rnd.randint(0, 5), rnd.randint(1, 12), 1))
            for i in range(200)]
    df = catalog_of(spark, rows)
    series = rp.cumulative_repos_by_month(df).collect()
    assert series[-1]["total"] == 200
    assert all(a["total"] <= b["total"] for a, b in zip(series, series[1:]))
    months = [r["month"] for r in series]
    assert len(months) == len(set(months))
    per_org = rp.new_repos_by_month_per_org(df).groupBy("org").agg(F.sum("count").alias("n")).collect()
    assert sum(r["n"] for r in per_org) == 200


# --- column functions -------------------------------------------------------------------------

def test_time_text_forms(spark):
    texts = ["None", "2024-02-09 22:10:46+00:00", "2024-02-09T22:10:46Z", "2024-02-09 22:10:46", "", None, "junk"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t")).collect()]
    instant = dt.datetime(2024, 2, 9, 22, 10, 46)
    assert got == [None, instant, instant, instant, None, None, None]


def test_topics_text_round_trip(spark):
    df = spark.createDataFrame([(["maps", "open-data"],), ([],), (None,)], "topics array<string>")
    rows = df.select(topics_text("topics").alias("t")).select("t", topics_from_text("t").alias("back")).collect()
    assert [(r["t"], r["back"]) for r in rows] == [("['maps', 'open-data']", ["maps", "open-data"]), ("[]", []), (None, None)]


def test_homepage_hosts(spark):
    homes = ["https://Example.org/x", "example.net/path?q=1", "http://h.io:8080/", "mailto:me", "https://x.org/r?u=http://y"]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in homes], "homepage string").select(homepage_host("homepage")).collect()]
    assert got == ["example.org", "example.net", "h.io", "mailto", "x.org"]


def test_keyword_whole_words(spark):
    descs = ["County, data", "a county-wide map", "counties", "COUNTY", "precounty", None, "county2"]
    rows = [repo("a", f"n{i}", description=d) for i, d in enumerate(descs)]
    got = sorted(r["name"] for r in rp.description_keyword_search(catalog_of(spark, rows), "county").collect())
    assert got == ["n0", "n1", "n3"]


# --- files ----------------------------------------------------------------------------------------

def test_catalog_csv_round_trip_keeps_awkward_text(spark):
    rows = [repo("a", "q", description='say "hi", then\nstop', homepage="", language=" lead", topics=["x", "y"]),
            repo("b", "\u6771\u4eac", description=None, pushed=None)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "catalog")
    files.write_catalog_csv(catalog_of(spark, rows), path)
    back = {r["org"]: r for r in files.read_catalog_csv(spark, path).collect()}
    assert back["a"]["description"] == 'say "hi", then\nstop'
    assert back["a"]["homepage"] is None and back["a"]["language"] == " lead"
    assert back["a"]["topics"] == ["x", "y"] and back["b"]["topics"] == []
    assert back["b"]["name"] == "\u6771\u4eac" and back["b"]["pushed_at"] is None


def test_prefix_csv_header_only_when_empty_and_crlf(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "prefix")
    empty = spark.createDataFrame([], "name string, created_at string")
    files.write_prefix_report_csv(empty, path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    content = b"".join(open(os.path.join(path, p), "rb").read() for p in parts)
    assert content == b"Repository Name,Creation Date\r\n"


def test_registry_csv_header_must_match(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    good = os.path.join(folder, "good.csv")
    with open(good, "w", encoding="utf-8", newline="") as fh:
        fh.write('Organization,Type,Github\r\n"Acme, ""The""",Newsroom,https://h/AbC \r\n\u6771\u4eac,,h://x/b\r\n\r\n')
    rows = [tuple(r) for r in files.read_registry_csv(spark, good).collect()]
    assert rows == [('Acme, "The"', "Newsroom", "https://h/AbC "), ("\u6771\u4eac", None, "h://x/b")]
    swapped = os.path.join(folder, "swapped.csv")
    with open(swapped, "w", encoding="utf-8", newline="") as fh:
        fh.write("Type,Organization,Github\r\nNewsroom,Acme,h://x/a\r\n")
    with pytest.raises(Exception):
        files.read_registry_csv(spark, swapped).collect()


def test_quality_checks_always_six_rules(spark):
    rows = [repo("a", None, fork=None, homepage="", stars=-1, created=dt.datetime(2020, 1, 2),
                 updated=dt.datetime(2020, 1, 1), pushed=dt.datetime(2019, 1, 1))]
    got = {r["rule"]: r["rows"] for r in cat.catalog_quality_checks(catalog_of(spark, rows)).collect()}
    assert got == {"null_name": 1, "null_fork": 1, "updated_before_created": 1, "pushed_before_created": 1,
                   "negative_count": 1, "empty_homepage": 1}
    empty = cat.catalog_quality_checks(spark.createDataFrame([], REPO_CATALOG)).collect()
    assert len(empty) == 6 and all(r["rows"] == 0 for r in empty)


def test_url_variants_name_each_issue(spark):
    urls = ["https://h.example/acct", "http://www.H.example/Acct/", " h.example/acct?tab=r", None,
            "https://h.example/ok-one", "https://h.example/MiXed", "bare-name", "https://h.example",
            "https://h.example/orgs/acct", "ftp://h.example/acct"]
    got = {r["url"]: (r["canonical_url"], r["issues"]) for r in reg.url_variants(registry_of(spark, urls)).collect()}
    assert got == {
        "http://www.H.example/Acct/": ("https://h.example/acct", ["http", "www", "host_case", "handle_case", "trailing_slash"]),
        " h.example/acct?tab=r": ("https://h.example/acct", ["outer_space", "no_scheme", "query"]),
        None: (None, ["missing"]),
        "https://h.example/MiXed": ("https://h.example/mixed", ["handle_case"]),
        "bare-name": (None, ["no_scheme", "no_account"]),
        "https://h.example": (None, ["no_account"]),
        "https://h.example/orgs/acct": ("https://h.example/acct", ["extra_path"]),
        "ftp://h.example/acct": ("https://h.example/acct", ["other_scheme"]),
    }


def test_text_round_trips_and_time_only_text(spark):
    topics = [["don't", "a"], ["a\\b"], [], None]
    rows = spark.createDataFrame([(t,) for t in topics], "topics array<string>")
    back = rows.select(topics_from_text(topics_text("topics")).alias("t")).collect()
    assert [r["t"] for r in back] == topics
    times = spark.createDataFrame([("12:30",), ("2024-02-09 22:10:46+00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_timestamp("t")).collect()] == [True, False]
    bodies = spark.createDataFrame([("[]\n",), ("[1",), ("[1]\t\r\n",), ("[1][2]",), ("[] []",), (None,)], "b string")
    assert [r[0] for r in bodies.select(is_json_array("b")).collect()] == [True, False, True, False, False, False]


def test_page_numbered_below_one_fails_its_listing(spark):
    when = "2026-11-02 00:00:00"
    rows = spark.createDataFrame([("a", "org", p, 200, when, "[]") for p in (0, 1)], "handle string, kind string, page int, status int, fetched_at string, body string")
    judged = pg.judge_pages(rows.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")))
    assert [(r["handle"], r["failed_page"]) for r in pg.failed_listings(judged).collect()] == [("a", 0)]
