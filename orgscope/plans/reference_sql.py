"""Reference SQL for the jobs, written for DuckDB over the same landing tables.

Each constant states what one job returns, computed a second way: plain SQL with
windows and joins, no Spark. Tests run both and compare. The tables are views
under their own names (``account_registry``, ``listing_pages``, ...). Times come
back as UTC timestamps without a zone, the form Spark returns in a UTC session.

Shared pieces are CTE text composed into the constants below.
"""

from __future__ import annotations

from orgscope.schemas import CATALOG_COLUMNS

# Outer white space stripped from handles: the RE2 form of Unicode white space
# plus the information separators U+001C to U+001F.
_STRIP = r"^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$"


def _handle(col: str) -> str:
    return f"regexp_replace(lower(regexp_extract(coalesce({col}, ''), '[^/]*$')), '{_STRIP}', '', 'g')"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _parse(col: str) -> str:
    """Stored or API time text as a UTC timestamp; text without an offset is UTC."""
    return (
        f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
        f"THEN timezone('UTC', try_cast({col} AS TIMESTAMPTZ)) ELSE try_cast({col} AS TIMESTAMP) END"
    )


_CATALOG_OUT = (
    "org, name, full_name, homepage, description, language, "
    f"{_utc('created_at')} AS created_at, {_utc('updated_at')} AS updated_at, {_utc('pushed_at')} AS pushed_at, "
    "fork, stargazers_count, watchers_count, forks_count, open_issues_count, license, topics"
)

_SNAPSHOT_TYPED = (
    "org, name, full_name, homepage, description, language, "
    f"{_parse('created_at')} AS created_at, {_parse('updated_at')} AS updated_at, {_parse('pushed_at')} AS pushed_at, "
    "fork, stargazers_count, watchers_count, forks_count, open_issues_count, license, topics"
)

_REG_HANDLES = f"reg AS (SELECT DISTINCT {_handle('url')} AS handle FROM account_registry)"

_CANDIDATES = (
    "cand AS (SELECT organization, org_type, url FROM account_registry "
    "UNION ALL SELECT organization, org_type, url FROM registry_proposals)"
)

# Latest status per (handle, kind); null when tied latest attempts disagree.
_LATEST = """
ld AS (SELECT DISTINCT handle, kind, status, looked_up_at FROM account_lookups),
lm AS (SELECT handle, kind, max(looked_up_at) AS t, count(*) AS attempts FROM ld GROUP BY ALL),
latest AS (
  SELECT lm.handle, lm.kind,
         CASE WHEN count(DISTINCT ld.status) = 1 THEN min(ld.status) END AS status,
         lm.t AS looked_up_at, lm.attempts
  FROM lm JOIN ld ON ld.handle = lm.handle AND ld.kind = lm.kind AND ld.looked_up_at = lm.t
  GROUP BY lm.handle, lm.kind, lm.t, lm.attempts)"""

_RESOLVE_OF = """
resolved AS (
  SELECT h.handle,
         CASE WHEN o.status = 200 THEN 'org'
              WHEN o.status = 404 AND u.status = 200 THEN 'user'
              WHEN o.status = 404 AND u.status = 404 THEN 'unknown'
              ELSE 'error' END AS kind
  FROM {src} h
  LEFT JOIN latest o ON o.handle = h.handle AND o.kind = 'org'
  LEFT JOIN latest u ON u.handle = h.handle AND u.kind = 'user')"""

# Page judging: latest attempt per page, its reason, and the listing's first bad page.
_PAGES = """
pd AS (SELECT DISTINCT handle, kind, page, status, fetched_at, body FROM listing_pages),
pm AS (SELECT handle, kind, page, max(fetched_at) AS t FROM pd GROUP BY ALL),
pl AS (SELECT pd.*, max(pd.status) OVER (PARTITION BY pd.handle, pd.kind, pd.page) AS ms
       FROM pd JOIN pm ON pd.handle = pm.handle AND pd.kind = pm.kind AND pd.page = pm.page AND pd.fetched_at = pm.t),
pj AS (SELECT handle, kind, page, count(*) AS n, max(status) AS status, max(fetched_at) AS fetched_at,
              max(body) FILTER (WHERE status = ms) AS body
       FROM pl GROUP BY ALL),
pv AS (SELECT *,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY' THEN 'not_json'
              WHEN n > 1 THEN 'tie'
              WHEN json_array_length(body) = 0 THEN 'empty' END AS reason,
         lag(page, 1, 0) OVER (PARTITION BY handle, kind ORDER BY page) AS prev
       FROM pj),
pb AS (SELECT *, page <> prev + 1 AS gap,
              CASE WHEN page <> prev + 1 THEN prev + 1 ELSE page END AS bad_at,
              (reason IS NOT NULL OR page <> prev + 1) AS bad
       FROM pv),
stops AS (SELECT handle, kind, min(bad_at) AS stop FROM pb WHERE bad GROUP BY ALL),
kept AS (SELECT pb.handle, pb.kind, pb.page, pb.status, pb.fetched_at, pb.body
         FROM pb LEFT JOIN stops s ON pb.handle = s.handle AND pb.kind = s.kind
         WHERE s.stop IS NULL OR pb.page < s.stop)"""

_RECORDS = """
kp AS (SELECT handle, kind, page, body, unnest(range(1, json_array_length(body)::BIGINT + 1)) AS position FROM kept),
ke AS (SELECT handle, kind, page, position, json_extract(body, '$[' || (position - 1) || ']') AS e FROM kp),
recs AS (
  SELECT handle, kind, page::INTEGER AS page, position::INTEGER AS position,
         (e->>'id')::BIGINT AS id, e->>'name' AS name, e->>'full_name' AS full_name,
         (e->>'fork')::BOOLEAN AS fork, e->>'homepage' AS homepage, e->>'description' AS description,
         e->>'language' AS language, e->>'created_at' AS created_at, e->>'updated_at' AS updated_at,
         e->>'pushed_at' AS pushed_at, (e->>'stargazers_count')::BIGINT AS stargazers_count,
         (e->>'watchers_count')::BIGINT AS watchers_count, (e->>'forks_count')::BIGINT AS forks_count,
         (e->>'open_issues_count')::BIGINT AS open_issues_count, e->'license'->>'name' AS license_name,
         from_json(e->'topics', '["VARCHAR"]') AS topics
  FROM ke)"""

_NORMALIZED = f"""
norm AS (
  SELECT kind, handle AS org, name, full_name, homepage, description, language,
         {_parse('created_at')} AS created_at, {_parse('updated_at')} AS updated_at, {_parse('pushed_at')} AS pushed_at,
         fork, stargazers_count, watchers_count, forks_count, open_issues_count, license_name AS license, topics
  FROM recs)"""

_ORG_REPORT = f"""
rep AS (
  SELECT org, count(name) AS repo_count, coalesce(sum(stargazers_count), 0)::BIGINT AS stargazers_count,
         max(updated_at) AS latest_update
  FROM repo_catalog WHERE fork = false GROUP BY org)"""

_TYPES = f"types AS (SELECT DISTINCT {_handle('url')} AS handle, org_type FROM account_registry)"

_SERIES = """
mc AS (SELECT date_trunc('month', timezone('UTC', created_at)) AS month, count(*) AS n
       FROM repo_catalog WHERE created_at IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM mc), (SELECT max(month) FROM mc), INTERVAL 1 MONTH)) AS month),
series AS (SELECT cal.month, coalesce(mc.n, 0)::BIGINT AS count FROM cal LEFT JOIN mc ON mc.month = cal.month)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


DERIVE_HANDLES_SQL = f"SELECT organization, org_type, url, {_handle('url')} AS handle FROM account_registry"

FIND_EMPTY_HANDLES_SQL = _with(_CANDIDATES) + f"SELECT DISTINCT url FROM cand WHERE {_handle('url')} = ''"

FIND_DUPLICATE_HANDLES_SQL = _with(_CANDIDATES) + (
    f"SELECT {_handle('url')} AS handle, count(*) AS count FROM cand GROUP BY 1 HAVING count(*) >= 2"
)

VALIDATE_REGISTRY_SQL = _with(f"h AS (SELECT url, {_handle('url')} AS handle FROM account_registry)") + """
SELECT 'empty_handle' AS rule, (SELECT count(*) FROM (SELECT DISTINCT url FROM h WHERE handle = '')) AS violations
UNION ALL
SELECT 'duplicate_handle', (SELECT count(*) FROM (SELECT handle FROM h GROUP BY handle HAVING count(*) > 1))"""

SCREEN_REGISTRY_PROPOSALS_SQL = _with(
    _REG_HANDLES,
    f"p AS (SELECT proposal_id, submitted_at, {_handle('url')} AS handle FROM registry_proposals)",
    "j AS (SELECT p.*, EXISTS (SELECT 1 FROM reg WHERE reg.handle = p.handle) AS listed FROM p)",
) + """
SELECT proposal_id, handle,
       CASE WHEN handle = '' THEN 'empty_handle'
            WHEN listed THEN 'already_listed'
            WHEN row_number() OVER (PARTITION BY handle ORDER BY submitted_at, proposal_id) > 1 THEN 'repeated'
            ELSE 'accepted' END AS decision
FROM j"""

MERGE_REGISTRY_PROPOSALS_SQL = _with(
    "s AS (" + SCREEN_REGISTRY_PROPOSALS_SQL + ")",
) + f"""
SELECT organization, org_type, url, {_handle('url')} AS handle FROM account_registry
UNION ALL
SELECT organization, org_type, url, {_handle('url')} FROM registry_proposals
WHERE proposal_id IN (SELECT proposal_id FROM s WHERE decision = 'accepted')"""

REGISTRY_TYPE_COUNTS_SQL = "SELECT org_type, count(*) AS accounts FROM account_registry GROUP BY org_type"

REPEATED_ORGANIZATION_NAMES_SQL = f"""
SELECT organization, count(*) AS rows, list_sort(list_distinct(list({_handle('url')}))) AS handles
FROM account_registry WHERE organization IS NOT NULL GROUP BY organization HAVING count(*) >= 2"""

REGISTRY_CATALOG_MISMATCH_SQL = _with(
    _REG_HANDLES, "c AS (SELECT org AS handle, count(*) AS n FROM repo_catalog GROUP BY org)"
) + """
SELECT handle, 'registry_only' AS side, 0::BIGINT AS catalog_rows FROM reg
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.handle = reg.handle)
UNION ALL
SELECT handle, 'catalog_only', n FROM c WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.handle = c.handle)"""

LATEST_LOOKUPS_SQL = _with(_LATEST) + (
    f"SELECT handle, kind, status, {_utc('looked_up_at')} AS looked_up_at, attempts FROM latest"
)

RESOLVE_ACCOUNTS_SQL = _with(_REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg")) + "SELECT handle, kind FROM resolved"

LOOKUP_OUTCOME_SUMMARY_SQL = _with(_REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg")) + (
    "SELECT kind, count(*) AS accounts FROM resolved GROUP BY kind"
)

PLAN_REFRESH_SQL = _with(_REG_HANDLES) + (
    "SELECT handle FROM reg WHERE NOT EXISTS (SELECT 1 FROM snapshot_manifest m WHERE m.handle = reg.handle)"
)

PLAN_REFRESH_FORCED_SQL = _with(_REG_HANDLES) + "SELECT handle FROM reg"

TRUNCATE_PAGES_SQL = _with(_PAGES) + (
    f"SELECT handle, kind, page, status, {_utc('fetched_at')} AS fetched_at, body FROM kept"
)

FLATTEN_PAGES_SQL = _with(_PAGES, _RECORDS) + "SELECT * FROM recs"

NORMALIZE_REPOS_SQL = _with(_PAGES, _RECORDS, _NORMALIZED) + "SELECT * FROM norm"

QUARANTINE_BAD_PAGES_SQL = _with(_PAGES) + f"""
SELECT handle, kind, page, status, {_utc('fetched_at')} AS fetched_at, reason
FROM pb WHERE reason IN ('status', 'not_json', 'tie')"""

FAILED_LISTINGS_SQL = _with(
    _PAGES, "fb AS (SELECT *, row_number() OVER (PARTITION BY handle, kind ORDER BY page) AS rn FROM pb WHERE bad)"
) + """
SELECT handle, kind, bad_at::INTEGER AS failed_page, (bad_at - 1)::BIGINT AS kept_pages,
       CASE WHEN gap THEN NULL ELSE status END AS status
FROM fb WHERE rn = 1 AND (gap OR reason <> 'empty')"""

DEDUPE_LISTING_RECORDS_SQL = _with(_PAGES, _RECORDS) + """
SELECT handle, kind, id, count(*) AS seen, list_sort(list_distinct(list(page))) AS pages
FROM recs WHERE id IS NOT NULL GROUP BY handle, kind, id HAVING count(*) >= 2"""

PAGES_LANDING_SUMMARY_SQL = """
WITH p AS (
  SELECT *, fetched_at < max(fetched_at) OVER (PARTITION BY handle, kind, page) AS retried,
         CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS records
  FROM listing_pages)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status <> 200) AS failed, count(*) FILTER (WHERE retried) AS retried,
       sum(records)::BIGINT AS records
FROM p GROUP BY 1"""

PREFIX_REPORT_SQL = _with(_PAGES, _RECORDS) + """
SELECT name, created_at FROM recs
WHERE handle = 'quillworks' AND kind = 'user' AND starts_with(name, 'quill-')
ORDER BY page, position"""

PARSE_SNAPSHOT_SQL = f"SELECT {_SNAPSHOT_TYPED} FROM snapshot_rows"

SCOPE_TO_REGISTRY_SQL = _with(_REG_HANDLES) + (
    f"SELECT {_CATALOG_OUT} FROM repo_catalog WHERE org IN (SELECT handle FROM reg)"
)

_FRESH_FOUND = """
found AS (SELECT handle, kind FROM resolved WHERE kind IN ('org', 'user')),
fresh AS (SELECT n.* EXCLUDE (kind) FROM norm n JOIN found f ON n.org = f.handle AND n.kind = f.kind)"""

MERGE_SNAPSHOT_SQL = _with(
    _REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg"), _PAGES, _RECORDS, _NORMALIZED, _FRESH_FOUND,
    f"stored AS (SELECT {_SNAPSHOT_TYPED} FROM snapshot_rows)",
) + """
SELECT * FROM stored WHERE org NOT IN (SELECT handle FROM found)
UNION ALL SELECT * FROM fresh"""

BUILD_CATALOG_SQL = _with(
    _REG_HANDLES,
    "todo AS (SELECT handle FROM reg WHERE handle NOT IN (SELECT handle FROM snapshot_manifest))",
    _LATEST, _RESOLVE_OF.format(src="todo"), _PAGES, _RECORDS, _NORMALIZED, _FRESH_FOUND,
    f"stored AS (SELECT {_SNAPSHOT_TYPED} FROM snapshot_rows "
    "WHERE org IN (SELECT handle FROM reg) AND org IN (SELECT handle FROM snapshot_manifest))",
) + """
SELECT * FROM (SELECT * FROM stored UNION ALL SELECT * FROM fresh) ORDER BY org, name NULLS LAST"""

BUILD_CATALOG_FORCED_SQL = _with(
    _REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg"), _PAGES, _RECORDS, _NORMALIZED, _FRESH_FOUND,
) + "SELECT * FROM fresh ORDER BY org, name NULLS LAST"

REFRESH_SNAPSHOT_SQL = _with(
    _REG_HANDLES,
    "todo AS (SELECT handle FROM reg WHERE handle NOT IN (SELECT handle FROM snapshot_manifest))",
    _LATEST, _RESOLVE_OF.format(src="todo"), _PAGES, _RECORDS, _NORMALIZED, _FRESH_FOUND,
) + f"""
SELECT {_SNAPSHOT_TYPED}, true AS stored FROM snapshot_rows WHERE org NOT IN (SELECT handle FROM found)
UNION ALL SELECT *, false FROM fresh"""

WRITE_SNAPSHOT_SQL = """
SELECT m.handle, (SELECT count(*) FROM snapshot_rows r WHERE r.org = m.handle) AS rows FROM snapshot_manifest m"""

CATALOG_CHANGES_SQL = _with(
    _REG_HANDLES,
    "cmp0 AS (SELECT handle FROM reg WHERE handle IN (SELECT handle FROM snapshot_manifest))",
    _LATEST, _RESOLVE_OF.format(src="cmp0"), _PAGES, _RECORDS, _NORMALIZED, _FRESH_FOUND,
    f"stored AS (SELECT {_SNAPSHOT_TYPED} FROM snapshot_rows)",
    "b AS (SELECT org, name, max(stargazers_count) AS s, max(updated_at) AS u FROM stored "
    "WHERE name IS NOT NULL AND org IN (SELECT handle FROM found) GROUP BY ALL)",
    "a AS (SELECT org, name, max(stargazers_count) AS s, max(updated_at) AS u FROM fresh "
    "WHERE name IS NOT NULL GROUP BY ALL)",
) + """
SELECT coalesce(b.org, a.org) AS org, coalesce(b.name, a.name) AS name,
       CASE WHEN b.org IS NULL THEN 'added' WHEN a.org IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.s AS stars_before, a.s AS stars_after
FROM b FULL OUTER JOIN a ON a.org = b.org AND a.name = b.name
WHERE b.org IS NULL OR a.org IS NULL OR b.s IS DISTINCT FROM a.s OR b.u IS DISTINCT FROM a.u"""

STAR_GROWTH_BY_ORG_SQL = """
WITH s AS (SELECT org, name, max(stargazers_count) AS st FROM snapshot_rows WHERE name IS NOT NULL GROUP BY ALL),
     c AS (SELECT org, name, max(stargazers_count) AS st FROM repo_catalog WHERE name IS NOT NULL GROUP BY ALL),
     so AS (SELECT org, sum(st)::BIGINT AS stored_stars FROM s GROUP BY org),
     co AS (SELECT org, sum(st)::BIGINT AS catalog_stars FROM c GROUP BY org),
     cm AS (SELECT s.org, count(*) AS common FROM s JOIN c ON s.org = c.org AND s.name = c.name GROUP BY s.org)
SELECT so.org, stored_stars, catalog_stars, catalog_stars - stored_stars AS growth, coalesce(cm.common, 0) AS common
FROM so JOIN co ON so.org = co.org LEFT JOIN cm ON cm.org = so.org"""

SNAPSHOT_AGE_REPORT_SQL = _with(_REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg")) + """
SELECT m.handle, timezone('UTC', m.stored_at) AS stored_at,
       floor(epoch_us(TIMESTAMPTZ '2026-11-20 00:00:00+00' - m.stored_at) / 86400000000)::INTEGER AS age_days,
       (SELECT count(*) FROM snapshot_rows r WHERE r.org = m.handle) AS rows,
       m.handle IN (SELECT handle FROM reg) AS listed,
       r.kind
FROM snapshot_manifest m LEFT JOIN resolved r ON r.handle = m.handle"""

EXCLUDE_FORKS_SQL = f"SELECT {_CATALOG_OUT} FROM repo_catalog WHERE fork = false"

FILTER_NAME_PREFIX_SQL = f"SELECT {_CATALOG_OUT} FROM repo_catalog WHERE starts_with(name, 'pressdesk-')"

SORT_REPOS_SQL = f"SELECT {_CATALOG_OUT} FROM repo_catalog ORDER BY org, name NULLS LAST"

CATALOG_DUPLICATE_ROWS_SQL = """
SELECT org, name, full_name, count(*) AS copies FROM repo_catalog
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) >= 2""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "org, name, full_name, homepage, description, language, created_at, updated_at, pushed_at, fork, "
    "stargazers_count, watchers_count, forks_count, open_issues_count, license, topics",
)

CATALOG_QUALITY_CHECKS_SQL = """
SELECT 'null_name' AS rule, count(*) FILTER (WHERE name IS NULL) AS rows FROM repo_catalog
UNION ALL SELECT 'null_fork', count(*) FILTER (WHERE fork IS NULL) FROM repo_catalog
UNION ALL SELECT 'updated_before_created', count(*) FILTER (WHERE updated_at < created_at) FROM repo_catalog
UNION ALL SELECT 'pushed_before_created', count(*) FILTER (WHERE pushed_at < created_at) FROM repo_catalog
UNION ALL SELECT 'negative_count', count(*) FILTER (WHERE stargazers_count < 0 OR watchers_count < 0
                                                   OR forks_count < 0 OR open_issues_count < 0) FROM repo_catalog
UNION ALL SELECT 'empty_homepage', count(*) FILTER (WHERE homepage = '') FROM repo_catalog"""

FULL_NAME_OWNER_MISMATCH_SQL = """
SELECT org, name, full_name FROM repo_catalog
WHERE NOT coalesce(lower(split_part(full_name, '/', 1)) = org, false)
   OR NOT coalesce(CASE WHEN strpos(full_name, '/') > 0
                        THEN substr(full_name, strpos(full_name, '/') + 1) END = name, false)"""

FORK_SHARE_BY_ORG_SQL = """
SELECT org, count(*) AS rows, count(*) FILTER (WHERE fork) AS forks, count(*) FILTER (WHERE fork IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE fork IS NULL) > 0
            THEN count(*) FILTER (WHERE fork) / (count(*) - count(*) FILTER (WHERE fork IS NULL)) END AS fork_share
FROM repo_catalog GROUP BY org"""

TOPICS_TEXT_CODEC_SQL = """
SELECT full_name,
       CASE WHEN topics IS NULL THEN NULL
            ELSE '[' || array_to_string(list_transform(topics, lambda t: '''' || t || ''''), ', ') || ']' END AS topics_text,
       topics AS topics_back
FROM repo_catalog"""

PUBLISH_CATALOG_CSV_SQL = f"""
SELECT org, nullif(name, '') AS name, nullif(full_name, '') AS full_name, nullif(homepage, '') AS homepage,
       nullif(description, '') AS description, nullif(language, '') AS language,
       {_utc('created_at')} AS created_at, {_utc('updated_at')} AS updated_at, {_utc('pushed_at')} AS pushed_at,
       fork, stargazers_count, watchers_count, forks_count, open_issues_count, nullif(license, '') AS license, topics
FROM repo_catalog"""

ORG_REPORT_SQL = _with(_ORG_REPORT) + (
    f"SELECT org, repo_count, stargazers_count, {_utc('latest_update')} AS latest_update FROM rep ORDER BY org"
)

PUBLISH_ORG_REPORT_CSV_SQL = _with(_ORG_REPORT) + """
SELECT org, CAST(repo_count AS VARCHAR) AS repo_count, CAST(stargazers_count AS VARCHAR) AS stargazers_count,
       strftime(timezone('UTC', latest_update), '%Y-%m-%d %H:%M:%S') || '+00:00' AS latest_update
FROM rep"""

NEW_REPOS_BY_MONTH_SQL = _with(_SERIES) + (
    "SELECT strftime(month, '%Y-%m') AS created_at, count FROM series ORDER BY created_at"
)

SUMMARIZE_ORGS_SQL = f"""
SELECT org, count(name) AS repo_count, coalesce(sum(stargazers_count), 0)::BIGINT AS stargazers_count,
       {_utc('max(updated_at)')} AS latest_update
FROM repo_catalog GROUP BY org"""

COUNT_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, count(*) AS count
FROM repo_catalog WHERE created_at IS NOT NULL GROUP BY 1"""

NEW_REPOS_BY_MONTH_PER_ORG_SQL = """
WITH om AS (SELECT org, date_trunc('month', timezone('UTC', created_at)) AS month, count(*) AS n
            FROM repo_catalog WHERE created_at IS NOT NULL GROUP BY ALL),
     span AS (SELECT org, min(month) AS lo, max(month) AS hi FROM om GROUP BY org),
     cal AS (SELECT org, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM span)
SELECT cal.org, strftime(cal.month, '%Y-%m') AS month, coalesce(om.n, 0)::BIGINT AS count
FROM cal LEFT JOIN om ON om.org = cal.org AND om.month = cal.month"""

CUMULATIVE_REPOS_BY_MONTH_SQL = _with(_SERIES) + """
SELECT strftime(month, '%Y-%m') AS month, count, sum(count) OVER (ORDER BY month)::BIGINT AS total FROM series"""

ROLLING_12_MONTH_NEW_REPOS_SQL = _with(_SERIES) + """
SELECT strftime(s.month, '%Y-%m') AS month, s.count,
       (SELECT sum(t.count) FROM series t WHERE t.month > s.month - INTERVAL 12 MONTH AND t.month <= s.month)::BIGINT
         AS trailing_12
FROM series s"""

MONTHLY_ACTIVE_ACCOUNTS_SQL = _with(
    _SERIES,
    "om AS (SELECT DISTINCT org, date_trunc('month', timezone('UTC', created_at)) AS month "
    "FROM repo_catalog WHERE created_at IS NOT NULL)",
    "fm AS (SELECT org, min(month) AS month FROM om GROUP BY org)",
) + """
SELECT strftime(s.month, '%Y-%m') AS month,
       (SELECT count(*) FROM om WHERE om.month = s.month) AS accounts,
       (SELECT count(*) FROM fm WHERE fm.month = s.month) AS first_time
FROM series s"""

ACCOUNT_COHORTS_SQL = """
WITH d AS (SELECT org, year(timezone('UTC', created_at)) AS year FROM repo_catalog WHERE created_at IS NOT NULL),
     c AS (SELECT org, min(year) AS cohort FROM d GROUP BY org),
     last AS (SELECT max(year) AS y FROM d),
     grid AS (SELECT DISTINCT cohort, unnest(generate_series(cohort, (SELECT y FROM last))) AS year FROM c),
     sizes AS (SELECT cohort, count(*) AS accounts FROM c GROUP BY cohort),
     act AS (SELECT c.cohort, d.year, count(DISTINCT d.org) AS active, count(*) AS repos
             FROM d JOIN c ON c.org = d.org GROUP BY ALL)
SELECT g.cohort::INTEGER AS cohort, g.year::INTEGER AS year, s.accounts,
       coalesce(a.active, 0)::BIGINT AS active, coalesce(a.repos, 0)::BIGINT AS repos
FROM grid g JOIN sizes s ON s.cohort = g.cohort LEFT JOIN act a ON a.cohort = g.cohort AND a.year = g.year"""

ORG_REPORT_BY_TYPE_SQL = _with(_ORG_REPORT, _TYPES) + f"""
SELECT t.org_type, count(*) AS accounts, coalesce(sum(repo_count), 0)::BIGINT AS repos,
       coalesce(sum(stargazers_count), 0)::BIGINT AS stars, {_utc('max(latest_update)')} AS latest_update
FROM rep LEFT JOIN types t ON t.handle = rep.org GROUP BY t.org_type"""

TOP_STARRED_REPOS_PER_ORG_SQL = """
WITH d AS (SELECT DISTINCT * FROM repo_catalog WHERE fork = false AND name IS NOT NULL),
     r AS (SELECT org, row_number() OVER (PARTITION BY org ORDER BY stargazers_count DESC, name, full_name) AS rank,
                  name, full_name, stargazers_count FROM d)
SELECT org, rank::INTEGER AS rank, name, full_name, stargazers_count FROM r WHERE rank <= 5"""

TOP_ACCOUNTS_BY_STARS_SQL = _with(_ORG_REPORT) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY stargazers_count DESC, org)::INTEGER AS rank, org, stargazers_count, repo_count
  FROM rep) WHERE rank <= 25"""

LANGUAGE_SHARE_BY_YEAR_SQL = """
WITH y AS (SELECT year(timezone('UTC', created_at))::INTEGER AS year, language, count(*) AS repos
           FROM repo_catalog WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT year, language, repos, repos / sum(repos) OVER (PARTITION BY year) AS share FROM y"""

LICENSE_DISTRIBUTION_SQL = """
SELECT license, count(*) AS repos, count(DISTINCT org) AS accounts FROM repo_catalog WHERE fork = false GROUP BY license"""

TOPIC_COUNTS_SQL = """
WITH t AS (SELECT org, unnest(list_distinct(topics)) AS topic FROM repo_catalog)
SELECT topic, count(*) AS repos, count(DISTINCT org) AS accounts FROM t GROUP BY topic"""

STALE_ACCOUNTS_SQL = _with(_ORG_REPORT, _REG_HANDLES) + f"""
SELECT org, repo_count, {_utc('latest_update')} AS latest_update, org IN (SELECT handle FROM reg) AS listed
FROM rep WHERE latest_update IS NULL OR latest_update < TIMESTAMPTZ '2024-10-15 00:00:00+00'"""

DORMANT_REPOS_BY_ORG_SQL = """
SELECT org, count(*) AS repos,
       count(*) FILTER (WHERE pushed_at IS NULL OR pushed_at < TIMESTAMPTZ '2026-10-15 06:00:00+00' - INTERVAL 730 DAY)
         AS dormant,
       count(*) FILTER (WHERE pushed_at IS NULL OR pushed_at < TIMESTAMPTZ '2026-10-15 06:00:00+00' - INTERVAL 730 DAY)
         / count(*) AS dormant_share
FROM repo_catalog WHERE fork = false GROUP BY org"""

STAR_RANK_WITHIN_ORG_SQL = """
WITH d AS (SELECT DISTINCT * FROM repo_catalog WHERE fork = false)
SELECT org, name, full_name, stargazers_count,
       rank() OVER (PARTITION BY org ORDER BY stargazers_count DESC) AS star_rank,
       CASE WHEN sum(stargazers_count) OVER (PARTITION BY org) <> 0
            THEN stargazers_count / sum(stargazers_count) OVER (PARTITION BY org) END AS star_share
FROM d"""

NAME_FAMILY_COUNTS_SQL = f"""
SELECT org, lower(regexp_extract(name, '^[^-_]*')) AS family, count(*) AS repos,
       {_utc('min(created_at)')} AS first_created
FROM repo_catalog WHERE name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

HOMEPAGE_DOMAINS_SQL = """
WITH h AS (SELECT org, CASE WHEN strpos(homepage, '://') > 0 THEN substr(homepage, strpos(homepage, '://') + 3)
                            ELSE homepage END AS rest
           FROM repo_catalog WHERE homepage IS NOT NULL AND trim(homepage) <> '')
SELECT lower(regexp_extract(rest, '^[^/?#:]*')) AS host, count(*) AS repos, count(DISTINCT org) AS accounts
FROM h GROUP BY 1"""

DESCRIPTION_KEYWORD_SEARCH_SQL = """
SELECT org, name, full_name FROM repo_catalog
WHERE list_contains(list_transform(regexp_extract_all(description, '[\\pL\\p{Nd}]+'), lambda w: lower(w)), 'county')"""

FIRST_REPO_PER_ORG_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY org ORDER BY created_at, name NULLS LAST, full_name, fork) AS rn
           FROM repo_catalog WHERE created_at IS NOT NULL)
SELECT org, name, full_name, {_utc('created_at')} AS created_at, fork FROM r WHERE rn = 1"""

LANGUAGE_BY_ORG_TYPE_SQL = _with(_TYPES) + """
SELECT t.org_type, c.language, count(*) AS repos
FROM repo_catalog c LEFT JOIN types t ON t.handle = c.org WHERE c.fork = false GROUP BY 1, 2"""

EXACT_ACTIVE_ACCOUNTS_BY_MONTH_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, count(DISTINCT org) AS accounts_estimate
FROM repo_catalog WHERE created_at IS NOT NULL GROUP BY 1"""

EXACT_DISTINCT_REPOS_PER_ORG_SQL = """
SELECT org, count(DISTINCT full_name) AS repos_estimate FROM repo_catalog GROUP BY org"""

APPROX_TOP_NAME_WORDS_SQL = """
WITH w AS (SELECT unnest(string_split_regex(lower(name), '[-_.]')) AS word FROM repo_catalog WHERE name IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word ORDER BY count DESC, word LIMIT 20"""

EXACT_STAR_QUANTILES_BY_TYPE_SQL = _with(_TYPES) + """
SELECT t.org_type, count(*) AS rows,
       quantile_disc(c.stargazers_count, 0.5) AS p50, quantile_disc(c.stargazers_count, 0.9) AS p90
FROM repo_catalog c LEFT JOIN types t ON t.handle = c.org
WHERE c.fork = false AND c.stargazers_count IS NOT NULL GROUP BY 1"""

WRITE_PREFIX_REPORT_CSV_SQL = PREFIX_REPORT_SQL


STREAM_LISTING_INGEST_SQL = _with(_PAGES, _RECORDS) + f"""
SELECT kind, page, position, handle AS org, name, full_name, homepage, description, language,
       {_parse('created_at')} AS created_at, {_parse('updated_at')} AS updated_at, {_parse('pushed_at')} AS pushed_at,
       fork, stargazers_count, watchers_count, forks_count, open_issues_count, license_name AS license, topics
FROM recs"""

STREAM_NEW_REPOS_BY_MONTH_SQL = _with(_PAGES, _RECORDS, f"d AS (SELECT handle, id, {_parse('created_at')} AS c FROM recs)") + """
SELECT strftime(c, '%Y-%m') AS month, count(DISTINCT (handle, id)) FILTER (WHERE id IS NOT NULL) AS repos
FROM d WHERE c IS NOT NULL GROUP BY 1"""

STREAM_ORG_REPORT_SQL = _with(
    _PAGES,
    _RECORDS,
    f"""r AS (
  SELECT recs.handle, recs.id, recs.name, recs.fork, recs.stargazers_count, {_parse('recs.updated_at')} AS updated_at,
         row_number() OVER (PARTITION BY recs.handle, recs.id
                            ORDER BY k.fetched_at DESC, recs.stargazers_count DESC NULLS LAST, recs.name DESC NULLS LAST,
                                     recs.fork DESC NULLS LAST, {_parse('recs.updated_at')} DESC NULLS LAST) AS rn
  FROM recs JOIN kept k ON k.handle = recs.handle AND k.kind = recs.kind AND k.page = recs.page)""",
) + """
SELECT handle AS org, count(name) AS repo_count, coalesce(sum(stargazers_count), 0)::BIGINT AS stargazers_count,
       max(updated_at) AS latest_update
FROM r WHERE rn = 1 AND fork = false GROUP BY handle"""

STREAM_FAILED_LISTING_ALERTS_SQL = FAILED_LISTINGS_SQL

STREAM_LOOKUP_RESOLUTION_SQL = _with(
    _LATEST,
    "h AS (SELECT handle, max(looked_up_at) AS resolved_at FROM account_lookups GROUP BY handle)",
    _RESOLVE_OF.format(src="h"),
) + f"SELECT r.handle, r.kind, {_utc('h.resolved_at')} AS resolved_at FROM resolved r JOIN h ON h.handle = r.handle"


LISTING_COVERAGE_SQL = _with(
    _REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg"), _PAGES,
    "fb AS (SELECT *, row_number() OVER (PARTITION BY handle, kind ORDER BY page) AS rn FROM pb WHERE bad)",
    "failed AS (SELECT handle, kind FROM fb WHERE rn = 1 AND (gap OR reason <> 'empty'))",
    "kc AS (SELECT k.handle, k.kind, count(*) AS pages_kept, sum(json_array_length(k.body))::BIGINT AS records "
    "FROM kept k GROUP BY ALL)",
) + """
SELECT r.handle, r.kind, r.handle IN (SELECT handle FROM snapshot_manifest) AS stored,
       CASE WHEN r.kind IN ('org', 'user') THEN coalesce(kc.pages_kept, 0) END::BIGINT AS pages_kept,
       CASE WHEN r.kind IN ('org', 'user') THEN coalesce(kc.records, 0) END::BIGINT AS records,
       CASE WHEN r.kind NOT IN ('org', 'user') THEN NULL
            WHEN NOT EXISTS (SELECT 1 FROM pd WHERE pd.handle = r.handle AND pd.kind = r.kind) THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM failed f WHERE f.handle = r.handle AND f.kind = r.kind) THEN 'failed'
            ELSE 'complete' END AS listing_end
FROM resolved r LEFT JOIN kc ON kc.handle = r.handle AND kc.kind = r.kind"""


NEW_REPO_FEED_SQL = f"""
SELECT org, name, full_name, description, language, {_utc('created_at')} AS created_at FROM repo_catalog
WHERE fork = false AND created_at > (SELECT max(created_at) FROM repo_catalog) - INTERVAL 30 DAY
ORDER BY created_at DESC, org, name"""


REGISTRY_URL_VARIANTS_SQL = f"""
WITH u AS (
  SELECT organization, url, regexp_replace(url, '{_STRIP}', '', 'g') AS t FROM account_registry),
p AS (
  SELECT *, strpos(t, '://') > 0 AS has_scheme,
         CASE WHEN strpos(t, '://') > 0 THEN lower(split_part(t, '://', 1)) END AS scheme,
         CASE WHEN strpos(t, '://') > 0 THEN substr(t, strpos(t, '://') + 3) ELSE t END AS rest
  FROM u),
a AS (
  SELECT *, regexp_replace(rest, '(?s)[?#].*$', '') AS address FROM p),
s AS (
  SELECT *, split_part(address, '/', 1) AS host,
         list_filter(string_split(address, '/')[2:], lambda x: x <> '') AS path FROM a),
q AS (
  SELECT *, path[len(path)] AS account FROM s),
r AS (
  SELECT organization, url, {_handle('url')} AS handle,
         CASE WHEN host <> '' THEN 'https://' || regexp_replace(lower(host), '^www[.]', '') || '/' || lower(account) END
           AS canonical_url,
         list_filter([
           CASE WHEN url IS NULL THEN 'missing' END,
           CASE WHEN url <> t THEN 'outer_space' END,
           CASE WHEN NOT has_scheme THEN 'no_scheme' END,
           CASE WHEN scheme = 'http' THEN 'http' END,
           CASE WHEN scheme NOT IN ('http', 'https') THEN 'other_scheme' END,
           CASE WHEN starts_with(lower(host), 'www.') THEN 'www' END,
           CASE WHEN host <> lower(host) THEN 'host_case' END,
           CASE WHEN account <> lower(account) THEN 'handle_case' END,
           CASE WHEN ends_with(address, '/') THEN 'trailing_slash' END,
           CASE WHEN address <> rest THEN 'query' END,
           CASE WHEN len(path) > 1 THEN 'extra_path' END,
           CASE WHEN url IS NOT NULL AND account IS NULL THEN 'no_account' END], lambda x: x IS NOT NULL) AS issues
  FROM q)
SELECT * FROM r WHERE len(issues) > 0"""


REFRESH_AND_REPORT_SQL = f"""
SELECT org, count(name) AS repo_count, CAST(coalesce(sum(stargazers_count), 0) AS BIGINT) AS stargazers_count,
       max(updated_at) AS latest_update
FROM ({BUILD_CATALOG_SQL}) WHERE fork = false GROUP BY org ORDER BY org"""

CHECK_CATALOG_RELEASE_SQL = f"""
WITH names AS (
  SELECT org, name, bool_or(side = 'was') AS was, bool_or(side = 'now') AS now
  FROM (SELECT org, name, 'was' AS side FROM repo_catalog
        UNION ALL SELECT org, name, 'now' FROM ({BUILD_CATALOG_SQL})) GROUP BY org, name),
accounts AS (
  SELECT org, org IN (SELECT {_handle('url')} FROM account_registry) AS listed,
         count(*) FILTER (name IS NOT NULL AND was) AS published_repos, count(*) FILTER (name IS NOT NULL AND now) AS built_repos,
         count(*) FILTER (name IS NOT NULL AND was AND NOT now) AS missing, count(*) FILTER (name IS NOT NULL AND now AND NOT was) AS added
  FROM names GROUP BY org)
SELECT *, listed AND published_repos > 0 AND built_repos = 0 AS lost FROM accounts"""

COMPACT_SNAPSHOT_STORE_SQL = """
SELECT r.layer_id, r.org, r.name, r.full_name, r.homepage, r.description, r.language, r.created_at, r.updated_at, r.pushed_at,
       r.fork, r.stargazers_count, r.watchers_count, r.forks_count, r.open_issues_count, r.license, r.topics
FROM store_layer_rows r
JOIN (SELECT handle, arg_max(layer_id, (stored_at, layer_id)) AS layer_id FROM store_layers GROUP BY handle) n
  ON r.org = n.handle AND r.layer_id = n.layer_id"""

_STORE_ENTRIES = """
entries AS (
  SELECT *, lag(layer_id) OVER by_time AS previous_layer, row_number() OVER by_time AS place
  FROM (SELECT handle, layer_id, max(stored_at) AS stored_at FROM store_layers GROUP BY ALL)
  WINDOW by_time AS (PARTITION BY handle ORDER BY stored_at, layer_id))"""

STORE_LAYER_HISTORY_SQL = _with(_STORE_ENTRIES) + f""",
names AS (
  SELECT org AS handle, layer_id, name, max(stargazers_count) AS stars, max({_parse('updated_at')}) AS updated
  FROM store_layer_rows WHERE name IS NOT NULL GROUP BY ALL),
sizes AS (SELECT org AS handle, layer_id, count(*) AS n FROM store_layer_rows GROUP BY ALL),
new AS (
  SELECT e.handle, e.layer_id, count(*) FILTER (p.name IS NULL) AS added,
         count(*) FILTER (p.name IS NOT NULL AND (n.stars, n.updated) IS DISTINCT FROM (p.stars, p.updated)) AS changed
  FROM entries e JOIN names n USING (handle, layer_id)
  LEFT JOIN names p ON p.handle = e.handle AND p.layer_id = e.previous_layer AND p.name = n.name GROUP BY ALL),
gone AS (
  SELECT e.handle, e.layer_id, count(*) AS removed
  FROM entries e JOIN names p ON p.handle = e.handle AND p.layer_id = e.previous_layer
  WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.handle = e.handle AND n.layer_id = e.layer_id AND n.name = p.name) GROUP BY ALL)
SELECT handle, layer_id, {_utc('stored_at')} AS stored_at, previous_layer, coalesce(n, 0) AS rows,
       coalesce(added, 0) AS added, coalesce(removed, 0) AS removed, coalesce(changed, 0) AS changed
FROM entries LEFT JOIN sizes USING (handle, layer_id) LEFT JOIN new USING (handle, layer_id) LEFT JOIN gone USING (handle, layer_id)"""

TRACE_RENAMED_REPOS_SQL = _with(_STORE_ENTRIES) + f""",
held AS (
  SELECT r.org AS handle, {_parse('r.created_at')} AS created_at, e.place, e.layer_id, min(r.name) AS name, count(DISTINCT r.name) AS names
  FROM store_layer_rows r JOIN entries e ON e.handle = r.org AND e.layer_id = r.layer_id GROUP BY ALL),
clear AS (
  SELECT * FROM held WHERE created_at IS NOT NULL
  QUALIFY max(names) OVER (PARTITION BY handle, created_at) = 1),
followed AS (
  SELECT *, lag(name) OVER (PARTITION BY handle, created_at ORDER BY place) AS old_name,
         arg_max(name, place) OVER (PARTITION BY handle, created_at) AS current_name
  FROM clear)
SELECT handle, created_at, layer_id, old_name, name AS new_name, current_name FROM followed WHERE old_name <> name"""

BUILD_SEARCH_INDEX_SQL = r"""
WITH texts AS (
  SELECT full_name, name AS text, 'name' AS place FROM repo_catalog
  UNION ALL SELECT full_name, description, 'description' FROM repo_catalog
  UNION ALL SELECT full_name, unnest(topics), 'topics' FROM repo_catalog),
words AS (SELECT full_name, place, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word FROM texts),
entries AS (
  SELECT word, full_name, bool_or(place = 'name') AS in_name, bool_or(place = 'description') AS in_description,
         bool_or(place = 'topics') AS in_topics
  FROM words GROUP BY ALL)
SELECT *, ln((SELECT count(DISTINCT full_name) FROM repo_catalog) / count(*) OVER (PARTITION BY word)) AS rarity FROM entries"""


PLAN_NEXT_CALLS_SQL = _with(
    f"wanted AS (SELECT DISTINCT handle FROM ({MERGE_REGISTRY_PROPOSALS_SQL}) "
    "WHERE handle <> '' AND handle NOT IN (SELECT handle FROM snapshot_manifest))",
    _LATEST, _RESOLVE_OF.format(src="wanted"), _PAGES,
) + """,
good AS (SELECT handle, kind, page, reason FROM pv WHERE page >= 1 AND (reason IS NULL OR reason = 'empty')),
ends AS (
  SELECT handle, kind, coalesce((SELECT min(page) FROM good g WHERE g.handle = r.handle AND g.kind = r.kind AND reason = 'empty'),
                                (SELECT max(page) FROM pv WHERE pv.handle = r.handle AND pv.kind = r.kind AND page >= 1), 1) AS last
  FROM resolved r WHERE kind IN ('org', 'user')),
due AS (SELECT handle, kind, unnest(range(1, last + 1))::INTEGER AS page FROM ends)
SELECT * FROM due WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.handle = due.handle AND g.kind = due.kind AND g.page = due.page)
UNION ALL
SELECT w.handle, CASE WHEN o.status = 404 THEN 'user' ELSE 'org' END, NULL
FROM wanted w
LEFT JOIN latest o ON o.handle = w.handle AND o.kind = 'org'
LEFT JOIN latest u ON u.handle = w.handle AND u.kind = 'user'
WHERE coalesce(o.status, 0) NOT IN (200, 404) OR (o.status = 404 AND coalesce(u.status, 0) NOT IN (200, 404))"""

BUILD_REPOSITORY_HISTORY_SQL = f"""
WITH seen AS (
  SELECT handle, layer_id, max(stored_at) AS stored_at, 0 AS snapshot FROM store_layers GROUP BY ALL
  UNION ALL SELECT handle, NULL, stored_at, 1 FROM snapshot_manifest),
observed AS (
  SELECT *, row_number() OVER (PARTITION BY handle ORDER BY stored_at) AS place,
         lead(stored_at) OVER (PARTITION BY handle ORDER BY stored_at) AS next_stored_at
  FROM (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY handle, stored_at ORDER BY snapshot DESC, layer_id DESC) = 1)),
held AS (
  SELECT DISTINCT {_SNAPSHOT_TYPED}, place, stored_at, next_stored_at
  FROM (SELECT o.place, o.stored_at, o.next_stored_at, r.* EXCLUDE (layer_id)
        FROM observed o JOIN store_layer_rows r ON r.org = o.handle AND r.layer_id = o.layer_id
        UNION ALL SELECT o.place, o.stored_at, o.next_stored_at, r.*
        FROM observed o JOIN snapshot_rows r ON r.org = o.handle WHERE o.snapshot = 1)),
islands AS (
  SELECT *, place - row_number() OVER (PARTITION BY {", ".join(CATALOG_COLUMNS)} ORDER BY place) AS island FROM held)
SELECT {", ".join(CATALOG_COLUMNS)}, {_utc('min(stored_at)')} AS valid_from, {_utc('arg_max_null(next_stored_at, place)')} AS valid_to
FROM islands GROUP BY {", ".join(CATALOG_COLUMNS)}, island"""

_PARENTS = """
parents AS (
  SELECT full_name, parent_full_name AS parent FROM fork_parents
  QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC, parent_full_name DESC NULLS LAST) = 1),
linked AS (SELECT * FROM parents WHERE parent IS NOT NULL)"""

TRACE_FORK_ORIGINS_SQL = """WITH RECURSIVE""" + _PARENTS + """,
back AS (
  SELECT parent AS origin, full_name, 1 AS steps FROM linked WHERE parent NOT IN (SELECT full_name FROM linked)
  UNION ALL SELECT b.origin, l.full_name, b.steps + 1 FROM back b JOIN linked l ON l.parent = b.full_name)
SELECT origin, count(DISTINCT full_name) AS forks, count(DISTINCT org) AS accounts, max(steps) AS depth,
       origin IN (SELECT full_name FROM repo_catalog) AS in_catalog
FROM back JOIN repo_catalog USING (full_name) GROUP BY origin"""

SUGGEST_REGISTRY_ACCOUNTS_SQL = _with(_REG_HANDLES, _PARENTS) + """
SELECT lower(split_part(parent, '/', 1)) AS handle, count(DISTINCT org) AS accounts, count(DISTINCT parent) AS projects,
       count(DISTINCT full_name) AS forks
FROM linked JOIN repo_catalog USING (full_name)
WHERE org IN (SELECT handle FROM reg) AND lower(split_part(parent, '/', 1)) NOT IN (SELECT handle FROM reg)
GROUP BY 1"""


STREAM_CATALOG_SQL = _with(
    _REG_HANDLES, _LATEST, _RESOLVE_OF.format(src="reg"), _PAGES, _RECORDS, _NORMALIZED,
    "first_bad AS (SELECT handle, kind, arg_min(gap OR reason <> 'empty', page) AS failed FROM pb WHERE bad GROUP BY ALL)",
    "complete AS (SELECT DISTINCT handle, kind FROM pb EXCEPT SELECT handle, kind FROM first_bad WHERE failed)",
    "fresh AS (SELECT handle, kind FROM resolved WHERE (handle, kind) IN (SELECT (handle, kind) FROM complete))",
) + f"""
SELECT 'fresh' AS source, {", ".join(CATALOG_COLUMNS)} FROM norm WHERE (org, kind) IN (SELECT (handle, kind) FROM fresh)
UNION ALL
SELECT 'stored', {_SNAPSHOT_TYPED} FROM snapshot_rows
WHERE org IN (SELECT handle FROM resolved WHERE kind <> 'unknown') AND org NOT IN (SELECT handle FROM fresh)
  AND org IN (SELECT handle FROM snapshot_manifest)"""


SHARED_REPO_NAME_COMPONENTS_SQL = """
WITH RECURSIVE held AS (SELECT org, name, bool_or(fork) AS fork FROM repo_catalog WHERE name IS NOT NULL AND fork IS NOT NULL GROUP BY ALL),
links AS (
  SELECT a.org AS a, b.org AS b FROM held a JOIN held b ON a.name = b.name AND a.org <> b.org AND (a.fork OR b.fork)
  GROUP BY ALL HAVING count(*) >= 2),
reached AS (
  SELECT DISTINCT org, org AS other FROM repo_catalog
  UNION SELECT r.org, l.b FROM reached r JOIN links l ON l.a = r.other),
groups AS (SELECT org, min(other) AS component FROM reached GROUP BY org)
SELECT org, component, count(*) OVER (PARTITION BY component) AS size FROM groups"""


def sql_for(name: str) -> str | None:
    """The reference SQL of a job, by job name, or None when there is none."""
    return globals().get(f"{name.upper()}_SQL")
