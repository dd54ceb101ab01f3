"""Reference SQL for page-scan and table-rule jobs (DuckDB), over the landed tables as views."""

from repolith.plans import feed_sql

# Per landed page request: any successful attempt (2xx, JSON body, attempt 1..3), the earliest
# successful response of the lowest successful attempt, and the number of attempt values landed.
PAGED_SCAN_RETRY_SQL = """
WITH r AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299 AND json_valid(body) AND attempt BETWEEN 1 AND 3, false) AS ok
  FROM api_pages)
SELECT run_id, page, bool_or(ok) AS ok,
       (min({'a': attempt, 't': received_at, 'id': response_id}) FILTER (WHERE ok)).id AS response_id,
       CAST(count(DISTINCT attempt) AS INTEGER) AS attempts
FROM r GROUP BY run_id, page
"""

# Record elements of every successful body by envelope; compare ``record`` as parsed JSON.
ENVELOPE_UNNEST_SQL = """
WITH ok AS (
  SELECT response_id, CAST(body AS JSON) AS j FROM api_pages
  WHERE status BETWEEN 200 AND 299 AND json_valid(body)),
lists AS (
  SELECT response_id,
         CASE WHEN json_type(j) = 'ARRAY' THEN j
              WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.items')
                THEN CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items') END
              WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data')
         END AS recs
  FROM ok),
positions AS (
  SELECT response_id, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS pos
  FROM lists WHERE recs IS NOT NULL)
SELECT response_id, CAST(pos AS INTEGER) AS pos, CAST(json_extract(recs, '$[' || pos || ']') AS VARCHAR) AS record
FROM positions
"""

# Stored rows breaking the table rules, with the sorted names of the broken rules.
CONFORM_TABLE_SQL = """
SELECT id, violations FROM (
  SELECT id, list_sort(list_distinct([
      CASE WHEN name IS NULL THEN 'name_required' END,
      CASE WHEN full_name IS NULL THEN 'full_name_required' END,
      CASE WHEN length(name) > 255 THEN 'name_length' END,
      CASE WHEN length(full_name) > 512 THEN 'full_name_length' END,
      CASE WHEN length(language) > 100 THEN 'language_length' END,
      CASE WHEN length(html_url) > 512 THEN 'html_url_length' END])) AS violations
  FROM repo_snapshot)
WHERE len(violations) > 0
"""

_ELEMENTS = ENVELOPE_UNNEST_SQL.strip()

# The paging client's stop rule over the responses in force: first missing page, first failed or
# empty page, and page 10 on search endpoints; a run that stops at a failed page yields nothing.
SCAN_CTE = f"""
r AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299 AND json_valid(body) AND attempt BETWEEN 1 AND 3, false) AS ok
  FROM api_pages),
inforce AS (
  SELECT run_id, page, max(endpoint) AS endpoint, bool_or(ok) AS ok,
         (min({{'a': attempt, 't': received_at, 'id': response_id}}) FILTER (WHERE ok)).id AS response_id,
         (min({{'a': attempt, 't': received_at, 'id': response_id}}) FILTER (WHERE ok)).t AS received_at
  FROM r WHERE page >= 1 GROUP BY run_id, page),
elements AS ({_ELEMENTS.replace("WITH ok AS", "WITH ok_bodies AS").replace("FROM ok)", "FROM ok_bodies)")}),
counts AS (SELECT response_id, count(*) AS n FROM elements GROUP BY response_id),
status AS (
  SELECT i.*, CASE WHEN i.ok THEN coalesce(c.n, 0) ELSE 0 END AS n_records
  FROM inforce i LEFT JOIN counts c ON c.response_id = i.response_id),
starts AS (SELECT run_id, page FROM status UNION SELECT DISTINCT run_id, 0 FROM status),
missing AS (
  SELECT s.run_id, min(s.page + 1) AS first_missing FROM starts s
  WHERE NOT EXISTS (SELECT 1 FROM status t WHERE t.run_id = s.run_id AND t.page = s.page + 1)
  GROUP BY s.run_id),
bad AS (SELECT run_id, min(page) AS first_bad FROM status WHERE NOT ok OR n_records = 0 GROUP BY run_id),
runs AS (
  SELECT s.run_id, max(s.endpoint) AS endpoint, any_value(m.first_missing) AS first_missing,
         any_value(b.first_bad) AS first_bad
  FROM status s LEFT JOIN missing m ON m.run_id = s.run_id LEFT JOIN bad b ON b.run_id = s.run_id
  GROUP BY s.run_id),
stops AS (
  SELECT runs.*, least(coalesce(first_missing, 1000000000), coalesce(first_bad, 1000000000),
                       CASE WHEN contains(endpoint, 'search') THEN 11 ELSE 1000000000 END) AS stop_page
  FROM runs),
outcomes AS (
  SELECT st.run_id, st.endpoint, st.stop_page,
         CASE WHEN contains(st.endpoint, 'search') AND st.stop_page = 11 THEN 'page_cap'
              WHEN st.stop_page = st.first_bad THEN CASE WHEN p.ok THEN 'empty_page' ELSE 'failed' END
              ELSE 'missing_page' END AS outcome
  FROM stops st LEFT JOIN status p ON p.run_id = st.run_id AND p.page = st.stop_page),
used AS (
  SELECT s.* FROM status s JOIN outcomes o ON o.run_id = s.run_id
  WHERE s.page < o.stop_page AND o.outcome <> 'failed'),
scanned AS (
  SELECT u.run_id, u.page, e.pos, u.received_at, e.record
  FROM used u JOIN elements e ON e.response_id = u.response_id)"""

SCAN_RUN_SUMMARY_SQL = f"""
WITH {SCAN_CTE}
SELECT o.run_id, o.endpoint, CAST(coalesce(count(u.page), 0) AS INTEGER) AS pages_used,
       CAST(coalesce(sum(u.n_records), 0) AS BIGINT) AS records, o.outcome
FROM outcomes o LEFT JOIN used u ON u.run_id = o.run_id
GROUP BY o.run_id, o.endpoint, o.outcome
"""

PAGED_API_SCAN_SQL = f"WITH {SCAN_CTE} SELECT run_id, page, pos, record FROM scanned"

_PAGES_VALIDATED = feed_sql.validated_cte("SELECT run_id, page, pos, received_at, record FROM scanned",
                                          "run_id, page, pos, received_at")

PAGES_TO_VALID_RECORDS_SQL = f"""
WITH {SCAN_CTE}, {_PAGES_VALIDATED}
SELECT run_id, page, pos, received_at, {", ".join(f"v_{f} AS {f}" for f in feed_sql.FIELDS)}
FROM validated WHERE len(errors) = 0
"""

SCAN_INGEST_METRICS_SQL = f"""
WITH {SCAN_CTE}, {_PAGES_VALIDATED}
SELECT CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE len(errors) > 0) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS loaded
FROM validated
"""

_REPOS_BOOKMARK = (r"""(SELECT TRY_CAST(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                   ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ)
          FROM watermarks WHERE source_key = 'repos_updated_at'
            AND regexp_full_match(trim(value), '""" + feed_sql._ISO + "'))")


def _page_ingest(incremental: bool) -> str:
    keep = f"WHERE {_REPOS_BOOKMARK} IS NULL OR updated_at >= {_REPOS_BOOKMARK}" if incremental else ""
    cols = ", ".join(feed_sql.FIELDS[1:])
    return f"""
WITH {SCAN_CTE}, {_PAGES_VALIDATED},
valid AS (SELECT run_id, page, pos, received_at, {", ".join(f"v_{f} AS {f}" for f in feed_sql.FIELDS)}
          FROM validated WHERE len(errors) = 0),
loaded AS (SELECT * FROM valid {keep}),
latest AS (SELECT * FROM loaded
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, pos DESC, run_id DESC) = 1)
SELECT id, {cols} FROM latest
UNION ALL
SELECT s.* FROM repo_snapshot s WHERE s.id NOT IN (SELECT id FROM latest)
"""


# Candidate tables of the nightly page ingest: valid scanned records (since the bookmark, or all),
# last arrival per id by response time, position and run, merged into the stored table.
INGEST_RUN_SQL = _page_ingest(incremental=True)
INGEST_FULL_REFRESH_SQL = _page_ingest(incremental=False)

# Scanned records failing the record rules, with the fields at fault; compare record as parsed JSON.
PAGES_REJECTS_SQL = f"""
WITH {SCAN_CTE}, {_PAGES_VALIDATED}
SELECT run_id, page, pos,
       CASE WHEN is_object AND json_type(j, '$.id') IS NOT NULL AND json_type(j, '$.id') <> 'NULL'
            THEN CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id')
                      ELSE CAST(json_extract(j, '$.id') AS VARCHAR) END END AS id,
       errors, record
FROM validated WHERE len(errors) > 0
"""
