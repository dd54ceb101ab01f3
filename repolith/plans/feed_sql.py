"""Reference SQL for the feed jobs (DuckDB), over the landed tables as views.

The record rules are restated in SQL with DuckDB's JSON functions, so the
Spark compiler is checked against an engine with its own JSON parser:
members by JSON type, integers (JSON integer, zero-fraction number, integer
text optionally ending in '.' and zeros, boolean), ISO 8601 or epoch times,
Unicode stripping, the 500-character description cut and length limits.
"""

from repolith.functions.text import UNICODE_WHITESPACE
from repolith.plans import quality_sql, reports_sql

_WS = UNICODE_WHITESPACE.replace("'", "''")
_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_INT_FIELDS = ("id", "stargazers_count", "forks_count")
_TIME_FIELDS = ("created_at", "updated_at")
_STR_LIMITS = {"name": 255, "full_name": 512, "description": None, "language": 100, "html_url": 512}
_OPTIONAL = ("description", "language")
FIELDS = ("id", "name", "full_name", "description", "stargazers_count", "forks_count", "language",
          "created_at", "updated_at", "html_url")


def _t(f: str) -> str:
    return f"json_type(j, '$.{f}')"


def _s(f: str) -> str:
    return f"json_extract_string(j, '$.{f}')"


def _int(f: str) -> str:
    t, s = _t(f), _s(f)
    return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN {t} = 'DOUBLE' AND TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE)) "
            f"AND abs(TRY_CAST({s} AS DOUBLE)) < 9.223372036854775e18 THEN CAST(TRY_CAST({s} AS DOUBLE) AS BIGINT) "
            f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?\\d+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?\\d+)', 1) AS BIGINT) END")


def _time(f: str) -> str:
    t, s = _t(f), _s(f)
    n = f"TRY_CAST({s} AS DOUBLE)"
    return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_ISO}') THEN TRY_CAST("
            f"CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {s} ELSE {s} || 'Z' END AS TIMESTAMPTZ) "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(CASE WHEN abs({n}) > 2e10 THEN {n} / 1000 ELSE {n} END) "
            f"<= 253402300799 THEN to_timestamp(CASE WHEN abs({n}) > 2e10 THEN {n} / 1000 ELSE {n} END) END")


def _str(f: str) -> str:
    s = _s(f)
    value = f"CASE WHEN {_t(f)} = 'VARCHAR' THEN {s} END"
    if f in ("name", "full_name"):
        value = f"trim({value}, '{_WS}')"
    if f == "description":
        value = f"substring(trim({value}, '{_WS}'), 1, 500)"
    return value


def _value(f: str) -> str:
    if f in _INT_FIELDS:
        return _int(f)
    if f in _TIME_FIELDS:
        return _time(f)
    return _str(f)


def _bad(f: str) -> str:
    present = f"({_t(f)} IS NOT NULL AND {_t(f)} <> 'NULL')"
    bad = f"({present} AND v_{f} IS NULL)"
    if f not in _OPTIONAL:
        bad = f"({bad} OR NOT {present})"
    limit = _STR_LIMITS.get(f)
    if limit:
        bad = f"({bad} OR coalesce(length(v_{f}) > {limit}, false))"
    return bad


def validated_cte(landed_sql: str, keys: str) -> str:
    """CTEs ``landed`` … ``validated``: every landed record with typed ``v_*`` columns and ``errors``.

    ``landed_sql`` must yield the ``keys`` columns and ``record`` (JSON text).
    """
    return f"""
landed AS ({landed_sql}),
checked AS (SELECT *, CASE WHEN json_valid(record) THEN record END AS j FROM landed),
parsed AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM checked),
typed AS (
  SELECT {keys}, record, j, is_object,
         {", ".join(f"CASE WHEN is_object THEN {_value(f)} END AS v_{f}" for f in FIELDS)}
  FROM parsed),
validated AS (
  SELECT *, CASE WHEN is_object THEN list_sort(list_distinct([
           {", ".join(f"CASE WHEN {_bad(f)} THEN '{f}' END" for f in FIELDS)}]))
         ELSE ['record'] END AS errors
  FROM typed)"""


VALIDATED_CTE = validated_cte("SELECT DISTINCT feed_seq, run_id, page, pos, record FROM repo_feed",
                              "feed_seq, run_id, page, pos")

_VALID_COLUMNS = "feed_seq, " + ", ".join(f"v_{f} AS {f}" for f in FIELDS)

FEED_VALIDATE_SQL = f"WITH {VALIDATED_CTE} SELECT {_VALID_COLUMNS} FROM validated WHERE len(errors) = 0"

FEED_REJECTS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT feed_seq, run_id, page, pos,
       CASE WHEN is_object AND {_t('id')} IS NOT NULL AND {_t('id')} <> 'NULL'
            THEN CASE WHEN {_t('id')} = 'VARCHAR' THEN {_s('id')} ELSE CAST(json_extract(j, '$.id') AS VARCHAR) END
       END AS id,
       errors, record
FROM validated WHERE len(errors) > 0
"""

INGEST_METRICS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE len(errors) > 0) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS loaded
FROM validated
"""

INGEST_METRICS_PER_RUN_SQL = f"""
WITH {VALIDATED_CTE}
SELECT run_id,
       CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE len(errors) > 0) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS loaded
FROM validated GROUP BY run_id
"""

_LATEST_CTE = f"""{VALIDATED_CTE},
valid AS (SELECT {_VALID_COLUMNS} FROM validated WHERE len(errors) = 0),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1)"""

LAST_WRITE_WINS_SQL = f"""
WITH {_LATEST_CTE}
SELECT id, feed_seq, {", ".join(FIELDS[1:])} FROM latest
"""

KEYED_UPSERT_SQL = f"""
WITH {_LATEST_CTE}
SELECT id, {", ".join(FIELDS[1:])} FROM latest
UNION ALL
SELECT s.* FROM repo_snapshot s WHERE s.id NOT IN (SELECT id FROM latest)
"""

_MERGED_CTE = f"""{_LATEST_CTE},
merged AS (
  SELECT id, {", ".join(FIELDS[1:])} FROM latest
  UNION ALL
  SELECT s.* FROM repo_snapshot s WHERE s.id NOT IN (SELECT id FROM latest))"""

FEED_FULL_REFRESH_INGEST_SQL = KEYED_UPSERT_SQL

FEED_TO_LANG_STATS_SQL = f"WITH {_MERGED_CTE}, {reports_sql.silver_cte('merged')} {reports_sql.LANG_STATS_SELECT}"

CANDIDATE_QUALITY_GATE_SQL = f"WITH {_MERGED_CTE} {quality_sql.checks_over('merged')}"

_BOOKMARK = (r"""(SELECT TRY_CAST(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                   ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ)
          FROM watermarks WHERE source_key = 'repo_feed_updated_at'
            AND regexp_full_match(trim(value), '""" + _ISO + "'))")

INCREMENTAL_FILTER_SQL = f"""
WITH {VALIDATED_CTE},
valid AS (SELECT {_VALID_COLUMNS} FROM validated WHERE len(errors) = 0)
SELECT * FROM valid WHERE {_BOOKMARK} IS NULL OR updated_at >= {_BOOKMARK}
"""

WATERMARK_ADVANCE_SQL = f"""
WITH {VALIDATED_CTE},
valid AS (SELECT {_VALID_COLUMNS} FROM validated WHERE len(errors) = 0),
loaded AS (SELECT max(updated_at) AS newest FROM valid WHERE {_BOOKMARK} IS NULL OR updated_at >= {_BOOKMARK}),
marks AS ({reports_sql.PARSE_TIMESTAMPS_SQL})
SELECT source_key, CASE WHEN source_key = 'repo_feed_updated_at' THEN greatest(value, (SELECT newest FROM loaded))
                        ELSE value END AS value
FROM marks
UNION ALL
SELECT 'repo_feed_updated_at', newest FROM loaded
WHERE newest IS NOT NULL AND NOT EXISTS (SELECT 1 FROM watermarks WHERE source_key = 'repo_feed_updated_at')
"""

VALIDATE_SPLIT_SQL = FEED_REJECTS_SQL.replace(
    "errors, record\nFROM validated WHERE len(errors) > 0",
    "len(errors) = 0 AS valid, errors\nFROM validated")

REJECT_REASON_SUMMARY_SQL = f"""
WITH {VALIDATED_CTE}
SELECT field, CAST(count(*) AS BIGINT) AS rejects
FROM (SELECT unnest(errors) AS field FROM validated WHERE len(errors) > 0) GROUP BY field
"""

QUARANTINE_BY_RUN_SQL = f"""
WITH {VALIDATED_CTE}
SELECT run_id, field, CAST(count(*) AS BIGINT) AS rejects
FROM (SELECT run_id, unnest(errors) AS field FROM validated WHERE len(errors) > 0) GROUP BY run_id, field
"""

COERCE_TYPES_SQL = f"""
WITH {VALIDATED_CTE}
SELECT feed_seq, v_id AS id, v_stargazers_count AS stargazers_count, v_forks_count AS forks_count,
       v_created_at AS created_at, v_updated_at AS updated_at
FROM validated WHERE is_object
"""

STRIP_NAMES_SQL = f"""
WITH {VALIDATED_CTE}
SELECT feed_seq, v_name AS name, v_full_name AS full_name FROM validated
WHERE is_object AND {_t('name')} = 'VARCHAR'
"""

CLEAN_DESCRIPTION_SQL = f"""
WITH {VALIDATED_CTE}
SELECT feed_seq, v_description AS description FROM validated
WHERE is_object AND ({_t('description')} IS NULL OR {_t('description')} IN ('VARCHAR', 'NULL'))
"""

# Candidate of the incremental feed ingest: valid records since the bookmark, last arrival per id,
# merged into the stored table.
FEED_INCREMENTAL_INGEST_SQL = f"""
WITH {VALIDATED_CTE},
valid AS (SELECT {_VALID_COLUMNS} FROM validated WHERE len(errors) = 0),
loaded AS (SELECT * FROM valid WHERE {_BOOKMARK} IS NULL OR updated_at >= {_BOOKMARK}),
latest AS (SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1)
SELECT id, {", ".join(FIELDS[1:])} FROM latest
UNION ALL
SELECT s.* FROM repo_snapshot s WHERE s.id NOT IN (SELECT id FROM latest)
"""

# Final tables of the stream jobs equal the batch results.
STREAM_VALIDATE_QUARANTINE_SQL = FEED_VALIDATE_SQL
STREAM_INGEST_METRICS_SQL = INGEST_METRICS_PER_RUN_SQL
FEED_STREAM_UPSERT_SQL = KEYED_UPSERT_SQL

# The ten declared members of each object record as JSON text; compare as parsed JSON.
SCHEMA_PROJECT_SQL = f"""
WITH {VALIDATED_CTE}
SELECT feed_seq, {", ".join(f"CASE WHEN {_t(f)} <> 'NULL' THEN CAST(json_extract(j, '$.{f}') AS VARCHAR) END AS {f}" for f in FIELDS)}
FROM validated WHERE is_object
"""
