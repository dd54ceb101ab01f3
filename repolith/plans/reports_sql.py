"""Reference SQL for the report jobs, in a dialect DuckDB and Spark SQL both read.

Each statement reads the landed tables as views under their own names and
states what the matching job in :mod:`repolith.plans.reports` returns. The
reporting time is 2024-01-31 00:00:00 UTC. Rounding half away from zero is
written in integer arithmetic, ``sign * ((2|a| + |b|) div 2|b|)``, because
the engines round doubles differently at ties.
"""

AS_OF_LITERAL = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
AS_OF_DATE = "DATE '2024-01-31'"


def round_div(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (NULL when den is 0 or NULL)."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) + abs({den})) // (2 * abs(CAST({den} AS HUGEINT)))) END)")


def ratio(places: int) -> str:
    scale = 10 ** places
    return f"CAST({round_div(f'{scale} * forks_count', 'stargazers_count')} AS DOUBLE) / {scale}"


def silver_cte(source: str = "repo_snapshot") -> str:
    """The silver rows of ``source`` as a CTE named ``silver``."""
    return SILVER_CTE.replace("FROM repo_snapshot", f"FROM {source}")


SILVER_CTE = f"""
silver AS (
  SELECT id, name, full_name, description, stargazers_count, forks_count,
         coalesce(language, 'Unknown') AS language, created_at, updated_at, html_url,
         {ratio(3)} AS fork_ratio,
         CASE WHEN stargazers_count >= 100000 THEN '100k+'
              WHEN stargazers_count >= 50000 THEN '50k-100k'
              WHEN stargazers_count >= 10000 THEN '10k-50k'
              ELSE 'under 10k' END AS star_tier,
         CAST(date_diff('day', CAST(created_at AT TIME ZONE 'UTC' AS DATE), {AS_OF_DATE}) AS INTEGER)
           AS repo_age_days
  FROM repo_snapshot
)"""

SILVER_ENRICH_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

FILL_LANGUAGE_SQL = "SELECT id, coalesce(language, 'Unknown') AS language FROM repo_snapshot"

FORK_RATIO_SQL = f"SELECT id, {ratio(3)} AS fork_ratio, {ratio(2)} AS fork_ratio_2 FROM repo_snapshot"

STAR_TIER_SQL = f"WITH {SILVER_CTE} SELECT id, star_tier FROM silver"

REPO_AGE_DAYS_SQL = f"WITH {SILVER_CTE} SELECT id, repo_age_days FROM silver"

LANG_STATS_SELECT = f"""
SELECT language,
       CAST(count(*) AS BIGINT) AS repo_count,
       CAST({round_div('sum(stargazers_count)', 'count(stargazers_count)')} AS DOUBLE) AS avg_stars,
       max(stargazers_count) AS max_stars,
       CAST({round_div('sum(CAST(round(fork_ratio * 1000) AS BIGINT))', 'count(fork_ratio)')} AS DOUBLE) / 1000
         AS avg_fork_ratio
FROM silver GROUP BY language ORDER BY repo_count DESC
"""

LANG_STATS_SQL = f"WITH {SILVER_CTE} {LANG_STATS_SELECT}"

TOP_REPOS_BY_LANGUAGE_SQL = f"""
WITH {SILVER_CTE},
ranked AS (
  SELECT language, name, stargazers_count,
         CAST(rank() OVER (PARTITION BY language ORDER BY stargazers_count DESC NULLS LAST) AS INTEGER)
           AS rank_in_language
  FROM silver)
SELECT * FROM ranked WHERE rank_in_language <= 3 ORDER BY language, rank_in_language
"""

AVG_AGE_BY_LANGUAGE_SQL = f"""
WITH {SILVER_CTE}
SELECT language, CAST({round_div('sum(repo_age_days)', 'count(repo_age_days)')} AS DOUBLE) AS avg_age_days
FROM silver GROUP BY language ORDER BY avg_age_days DESC NULLS LAST
"""

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM repo_snapshot"

LANGUAGE_BREAKDOWN_SQL = f"""
SELECT coalesce(language, 'Unknown') AS language, repo_count, avg_stars, top_stars FROM (
  SELECT language, CAST(count(*) AS BIGINT) AS repo_count,
         CAST({round_div('sum(stargazers_count)', 'count(stargazers_count)')} AS DOUBLE) AS avg_stars,
         max(stargazers_count) AS top_stars
  FROM repo_snapshot GROUP BY language
  ORDER BY repo_count DESC, language ASC NULLS LAST LIMIT 15)
ORDER BY repo_count DESC, language ASC NULLS LAST
"""

STAR_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTE}
SELECT star_tier, CAST(count(*) AS BIGINT) AS repo_count FROM silver GROUP BY star_tier ORDER BY repo_count DESC
"""

MOST_FORKED_SQL = f"""
SELECT name, language, stargazers_count, forks_count, {ratio(2)} AS fork_ratio
FROM repo_snapshot ORDER BY forks_count DESC NULLS LAST, id LIMIT 10
"""

RECENTLY_UPDATED_SQL = """
SELECT name, stargazers_count, updated_at FROM repo_snapshot ORDER BY updated_at DESC NULLS LAST, id LIMIT 10
"""

TOP_TEN_BY_STARS_SQL = """
SELECT name, stargazers_count, language, updated_at
FROM repo_snapshot ORDER BY stargazers_count DESC NULLS LAST, id LIMIT 10
"""

TOP_FIVE_BY_STARS_SQL = """
SELECT name, stargazers_count, language FROM repo_snapshot ORDER BY stargazers_count DESC NULLS LAST, id LIMIT 5
"""

STAR_THRESHOLD_FILTER_SQL = "SELECT * FROM repo_snapshot WHERE stargazers_count > 10000"

PARSE_TIMESTAMPS_SQL = r"""
SELECT source_key,
       CASE WHEN regexp_matches(trim(value),
                 '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
            THEN try_cast(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                               ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ) END AS value
FROM watermarks
"""

# Read-backs of the sinks: the silver table of the medallion run, the lang_stats dataset, the
# twice-written snapshot, and the CSV export as text (NULL and '' both read back as NULL).
MEDALLION_TRANSFORMS_SQL = SILVER_ENRICH_SQL
PARQUET_SCAN_SQL = LANG_STATS_SQL
PARQUET_OVERWRITE_SQL = "SELECT * FROM repo_snapshot"

_TEXT = ("name", "full_name", "description", "language", "html_url")
CSV_EXPORT_SQL = "SELECT " + ", ".join(
    [f"CAST(id AS VARCHAR) AS id"]
    + [f"nullif({c}, '') AS {c}" if c in _TEXT else
       (f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS {c}" if c.endswith("_at")
        else f"CAST({c} AS VARCHAR) AS {c}")
       for c in ("name", "full_name", "description", "stargazers_count", "forks_count", "language",
                 "created_at", "updated_at", "html_url")]) + " FROM repo_snapshot"
