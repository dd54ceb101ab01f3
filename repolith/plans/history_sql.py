"""DuckDB statements of the jobs that follow repositories and bookmarks over time."""

from __future__ import annotations

from repolith.plans.feed_sql import VALIDATED_CTE

REPO_HISTORY_SQL = f"""
WITH {VALIDATED_CTE},
marked AS (
    SELECT v_id AS id, feed_seq, v_name AS name, v_full_name AS full_name, v_description AS description,
           v_language AS language, v_html_url AS html_url,
           lag(feed_seq) OVER w IS NULL
           OR lag(v_name) OVER w IS DISTINCT FROM v_name
           OR lag(v_full_name) OVER w IS DISTINCT FROM v_full_name
           OR lag(v_description) OVER w IS DISTINCT FROM v_description
           OR lag(v_language) OVER w IS DISTINCT FROM v_language
           OR lag(v_html_url) OVER w IS DISTINCT FROM v_html_url AS starts
    FROM validated WHERE len(errors) = 0
    WINDOW w AS (PARTITION BY v_id ORDER BY feed_seq)
)
SELECT id, feed_seq AS from_seq, lead(feed_seq) OVER (PARTITION BY id ORDER BY feed_seq) AS to_seq, fetched_at,
       name, full_name, description, language, html_url
FROM marked JOIN (SELECT DISTINCT feed_seq, fetched_at FROM repo_feed) USING (feed_seq)
WHERE starts
"""

STAR_GROWTH_SQL = f"""
WITH {VALIDATED_CTE},
last_of_run AS (
    SELECT run_id, v_id AS id, arg_max(v_stargazers_count, feed_seq) AS stargazers_count
    FROM validated WHERE len(errors) = 0 GROUP BY ALL
)
SELECT run_id, id, stargazers_count, lag(run_id) OVER w AS previous_run_id,
       stargazers_count - lag(stargazers_count) OVER w AS gained
FROM last_of_run
WINDOW w AS (PARTITION BY id ORDER BY run_id)
"""

BOOKMARK_HISTORY_SQL = r"""
WITH log AS (
    SELECT version, committed_at, source_key,
           CASE WHEN regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(trim(value), '(Z|[+-]\d{2}:\d{2})$') THEN trim(value)
                                   ELSE trim(value) || '+00:00' END AS TIMESTAMPTZ) END AS value
    FROM bookmark_log
), compared AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (
        PARTITION BY source_key ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_value
    FROM log
)
SELECT *, coalesce(value < previous_value, false) AS moved_back FROM compared
"""
