"""DuckDB statements of the jobs about nightly runs, owners and search ranges."""

from __future__ import annotations

from repolith.plans.feed_sql import FIELDS, VALIDATED_CTE
from repolith.plans.reports_sql import ratio, round_div

_COLUMNS = ", ".join(FIELDS)
_VALID = f"valid AS (SELECT feed_seq, run_id, {', '.join(f'v_{f} AS {f}' for f in FIELDS)} FROM validated WHERE len(errors) = 0)"
_GOLD = f"""count(*) AS repo_count,
       CAST({round_div("sum(stargazers_count)", "count(stargazers_count)")} AS DOUBLE) AS avg_stars,
       max(stargazers_count) AS max_stars,
       CAST({round_div("sum(CAST(round(ratio * 1000) AS BIGINT))", "count(ratio)")} AS DOUBLE) / 1000 AS avg_fork_ratio"""


def _table(name: str, condition: str) -> str:
    """CTE: the stored table with the last valid record per id, of those that meet the condition, merged in."""
    return f"""{name} AS (
    SELECT {_COLUMNS}, run_id, feed_seq FROM valid WHERE {condition} QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
    UNION ALL
    SELECT {_COLUMNS}, NULL, NULL FROM repo_snapshot WHERE id NOT IN (SELECT id FROM valid WHERE {condition})
)"""


def _gold_rows(table: str) -> str:
    return f"SELECT *, coalesce(language, 'Unknown') AS filled, {ratio(3)} AS ratio FROM {table}"


_WORST = """(SELECT run_id FROM validated GROUP BY run_id
    ORDER BY count(*) FILTER (WHERE len(errors) > 0) DESC, run_id DESC LIMIT 1)"""

RUN_UNDO_SQL = f"""
WITH {VALIDATED_CTE}, {_VALID}, {_table("a", "true")}, {_table("b", f"run_id <> {_WORST}")}
SELECT a.id, b.id IS NULL AS removed, {", ".join(f"b.{f}" for f in FIELDS[1:])}
FROM a LEFT JOIN b USING (id) WHERE a.run_id = {_WORST}
"""

GOLD_REFRESH_SQL = f"""
WITH {VALIDATED_CTE}, {_VALID}, {_table("a", "run_id <> (SELECT max(run_id) FROM repo_feed)")}, {_table("b", "true")},
before AS ({_gold_rows("a")}), after AS ({_gold_rows("b")}),
moved AS (
    SELECT before.filled AS old, after.filled AS new, before.id IS NULL AS fresh FROM after LEFT JOIN before USING (id)
    WHERE before.id IS NULL OR (before.filled, before.name, before.stargazers_count, before.forks_count)
          IS DISTINCT FROM (after.filled, after.name, after.stargazers_count, after.forks_count)
),
changed AS (SELECT new AS language FROM moved UNION SELECT old FROM moved WHERE NOT fresh),
stats AS (SELECT filled AS language, {_GOLD} FROM after GROUP BY filled)
SELECT language, (SELECT count(*) FROM before WHERE filled = changed.language) AS repos_before, coalesce(repo_count, 0) AS repo_count,
       avg_stars, max_stars, avg_fork_ratio
FROM changed LEFT JOIN stats USING (language)
"""

LANG_STATS_HISTORY_SQL = f"""
WITH {VALIDATED_CTE}, {_VALID}, runs AS (SELECT DISTINCT run_id AS night FROM repo_feed),
states AS (
    SELECT night, valid.* EXCLUDE (run_id) FROM runs JOIN valid ON run_id <= night
    QUALIFY row_number() OVER (PARTITION BY night, id ORDER BY feed_seq DESC) = 1
),
tables AS (
    SELECT night, id, language, stargazers_count, forks_count FROM states
    UNION ALL
    SELECT night, id, language, stargazers_count, forks_count FROM runs, repo_snapshot
    WHERE NOT EXISTS (FROM states WHERE states.night = runs.night AND states.id = repo_snapshot.id)
)
SELECT night AS run_id, filled AS language, {_GOLD} FROM ({_gold_rows("tables")}) GROUP BY ALL
"""

NIGHTLY_BACKFILL_SQL = f"""
WITH RECURSIVE {VALIDATED_CTE}, {_VALID},
nights AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS n, max(fetched_at) AS fetched FROM repo_feed GROUP BY run_id),
marks AS (
    SELECT 0::BIGINT AS n, NULL::TIMESTAMPTZ AS mark
    UNION ALL
    SELECT nights.n, coalesce((SELECT max(updated_at) FROM valid WHERE valid.run_id = nights.run_id AND updated_at <= fetched
                               AND (mark IS NULL OR updated_at >= mark)), mark)
    FROM marks JOIN nights ON nights.n = marks.n + 1
)
SELECT id, valid.run_id, {", ".join(FIELDS[1:])}
FROM valid JOIN nights USING (run_id) JOIN marks ON marks.n = nights.n - 1
WHERE mark IS NULL OR updated_at >= mark
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid.run_id DESC, feed_seq DESC) = 1
"""

RETIRE_REPLACED_SQL = f"""
WITH {VALIDATED_CTE}, {_VALID}, {_table("merged", "true")},
named AS (SELECT id, full_name, feed_seq, translate(full_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same
          FROM merged WHERE full_name <> '')
SELECT id, full_name, holder AS replaced_by
FROM named JOIN (SELECT same, arg_max(id, feed_seq) AS holder FROM named WHERE feed_seq IS NOT NULL GROUP BY same) USING (same)
WHERE id <> holder
"""

SEARCH_SLICES_SQL = """
WITH RECURSIVE counts AS (
    SELECT stars, coalesce(n, 0) AS n
    FROM (SELECT unnest(range(10001, (SELECT greatest(10000, coalesce(max(stargazers_count), 0)) + 2 FROM repo_snapshot))) AS stars)
    LEFT JOIN (SELECT stargazers_count AS stars, count(*) AS n FROM repo_snapshot GROUP BY 1) USING (stars)
),
steps AS (
    SELECT stars, 10001::BIGINT AS start, n AS held FROM counts WHERE stars = 10001
    UNION ALL
    SELECT counts.stars, CASE WHEN held + n > 100 THEN counts.stars ELSE start END, CASE WHEN held + n > 100 THEN n ELSE held + n END
    FROM steps JOIN counts ON counts.stars = steps.stars + 1
)
SELECT start AS min_stars, lead(start) OVER (ORDER BY start) - 1 AS max_stars, max(held) AS repositories, max(held) <= 100 AS complete
FROM steps GROUP BY start
"""
