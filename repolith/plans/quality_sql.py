"""Reference SQL for the quality-check jobs (DuckDB and Spark SQL), reporting time 2024-01-31 UTC."""

_CHECKS = {
    "row_count": ("SELECT count(*) FROM repo_snapshot", "v >= 100", "expected at least 100 rows"),
    "no_null_names": ("SELECT count(*) FROM repo_snapshot WHERE name IS NULL", "v = 0",
                      "name must never be null"),
    "no_null_stars": ("SELECT count(*) FROM repo_snapshot WHERE stargazers_count IS NULL", "v = 0",
                      "stargazers_count must never be null"),
    "no_negative_stars": ("SELECT count(*) FROM repo_snapshot WHERE stargazers_count < 0", "v = 0",
                          "star counts cannot be negative"),
    "no_duplicate_ids": ("SELECT count(*) FROM (SELECT id FROM repo_snapshot GROUP BY id HAVING count(*) > 1)",
                         "v = 0", "duplicate repo IDs found"),
    "data_freshness": ("SELECT count(*) FROM repo_snapshot WHERE updated_at >= "
                       "TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY", "v > 0",
                       "no recently updated repos — data may be stale"),
}


def _check_sql(name: str) -> str:
    scalar, condition, message = _CHECKS[name]
    return (f"SELECT '{name}' AS name, CAST(v AS BIGINT) AS value, ({condition}) AS passed, "
            f"'{message}' AS message FROM ({scalar}) AS t(v)")


CHECK_ROW_COUNT_SQL = _check_sql("row_count")
CHECK_NO_NULL_NAMES_SQL = _check_sql("no_null_names")
CHECK_NO_NULL_STARS_SQL = _check_sql("no_null_stars")
CHECK_NO_NEGATIVE_STARS_SQL = _check_sql("no_negative_stars")
CHECK_NO_DUPLICATE_IDS_SQL = _check_sql("no_duplicate_ids")
CHECK_DATA_FRESHNESS_SQL = _check_sql("data_freshness")
QUALITY_GATE_SQL = "\nUNION ALL\n".join(_check_sql(n) for n in _CHECKS)


def checks_over(table: str) -> str:
    """The six checks as one UNION ALL over ``table`` (a view or CTE name)."""
    return "\nUNION ALL\n".join(_check_sql(n).replace("FROM repo_snapshot", f"FROM {table}") for n in _CHECKS)


CHECK_CUSTOM_SQL = ("SELECT 'no_future_updates' AS name, CAST(v AS BIGINT) AS value, (v = 0) AS passed, "
                    "'updated_at lies after the reporting time' AS message FROM (SELECT count(*) FROM repo_snapshot "
                    "WHERE updated_at > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS t(v)")
