"""Reports against their reference SQL (DuckDB), hand-worked rows, and their physical plans."""

from __future__ import annotations

import datetime as dt

import pytest

from repolith.operators import enrich, reports as ops
from repolith.operators.reports import top_by_language
from repolith.plans import reports, reports_sql
from repolith.session import as_of_column
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_for

ORDERED = {"row_count", "language_breakdown", "most_forked", "recently_updated", "top_ten_by_stars",
           "top_five_by_stars"}
NAMES = ["silver_enrich", "fill_language", "fork_ratio", "star_tier", "repo_age_days", "lang_stats",
         "top_repos_by_language", "avg_age_by_language", "row_count", "language_breakdown", "star_distribution",
         "most_forked", "recently_updated", "top_ten_by_stars", "top_five_by_stars", "star_threshold_filter",
         "parse_timestamps"]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf_dir, duck, name):
    actual = spark_rows(getattr(reports, name)(spark, sf_dir))
    expected = duck_rows(duck, getattr(reports_sql, name.upper() + "_SQL"))
    assert_same(actual, expected, ordered=name in ORDERED, label=name)


def test_reports_match_reference_sql_on_odd_tables(spark, odd_dir):
    con = duck_for(odd_dir)
    for name in NAMES:
        actual = spark_rows(getattr(reports, name)(spark, odd_dir))
        expected = duck_rows(con, getattr(reports_sql, name.upper() + "_SQL"))
        assert_same(actual, expected, ordered=name in ORDERED, label=name)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    baseline = {n: sorted(spark_rows(getattr(reports, n)(spark, sf_dir))) for n in ("lang_stats", "top_repos_by_language")}
    try:
        for parts in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            for n, rows in baseline.items():
                assert sorted(spark_rows(getattr(reports, n)(spark, sf_dir))) == rows, (n, parts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _fixture_table(spark):
    # Made-up repositories chosen for ties, tier bounds, zero and NULL stars.
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "Go", 100000, 12345), (2, "Go", 99999, 0), (3, "Go", 50000, 25), (4, "Go", 50000, 50000),
            (5, "Go", 49999, 5000), (6, None, 10000, 2500), (7, "Unknown", 9999, 9999), (8, "C", 0, 3),
            (9, "C", None, 3)]
    return spark.createDataFrame(
        [(i, f"r{i}", f"o/r{i}", None, s, f, lang, t, t, f"u{i}") for i, lang, s, f in rows],
        "id bigint, name string, full_name string, description string, stargazers_count bigint, "
        "forks_count bigint, language string, created_at timestamp, updated_at timestamp, html_url string")


def test_hand_worked_silver_and_gold(spark):
    silver = enrich.silver_enrich(_fixture_table(spark), as_of_column(spark, "2024-01-31 00:00:00"))
    got = {r.id: (r.star_tier, r.fork_ratio) for r in silver.collect()}
    assert got == {1: ("100k+", 0.123), 2: ("50k-100k", 0.0), 3: ("50k-100k", 0.001), 4: ("50k-100k", 1.0),
                   5: ("10k-50k", 0.1), 6: ("10k-50k", 0.25), 7: ("under 10k", 1.0), 8: ("under 10k", None),
                   9: ("under 10k", None)}
    ranked = {r.name: r.rank_in_language for r in ops.top_by_language(silver).collect()}
    assert ranked == {"r1": 1, "r2": 2, "r3": 3, "r4": 3, "r6": 1, "r7": 2, "r8": 1, "r9": 2}
    stats = {r.language: tuple(r)[1:] for r in ops.language_stats(silver).collect()}
    assert stats == {"Go": (5, 70000.0, 100000, 0.245), "Unknown": (2, 10000.0, 10000, 0.625),
                     "C": (2, 0.0, 0, None)}
    breakdown = [r.language for r in ops.language_breakdown(_fixture_table(spark)).collect()]
    assert sorted(breakdown) == ["C", "Go", "Unknown", "Unknown"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_plan_as_take_ordered(spark, sf_dir):
    for name in ("most_forked", "recently_updated", "top_ten_by_stars", "top_five_by_stars"):
        assert "TakeOrderedAndProject" in _plan(getattr(reports, name)(spark, sf_dir)), name


def test_per_language_ranking_limits_before_the_shuffle(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(top_by_language(reports.silver(spark, sf_dir), 3))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(reports.star_distribution(spark, sf_dir))
    assert "ReadSchema: struct<stargazers_count:bigint>" in plan or "struct<stargazers_count:bigint>" in plan
