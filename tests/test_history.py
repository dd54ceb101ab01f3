"""Histories against reference SQL and hand-written cases, with spans narrow enough to be crossed."""

from __future__ import annotations

import pytest

from repolith.operators import history
from repolith.plans import history as jobs
from repolith.plans import history_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    con.execute(f"CREATE OR REPLACE VIEW bookmark_log AS FROM '{folder}/bookmark_log.parquet'")
    for name in ("repo_history", "star_growth", "bookmark_history"):
        expected = duck_rows(con, getattr(history_sql, name.upper() + "_SQL"))
        assert expected
        assert_same(spark_rows(getattr(jobs, name)(spark, folder)), expected, label=name)


@pytest.mark.parametrize("span_width", [1, 2, 3, 100])
def test_versions_do_not_depend_on_spans(spark, span_width):
    values = ["a", "a", None, None, "a", "b", "b", "b", "b", "a"]
    rows = [(1, at, value) for at, value in enumerate(values, 1)] + [(2, 7, None)]
    df = spark.createDataFrame(rows, "id long, seq long, name string")
    found = history.versions(df, "id", "seq", ["name"], span_width=span_width)
    assert sorted(tuple(r) for r in found.select("id", "seq", "next_start").collect()) == [
        (1, 1, 3), (1, 3, 5), (1, 5, 6), (1, 6, 10), (1, 10, None), (2, 7, None)]


@pytest.mark.parametrize("span_width", [1, 2, 100])
def test_nearest_skips_nulls_in_both_directions(spark, span_width):
    df = spark.createDataFrame([("k", 1, 10), ("k", 2, None), ("k", 5, None), ("k", 6, 60)], "k string, at long, v long")
    for later, expected in ((False, [None, 10, 10, 10]), (True, [60, 60, 60, None])):
        found = history.with_nearest(df, "k", "at", "v", "near", later=later, span_width=span_width)
        assert [r.near for r in found.orderBy("at").collect()] == expected
