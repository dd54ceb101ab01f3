"""Quality checks: the reference SQL, the boundary cases and the one-error gate."""

from __future__ import annotations

import datetime as dt

import pytest

from repolith.operators import quality
from repolith.plans import quality as quality_jobs, quality_sql
from repolith.session import as_of_column
from tests.compare import assert_same, duck_rows, spark_rows

AS_OF = "2024-01-31 00:00:00"
SCHEMA = "id bigint, name string, stargazers_count bigint, updated_at timestamp"


@pytest.mark.parametrize("name", ["check_row_count", "check_no_null_names", "check_no_null_stars",
                                  "check_no_negative_stars", "check_no_duplicate_ids", "check_data_freshness",
                                  "quality_gate", "check_custom"])
def test_checks_match_reference_sql(spark, sf_dir, duck, name):
    report_only = {"raise_on_failure": False} if name == "quality_gate" else {}
    actual = spark_rows(getattr(quality_jobs, name)(spark, sf_dir, **report_only))
    assert_same(actual, duck_rows(duck, getattr(quality_sql, name.upper() + "_SQL")), label=name)


def test_checks_match_reference_sql_on_odd_tables(spark, odd_dir):
    from tests.conftest import duck_for

    con = duck_for(odd_dir)
    actual = spark_rows(quality_jobs.quality_gate(spark, odd_dir, raise_on_failure=False))
    assert_same(actual, duck_rows(con, quality_sql.QUALITY_GATE_SQL), label="quality_gate")


def _report(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.name: (r.value, r.passed) for r in quality.quality_report(df, as_of_column(spark, AS_OF)).collect()}


def _rows(n, updated=dt.datetime(2024, 1, 30)):
    return [(i, f"r{i}", 10, updated) for i in range(n)]


def test_row_count_boundary(spark):
    assert _report(spark, _rows(99))["row_count"] == (99, False)
    assert _report(spark, _rows(100))["row_count"] == (100, True)


def test_null_negative_and_duplicate_counts(spark):
    rows = _rows(100) + [(200, None, 5, None), (201, "x", None, None), (202, "y", -1, None),
                         (7, "dup", 1, None), (7, "dup", 1, None)]
    report = _report(spark, rows)
    assert report["no_null_names"] == (1, False)
    assert report["no_null_stars"] == (1, False)
    assert report["no_negative_stars"] == (1, False)
    assert report["no_duplicate_ids"] == (1, False)


def test_freshness_is_inclusive_and_unbounded(spark):
    edge = dt.datetime(2024, 1, 24)
    assert _report(spark, [(1, "a", 1, edge)])["data_freshness"] == (1, True)
    assert _report(spark, [(1, "a", 1, edge - dt.timedelta(microseconds=1))])["data_freshness"] == (0, False)
    assert _report(spark, [(1, "a", 1, dt.datetime(2030, 1, 1))])["data_freshness"] == (1, True)


def test_empty_table_fails_row_count_and_freshness_only(spark):
    report = _report(spark, [])
    assert {k for k, (_, ok) in report.items() if not ok} == {"row_count", "data_freshness"}


def test_gate_raises_one_error_naming_every_failure(spark):
    df = spark.createDataFrame([(1, None, -3, dt.datetime(2020, 1, 1))], SCHEMA)
    with pytest.raises(quality.QualityCheckError) as err:
        quality.enforce(quality.quality_report(df, as_of_column(spark, AS_OF)))
    text = str(err.value)
    for name in ("row_count", "no_null_names", "no_negative_stars", "data_freshness"):
        assert name in text
    assert len(err.value.failures) == 4


def test_custom_check_with_column_and_sql(spark):
    df = spark.createDataFrame(_rows(3), SCHEMA)
    from pyspark.sql import functions as F

    row = quality.check(df, "max_stars", F.max("stargazers_count"), lambda v: v <= 10, "too many").first()
    assert (row.name, row.value, row.passed) == ("max_stars", 10, True)
    df.createOrReplaceTempView("t_custom")
    row = quality.check(df, "rows", "SELECT count(*) FROM t_custom", lambda v: v > 5, "few").first()
    assert (row.value, row.passed) == (3, False)
