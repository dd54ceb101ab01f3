"""Page-scan and table-rule jobs against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import json

import pytest

from repolith.plans import feed, pages, pages_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_for


def _canonical(value):
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    if isinstance(value, dict):
        return {k: _canonical(v) for k, v in value.items()}
    return value


def _json_key(text):
    return json.dumps(_canonical(json.loads(text)), sort_keys=True, ensure_ascii=False)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_page_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    assert_same(spark_rows(pages.paged_scan_retry(spark, folder)), duck_rows(con, pages_sql.PAGED_SCAN_RETRY_SQL),
                label="paged_scan_retry")
    actual = [(r[0], r[1], _json_key(r[2])) for r in spark_rows(pages.envelope_unnest(spark, folder))]
    expected = [(r[0], r[1], _json_key(r[2])) for r in duck_rows(con, pages_sql.ENVELOPE_UNNEST_SQL)]
    assert_same(actual, expected, label="envelope_unnest")
    assert_same(spark_rows(feed.conform_table(spark, folder)), duck_rows(con, pages_sql.CONFORM_TABLE_SQL),
                label="conform_table")
    for name in ("scan_run_summary", "pages_to_valid_records", "scan_ingest_metrics"):
        assert_same(spark_rows(getattr(pages, name)(spark, folder)),
                    duck_rows(con, getattr(pages_sql, name.upper() + "_SQL")), label=name)
    actual = [(r[0], r[1], r[2], _json_key(r[3])) for r in spark_rows(pages.paged_api_scan(spark, folder))]
    expected = [(r[0], r[1], r[2], _json_key(r[3])) for r in duck_rows(con, pages_sql.PAGED_API_SCAN_SQL)]
    assert_same(actual, expected, label="paged_api_scan")


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_json_text_jobs_match_sql(spark, request, which):
    from repolith.plans import feed_sql

    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    key = lambda v: None if v is None else _json_key(v)
    actual = [(r[0], *map(key, r[1:])) for r in spark_rows(feed.schema_project(spark, folder))]
    expected = [(r[0], *map(key, r[1:])) for r in duck_rows(con, feed_sql.SCHEMA_PROJECT_SQL)]
    assert_same(actual, expected, label="schema_project")
    actual = [(*r[:5], _json_key(r[5])) for r in spark_rows(pages.pages_rejects(spark, folder))]
    expected = [(*r[:5], _json_key(r[5])) for r in duck_rows(con, pages_sql.PAGES_REJECTS_SQL)]
    assert_same(actual, expected, label="pages_rejects")
