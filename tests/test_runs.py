"""Jobs about nightly runs, owners, fields and search ranges against DuckDB statements and plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from repolith.plans import discovery, feed, reports, runs, runs_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_for

REPORT_ONLY = {"nightly_backfill"}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["run_undo", "gold_refresh", "lang_stats_history", "nightly_backfill", "retire_replaced"])
def test_run_jobs_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    extra = {"raise_on_failure": False} if name in REPORT_ONLY else {}
    actual = spark_rows(getattr(runs, name)(spark, folder, **extra))
    assert_same(actual, duck_rows(duck_for(folder), getattr(runs_sql, name.upper() + "_SQL")), label=name)


def test_refreshed_languages_put_in_place_give_the_new_gold_table(spark, sf_dir):
    refreshed = {r.language: r for r in runs.gold_refresh(spark, sf_dir).collect()}
    after = {r.language: tuple(r) for r in feed.feed_to_lang_stats(spark, sf_dir).collect()}
    assert refreshed and all(after.get(k, (k, 0, None, None, None)) == (k, *r[2:]) for k, r in refreshed.items())


def _by_hand(folder, duck):
    """Last valid record per repository with its raw owner."""
    last = duck.execute(runs_sql.RUN_UNDO_SQL.split("SELECT a.id")[0] + "SELECT feed_seq, id, stargazers_count FROM a WHERE feed_seq IS NOT NULL").fetchall()
    records = dict(duck.execute("SELECT feed_seq, any_value(record) FROM repo_feed GROUP BY 1").fetchall())
    return [(seq, repo, stars, json.loads(records[seq]).get("owner")) for seq, repo, stars in last]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_owner_stats_equal_a_count_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    owners = defaultdict(list)
    for seq, repo, stars, owner in _by_hand(folder, duck_for(folder)):
        if isinstance(owner, dict) and isinstance(owner.get("id"), int):
            owners[int(owner["id"])].append((seq, repo, stars, owner))
    text = lambda value: value if isinstance(value, str) else None
    expected = {}
    for owner_id, rows in owners.items():
        seen = max(rows, key=lambda r: r[0])[3]
        top = min(rows, key=lambda r: (-r[2], r[1]))[1]
        expected[owner_id] = (text(seen.get("login")), text(seen.get("type")), len(rows), sum(r[2] for r in rows), top)
    assert {r.owner_id: tuple(r)[1:] for r in discovery.owner_stats(spark, folder).collect()} == expected


def test_field_census_counts_nested_fields_once_per_record(spark, tmp_path):
    """Made-up records, one landed twice."""
    records = ['{"a": {"b/c": 1, "~": [{"x": 1}]}, "d": null}', '{"a": "t", "d": true}', "", "nope", "[1]", "NaN", ' {"a" : {"\\u0062/c" : 2.5}} ']
    rows = [(i, 10 - i, r) for i, r in enumerate(records)] + [(0, 10, records[0])]
    spark.createDataFrame(rows, "feed_seq bigint, run_id bigint, record string").write.parquet(f"{tmp_path}/repo_feed.parquet")
    got = {(r.path, r.kind): (r.records, r.first_run, r.last_run) for r in discovery.feed_field_census(spark, str(tmp_path)).collect()}
    assert got == {
        ("", "object"): (3, 4, 10), ("", "array"): (1, 6, 6), ("", "invalid"): (3, 5, 8), ("/a", "object"): (2, 4, 10),
        ("/a", "string"): (1, 9, 9), ("/a/b~1c", "number"): (2, 4, 10), ("/a/~0", "array"): (1, 10, 10),
        ("/d", "null"): (1, 10, 10), ("/d", "boolean"): (1, 9, 9)}


def _slices_by_hand(counts, limit):
    out, start, held, stars = [], 10_001, 0, 10_001
    while stars <= max([10_000, *counts]) + 1:
        n = counts.get(stars, 0)
        if stars > start and held + n > limit:
            out.append((start, stars - 1, held, held <= limit))
            start, held = stars, 0
        held, stars = held + n, stars + 1
    return [*out, (start, None, held, held <= limit)]


@pytest.mark.parametrize("counts", [{}, {10_001: 1}, {10_001: 9}, {10_005: 9}, {10_002: 2, 10_003: 2, 10_009: 9, 10_012: 3, 10_013: 1}, {10_002: 9, 10_003: 9}])
def test_search_slices_equal_counting_up(spark, tmp_path, counts):
    rows = [(stars,) for stars, n in counts.items() for _ in range(n)] + [(None,), (10_000,)]
    spark.createDataFrame(rows, "stargazers_count bigint").write.parquet(f"{tmp_path}/repo_snapshot.parquet")
    got = [tuple(r) for r in discovery.search_slices(spark, str(tmp_path), limit=3).collect()]
    assert got == _slices_by_hand(counts, 3)


def test_search_slices_of_the_stored_table(spark, sf_dir):
    stored = reports.snapshot(spark, sf_dir).where(F.col("stargazers_count") > 10_000)
    counts = Counter(r.stargazers_count for r in stored.select("stargazers_count").collect())
    assert [tuple(r) for r in discovery.search_slices(spark, sf_dir, limit=100).collect()] == _slices_by_hand(counts, 100)
