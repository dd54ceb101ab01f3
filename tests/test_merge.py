"""Keyed merges: the worked upsert, replays, batching and arrival order."""

from __future__ import annotations

from repolith.operators import merge
from repolith.plans import feed as feed_jobs

SCHEMA = "id bigint, stars bigint, language string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_worked_upsert_and_laws(spark):
    target = spark.createDataFrame([(1, 10, "Go"), (2, 20, "C")], SCHEMA)
    incoming = spark.createDataFrame([(2, 25, "C", 1), (3, 30, "Rust", 2), (2, 21, None, 3)], SCHEMA + ", seq bigint")
    winners = merge.last_write_wins(incoming, "id", order=("seq",), columns=["stars", "language"])
    merged = merge.keyed_upsert(target, winners)
    assert _rows(merged) == [(1, 10, "Go"), (2, 21, None), (3, 30, "Rust")]
    assert _rows(merge.keyed_upsert(merged, winners)) == _rows(merged)
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(merge.keyed_upsert(target, empty)) == _rows(target)
    first = merge.last_write_wins(incoming.filter("seq <= 1"), "id", ("seq",), ["stars", "language"])
    second = merge.last_write_wins(incoming.filter("seq > 1"), "id", ("seq",), ["stars", "language"])
    assert _rows(merge.keyed_upsert(merge.keyed_upsert(target, first), second)) == _rows(merged)


def test_partial_columns_keep_target_values(spark):
    target = spark.createDataFrame([(1, 10, "Go"), (2, 20, "C")], SCHEMA)
    source = spark.createDataFrame([(2, None), (4, 40)], "id bigint, stars bigint")
    assert _rows(merge.keyed_upsert(target, source)) == [(1, 10, "Go"), (2, None, "C"), (4, 40, None)]


def test_upsert_newer_ignores_older_replays(spark):
    target = spark.createDataFrame([(1, 10, "Go", None)], SCHEMA + ", _applied_seq bigint")
    newer = spark.createDataFrame([(1, 11, "Go", 5)], SCHEMA + ", feed_seq bigint")
    older = spark.createDataFrame([(1, 9, "Go", 3)], SCHEMA + ", feed_seq bigint")
    once = merge.upsert_newer(target, newer)
    assert _rows(once) == [(1, 11, "Go", 5)]
    assert _rows(merge.upsert_newer(once, older)) == [(1, 11, "Go", 5)]
    assert _rows(merge.upsert_newer(once, newer)) == [(1, 11, "Go", 5)]


def test_arrival_wins_over_update_time(spark, sf_dir):
    valid = feed_jobs.feed_validate(spark, sf_dir)
    winners = {r.id: r.feed_seq for r in feed_jobs.last_write_wins(spark, sf_dir).collect()}
    greatest = {}
    for r in valid.select("id", "feed_seq").collect():
        greatest[r.id] = max(greatest.get(r.id, r.feed_seq), r.feed_seq)
    assert winners == greatest


def test_batched_feed_upsert_equals_one_shot(spark, sf_dir):
    snapshot = spark.read.parquet(f"{sf_dir}/repo_snapshot.parquet")
    valid = feed_jobs.feed_validate(spark, sf_dir)
    one_shot = _rows(feed_jobs.keyed_upsert(spark, sf_dir))
    cut = valid.approxQuantile("feed_seq", [0.5], 0.0)[0]
    table = snapshot
    for part in (valid.filter(f"feed_seq <= {cut}"), valid.filter(f"feed_seq > {cut}")):
        table = merge.keyed_upsert(table, feed_jobs.latest_per_id(part).drop("feed_seq"))
    assert _rows(table) == one_shot
