"""Gated publication: a failed gate changes nothing; a passing one publishes, then moves the bookmark."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from repolith.operators.quality import QualityCheckError
from repolith.operators import incremental
from repolith.plans import feed as feed_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bookmark_never_moves_back(spark):
    marks = spark.createDataFrame([("a", "2024-01-20T00:00:00Z"), ("b", "not a time")], "source_key string, value string")
    older = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "updated_at timestamp")
    newer = spark.createDataFrame([(dt.datetime(2024, 2, 1),)], "updated_at timestamp")
    none = spark.createDataFrame([], "updated_at timestamp")
    as_dict = lambda df: {r.source_key: r.value for r in df.collect()}
    assert as_dict(incremental.advance_bookmarks(marks, older, "a"))["a"] == dt.datetime(2024, 1, 20)
    assert as_dict(incremental.advance_bookmarks(marks, newer, "a"))["a"] == dt.datetime(2024, 2, 1)
    assert as_dict(incremental.advance_bookmarks(marks, none, "c")) == {"a": dt.datetime(2024, 1, 20), "b": None}
    assert as_dict(incremental.advance_bookmarks(marks, newer, "c"))["c"] == dt.datetime(2024, 2, 1)


def test_incremental_filter_is_inclusive(spark, sf_dir):
    since = feed_jobs.feed_bookmark(spark, sf_dir)
    rows = feed_jobs.incremental_filter(spark, sf_dir).collect()
    assert rows and all(r.updated_at >= since for r in rows)
    everything = feed_jobs.feed_validate(spark, sf_dir)
    assert len(rows) == everything.filter(everything.updated_at >= since).count()
    assert feed_jobs.incremental_filter(spark, sf_dir, full_refresh=True).count() == everything.count()


def _repo(number, updated_at, stars=5):
    """A made-up repository record."""
    return {"id": number, "name": f"r{number}", "full_name": f"o/r{number}", "description": None, "stargazers_count": stars,
            "forks_count": 1, "language": "Go", "created_at": "2020-01-01T00:00:00Z", "updated_at": updated_at,
            "html_url": f"https://example.test/r{number}"}
