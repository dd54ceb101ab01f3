"""Record validation: the compiled Spark rules against a plain-Python statement of them."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from repolith.model import REPO_COLUMNS
from repolith.operators import validate as v
from repolith.plans import feed as feed_jobs
from tests import record_rules


def _feed(spark, folder):
    return spark.read.parquet(f"{folder}/repo_feed.parquet")


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_feed_validation_matches_python_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    landed = _feed(spark, folder).select("feed_seq", "record").dropDuplicates(["feed_seq"]).collect()
    expected_valid, expected_rejects = {}, {}
    for r in landed:
        row, errors = record_rules.check(r["record"])
        if errors:
            expected_rejects[r["feed_seq"]] = (record_rules.reject_id(r["record"]), errors)
        else:
            expected_valid[r["feed_seq"]] = tuple(row[c] for c in REPO_COLUMNS)
    valid = {r["feed_seq"]: tuple(r[c] for c in REPO_COLUMNS) for r in feed_jobs.feed_validate(spark, folder).collect()}
    rejects = {r["feed_seq"]: (r["id"], list(r["errors"])) for r in feed_jobs.feed_rejects(spark, folder).collect()}
    assert valid.keys() == expected_valid.keys()
    mismatched = [k for k in valid if valid[k] != expected_valid[k]]
    assert not mismatched, [(valid[k], expected_valid[k]) for k in mismatched[:3]]
    assert rejects == expected_rejects


def _one(spark, record: dict | str):
    # A made-up record for the test, changed in one field at a time.
    text = record if isinstance(record, str) else json.dumps(record)
    df = spark.createDataFrame([(1, 1, 1, 0, text)], "feed_seq bigint, run_id bigint, page int, pos int, record string")
    validated = feed_jobs.validated_feed(df)
    return validated.select(*REPO_COLUMNS, "errors").first()


BASE = {"id": 7, "name": "repo", "full_name": "own/repo", "description": "d", "stargazers_count": 5,
        "forks_count": 1, "language": "Go", "created_at": "2024-01-02T03:04:05Z",
        "updated_at": "2024-01-02T03:04:05Z", "html_url": "https://example.org/own/repo"}


@pytest.mark.parametrize("change, field, expected", [
    ({"owner": {"login": "x"}}, "id", 7),
    ({"stargazers_count": "12"}, "stargazers_count", 12),
    ({"stargazers_count": 12.0}, "stargazers_count", 12),
    ({"stargazers_count": "12.0"}, "stargazers_count", 12),
    ({"stargazers_count": True}, "stargazers_count", 1),
    ({"stargazers_count": -5}, "stargazers_count", -5),
    ({"name": "\t a \n"}, "name", "a"),
    ({"name": "   "}, "name", ""),
    ({"language": " Go "}, "language", " Go "),
    ({"created_at": 1704164645}, "created_at", "2024-01-02 03:04:05"),
    ({"created_at": 1704164645000}, "created_at", "2024-01-02 03:04:05"),
    ({"created_at": "2024-01-02T03:04:05+02:00"}, "created_at", "2024-01-02 01:04:05"),
])
def test_single_field_valid(spark, change, field, expected):
    row = _one(spark, {**BASE, **change})
    assert list(row["errors"]) == []
    value = row[field]
    if hasattr(value, "strftime"):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    assert value == expected


@pytest.mark.parametrize("change, errors", [
    ({"stargazers_count": 1.5}, ["stargazers_count"]),
    ({"stargazers_count": "many"}, ["stargazers_count"]),
    ({"stargazers_count": "3.4k"}, ["stargazers_count"]),
    ({"name": 12}, ["name"]),
    ({"name": None}, ["name"]),
    ({"description": 3}, ["description"]),
    ({"description": ["x"]}, ["description"]),
    ({"created_at": "12:30:00"}, ["created_at"]),
    ({"created_at": "2024-02-30T10:00:00Z"}, ["created_at"]),
    ({"name": "n" * 256}, ["name"]),
    ({"language": "L" * 101, "forks_count": None}, ["forks_count", "language"]),
])
def test_single_field_rejected(spark, change, errors):
    assert list(_one(spark, {**BASE, **change})["errors"]) == errors


def test_absent_optional_fields_are_null(spark):
    record = {k: v for k, v in BASE.items() if k not in ("description", "language")}
    row = _one(spark, record)
    assert list(row["errors"]) == [] and row["description"] is None and row["language"] is None


@pytest.mark.parametrize("text", ["null", "42", "[1, 2]", "", '{"id": 1', "not json"])
def test_non_objects_fail_as_record(spark, text):
    assert list(_one(spark, text)["errors"]) == ["record"]


def test_description_is_cut_after_stripping(spark):
    row = _one(spark, {**BASE, "description": "  " + "\U0001F600" * 600})
    assert row["description"] == "\U0001F600" * 500


def test_validation_runs_without_python_udfs(spark, sf_dir):
    plan = feed_jobs.feed_validate(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_valid_and_rejects_cover_every_distinct_record(spark, sf_dir):
    distinct = _feed(spark, sf_dir).select("feed_seq").distinct().count()
    valid = feed_jobs.feed_validate(spark, sf_dir).count()
    rejects = feed_jobs.feed_rejects(spark, sf_dir)
    assert valid + rejects.count() == distinct
    assert rejects.filter(F.size("errors") == 0).count() == 0
    metrics = feed_jobs.ingest_metrics(spark, sf_dir).first()
    assert (metrics.valid, metrics.invalid, metrics.loaded) == (valid, distinct - valid, valid)


def test_validate_split_agrees_with_valid_and_rejects(spark, sf_dir):
    split = {r.feed_seq: (r.valid, list(r.errors)) for r in feed_jobs.validate_split(spark, sf_dir).collect()}
    valid = {r.feed_seq for r in feed_jobs.feed_validate(spark, sf_dir).collect()}
    rejects = {r.feed_seq: list(r.errors) for r in feed_jobs.feed_rejects(spark, sf_dir).collect()}
    assert {k for k, (ok, _) in split.items() if ok} == valid
    assert {k: e for k, (ok, e) in split.items() if not ok} == rejects


def test_quarantine_by_run_sums_to_the_reason_summary(spark, sf_dir):
    per_run = feed_jobs.quarantine_by_run(spark, sf_dir).collect()
    totals = {}
    for r in per_run:
        totals[r.field] = totals.get(r.field, 0) + r.rejects
    assert totals == {r.field: r.rejects for r in feed_jobs.reject_reason_summary(spark, sf_dir).collect()}


def test_rejected_ids_are_written_in_decimal(spark):
    ids = ["1e10", "1.5e3", "2.5e-3", "12.0", "7", '"x"', "null", "true"]
    rows = [(i, f'{{"id": {text}}}') for i, text in enumerate(ids)]
    df = v.validate(v.parse_json_text(spark.createDataFrame(rows, "n int, record string"), "record"))
    got = {r.n: r.rid for r in df.select("n", v.reject_id().alias("rid")).collect()}
    assert [got[i] for i in range(len(ids))] == ["10000000000", "1500", "0.0025", "12", "7", "x", None, "true"]
