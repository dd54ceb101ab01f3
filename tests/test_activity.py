"""Loading a table under a caller-supplied model; the records are made up for the test."""

from __future__ import annotations

import tempfile

import pytest

from repolith.model import INT, STR, Field, RecordModel
from repolith.operators import validate as v
from repolith.plans import activity

RECORDS = [
    ('{"id": 1}', (1, False, 0, 0.0, 0.0)),
    ('{"id": 2, "fork": "YES", "open_issues_count": "3", "stargazers_count": "-1.5e1", "forks_count": true}', (2, True, 3, -15.0, 1.0)),
    ('{"id": 3, "fork": 0, "stargazers_count": 2.25}', (3, False, 0, 2.25, 0.0)),
    ('{"id": 4, "fork": null}', ["fork"]),
    ('{"id": 5, "fork": "maybe", "stargazers_count": "1 ", "forks_count": "1e999"}', ["fork", "forks_count", "stargazers_count"]),
    ('{"id": 6, "fork": 2, "forks_count": "NaN"}', ["fork", "forks_count"]),
    ('{"fork": true}', ["id"]),
    ("[]", ["record"]),
]


def test_activity_model(spark):
    landed = spark.createDataFrame(
        [(i, 1, 1, i, record) for i, (record, _) in enumerate(RECORDS)] + [(0, 1, 1, 0, RECORDS[0][0]), (99, 2, 1, 0, '{"id": 3}')],
        "feed_seq long, run_id long, page int, pos int, record string")
    root = tempfile.mkdtemp(prefix="activity-", dir=spark.conf.get("spark.checkpoint.dir"))
    loaded = activity.load_table(landed, activity.ACTIVITY_MODEL, root)
    rows = {r.id: tuple(r[c] for c in activity.ACTIVITY_MODEL.names) for r in loaded.table.read().collect()}
    assert rows == {1: RECORDS[0][1], 2: RECORDS[1][1], 3: (3, False, 0, 0.0, 0.0)}
    assert {r.feed_seq: r.errors for r in loaded.quarantine.read().collect()} == {
        i: expected for i, (_, expected) in enumerate(RECORDS) if isinstance(expected, list)}


def test_landed_activity_has_one_row_per_id(spark, sf_dir):
    table = activity.repo_activity_load(spark, sf_dir)
    assert table.columns == ["id", "feed_seq", "fork", "open_issues_count", "stargazers_count", "forks_count"]
    assert 0 < table.count() == table.select("id").distinct().count()


def test_field_names_may_not_hide_columns(spark):
    landed = v.parse_json_text(spark.createDataFrame([(1, "{}")], "feed_seq long, record string"))
    with pytest.raises(ValueError, match="record"):
        v.validate(landed, RecordModel((Field("id", INT), Field("record", STR))))
