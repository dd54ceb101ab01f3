"""Edges of the record rules, with expected values worked out by hand. All records are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from repolith.model import INT, STR, Field, RecordModel
from repolith.operators import quality, validate as v
from repolith.operators.quality import QualityCheckError
from repolith.plans import feed, quality as checks
from repolith.session import as_of_text, use_utc

GOOD = {"id": 1, "name": "a", "full_name": "o/a", "description": None, "stargazers_count": 2, "forks_count": 3,
        "language": "Go", "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z", "html_url": "u"}


def _validated(spark, texts, model=None):
    use_utc(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "feed_seq long, record string")
    rows = feed.validated_feed(df, model) if model else feed.validated_feed(df)
    return {r.feed_seq: r for r in rows.drop(*[c for c, t in rows.dtypes if "variant" in t]).collect()}


def test_only_one_whole_json_value_is_a_record(spark):
    good = json.dumps(GOOD)
    got = _validated(spark, [good, good + " trailing", good[:-1] + ', "id": 7}', good + good, "", " " + good + "\n"])
    assert [got[i].errors for i in range(6)] == [[], ["record"], [], ["record"], ["record"], []]
    assert got[2].id == 7


def test_a_final_line_break_is_no_part_of_a_number_or_time(spark):
    got = _validated(spark, [json.dumps({**GOOD, "id": "12\n"}), json.dumps({**GOOD, "id": "12"})])
    assert got[0].errors == ["id"] and got[1].id == 12


def test_description_is_cleaned_once(spark, tmp_path):
    text = " " + "x" * 499 + " tail"
    spark.createDataFrame([(1, 1, json.dumps({**GOOD, "description": text}))], "feed_seq long, run_id long, record string") \
        .write.parquet(str(tmp_path / "repo_feed.parquet"))
    assert feed.clean_description(spark, str(tmp_path)).first().description == "x" * 499 + " "


def test_optional_value_cleaned_to_null_is_valid(spark):
    def blank(c):
        return F.when(c != "", c)

    model = RecordModel(fields=(Field("id", INT), Field("a", STR, required=False, pre=(blank,)),
                                Field("b", STR, required=False, post=(blank,)), Field("c", STR, pre=(blank,))), key="id")
    got = _validated(spark, ['{"id": 1, "a": "", "b": "", "c": "x"}', '{"id": 1, "a": 5, "b": 5, "c": ""}'], model)
    assert got[0].errors == [] and got[1].errors == ["a", "b", "c"]


def test_custom_check_sees_the_uncut_value(spark):
    table = spark.createDataFrame([(0.9,), (0.9,)], "x double")
    row = quality.check(table, "low_mean", F.avg("x"), lambda m: m < 0.5, "mean is high").first()
    assert not row.passed


def test_stale_table_fails_without_a_reporting_time(spark, small_dir):
    spark.conf.unset("repolith.as_of")
    try:
        assert as_of_text(spark) > "2024-02"
        with pytest.raises(QualityCheckError, match="data_freshness"):
            checks.quality_gate(spark, small_dir)
    finally:
        spark.conf.set("repolith.as_of", "2024-01-31 00:00:00")
