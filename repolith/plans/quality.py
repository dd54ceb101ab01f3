"""Quality-check jobs over the stored repository table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.operators import quality as q
from repolith.plans.reports import snapshot
from repolith.session import as_of_column

log = logging.getLogger(__name__)

_BY_NAME = {c.name: c for c in q.STANDARD_CHECKS}


def _single(spark: SparkSession, data_dir: str, name: str, as_of) -> DataFrame:
    return q.quality_report(snapshot(spark, data_dir), as_of_column(spark, as_of), checks=(_BY_NAME[name],))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "row_count", None)


def check_no_null_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "no_null_names", None)


def check_no_null_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "no_null_stars", None)


def check_no_negative_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "no_negative_stars", None)


def check_no_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "no_duplicate_ids", None)


def check_data_freshness(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    return _single(spark, data_dir, "data_freshness", as_of)


def quality_gate(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None,
                 raise_on_failure: bool = True) -> DataFrame:
    """All six checks over the stored table.

    The report is always computed in full. The job then ends in one
    :class:`~repolith.operators.quality.QualityCheckError` naming every failed
    check and its value, if there is one. Without ``raise_on_failure`` the
    report is returned for the caller to act on.
    """
    report = q.quality_report(snapshot(spark, data_dir), as_of_column(spark, as_of))
    if raise_on_failure:
        q.enforce(report)
    return report


def check_custom(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """A caller-style custom check: no stored repository claims an update after the reporting time."""
    ref = as_of_column(spark, as_of)
    table = snapshot(spark, data_dir)
    return q.check(
        table,
        name="no_future_updates",
        value=F.count_if(F.col("updated_at") > ref),
        condition=lambda v: v == 0,
        message="updated_at lies after the reporting time",
    )
