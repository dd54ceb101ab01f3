"""Landed tables: one Parquet dataset per table, ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

REPO_SNAPSHOT = "repo_snapshot"
REPO_FEED = "repo_feed"
API_PAGES = "api_pages"
WATERMARKS = "watermarks"
BOOKMARK_LOG = "bookmark_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    try:
        read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
