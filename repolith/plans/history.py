"""Jobs that follow repositories and bookmarks over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolith.functions.timeparse import parse_iso_utc
from repolith.operators import history
from repolith.operators import validate as v
from repolith.plans.feed import FEED_KEY, feed, validated_feed
from repolith.session import new_run_dir, use_utc
from repolith.sources.tables import BOOKMARK_LOG, read_table

#: Descriptive columns whose changes make a new version of a repository.
TRACKED = ("name", "full_name", "description", "language", "html_url")


def repo_history(spark: SparkSession, data_dir: str, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Every version of each repository's descriptive values, and the feed positions between which it held.

    Records count in order of arrival. The valid records are stored first,
    since each is compared with its neighbours.
    """
    valid = v.split(validated_feed(feed(spark, data_dir)), ["id", FEED_KEY, "fetched_at", *tracked], valid=True)
    path = f"{new_run_dir(spark, 'repo_history')}/valid"
    valid.dropDuplicates([FEED_KEY]).write.parquet(path)
    found = history.versions(spark.read.parquet(path), "id", FEED_KEY, tracked)
    return found.select("id", F.col(FEED_KEY).alias("from_seq"), F.col("next_start").alias("to_seq"), "fetched_at", *tracked)


def star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars each repository gained since the last nightly run that had it.

    A repository's last valid record of a run counts. The records are reduced
    to one per run and repository before the runs are compared, so a window
    holds at most one row per night.
    """
    valid = v.split(validated_feed(feed(spark, data_dir)), ["run_id", "id", FEED_KEY, "stargazers_count"], valid=True)
    last = valid.groupBy("run_id", "id").agg(F.max_by("stargazers_count", FEED_KEY).alias("stargazers_count"))
    runs = Window.partitionBy("id").orderBy("run_id")
    return last.select(
        "run_id", "id", "stargazers_count",
        F.lag("run_id").over(runs).alias("previous_run_id"),
        (F.col("stargazers_count") - F.lag("stargazers_count").over(runs)).alias("gained"),
    )


def bookmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published bookmark with the readable one before it, and whether it moved back."""
    use_utc(spark)
    log = read_table(spark, data_dir, BOOKMARK_LOG).withColumn("value", parse_iso_utc("value"))
    found = history.with_nearest(log, "source_key", "version", "value", "previous_value")
    moved_back = F.coalesce(F.col("value") < F.col("previous_value"), F.lit(False))
    return found.select("version", "committed_at", "source_key", "value", "previous_value", moved_back.alias("moved_back"))
