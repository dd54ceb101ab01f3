"""Report jobs over the stored repository table (``repo_snapshot``).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Jobs that
depend on the reporting time take ``as_of`` (see :mod:`repolith.session`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolith.functions import derived
from repolith.functions.timeparse import parse_iso_utc
from repolith.operators import enrich
from repolith.operators import reports as ops
from repolith.session import as_of_column, new_run_dir, use_utc
from repolith.sources.tables import REPO_SNAPSHOT, WATERMARKS, read_table
from repolith.sources.versioned import VersionedTable


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, REPO_SNAPSHOT)


def silver(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    return enrich.silver_enrich(snapshot(spark, data_dir), as_of_column(spark, as_of))


def silver_enrich(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Silver table: language filled, fork ratio (3 places), star tier, age in days."""
    return silver(spark, data_dir, as_of)


def fill_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir).select("id", derived.fill_language("language").alias("language"))


def fork_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fork ratio at the silver precision (3 places) and the report precision (2 places)."""
    return snapshot(spark, data_dir).select(
        "id",
        derived.fork_ratio("forks_count", "stargazers_count", 3).alias("fork_ratio"),
        derived.fork_ratio("forks_count", "stargazers_count", 2).alias("fork_ratio_2"),
    )


def star_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir).select("id", derived.star_tier("stargazers_count").alias("star_tier"))


def repo_age_days(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    ref = as_of_column(spark, as_of)
    return snapshot(spark, data_dir).select(
        "id", derived.repo_age_days("created_at", ref).cast("int").alias("repo_age_days"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookmark texts read as UTC timestamps; unreadable text gives NULL."""
    use_utc(spark)
    marks = read_table(spark, data_dir, WATERMARKS)
    return marks.select("source_key", parse_iso_utc("value").alias("value"))


def _published(gold: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Make ``gold`` the current version of the dataset ``out_dir/name`` and read it back."""
    spark = gold.sparkSession
    table = VersionedTable(spark, f"{out_dir or new_run_dir(spark, 'gold')}/{name}")
    table.write(gold)
    return table.read()


def lang_stats(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Write the per-language statistics as a gold dataset, replacing what readers saw, and return it."""
    gold = _published(ops.language_stats(silver(spark, data_dir, as_of)), "lang_stats", out_dir)
    return gold.orderBy(F.desc("repo_count"), "language")


def top_repos_by_language(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write the top three repositories of each language as a gold dataset, replacing what readers saw, and return it."""
    gold = _published(ops.top_by_language(silver(spark, data_dir, as_of), 3), "top_repos_by_language", out_dir)
    return gold.orderBy("language", "rank_in_language", "name")


def avg_age_by_language(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    return ops.avg_age_by_language(silver(spark, data_dir, as_of))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.row_count(snapshot(spark, data_dir))


def language_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.language_breakdown(snapshot(spark, data_dir), 15)


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.star_distribution(snapshot(spark, data_dir))


def most_forked(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.most_forked(snapshot(spark, data_dir), 10)


def recently_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recently_updated(snapshot(spark, data_dir), 10)


def top_ten_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_by_stars(snapshot(spark, data_dir), 10, with_updated=True)


def top_five_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_by_stars(snapshot(spark, data_dir), 5, with_updated=False)


def star_threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.star_threshold_filter(snapshot(spark, data_dir), 10_000)


def analytics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stored-table reports as one table: report name, position (1, 2, ...), row as JSON.

    Each report keeps its own order in ``position``; the bronze table is read
    once per report, column-pruned to what that report needs.
    """
    bronze = snapshot(spark, data_dir)
    parts = {
        "language_breakdown": ops.language_breakdown(bronze, 15),
        "star_distribution": ops.star_distribution(bronze),
        "most_forked": ops.most_forked(bronze, 10),
        "recently_updated": ops.recently_updated(bronze, 10),
    }
    out = None
    for name, df in parts.items():
        rows = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
                         F.monotonically_increasing_id().alias("_order"))
        # Each report holds at most a few dozen rows, so numbering them in one window is cheap.
        numbered = rows.withColumn("position", F.row_number().over(Window.orderBy("_order"))).drop("_order")
        out = numbered if out is None else out.unionByName(numbered)
    return out.select("report", "position", "row")
