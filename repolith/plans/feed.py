"""Jobs over the landed record feed (``repo_feed``).

The feed holds one raw JSON record per row. Pages landed twice repeat rows
with the same ``feed_seq`` and identical content, so every job counts a
``feed_seq`` once: validation runs first, row by row with no shuffle, and
deduplication happens on the narrower validated rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.model import DATETIME, INT, REPO_COLUMNS, REPO_MODEL, STR, Field, RecordModel
from repolith.functions.text import strip_unicode
from repolith.operators import enrich, incremental, merge, metrics, quality, reports
from repolith.operators.conform import violations
from repolith.operators import validate as v
from repolith.plans.reports import snapshot
from repolith.session import as_of_column, new_run_dir, use_utc
from repolith.sources.tables import REPO_FEED, WATERMARKS, read_table
from repolith.sources.versioned import VersionedTable

FEED_BOOKMARK = "repo_feed_updated_at"
FEED_KEY = "feed_seq"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, REPO_FEED)


def validated_feed(landed: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    """Every landed row (replays included) with typed columns and its ``errors``."""
    return v.validate(v.parse_json_text(landed, "record"), model)


def valid_rows(validated: DataFrame, model: RecordModel = REPO_MODEL, dedupe: bool = True) -> DataFrame:
    rows = v.split(validated, [FEED_KEY, *model.names], valid=True)
    return rows.dropDuplicates([FEED_KEY]) if dedupe else rows


def reject_rows(validated: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    cols = [FEED_KEY, "run_id", "page", "pos", v.reject_id(model).alias("id"), v.ERRORS, "record"]
    return v.split(validated, cols, valid=False).dropDuplicates([FEED_KEY])


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation split itself: every distinct record with its verdict and the fields at fault.

    One row per distinct ``feed_seq``: run, page and position, the record's id
    member as text, whether it passed, and the sorted failing fields (empty
    when it passed). Valid rows continue as typed rows; the others are the
    quarantine.
    """
    validated = validated_feed(feed(spark, data_dir))
    return validated.select(
        FEED_KEY, "run_id", "page", "pos", v.reject_id(REPO_MODEL).alias("id"),
        v.is_valid().alias("valid"), v.ERRORS,
    ).dropDuplicates([FEED_KEY])


def feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned rows of the valid records, one per distinct ``feed_seq``."""
    return valid_rows(validated_feed(feed(spark, data_dir)))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records with the model fields at fault, one per distinct ``feed_seq``."""
    return reject_rows(validated_feed(feed(spark, data_dir)))


def schema_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten declared members of each object record, as JSON text, uncoerced."""
    parsed = v.parse_json_text(feed(spark, data_dir), "record")
    return v.project_fields(parsed).select(FEED_KEY, *REPO_COLUMNS).dropDuplicates([FEED_KEY])


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric members as bigint and time members as UTC timestamps, NULL where unsafe."""
    parsed = v.parse_json_text(feed(spark, data_dir), "record")
    cols = ["id", "stargazers_count", "forks_count", "created_at", "updated_at"]
    return v.coerce_fields(parsed).select(FEED_KEY, *cols).dropDuplicates([FEED_KEY])


def strip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and full names without Unicode whitespace at either end."""
    parsed = v.extract_members(v.parse_json_text(feed(spark, data_dir), "record"))
    rows = parsed.filter(F.col(v.IS_OBJECT) & (v.member_type("name") == "STRING"))
    return rows.select(
        FEED_KEY,
        strip_unicode(v.member_text("name")).alias("name"),
        strip_unicode(v.member_text("full_name")).alias("full_name"),
    ).dropDuplicates([FEED_KEY])


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions stripped, then cut to 500 code points; other description types are left out."""
    parsed = v.extract_members(v.parse_json_text(feed(spark, data_dir), "record"))
    kind = v.member_type("description")
    rows = parsed.filter(F.col(v.IS_OBJECT) & (kind.isNull() | kind.isin("STRING", "VOID")))
    return rows.select(FEED_KEY, v.member_text("description").alias("description")).dropDuplicates([FEED_KEY])


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per failing field; a record failing two fields counts under both."""
    rejects = feed_rejects(spark, data_dir)
    return (rejects.select(F.explode(v.ERRORS).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("rejects"))
            .orderBy(F.desc("rejects"), "field"))


def quarantine_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per nightly run and failing field, to show when a feed fault started."""
    rejects = feed_rejects(spark, data_dir)
    return (rejects.select("run_id", F.explode(v.ERRORS).alias("field"))
            .groupBy("run_id", "field").agg(F.count(F.lit(1)).alias("rejects"))
            .orderBy("run_id", F.desc("rejects"), "field"))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and loaded counts of one ingest of the whole feed."""
    return metrics.ingest_metrics(validated_feed(feed(spark, data_dir)), (FEED_KEY,))


def ingest_metrics_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and loaded counts per nightly run."""
    return metrics.ingest_metrics(validated_feed(feed(spark, data_dir)), (FEED_KEY,), by=("run_id",))


def latest_per_id(valid: DataFrame) -> DataFrame:
    """The last-arrived (greatest ``feed_seq``) valid record per repository id."""
    return merge.last_write_wins(valid, "id", order=(FEED_KEY,), columns=[FEED_KEY, *REPO_COLUMNS[1:]])


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_rows(validated_feed(feed(spark, data_dir)), dedupe=False)
    return latest_per_id(valid)


def merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with the last-arrived valid feed record per id upserted into it."""
    valid = valid_rows(validated_feed(feed(spark, data_dir)), dedupe=False)
    winners = latest_per_id(valid).drop(FEED_KEY)
    return merge.keyed_upsert(snapshot(spark, data_dir), winners, "id")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged table as a new version of the repository table and return it."""
    repos = VersionedTable(spark, f"{new_run_dir(spark, 'keyed_upsert')}/repos")
    repos.write(merged_table(spark, data_dir))
    return repos.read()


def feed_bookmark(spark: SparkSession, data_dir: str, key: str = FEED_BOOKMARK) -> datetime | None:
    return incremental.bookmark_value(read_table(spark, data_dir, WATERMARKS), key)


def incremental_filter(spark: SparkSession, data_dir: str, full_refresh: bool = False) -> DataFrame:
    """Valid feed rows updated at or after the feed's bookmark (all rows on a full refresh)."""
    since = None if full_refresh else feed_bookmark(spark, data_dir)
    rows = valid_rows(validated_feed(feed(spark, data_dir)), dedupe=False)
    return incremental.incremental_filter(rows, since, full_refresh).dropDuplicates([FEED_KEY])


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookmarks after an incremental feed load: the feed's key moves to the newest loaded update.

    The loaded rows are published first; only then is the bookmark table written.
    """
    run_dir = new_run_dir(spark, "watermark_advance")
    loaded, bookmarks = (VersionedTable(spark, f"{run_dir}/{name}") for name in ("loaded", "bookmarks"))
    loaded.write(incremental_filter(spark, data_dir, full_refresh=False))
    marks = read_table(spark, data_dir, WATERMARKS)
    bookmarks.write(incremental.advance_bookmarks(marks, loaded.read(), FEED_BOOKMARK))
    return bookmarks.read()


def feed_to_lang_stats(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Per-language gold statistics of the stored table after merging the valid feed."""
    silver = enrich.silver_enrich(merged_table(spark, data_dir), as_of_column(spark, as_of))
    return reports.language_stats(silver)


def candidate_quality_gate(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None,
                           raise_on_failure: bool = True) -> DataFrame:
    """The six checks over the merged candidate table (before it may be published).

    The candidate is staged as a Parquet table in a fresh run folder first,
    so the two check aggregates read it instead of each recomputing the merge.
    Raises one error naming every failed check, unless told only to report.
    """
    staged = f"{new_run_dir(spark, 'candidate_checks')}/candidate"
    merged_table(spark, data_dir).write.parquet(staged)
    report = quality.quality_report(spark.read.parquet(staged), as_of_column(spark, as_of))
    if raise_on_failure:
        quality.enforce(report)
    return report


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking the table rules (required names, length limits), with the rules broken."""
    return violations(snapshot(spark, data_dir))


# A caller-supplied record model: repository activity fields the repository
# model does not declare, validated with the same compiler.
ACTIVITY_MODEL = RecordModel(
    fields=(
        Field("id", INT),
        Field("full_name", STR, max_length=512, pre=(F.lower,)),
        Field("watchers_count", INT),
        Field("open_issues_count", INT, required=False),
        Field("default_branch", STR, required=False, max_length=100),
        Field("updated_at", DATETIME),
    ),
    key="id",
)


def custom_schema_validate(spark: SparkSession, data_dir: str, model: RecordModel = ACTIVITY_MODEL) -> DataFrame:
    """Validate every distinct feed record against a caller-supplied model.

    One row per distinct ``feed_seq``: the model's typed, cleaned columns and
    the list of fields that fail (empty when the record is valid).
    """
    validated = validated_feed(feed(spark, data_dir), model)
    return validated.select(FEED_KEY, *model.names, v.ERRORS).dropDuplicates([FEED_KEY])
