"""Bookmarks (watermarks) and the incremental filter they drive.

A bookmark is the greatest ``updated_at`` already loaded for a source. An
incremental load keeps records updated at or after it; afterwards the
bookmark advances to the greatest loaded ``updated_at`` and never moves back.
A full refresh ignores the bookmark, which recovers late records.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolith.functions.timeparse import parse_iso_utc

BOOKMARK_SCHEMA = "source_key string, value timestamp"
_EPOCH = datetime(1970, 1, 1)


def parse_bookmarks(marks: DataFrame) -> DataFrame:
    """Bookmark table with ``value`` as a UTC timestamp (text is parsed strictly)."""
    value = F.col("value")
    if dict(marks.dtypes).get("value") == "string":
        value = parse_iso_utc(value)
    return marks.select("source_key", value.cast("timestamp").alias("value"))


def bookmark_value(marks: DataFrame, key: str) -> datetime | None:
    """The parsed bookmark for ``key``, in UTC without a zone; None when absent or unreadable.

    The bookmark table holds one row per source, so this reads one scalar.
    """
    row = parse_bookmarks(marks).filter(F.col("source_key") == key).select(F.unix_micros("value").alias("micros")).limit(1).collect()
    return _EPOCH + timedelta(microseconds=row[0].micros) if row and row[0].micros is not None else None


def incremental_filter(records: DataFrame, since: datetime | None, full_refresh: bool = False,
                       column: str = "updated_at", day: str | None = None) -> DataFrame:
    """Records updated at or after ``since`` (UTC if without a zone); all on a full refresh or without a bookmark.

    ``day`` names a column with the UTC day of ``column``. If the records are
    stored in a folder per day, folders of days before ``since`` are not read.
    """
    if full_refresh or since is None:
        return records
    # A time without a zone would be read in the zone of the machine.
    since = since if since.tzinfo else since.replace(tzinfo=timezone.utc)
    if day is not None:
        records = records.filter(F.col(day) >= F.lit(since.astimezone(timezone.utc).date()))
    return records.filter(F.col(column) >= F.lit(since))


def advance_bookmarks(marks: DataFrame, loaded: DataFrame, key: str, column: str = "updated_at") -> DataFrame:
    """New bookmark table: ``key`` moves to the greatest loaded time if that is later.

    Other keys keep their values. With nothing loaded the table is unchanged,
    and an absent key is added only when rows were loaded. The update is a
    union and a max per key, so it never moves a bookmark back.
    """
    current = parse_bookmarks(marks)
    newest = (loaded.agg(F.max(column).alias("value"))
              .filter(F.col("value").isNotNull())
              .select(F.lit(key).alias("source_key"), F.col("value").cast("timestamp").alias("value")))
    return current.unionByName(newest).groupBy("source_key").agg(F.max("value").alias("value"))
