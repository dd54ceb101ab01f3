"""Keyed tables whose upserts rewrite only the buckets they touch.

The rows of a :class:`BucketedTable` are laid out by a hash of their key, one
folder per bucket. A version of the table is a small list of such folders
(itself a :class:`~repolith.sources.versioned.VersionedTable`). An upsert reads
and rewrites the buckets that hold changed keys; the new version lists their
new folders beside the old ones of all other buckets. Readers of an earlier
version are not disturbed, and a version that is never published is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.operators import merge
from repolith.sources.versioned import VersionedTable

_BUCKET = "_bucket"
#: ``bucket`` is null for a dataset that was adopted as it is and holds rows of all buckets.
_LAYOUT_SCHEMA = "bucket int, buckets int, path string"


class BucketedTable:
    """A table with unique ``key`` values and the columns of ``schema`` (DDL).

    ``buckets`` applies when the first upsert lays the table out; choose it so
    that a bucket is a few hundred megabytes. The list of folders is bounded by
    it and is all that the driver holds.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "id", buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.versions = VersionedTable(spark, f"{self.root}/versions")

    def current_path(self) -> str | None:
        """The published version, as the folder of its list of buckets."""
        return self.versions.current_path()

    def _layout(self, version: str | None) -> list:
        version = version or self.current_path()
        return self.spark.read.schema(_LAYOUT_SCHEMA).parquet(version).collect() if version else []

    def bucket_paths(self, version: str | None = None) -> dict[int | None, str]:
        """Folder of each bucket of a version (default: the published one)."""
        return {row["bucket"]: row["path"] for row in self._layout(version)}

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: str | None = None) -> DataFrame:
        """All rows of a version (default: the published one; an empty table if there is none)."""
        return self._load([row["path"] for row in self._layout(version)])

    def _stage_layout(self, layout: list[tuple]) -> str:
        return self.versions.stage(self.spark.createDataFrame(layout, _LAYOUT_SCHEMA).coalesce(1))

    def adopt(self, path: str) -> None:
        """Publish an existing dataset without copying it; the first upsert lays it out in buckets."""
        self.publish(self._stage_layout([(None, self.buckets, path)]))

    def stage_upsert(self, changes: DataFrame, apply: Callable[[DataFrame, DataFrame, str], DataFrame] = merge.keyed_upsert) -> str:
        """Apply changes to the buckets they fall into; returns the new version, unseen until :meth:`publish`.

        ``apply(rows, changes, key)`` merges the changes into the rows of these buckets.
        """
        layout = self._layout(None)
        buckets = layout[0]["buckets"] if layout else self.buckets
        whole = any(row["bucket"] is None for row in layout)
        folder = f"{self.root}/data-{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        changes.write.parquet(f"{folder}/changes")
        changes = self.spark.read.schema(changes.schema).parquet(f"{folder}/changes")
        touched = {row[0] for row in changes.select(bucket).distinct().collect()}
        if whole:
            touched = set(range(buckets))
        old = self._load([row["path"] for row in layout if whole or row["bucket"] in touched])
        merged = apply(old, changes, self.key).select(*old.columns, bucket.alias(_BUCKET))
        merged.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(f"{folder}/rows")
        filled = self.spark.read.parquet(f"{folder}/rows").select(_BUCKET).distinct().collect() if touched else []
        kept = [tuple(row) for row in layout if not whole and row["bucket"] not in touched]
        made = [(row[0], buckets, f"{folder}/rows/{_BUCKET}={row[0]}") for row in filled]
        return self._stage_layout(kept + made)

    def publish(self, version: str, batch_id: int | None = None) -> None:
        self.versions.publish(version, batch_id)
