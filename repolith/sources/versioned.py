"""Versioned Parquet tables with commit markers.

Plain Parquet has no atomic replace or MERGE, and Spark cannot overwrite a
path it is reading. A :class:`VersionedTable` therefore writes every version
to a fresh folder and publishes it by appending a commit record to a small
log (``_commits``, JSON written by Spark). Readers see the latest committed
version only, so a candidate that fails its checks is never visible, and a
crash between staging and publishing leaves the previous version in force.
A commit may carry a batch id, which lets a streaming writer skip a batch it
already committed. One writer per table is assumed.

``mode="append"`` makes every committed folder part of the table instead,
for bronze and quarantine tables that grow batch by batch.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

COMMIT_SCHEMA = "seq bigint, path string, batch_id bigint, committed_at timestamp"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, mode: str = "snapshot"):
        if mode not in ("snapshot", "append"):
            raise ValueError("mode must be 'snapshot' or 'append'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.mode = mode
        self.log_path = f"{self.root}/_commits"
        self._log: list | None = None

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _entries(self) -> list:
        """The commit log, read once per instance; this instance's own commits are appended to it.

        The log holds one small record per commit, so it is read whole.
        """
        if self._log is None:
            self._log = sorted(self.commits().collect(), key=lambda r: r["seq"])
        return self._log

    def _last(self):
        entries = self._entries()
        return entries[-1] if entries else None

    def current_path(self) -> str | None:
        last = self._last()
        return last["path"] if last else None

    def committed_paths(self) -> list[str]:
        """Folders of the table: the latest one, or all of them in append mode."""
        if self.mode == "snapshot":
            path = self.current_path()
            return [path] if path else []
        return list(dict.fromkeys(r["path"] for r in self._entries()))

    def has_batch(self, batch_id: int) -> bool:
        return any(r["batch_id"] == batch_id for r in self._entries())

    def last_batch(self) -> int | None:
        """The greatest committed batch id, None if no commit carries one."""
        return max((r["batch_id"] for r in self._entries() if r["batch_id"] is not None), default=None)

    def read(self, schema: str | None = None, after_batch: int | None = None) -> DataFrame:
        """The table, or of an append table only what batches after ``after_batch`` added."""
        paths = self.committed_paths()
        if after_batch is not None:
            paths = [r["path"] for r in self._entries() if r["batch_id"] is not None and r["batch_id"] > after_batch]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{self.root} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None and self.mode == "append":
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder that no reader sees until :meth:`publish`."""
        path = f"{self.root}/v-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path

    def publish(self, path: str, batch_id: int | None = None) -> None:
        last = self._last()
        seq = (last["seq"] + 1) if last else 1
        record = [(seq, path, batch_id, datetime.now(timezone.utc))]
        committed = self.spark.createDataFrame(record, COMMIT_SCHEMA)
        committed.coalesce(1).write.mode("append").json(self.log_path)
        self._entries().append(Row(seq=seq, path=path, batch_id=batch_id, committed_at=record[0][3]))

    def adopt(self, path: str) -> None:
        """Publish an existing dataset as a version without copying it."""
        self.publish(path)

    def write(self, df: DataFrame, batch_id: int | None = None) -> str:
        path = self.stage(df)
        self.publish(path, batch_id)
        return path
