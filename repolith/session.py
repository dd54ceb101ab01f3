"""Session settings the jobs rely on: UTC, the reporting time and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from repolith.functions.timeparse import parse_iso_utc

AS_OF_CONF = "repolith.as_of"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Show and collect timestamps in UTC, and read JSON objects that repeat a member name (the last one counts)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def as_of_text(spark: SparkSession, as_of: str | datetime | None = None) -> str:
    """The given reporting time, else that of the session conf ``repolith.as_of``, else now."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or datetime.now(timezone.utc)
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return as_of.isoformat(sep=" ")
    return str(as_of)


def as_of_column(spark: SparkSession, as_of: str | datetime | None = None) -> Column:
    """The reporting time as a timestamp literal; text without a zone is UTC."""
    text = as_of_text(spark, as_of)
    col = parse_iso_utc(F.lit(text))
    return F.coalesce(col, F.raise_error(F.lit(f"as_of is not an ISO 8601 time: {text!r}")))


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged versions and job outputs.

    Taken from ``spark.checkpoint.dir``. Only a local session without one gets
    a fresh temporary folder (and that folder becomes its checkpoint folder);
    a cluster session must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="repolith-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the work root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
