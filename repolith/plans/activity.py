"""A second table from the same feed: repository activity, under a caller-supplied record model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.model import BOOL, FLOAT, INT, Field, RecordModel
from repolith.operators import merge
from repolith.operators import validate as v
from repolith.plans.feed import FEED_KEY, feed, validated_feed
from repolith.session import new_run_dir
from repolith.sources.versioned import VersionedTable

ACTIVITY_MODEL = RecordModel(
    fields=(
        Field("id", INT),
        Field("fork", BOOL, default=False),
        Field("open_issues_count", INT, default=0),
        Field("stargazers_count", FLOAT, default=0.0),
        Field("forks_count", FLOAT, default=0.0),
    ),
    key="id",
)


@dataclass(frozen=True)
class LoadedTable:
    """``table``: the last valid record per key. ``quarantine``: the invalid records with the fields at fault."""

    table: VersionedTable
    quarantine: VersionedTable


def load_table(landed: DataFrame, model: RecordModel, root: str) -> LoadedTable:
    """Validate landed records once and write the model's table and its quarantine under ``root``.

    ``landed`` has ``feed_seq``, ``run_id``, ``page``, ``pos`` and ``record``.
    """
    spark = landed.sparkSession
    checked = validated_feed(landed, model).select(
        FEED_KEY, "run_id", "page", "pos", v.reject_id(model).alias("reject_id"), v.ERRORS,
        F.when(~v.is_valid(), F.col("record")).alias("record"), F.struct(*model.names).alias("fields"),
        v.is_valid().cast("int").alias("valid"))
    path = f"{root}/checked"
    checked.write.partitionBy("valid").parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)

    loaded = LoadedTable(VersionedTable(spark, f"{root}/table"), VersionedTable(spark, f"{root}/quarantine"))
    rejects = checked.where("valid = 0").select(
        FEED_KEY, "run_id", "page", "pos", F.col("reject_id").alias("id"), v.ERRORS, "record")
    loaded.quarantine.write(rejects.dropDuplicates([FEED_KEY]))
    valid = checked.where("valid = 1").select(FEED_KEY, "fields.*")
    others = [name for name in model.names if name != model.key]
    loaded.table.write(merge.last_write_wins(valid, model.key, order=(FEED_KEY,), columns=[FEED_KEY, *others]))
    return loaded


def repo_activity_load(spark: SparkSession, data_dir: str, model: RecordModel = ACTIVITY_MODEL) -> DataFrame:
    """Load the activity table from the landed feed; returns what was written."""
    return load_table(feed(spark, data_dir), model, new_run_dir(spark, "repo_activity")).table.read()
