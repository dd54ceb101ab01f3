"""Memory of the keys a job has seen, as ranges of consecutive keys.

Arrival numbers are nearly dense, so millions of keys make few ranges. Ranges
are cut at multiples of ``BLOCK_KEYS``: all work on them is per block, so no
task holds more than a block's keys, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_KEYS = 1 << 14
RANGES_SCHEMA = "block bigint, first bigint, last bigint"


def _block(key: str) -> F.Column:
    return F.floor(F.col(key) / BLOCK_KEYS).cast("bigint")


def add_keys(ranges: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ranges with the (non-null) keys of ``keys`` added; repeated keys change nothing."""
    one = keys.select(_block(key).alias("block"), F.col(key).alias("first"), F.col(key).alias("last"))
    order = Window.partitionBy("block").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    every = ranges.unionByName(one.distinct().where("first is not null"))
    every = every.withColumn("gap", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    every = every.withColumn("run", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return every.groupBy("block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def unseen(rows: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """The rows whose key lies in none of the ranges, one row per key.

    Rows that share a key must be copies. Keys and range starts are put in
    order per block; the last start before a key tells whether it is covered.
    """
    payload = F.struct(*rows.columns)
    new = rows.dropDuplicates([key]).select(
        _block(key).alias("block"), F.col(key).alias("at"), F.lit(None).cast("bigint").alias("last"), payload.alias("row"))
    old = ranges.join(new.select("block").distinct(), "block", "left_semi").select(
        "block", F.col("first").alias("at"), "last", F.lit(None).cast(new.schema["row"].dataType).alias("row"))
    # A range that starts at the key itself comes first.
    order = Window.partitionBy("block").orderBy("at", F.col("row").isNotNull())
    covered = F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    marked = old.unionByName(new).withColumn("covered", covered)
    return marked.where(F.col("row").isNotNull() & (F.col("covered").isNull() | (F.col("covered") < F.col("at")))).select("row.*")
