"""Positions and running sums over tables of any size, without one task seeing them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolith.llm.staging import stage

_PART = 1_024


def number_rows(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``position`` (from 0, ascending by ``order``, nulls first) and ``size`` of their group.

    The rows are sorted by range over all tasks; what each task holds of a
    group is counted, and running sums over these few counts give every row
    its position. Rows equal in ``order`` follow each other in any order.
    """
    keys = (group, *order, "tie")
    ranged = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stage(ranged.drop("tie").withColumn("at", F.monotonically_increasing_id()), "ranked")
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy(group, "part")
        .agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .select(
            group,
            "part",
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(whole).alias("size"),
        )
    )
    return ranged.join(parts, [group, "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def sum_before(rows: DataFrame, position: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over all rows with a smaller ``position`` (0, 1, 2, ...)."""
    rows = rows.withColumn("part", F.expr(f"`{position}` div {_PART}"))
    up_to = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum(value).alias("n")).select("part", F.coalesce(F.sum("n").over(up_to), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("base") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.join(parts, "part").withColumn(name, total).drop("part", "base")
