"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolith.llm.staging import stage, unstage


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (a, b): columns id, component.

    Each pass takes the smallest label among an id's neighbours and then the
    label of that label, so paths shorten by half or more per pass. Both steps
    aggregate before they shuffle, and no component meets in one task. Links
    with a null end and self links are ignored; an empty table gives an empty one.
    """
    links = links.where("a <> b").select("a", "b")
    both = stage(links.union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .select(F.col("a").alias("id"), "component")
            .union(labels)
            .groupBy("id")
            .agg(F.min("component").alias("component"))
        )
        near = stage(near, "labels")
        up = near.select(F.col("id").alias("component"), F.col("component").alias("top"))
        after = stage(near.join(up, "component").select("id", F.col("top").alias("component")), "labels")
        settled = labels.join(after.withColumnRenamed("component", "now"), "id").where("component <> now").isEmpty()
        unstage(near, labels)
        if settled:
            unstage(both)
            return after
        labels = after
