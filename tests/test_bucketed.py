"""Bucketed tables rewrite only touched buckets; key ranges remember exactly the keys seen."""

from __future__ import annotations

import os
import random
import tempfile

from repolith.operators import keyranges
from repolith.sources.bucketed import BucketedTable


def _root(spark):
    return tempfile.mkdtemp(prefix="bucketed-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_an_adopted_dataset_is_laid_out_by_the_first_upsert(spark):
    root = _root(spark)
    spark.createDataFrame([(i, "a") for i in range(50)], "id bigint, v string").write.parquet(f"{root}/given")
    files = sorted(os.listdir(f"{root}/given"))
    table = BucketedTable(spark, f"{root}/t", "id bigint, v string", buckets=4)
    table.adopt(f"{root}/given")
    table.publish(table.stage_upsert(spark.createDataFrame([(7, "b")], "id bigint, v string")))
    assert {r.id: r.v for r in table.read().collect()} == {i: "b" if i == 7 else "a" for i in range(50)}
    assert sorted(table.bucket_paths()) == [0, 1, 2, 3] and sorted(os.listdir(f"{root}/given")) == files


def test_key_ranges_equal_a_set_of_keys(spark, monkeypatch):
    monkeypatch.setattr(keyranges, "BLOCK_KEYS", 50)
    rng = random.Random(6)
    ranges, seen = spark.createDataFrame([], keyranges.RANGES_SCHEMA), set()
    for _ in range(4):
        keys = [rng.randint(-120, 400) for _ in range(150)]
        batch = spark.createDataFrame([(k, k * 2, "x") for k in keys], "k bigint, block bigint, last string")
        fresh = keyranges.unseen(batch, ranges, "k")
        assert sorted(tuple(r) for r in fresh.collect()) == sorted((k, k * 2, "x") for k in set(keys) - seen)
        seen |= set(keys)
        rows = keyranges.add_keys(ranges, fresh, "k").collect()
        ranges = spark.createDataFrame(rows, keyranges.RANGES_SCHEMA)
        assert sorted(k for r in rows for k in range(r["first"], r["last"] + 1)) == sorted(seen)
        edges = {r["last"] + 1 for r in rows} & {r["first"] for r in rows}
        assert all(edge % 50 == 0 for edge in edges)
