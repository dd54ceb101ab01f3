"""Jobs that look at what the API sends and what to ask it for: owners, record fields and search ranges."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.model import INT, STR, Field, RecordModel
from repolith.operators import validate as v
from repolith.plans.feed import FEED_KEY, feed, validated_feed
from repolith.plans.reports import snapshot
from repolith.session import new_run_dir
from repolith.sources.versioned import VersionedTable

OWNER_MODEL = RecordModel(fields=(Field("id", INT), Field("login", STR, required=False), Field("type", STR, required=False)), key="id")


def owner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners with the repositories and stars they hold now, written as a gold dataset.

    A repository counts for the owner in its last valid record. An owner keeps
    one row when renamed; name and type are those last seen.
    """
    validated = validated_feed(feed(spark, data_dir))
    owner = F.try_variant_get(F.col(v.DOC), "$.owner", "variant").alias("owner")
    repos = v.split(validated, [FEED_KEY, F.col("id").alias("repo_id"), F.col("stargazers_count").alias("stars"), owner], valid=True)
    owners = v.coerce_members(v.with_variant(repos, "owner", OWNER_MODEL), OWNER_MODEL)
    last = owners.groupBy("repo_id").agg(F.max(F.struct(FEED_KEY, "stars", "id", "login", "type")).alias("last"))
    held = last.select("repo_id", "last.*").where("id is not null")
    stats = held.groupBy(F.col("id").alias("owner_id")).agg(
        F.max(F.struct(FEED_KEY, "login", "type")).alias("seen"),
        F.count("*").alias("repo_count"),
        F.sum("stars").alias("total_stars"),
        F.max(F.struct("stars", (-F.col("repo_id")).alias("least"))).alias("top"))
    gold = VersionedTable(spark, f"{new_run_dir(spark, 'owner_stats')}/owner_stats")
    gold.write(stats.select("owner_id", "seen.login", "seen.type", "repo_count", "total_stars", (-F.col("top.least")).alias("top_repo_id")))
    return gold.read()


#: Paths and kinds a task counts before it passes on partial sums.
_MOST_PATHS = 100_000


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _kind(value) -> str:
    if value is None:
        return "null"
    kinds = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    return kinds[type(value)]


def fields_of(record: str) -> set[tuple[str, str]]:
    """Path (a JSON pointer) and kind of every value of a record; lists are not entered."""
    try:
        open_values = [("", json.loads(record, parse_constant=_no_constant))]
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found = set()
    while open_values:
        path, value = open_values.pop()
        found.add((path, _kind(value)))
        if isinstance(value, dict):
            open_values += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in value.items()]
    return found


def _census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], list[int]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(path, kind, *numbers) for (path, kind), numbers in counts.items()]
        counts.clear()
        names = ["path", "kind", "records", "first_run", "last_run"]
        return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], pa.schema(
            [(n, pa.string() if n in ("path", "kind") else pa.int64()) for n in names]))

    for batch in batches:
        for run_id, record in zip(batch.column("run_id").to_pylist(), batch.column("record").to_pylist(), strict=True):
            for field in fields_of(record):
                seen = counts.setdefault(field, [0, run_id, run_id])
                seen[:] = seen[0] + 1, min(seen[1], run_id), max(seen[2], run_id)
        if len(counts) > _MOST_PATHS:
            yield flush()
    yield flush()


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field the API sent, nested ones too, with its kinds of value and the runs that carried it.

    The members are not known beforehand, so tasks walk the parsed records and
    pass on one sum per path and kind.
    """
    landed = feed(spark, data_dir).select(FEED_KEY, "run_id", "record").dropDuplicates([FEED_KEY])
    sums = landed.mapInArrow(_census, "path string, kind string, records bigint, first_run bigint, last_run bigint")
    return sums.groupBy("path", "kind").agg(
        F.sum("records").alias("records"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))


def _slices(limit: int, least: int):
    """Cut star counts (ascending rows of stars and repositories) into ranges of at most ``limit`` repositories."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["min_stars", "max_stars", "repositories", "complete"]
        start, held = least, 0
        out: list[tuple] = []
        for batch in batches:
            for stars, repositories in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held > limit and stars > start + 1:
                    out.append((start, start, held, False))
                    start, held = start + 1, 0
                if held + repositories > limit and stars > start:
                    out.append((start, stars - 1, held, held <= limit))
                    start, held = stars, 0
                held += repositories
        if held > limit:
            out.append((start, start, held, False))
            start, held = start + 1, 0
        out.append((start, None, held, True))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return cut


def search_slices(spark: SparkSession, data_dir: str, limit: int = 1_000, more_than: int = 10_000) -> DataFrame:
    """Ranges of star counts to search one by one, so that no search has more than ``limit`` results.

    Repositories are counted per number of stars first. There are no more such
    counts than the most starred repository has stars, so one task can go
    through them in order.
    """
    counts = snapshot(spark, data_dir).where(F.col("stargazers_count") > more_than).groupBy("stargazers_count").count()
    # A row without repositories keeps the task from being skipped when there are none.
    counts = counts.union(spark.createDataFrame([(more_than, 0)], "stargazers_count bigint, count bigint"))
    ordered = counts.repartition(1).sortWithinPartitions("stargazers_count")
    return ordered.mapInArrow(_slices(limit, more_than + 1), "min_stars bigint, max_stars bigint, repositories bigint, complete boolean")
