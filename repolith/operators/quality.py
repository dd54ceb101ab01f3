"""Data-quality checks and the publication gate.

Each check reduces a table to one scalar and tests it. Five of the six
standard checks share one global aggregate, which needs no shuffle; the
duplicate-id check shuffles only the key column, and partial aggregation
collapses a repeated key before the shuffle. The report is a six-row DataFrame;
:func:`enforce` collects it (its size is fixed) and raises one error naming
every failed check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "name string, value bigint, passed boolean, message string"

MIN_ROWS = 100
FRESHNESS_DAYS = 7


@dataclass(frozen=True)
class CheckSpec:
    """A named check: the scalar's column in the fused pass, a predicate, a message."""

    name: str
    value: str
    condition: Callable[[Column], Column]
    message: str


# The six standard checks, in report order.
STANDARD_CHECKS: tuple[CheckSpec, ...] = (
    CheckSpec("row_count", "n_rows", lambda v: v >= MIN_ROWS, "expected at least 100 rows"),
    CheckSpec("no_null_names", "n_null_names", lambda v: v == 0, "name must never be null"),
    CheckSpec("no_null_stars", "n_null_stars", lambda v: v == 0, "stargazers_count must never be null"),
    CheckSpec("no_negative_stars", "n_negative_stars", lambda v: v == 0, "star counts cannot be negative"),
    CheckSpec("no_duplicate_ids", "n_duplicate_ids", lambda v: v == 0, "duplicate repo IDs found"),
    CheckSpec("data_freshness", "n_fresh", lambda v: v > 0, "no recently updated repos — data may be stale"),
)


class QualityCheckError(ValueError):
    """Raised by :func:`enforce` when any check fails; lists every failure."""

    def __init__(self, failures: list[str]):
        self.failures = failures
        super().__init__(f"the table did not hold up to {len(failures)} of its checks; " + "; ".join(failures))


def _row_values(table: DataFrame, as_of: Column) -> DataFrame:
    fresh_since = as_of - F.expr(f"INTERVAL {FRESHNESS_DAYS} DAYS")
    return table.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("name").isNull()).alias("n_null_names"),
        F.count_if(F.col("stargazers_count").isNull()).alias("n_null_stars"),
        F.count_if(F.col("stargazers_count") < 0).alias("n_negative_stars"),
        F.count_if(F.col("updated_at") >= fresh_since).alias("n_fresh"),
    )


def _key_values(table: DataFrame, key: str) -> DataFrame:
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("n_duplicate_ids"))


def _as_report(values: DataFrame, checks: tuple[CheckSpec, ...], ordinals: tuple[int, ...] | None = None) -> DataFrame:
    ordinals = ordinals or tuple(range(len(checks)))
    rows = [
        F.struct(
            F.lit(ordinals[i]).alias("_ordinal"),
            F.lit(c.name).alias("name"),
            F.col(c.value).cast("bigint").alias("value"),
            F.coalesce(c.condition(F.col(c.value)), F.lit(False)).alias("passed"),
            F.lit(c.message).alias("message"),
        )
        for i, c in enumerate(checks)
    ]
    return values.select(F.inline(F.array(*rows)))


def quality_report(table: DataFrame, as_of: Column | None = None, key: str = "id",
                   checks: tuple[CheckSpec, ...] = STANDARD_CHECKS) -> DataFrame:
    """Report rows (name, value, passed, message), one per check, in check order.

    Row-level counts come from one aggregate without a shuffle; only the key
    column is shuffled, for the duplicate check.
    """
    ref = F.current_timestamp() if as_of is None else as_of
    by_key = [(i, c) for i, c in enumerate(checks) if c.value == "n_duplicate_ids"]
    by_row = [(i, c) for i, c in enumerate(checks) if c.value != "n_duplicate_ids"]
    parts = []
    for values, group in ((_row_values(table, ref), by_row), (_key_values(table, key), by_key)):
        if group:
            parts.append(_as_report(values, tuple(c for _, c in group), tuple(i for i, _ in group)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.orderBy("_ordinal").drop("_ordinal")


def check(table: DataFrame, name: str, value: Column | str, condition: Callable[[Column], Column],
          message: str, spark: SparkSession | None = None) -> DataFrame:
    """A caller-defined check: ``value`` is an aggregate Column over ``table`` or a scalar SQL query.

    ``condition`` maps the scalar Column, uncut, to a boolean Column. Returns one
    report row, whose ``value`` is the whole part.
    """
    if isinstance(value, str):
        session = spark or table.sparkSession
        scalar = session.sql(value)
        values = scalar.select(F.col(scalar.columns[0]).alias("v"))
    else:
        values = table.agg(value.alias("v"))
    return _as_report(values, (CheckSpec(name, "v", condition, message),)).drop("_ordinal")


def failures(report_rows) -> list[str]:
    """One text for each check that did not pass: its name, what it counted and what it asks for."""
    return [f"{r['name']} counted {r['value']}, but {r['message']}" for r in report_rows if not r["passed"]]


def enforce(report: DataFrame) -> list:
    """Collect the (fixed-size) report and raise one error naming every failed check."""
    rows = report.collect()
    failed = failures(rows)
    if failed:
        raise QualityCheckError(failed)
    return rows
