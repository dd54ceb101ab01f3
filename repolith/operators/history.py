"""Comparisons of a record with its neighbours under the same key.

A window per key would put all rows of a hot key into one task. Here the order
column, a whole number, is cut into spans of fixed width. Rows are compared
within their span, and one row per key and span carries a value into the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Width of a span, and so the most rows of one key that meet in a task when the order column is distinct.
SPAN_WIDTH = 1_000_000
_SPAN, _EDGE, _ACROSS, _VALUES = "_span", "_edge", "_across", "_values"


def with_nearest(df: DataFrame, key: str, order: str, value: str, name: str, later: bool = False,
                 span_width: int = SPAN_WIDTH) -> DataFrame:
    """Add ``name``: the nearest non-null ``value`` among the key's earlier (or ``later``) rows, else NULL.

    ``order`` must be a whole number that no two rows of a key share. ``df``
    is read twice, so it should be a stored table or cheap to compute.
    """
    def before(column: str, *keys: str) -> WindowSpec:
        ordered = F.desc(column) if later else F.asc(column)
        return Window.partitionBy(*keys).orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)

    rows = df.withColumn(_SPAN, F.expr(f"`{order}` div {span_width}"))
    known = F.when(F.col(value).isNotNull(), F.col(order))
    edge: Column = F.min_by(value, known) if later else F.max_by(value, known)
    spans = (rows.groupBy(key, _SPAN).agg(edge.alias(_EDGE))
             .select(key, _SPAN, F.last(_EDGE, ignorenulls=True).over(before(_SPAN, key)).alias(_ACROSS)))
    inside = F.last(value, ignorenulls=True).over(before(order, key, _SPAN))
    return rows.join(spans, [key, _SPAN]).withColumn(name, F.coalesce(inside, _ACROSS)).drop(_SPAN, _ACROSS)


def versions(df: DataFrame, key: str, order: str, tracked: Sequence[str],
             span_width: int = SPAN_WIDTH) -> DataFrame:
    """The first row of each run of rows equal in ``tracked``, with ``next_start``.

    Rows are taken per key in ``order``; NULLs equal each other. ``next_start``
    is the order value at which the key's next version begins, NULL for the
    current one. Values that return after a change start a new version.
    """
    packed = df.withColumn(_VALUES, F.struct(*tracked))
    compared = with_nearest(packed, key, order, _VALUES, "_earlier", span_width=span_width)
    starts = compared.where(~F.col(_VALUES).eqNullSafe(F.col("_earlier"))).drop(_VALUES, "_earlier")
    return with_nearest(starts, key, order, order, "next_start", later=True, span_width=span_width)
