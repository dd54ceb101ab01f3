"""The stored table's rules: required names and column length limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (rule name, column, kind, limit): "required" rules break on NULL, "length"
# rules on more code points than the limit (stored values, no trimming).
TABLE_RULES: tuple[tuple[str, str, str, int | None], ...] = (
    ("name_required", "name", "required", None),
    ("full_name_required", "full_name", "required", None),
    ("name_length", "name", "length", 255),
    ("full_name_length", "full_name", "length", 512),
    ("language_length", "language", "length", 100),
    ("html_url_length", "html_url", "length", 512),
)


def violations(table: DataFrame, rules: Sequence[tuple[str, str, str, int | None]] = TABLE_RULES,
               key: str = "id") -> DataFrame:
    """Rows breaking at least one rule, with the sorted names of the rules they break."""
    checks = []
    for name, col, kind, limit in rules:
        broken = F.col(col).isNull() if kind == "required" else F.coalesce(F.length(col) > limit, F.lit(False))
        checks.append(F.when(broken, F.lit(name)))
    found = F.array_sort(F.array_compact(F.array(*checks)))
    return table.select(key, found.alias("violations")).filter(F.size("violations") > 0)
