"""Derived repository metrics used by the silver table and the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolith.functions.numeric import round_ratio

UNKNOWN_LANGUAGE = "Unknown"

# Star tiers, highest first: (lower bound, inclusive; label). Counts below the
# last bound, NULL and negative counts included, get DEFAULT_TIER.
STAR_TIERS: tuple[tuple[int, str], ...] = (
    (100_000, "100k+"),
    (50_000, "50k-100k"),
    (10_000, "10k-50k"),
)
DEFAULT_TIER = "under 10k"

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_language(col: Column | str = "language", label: str = UNKNOWN_LANGUAGE) -> Column:
    """NULL becomes ``label``; every other value, the empty string included, is kept."""
    return F.coalesce(_c(col), F.lit(label))


def fork_ratio(forks: Column | str = "forks_count", stars: Column | str = "stargazers_count",
               places: int = 3) -> Column:
    """Forks per star rounded half away from zero; NULL for zero or NULL stars."""
    return round_ratio(_c(forks), _c(stars), places)


def star_tier(stars: Column | str = "stargazers_count",
              tiers: Sequence[tuple[int, str]] = STAR_TIERS,
              default: str = DEFAULT_TIER) -> Column:
    """Label of the highest tier whose lower bound the count reaches."""
    s = _c(stars)
    expr = None
    for bound, label in tiers:
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def repo_age_days(created_at: Column | str = "created_at", as_of: Column | None = None) -> Column:
    """Whole calendar days from the UTC date of creation to the UTC date of ``as_of``."""
    ref = F.current_timestamp() if as_of is None else as_of
    return F.datediff(utc_date(ref), utc_date(created_at))
