"""Column expressions: text cleaning, strict coercion, time parsing, derived metrics."""

from repolith.functions.derived import (
    fill_language,
    fork_ratio,
    repo_age_days,
    star_tier,
    utc_date,
)
from repolith.functions.numeric import round_ratio
from repolith.functions.text import UNICODE_WHITESPACE, clean_description, strip_unicode
from repolith.functions.timeparse import ISO_DATETIME_PATTERN, parse_iso_utc

__all__ = [
    "ISO_DATETIME_PATTERN",
    "UNICODE_WHITESPACE",
    "clean_description",
    "fill_language",
    "fork_ratio",
    "parse_iso_utc",
    "repo_age_days",
    "round_ratio",
    "star_tier",
    "strip_unicode",
    "utc_date",
]
