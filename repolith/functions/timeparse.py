"""Strict ISO 8601 parsing to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or a space, time with an optional fraction of up to six digits,
# then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# Epoch numbers above this magnitude are milliseconds, below it seconds.
EPOCH_MILLIS_THRESHOLD = 2e10
# Largest epoch second Spark timestamps hold comfortably (9999-12-31T23:59:59Z).
_MAX_EPOCH_SECONDS = 253402300799


def parse_iso_utc(col: Column | str, trim: bool = True) -> Column:
    """Parse ISO 8601 text into a timestamp; no zone means UTC.

    Spark's string-to-timestamp cast also accepts partial forms (``'2024'``,
    ``'12:30:00'``), so the text is first matched against the strict pattern.
    A 'Z' is appended when no zone is given, which makes the result
    independent of the session time zone. Impossible dates such as
    ``2024-02-30`` fail the cast and give NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    if trim:
        text = F.trim(text)
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def epoch_to_timestamp(seconds_or_millis: Column) -> Column:
    """Epoch seconds, or milliseconds when above 2e10 in magnitude, as a timestamp."""
    n = seconds_or_millis.cast("decimal(38,6)")
    micros = F.when(F.abs(n) > F.lit(EPOCH_MILLIS_THRESHOLD), n * 1000).otherwise(n * 1000000)
    in_range = F.abs(micros) <= F.lit(_MAX_EPOCH_SECONDS * 1000000)
    return F.when(in_range, F.timestamp_micros(F.round(micros, 0).cast("bigint")))
