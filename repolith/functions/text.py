"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: the 25 Unicode
# White_Space characters plus the four information separators U+001C..U+001F.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DESCRIPTION_MAX_CHARS = 500


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; inner whitespace is kept.

    ``trim`` only removes spaces and ``\\s`` misses U+001C..U+001F, so the set
    is spelled out. ``btrim`` works on code points, keeping the expression in
    generated code.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def clean_description(col: Column | str, max_chars: int = DESCRIPTION_MAX_CHARS) -> Column:
    """Strip, then keep the first ``max_chars`` code points. NULL stays NULL.

    Stripping comes first, so a cut can end in a space.
    """
    return F.substring(strip_unicode(col), 1, max_chars)
