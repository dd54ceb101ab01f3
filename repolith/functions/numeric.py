"""Exact rounding of quotients.

Spark's ``round`` on a double rounds the double's decimal rendering, and a
mean computed in floating point can land a hair below a tie. Repository
metrics are quotients of integers, so they are rounded here with integer
arithmetic on decimals: the result is exactly the quotient rounded half away
from zero, then converted to the nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def round_ratio(num: Column, den: Column, places: int = 0, num_scale: int = 0) -> Column:
    """Round ``num / (den * 10**num_scale)`` half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integral columns (or aggregates). The result is a
    double, NULL when either side is NULL or ``den`` is 0.
    """
    n = num.cast(_WHOLE) * F.lit(10**places).cast(_WHOLE)
    d = den.cast(_WHOLE) * F.lit(10**num_scale).cast(_WHOLE)
    a = F.abs(n)
    b = F.abs(d)
    rem = a % b
    whole = ((a - rem) / b).cast(_WHOLE)
    rounded = whole + F.when(rem * 2 >= b, 1).otherwise(0)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast("double")
    return F.when(d != 0, value)
