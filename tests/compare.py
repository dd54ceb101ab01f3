"""Compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(actual, expected, ordered=False, label=""):
    if ordered:
        assert actual == expected, _diff(actual, expected, label)
    else:
        a, e = Counter(actual), Counter(expected)
        assert a == e, _diff(sorted(a - e, key=repr), sorted(e - a, key=repr), label, "extra/missing")


def _diff(a, e, label, kind="actual/expected"):
    return f"{label}: {kind} differ\n  {kind.split('/')[0]}: {a[:5]}\n  {kind.split('/')[1]}: {e[:5]}\n  sizes {len(a)} {len(e)}"


def json_norm(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)
