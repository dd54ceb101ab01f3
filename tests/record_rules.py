"""A plain-Python statement of the record rules, used to check the Spark compiler row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
INT_TEXT = re.compile(r"[+-]?\d+(\.0*)?")
LIMIT = 2**63
EPOCH = dt.datetime(1970, 1, 1)
FIELDS = ["id", "name", "full_name", "description", "stargazers_count", "forks_count", "language",
          "created_at", "updated_at", "html_url"]


def to_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -LIMIT <= v < LIMIT else None
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 9.223372036854775e18 else None
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v.split(".")[0])
        return n if -LIMIT <= n < LIMIT else None
    return None


def to_time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        seconds = v / 1000 if abs(v) > 2e10 else v
        if abs(seconds) > 253402300799:
            return None
        return EPOCH + dt.timedelta(microseconds=round(seconds * 1_000_000))
    if isinstance(v, str) and ISO.fullmatch(v):
        text = v if v.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", v) else v + "Z"
        try:
            t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None


def check(text):
    """(typed row or None, sorted errors) for one raw record text."""
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None, ["record"]
    if not isinstance(obj, dict):
        return None, ["record"]
    out, errors = {}, []
    for f in FIELDS:
        raw = obj.get(f)
        present = raw is not None
        if f in ("id", "stargazers_count", "forks_count"):
            value = to_int(raw) if present else None
            bad = value is None
        elif f in ("created_at", "updated_at"):
            value = to_time(raw) if present else None
            bad = value is None
        else:
            value = raw if isinstance(raw, str) else None
            if f in ("name", "full_name") and value is not None:
                value = value.strip()
            if f == "description" and value is not None:
                value = value.strip()[:500]
            limit = {"name": 255, "full_name": 512, "html_url": 512, "language": 100}.get(f)
            optional = f in ("description", "language")
            bad = (present and value is None) or (not optional and not present)
            if limit is not None and value is not None and len(value) > limit:
                bad = True
        if bad:
            errors.append(f)
        out[f] = value
    return (out if not errors else None), sorted(errors)


def reject_id(text):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or obj.get("id") is None:
        return None
    raw = obj["id"]
    return raw if isinstance(raw, str) else json.dumps(raw)
