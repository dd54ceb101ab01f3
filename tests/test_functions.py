"""Column functions: exact rounding, whitespace, ISO parsing, tiers and ages."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from repolith.functions import derived, numeric, text, timeparse


def _half_away(num, den, places):
    q = Decimal(num) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_round_ratio_matches_exact_decimal(spark):
    rng = random.Random(7)
    cases = [(1, 2000), (1, 200), (3, 2000), (-1, 200), (1, -200), (5, 1000), (1005, 1000), (0, 5), (7, 0)]
    cases += [(rng.randint(-10**6, 10**6), rng.choice([1, 2, 3, 7, 8, 2000, 99999, -4000])) for _ in range(400)]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    for places in (0, 2, 3):
        got = df.select("n", "d", numeric.round_ratio(F.col("n"), F.col("d"), places).alias("r")).collect()
        for r in got:
            expected = None if r["d"] == 0 else _half_away(r["n"], r["d"], places)
            assert r["r"] == expected, (r, places)


def test_fork_ratio_examples(spark):
    df = spark.createDataFrame([(1, 2000), (1, 200), (12345, 100000), (3, 0), (3, None), (None, 5), (10, -4)],
                               "forks bigint, stars bigint")
    got = df.select(derived.fork_ratio("forks", "stars", 3).alias("r3"),
                    derived.fork_ratio("forks", "stars", 2).alias("r2")).collect()
    assert [(r.r3, r.r2) for r in got] == [(0.001, 0.0), (0.005, 0.01), (0.123, 0.12), (None, None),
                                          (None, None), (None, None), (-2.5, -2.5)]


def test_strip_matches_python_strip(spark):
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    assert set(text.UNICODE_WHITESPACE) == set(ws)
    samples = ["\t a \n", "   ", "　x ", "\u001fzan-kit\u001f", "a b", "", "​keep​", " Go "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(text.strip_unicode("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_clean_description_counts_code_points(spark):
    emoji = "\U0001F600" * 600
    tail = "a" * 499 + " b"
    df = spark.createDataFrame([(emoji,), (tail,), (None,), ("  pad  ",)], "d string")
    got = [r[0] for r in df.select(text.clean_description("d")).collect()]
    assert got == [emoji[:500], "a" * 499 + " ", None, "pad"]


def test_parse_iso_utc(spark):
    cases = {
        "2024-01-22T07:30:00+05:30": dt.datetime(2024, 1, 22, 2, 0),
        "2024-01-02T03:04:05Z": dt.datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-12 02:00:00": dt.datetime(2024, 1, 12, 2, 0),
        " 2023-12-31T23:59:59.999999+00:00 ": dt.datetime(2023, 12, 31, 23, 59, 59, 999999),
        "2024-01-02T03:04:05-05:00": dt.datetime(2024, 1, 2, 8, 4, 5),
        "2024-02-30T10:00:00Z": None,
        "2024-13-01T00:00:00Z": None,
        "12:30:00": None,
        "2024": None,
        "never": None,
        "": None,
        "2024-01-02T03:04:05.1234567Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", timeparse.parse_iso_utc("s").alias("t")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_star_tier_bounds(spark):
    df = spark.createDataFrame([(100000,), (99999,), (50000,), (10000,), (9999,), (0,), (-5,), (None,)], "s bigint")
    got = [r[0] for r in df.select(derived.star_tier("s")).collect()]
    assert got == ["100k+", "50k-100k", "50k-100k", "10k-50k", "under 10k", "under 10k", "under 10k", "under 10k"]


def test_repo_age_days_uses_calendar_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    as_of = timeparse.parse_iso_utc(F.lit("2024-01-31 00:00:00"))
    df = spark.createDataFrame([(dt.datetime(2024, 1, 30, 23, 59),), (dt.datetime(2024, 2, 2),), (None,)], "c timestamp")
    got = [r[0] for r in df.select(derived.repo_age_days("c", as_of)).collect()]
    assert got == [1, -2, None]
