"""Property tests: exact rounding and Unicode stripping agree with Python on generated inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repolith.functions import numeric, text

PAIRS = st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**7, 10**7)), min_size=1, max_size=300)
PADDED = st.lists(
    st.text(alphabet=st.sampled_from(list(text.UNICODE_WHITESPACE) + list("ab é😀")), max_size=12), min_size=1,
    max_size=100)


@settings(max_examples=8, deadline=None)
@given(PAIRS, st.sampled_from([0, 2, 3]))
def test_round_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    for r in df.select("n", "d", numeric.round_ratio(F.col("n"), F.col("d"), places).alias("r")).collect():
        if r.d == 0:
            assert r.r is None
        else:
            exact = (Decimal(r.n) / Decimal(r.d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
            assert r.r == float(exact), (r.n, r.d, places)


@settings(max_examples=8, deadline=None)
@given(PADDED)
def test_strip_is_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.strip_unicode("s")).collect()]
    assert got == [v.strip() for v in values]
