"""Property tests: the lenient converters agree with a plain-Python reading of the same rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lendwise.functions import parsing

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def python_int(text):
    d = python_double(text)
    if d is None or math.isinf(d) or math.isnan(d):
        return None
    v = math.trunc(d)
    return v if -2**31 <= v < 2**31 else None


TEXTS = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-eE %nNaIfdx\t", max_size=8),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10**12, max_value=10**12).map(str),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_lenient_conversion_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(parsing.lenient_double("x").alias("d"), parsing.lenient_int("x").alias("i")).collect()
    for v, r in zip(values, rows):
        want = python_double(v)
        assert (r.d is None and want is None) or r.d == want or (math.isinf(want) and r.d == want), v
        assert r.i == python_int(v), v
