"""Column functions against plain Python on generated inputs."""

from __future__ import annotations

import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from scoutbook.functions.text import to_decimal, utrim

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

# blanks Python's str.strip() removes, mixed with ordinary text
BLANKS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
texts = st.text(alphabet=st.sampled_from(list(BLANKS) + list("ab1.,%- ")), max_size=12)


def _column(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.r for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=200))
def test_utrim_is_python_strip(spark, values):
    got = _column(spark, values, "string", utrim)
    assert got == [None if v is None else v.strip() for v in values]


def _half_up(n: int, d: int, places: int) -> float:
    q = Fraction(n, d) * 10**places
    sign = -1 if q < 0 else 1
    units = int(abs(q) + Fraction(1, 2))  # floor(|q| + 1/2): ties away from zero
    return sign * units / 10**places


DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-eE ,", max_size=8)), min_size=1, max_size=200))
def test_decimal_reading(spark, values):
    got = _column(spark, values, "string", to_decimal)
    want = [float(v) if v is not None and DECIMAL.fullmatch(v) else None for v in values]
    assert got == want


def _whole(text, pattern):
    if text is None:
        return None
    m = re.fullmatch(pattern, text.strip())
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None
