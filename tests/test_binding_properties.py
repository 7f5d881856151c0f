"""Strict text binding agrees with a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.parsing import bind_date, bind_double, bind_int

PIECES = st.sampled_from(["0", "7", "42", "-", ".", ",", " ", "\t", "e", "1e5", "00", "2147483648", "9" * 25, "n/a", "\n"])
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))
DATES = st.one_of(
    TEXT,
    st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t"])).map(
        lambda t: f"{t[3]}{t[0]:04d}-{t[1]:02d}-{t[2]:02d}{t[3]}"
    ),
    st.sampled_from(["05/06/2023", "2023/06/05", "2021-02-30", "2024-02-29", "2023-02-29", "2023-6-5"]),
)


def _strip(s):
    return re.sub(r"^[ \t]+|[ \t]+$", "", s)


def want_int(s):
    if s is None:
        return None
    t = _strip(s)
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def want_double(s):
    if s is None:
        return None
    t = _strip(s)
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def want_date(s):
    if s is None:
        return None
    t = _strip(s)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        d = dt.date.fromisoformat(t)
    except ValueError:
        return None
    return d if d.year >= 1 else None


SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40), st.lists(DATES, min_size=1, max_size=40))
def test_binders_match_the_rules(spark, numbers, dates):
    df = spark.createDataFrame([(x,) for x in numbers], "s string")
    got = df.select("s", bind_int("s").alias("i"), bind_double("s").alias("d")).collect()
    for r in got:
        assert r.i == want_int(r.s), r.s
        assert r.d == want_double(r.s), r.s
    ddf = spark.createDataFrame([(x,) for x in dates], "s string")
    for r in ddf.select("s", bind_date(F.col("s")).alias("d")).collect():
        assert r.d == want_date(r.s), r.s
