"""Scalar rules against plain-Python versions, on generated batches of values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane.functions.text import parse_int_text, with_due_date
from tasklane.functions.time import cut_to_seconds, milli_hours

BASE = dt.datetime(2024, 3, 10, 1, 0, 0)

micros = st.integers(min_value=-50 * 3_600_000_000, max_value=500 * 3_600_000_000)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), micros), min_size=1, max_size=200))
def test_milli_hours_and_cut(spark, pairs):
    rows = [
        (BASE + dt.timedelta(microseconds=a), BASE + dt.timedelta(microseconds=a + d)) for a, d in pairs
    ]
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.TimestampNTZType())])
    df = spark.createDataFrame(rows, schema)
    got = df.select(milli_hours(F.col("a"), F.col("b")).alias("m"), cut_to_seconds(F.col("b")).alias("c")).collect()
    for (a, b), r in zip(rows, got):
        us = (b - a) // dt.timedelta(microseconds=1)
        assert r.m == max(0, (us + 1_800_000) // 3_600_000)
        assert r.c == b.replace(microsecond=0)


int_texts = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.integers(0, 99).map(lambda i: f" +{i} "),
    st.sampled_from(["1.5", "two", "", " ", "+", "-", "٣", "7 days", "0x10", "00", "-0"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(int_texts, min_size=1, max_size=100))
def test_parse_int_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_int_text(F.col("t")).alias("v")).collect()]
    for t, v in zip(texts, got):
        s = t.strip(" \t\n\x0b\f\r")
        want = int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**31) <= int(s) < 2**31 else None
        assert v == want, (t, v, want)


due_texts = st.one_of(
    st.sampled_from(["td", "TODAY", " Tmw", "tomorrow ", "WK", "week", "next friday", "2024/07/20", "", None]),
    st.dates(dt.date(2023, 1, 1), dt.date(2025, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.dates(dt.date(2023, 1, 1), dt.date(2025, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["20240230", "2024-02-30", "2024011", "20241301"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(due_texts, min_size=1, max_size=100))
def test_due_dates(spark, texts):
    at = dt.datetime(2024, 2, 28, 22, 15, 1)
    schema = T.StructType(
        [T.StructField("due_text", T.StringType()), T.StructField("requested_at", T.TimestampNTZType())]
    )
    df = with_due_date(spark.createDataFrame([(t, at) for t in texts], schema))
    aliases = {"today": 0, "td": 0, "tomorrow": 1, "tmw": 1, "week": 7, "wk": 7}
    for t, r in zip(texts, df.collect()):
        s = None if t is None else t.strip()
        if not s:
            want_ok, want = True, None
        elif s.lower() in aliases:
            want_ok, want = True, dt.datetime.combine(at.date() + dt.timedelta(days=aliases[s.lower()]), dt.time())
        else:
            want = None
            for fmt, pat in (("%Y%m%d", r"[0-9]{8}"), ("%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}")):
                if re.fullmatch(pat, s):
                    try:
                        want = dt.datetime.strptime(s, fmt)
                    except ValueError:
                        want = None
            want_ok = want is not None
        assert (r.due_ok, r.due_at) == (want_ok, want), t
