"""Text parsers against plain-Python versions on generated, deliberately odd strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from custmart import functions as fn

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=5)


@st.composite
def date_like(draw):
    # Made-up date text: real, impossible and malformed forms.
    year = draw(st.one_of(st.integers(1900, 2100).map(str), DIGITS))
    month = draw(st.one_of(st.integers(1, 12).map(lambda m: f"{m:02d}"), DIGITS))
    day = draw(st.one_of(st.integers(1, 31).map(lambda d: f"{d:02d}"), DIGITS))
    sep = draw(st.sampled_from(["-", "/", "-", "."]))
    tail = draw(st.sampled_from(["", " 10:30:00", "T10:30:00", "T23:59:59.123456", " 24:00:00",
                                 "x", " ", "T", "\n", "10:30", " 10:30:00.1234567"]))
    return f"{year}{sep}{month}{sep}{day}{tail}"


def py_date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
    except ValueError:
        return None


def py_prefix(text):
    return py_date(text[:10]) if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None


def py_lenient(text):
    return py_date(text[:10]) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?", text, re.S) else None


def py_timestamp(text):
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?", text)
    if not m:
        return None
    day = py_date(m.group(1))
    hour, minute, second = int(m.group(2)), int(m.group(3)), int(m.group(4))
    if day is None or hour > 23 or minute > 59 or second > 59:
        return None
    micros = int((m.group(5) or ".0")[1:].ljust(6, "0"))
    return dt.datetime(day.year, day.month, day.day, hour, minute, second, micros)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_like(), min_size=20, max_size=60))
def test_date_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", fn.iso_date("v").alias("iso"), fn.date_prefix("v").alias("prefix"),
                     fn.parse_date_lenient("v").alias("lenient"),
                     fn.parse_timestamp("v", on_error="null").alias("ts")).collect()
    for r in rows:
        assert (r.iso, r.prefix, r.lenient, r.ts) == (
            py_date(r.v), py_prefix(r.v), py_lenient(r.v), py_timestamp(r.v)), r.v
