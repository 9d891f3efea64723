"""Scalar expressions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from custmart import functions as fn
from custmart.functions.dates import month_bounds


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def column_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_month_bounds_cover_december():
    assert month_bounds(dt.date(2026, 12, 31)) == (dt.date(2026, 12, 1), dt.date(2027, 1, 1))


def test_in_month_keeps_whole_calendar_month(spark):
    rows = [dt.datetime(2026, 5, 31, 23, 59, 59), dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 30, 23, 59, 59),
            dt.datetime(2026, 7, 1), dt.datetime(2025, 6, 15), None]
    df = one_column(spark, rows, "timestamp_ntz")
    kept = [r[0] for r in df.where(fn.in_month("v", "2026-06-15")).collect()]
    assert kept == [dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 30, 23, 59, 59)]


def test_look_back_keeps_two_days_and_the_future(spark):
    df = one_column(spark, [dt.date(2026, 6, d) for d in (12, 13, 15, 16)], "date")
    kept = [r[0] for r in df.where(fn.on_or_after_look_back("v", "2026-06-15", 2)).collect()]
    assert kept == [dt.date(2026, 6, 13), dt.date(2026, 6, 15), dt.date(2026, 6, 16)]


def test_month_key_is_unpadded(spark):
    df = one_column(spark, [dt.date(2026, 7, 1), dt.date(2025, 11, 30)], "date")
    assert column_values(df, fn.month_key("v")) == ["20267", "202511"]


def test_strict_date_reads_only_real_iso_dates(spark):
    df = one_column(spark, ["1985-02-03", "1985-02-30", "03/02/1985", "", "1985-2-3",
                            "1985-02-03 ", None])
    got = column_values(df, fn.parse_date_strict("v", on_error="null"))
    assert got == [dt.date(1985, 2, 3), None, None, None, None, None, None]


def test_strict_date_raises_on_unreadable_text(spark):
    df = one_column(spark, ["n/a"])
    with pytest.raises(Exception, match="unreadable date"):
        df.select(fn.parse_date_strict("v")).collect()


def test_strict_date_passes_null_through(spark):
    assert column_values(one_column(spark, [None]), fn.parse_date_strict("v")) == [None]


def test_lenient_date(spark):
    df = one_column(spark, ["2026-06-01 10:00:00", "2026-06-01T10:00", "2026-06-01", "n/a",
                            "2026-02-30", "2026-06-01x", "01/06/2026", None])
    got = column_values(df, fn.parse_date_lenient("v"))
    assert got == [dt.date(2026, 6, 1)] * 3 + [None] * 5


def test_date_prefix_reads_first_ten_characters(spark):
    df = one_column(spark, ["2026-06-14 10:30:00", "2026-06-14T10:30:00.5", "2026-06-14x",
                            "14/06/2026 10:30", "n/a", None])
    got = column_values(df, fn.date_prefix("v"))
    assert got == [dt.date(2026, 6, 14)] * 3 + [None] * 3


def test_timestamp_keeps_time_of_day(spark):
    df = one_column(spark, ["2026-06-14 10:30:00", "2026-06-14T10:30:00.123456", "2026-06-14",
                            "2026-06-14 25:00:00", "2026-06-14 10:30:00.1234567", None])
    got = column_values(df, fn.parse_timestamp("v", on_error="null"))
    assert got == [dt.datetime(2026, 6, 14, 10, 30), dt.datetime(2026, 6, 14, 10, 30, 0, 123456),
                   None, None, None, None]


def test_timestamp_strict_mode_raises(spark):
    df = one_column(spark, ["2026-06-14 10:30:00", "14/06/2026 10:30"])
    with pytest.raises(Exception, match="unreadable timestamp"):
        df.select(fn.parse_timestamp("v")).collect()
