"""Date and timestamp expressions: run-date arithmetic and strict or lenient parsing.

Every parser is a Catalyst expression, so it runs inside whole-stage code
generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from custmart.config import as_date

# Accepted text forms: a bare ISO date, an ISO date followed by nothing, a
# space or 'T', and an ISO date-time with an optional 1-6 digit fraction.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_PREFIX = r"(?s)\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"
ISO_DATE_HEAD = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

ON_ERROR_MODES = ("raise", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bounds(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First day of the run date's month and first day of the next month."""
    day = as_date(as_of)
    start = day.replace(day=1)
    following = (start.replace(year=start.year + 1, month=1) if start.month == 12
                 else start.replace(month=start.month + 1))
    return start, following


def in_month(c: Column | str, as_of: dt.date | str) -> Column:
    """True when the date or timestamp falls in the run date's calendar month.

    Written as a half-open range on the raw column, so both bounds reach the
    Parquet reader as pushed filters and row groups outside the month are skipped.
    """
    start, following = month_bounds(as_of)
    column = _col(c)
    return (column >= F.lit(start)) & (column < F.lit(following))


def on_or_after_look_back(c: Column | str, as_of: dt.date | str, days: int = 2) -> Column:
    """True for dates on or after the run date minus ``days``; later dates included."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return _col(c) >= F.lit(start)


def month_key(c: Column | str) -> Column:
    """Year digits followed by the unpadded month number, e.g. '20267' for July 2026."""
    column = _col(c)
    return F.concat(F.year(column).cast("string"), F.month(column).cast("string"))


def run_date_key(as_of: dt.date | str) -> str:
    day = as_date(as_of)
    return f"{day.year}{day.month}"


def _guard(text: Column, parsed: Column, on_error: str, what: str) -> Column:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    if on_error == "null":
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {what} text: "), text))
                  ).otherwise(parsed)


def iso_date(c: Column | str) -> Column:
    """The date when the whole text is a real yyyy-mm-dd calendar date, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_date_strict(c: Column | str, on_error: str = "raise") -> Column:
    """Read exactly ``yyyy-mm-dd``; unreadable non-null text fails the job by default."""
    text = _col(c)
    return _guard(text, iso_date(text), on_error, "date")


def date_prefix(c: Column | str) -> Column:
    """The date read from the first ten characters when they form a real yyyy-mm-dd date."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_HEAD),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_date_prefix(c: Column | str, on_error: str = "raise") -> Column:
    """Registration form: the first ten characters read strictly as yyyy-mm-dd."""
    text = _col(c)
    return _guard(text, date_prefix(text), on_error, "date")


def parse_date_lenient(c: Column | str) -> Column:
    """A date from the first ten characters, followed by nothing, a space or 'T'.

    Anything else becomes null; this never fails.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_timestamp(c: Column | str, on_error: str = "raise") -> Column:
    """A zone-less timestamp from ``yyyy-mm-dd[ T]hh:mm:ss[.ffffff]``, keeping the time of day."""
    text = _col(c)
    parsed = F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))
    return _guard(text, parsed, on_error, "timestamp")
