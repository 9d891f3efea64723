"""Row filters. Each is a plain predicate, so Catalyst pushes it into the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custmart.functions import dates
from custmart.operators.columns import require_columns


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose column equals ``value`` exactly; null never equals."""
    require_columns(df, [column])
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, conditions: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Rows whose columns are in their value lists, all conditions combined with AND."""
    require_columns(df, list(conditions))
    predicate: Column = F.lit(True)
    for column, values in conditions.items():
        predicate = predicate & F.col(column).isin(list(values))
    return df.where(predicate)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    require_columns(df, [column])
    return df.where(F.col(column).isNotNull())


def filter_current_month(df: DataFrame, column: str, as_of: dt.date | str) -> DataFrame:
    """Rows dated in the run date's whole calendar month, later days included.

    A text column is first read as a date (the ISO form, leniently).
    """
    require_columns(df, [column])
    value = F.col(column)
    if dict(df.dtypes)[column] == "string":
        value = dates.parse_date_lenient(value)
    return df.where(dates.in_month(value, as_of))


def filter_recent_days(df: DataFrame, column: str, as_of: dt.date | str, days: int = 2,
                       date_column: str | None = None) -> DataFrame:
    """Rows dated on or after ``as_of - days``, future dates included.

    A text column is read from its first ten characters as ``yyyy-mm-dd``;
    unreadable text never qualifies. With ``date_column`` the date read is kept.
    """
    require_columns(df, [column])
    value = F.col(column)
    if dict(df.dtypes)[column] == "string":
        value = dates.date_prefix(value)
    if date_column:
        df = df.withColumn(date_column, value)
        value = F.col(date_column)
    return df.where(dates.on_or_after_look_back(value, as_of, days))
