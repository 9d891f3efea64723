"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import collections
import decimal
import math


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    result = con.execute(sql)
    names = [c[0] for c in result.description]
    return names, collections.Counter(tuple(_norm(v) for v in row) for row in result.fetchall())


def assert_same(df, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names
    actual = rows_of(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
