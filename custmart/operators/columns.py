"""Column-level operators: keep, rename, name by position, drop and add constants.

Spark resolves column names case-insensitively by default and silently ignores
unknown names in ``drop``; these operators compare names exactly and fail on
a name the table lacks, so a renamed source column stops the job early.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnError(ValueError):
    """A required column is not in the table."""


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"missing column(s) {missing}; table has {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names``, in that order."""
    require_columns(df, names)
    if list(names) == df.columns:
        return df
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by name, keeping the table's column order."""
    require_columns(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def apply_header(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Name columns by position."""
    if len(header) != len(df.columns):
        raise ValueError(f"header has {len(header)} names for {len(df.columns)} columns")
    return df.toDF(*header)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove working columns; an unknown name fails instead of being ignored."""
    require_columns(df, names)
    return df.drop(*names)


def typed_literal(value: Any, data_type: T.DataType | str | None = None) -> Column:
    """A literal, cast to ``data_type`` when given; ``None`` gives a typed null."""
    column = F.lit(value)
    return column.cast(data_type) if data_type is not None else column


def constant_columns(df: DataFrame, constants: Mapping[str, Any]) -> DataFrame:
    """Add literal tags and typed null placeholders.

    Each value is either a plain literal or a ``(value, type)`` pair, e.g.
    ``{"keyword": "CLIENTE", "tax_check": (None, "bigint")}``.
    """
    columns = {}
    for name, spec in constants.items():
        if isinstance(spec, tuple):
            columns[name] = typed_literal(*spec)
        else:
            columns[name] = typed_literal(spec)
    return df.withColumns(columns)
