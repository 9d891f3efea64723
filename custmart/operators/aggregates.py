"""Aggregations and group values put back on every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custmart.operators.columns import require_columns

PAYMENT_TOTAL_TYPE = "decimal(28,2)"


def agg_first_last(df: DataFrame, key: str | Sequence[str], column: str,
                   first_name: str, last_name: str) -> DataFrame:
    """Least and greatest non-null value per key (partial aggregation before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    require_columns(df, [*keys, column])
    return df.groupBy(*keys).agg(F.max(column).alias(last_name),
                                 F.min(column).alias(first_name)) \
        .select(*keys, first_name, last_name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; nulls compare equal."""
    return df.distinct()


def with_group_values(df: DataFrame, key: str | Sequence[str],
                      values: Mapping[str, Column]) -> DataFrame:
    """Put group aggregates (e.g. a total or a maximum) on every row of the group.

    The aggregates are computed with a map-side partial aggregate, one row per
    key, and joined back with a null-safe equality, which matches a window
    over the same key. Unlike a window, the join lets adaptive execution
    split a key that holds a large share of the rows across several tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    require_columns(df, keys)
    per_key = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in values.items()])
    renamed = per_key.withColumnsRenamed({k: f"__g_{k}" for k in keys})
    condition = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"__g_{k}"])
        condition = term if condition is None else condition & term
    return df.join(renamed, condition, "left").select(*df.columns, *values.keys())


def window_group_sum(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """The group's total on each row; a group whose values are all null gets 0."""
    return with_group_values(df, key, {name: F.coalesce(F.sum(column), F.lit(0))})


def window_group_max(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """The group's greatest value on each row."""
    return with_group_values(df, key, {name: F.max(column)})


def invoice_payment_totals(payments: DataFrame) -> DataFrame:
    """One row per (invoice, paying account) with the invoice-wide total and last date.

    The total covers every payment of the invoice, whatever its account, and
    each identical payment counts again; null amounts are skipped and an
    invoice whose amounts are all null totals 0. A null account counts as
    its own value. Payments are first summed per (invoice, account) with a
    map-side partial aggregate, so a hot pair collapses before the shuffle;
    the per-invoice totals are then a window over those few pair rows.
    """
    require_columns(payments, ["invoice_id", "account_id", "paid_on", "paid_amount"])
    pairs = payments.groupBy("invoice_id", "account_id").agg(
        F.sum("paid_amount").alias("pair_amount"), F.max("paid_on").alias("pair_last"))
    invoice = Window.partitionBy("invoice_id")
    return pairs.select(
        "invoice_id", "account_id",
        F.coalesce(F.sum("pair_amount").over(invoice), F.lit(0))
        .cast(PAYMENT_TOTAL_TYPE).alias("paid_amount"),
        F.max("pair_last").over(invoice).alias("last_paid_on"))
