"""Operators on hand-made rows: failures on bad names, multiplicities, ordering and lookups."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custmart import operators as ops


def test_select_fails_on_missing_or_wrong_case(spark):
    df = spark.createDataFrame([(1, "a")], "account_id bigint, name string")
    assert ops.select_columns(df, ["name", "account_id"]).columns == ["name", "account_id"]
    with pytest.raises(ops.MissingColumnError):
        ops.select_columns(df, ["Name"])


def test_drop_and_rename_fail_on_unknown_names(spark):
    df = spark.createDataFrame([(1, "a")], "account_id bigint, name string")
    with pytest.raises(ops.MissingColumnError):
        ops.drop_columns(df, ["missing"])
    with pytest.raises(ops.MissingColumnError):
        ops.rename_columns(df, {"missing": "x"})
    assert ops.rename_columns(df, {"name": "label"}).columns == ["account_id", "label"]


def test_apply_header_checks_length(spark):
    df = spark.createDataFrame([(1, "a")], "a bigint, b string")
    assert ops.apply_header(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        ops.apply_header(df, ["x"])


def test_constant_columns_types(spark):
    df = ops.constant_columns(spark.createDataFrame([(1,)], "a bigint"),
                              {"tag": "CARD", "tax_check": (None, "bigint")})
    assert dict(df.dtypes) == {"a": "bigint", "tag": "string", "tax_check": "bigint"}
    assert df.collect()[0]["tax_check"] is None


def test_filter_in_combines_with_and(spark):
    df = spark.createDataFrame([("ACTIVE", "1"), ("ACTIVE", "7"), ("active", "1"), (None, "1")],
                               "status string, code string")
    kept = ops.filter_in(df, {"status": ["ACTIVE"], "code": ["1", "2"]}).collect()
    assert [tuple(r) for r in kept] == [("ACTIVE", "1")]


def test_invoice_payment_totals_edge_cases(spark):
    d = dt.date(2026, 6, 2)
    ten, five = decimal.Decimal("10.00"), decimal.Decimal("5.00")
    rows = [(1, 100, d, ten), (1, 100, d, ten),        # identical payments both count
            (2, 100, d, ten), (2, 200, d, five),       # one invoice, two paying accounts
            (3, 100, d, None),                          # only a null amount
            (4, None, d, five)]                         # null account is its own value
    payments = spark.createDataFrame(rows, "invoice_id bigint, account_id bigint, paid_on date, "
                                           "paid_amount decimal(18,2)")
    got = sorted((r[0], r[1], float(r[2])) for r in ops.invoice_payment_totals(payments).collect())
    assert got == [(1, 100, 20.0), (2, 100, 15.0), (2, 200, 15.0), (3, 100, 0.0), (4, None, 5.0)]


def test_group_values_match_a_window(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, None), (None, 4.0), (None, 1.0)],
                               "k bigint, v double")
    summed = ops.window_group_sum(df, "k", "v", "total")
    got = sorted((r["k"] if r["k"] is not None else -1, r["total"]) for r in summed.collect())
    assert got == [(-1, 5.0), (-1, 5.0), (1, 1.0), (1, 1.0), (2, 0.0)]


def _positions(spark, rows, partitions, start):
    df = spark.createDataFrame(rows, "a bigint, b string").repartition(partitions)
    placed = ops.assign_positions(df, ["a", F.col("b").desc_nulls_last()], name="p", start=start)
    return sorted((r["p"], r["a"], r["b"]) for r in placed.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "zz"]))), max_size=40),
       st.integers(1, 6))
def test_positions_are_gap_free_and_partitioning_independent(spark, rows, partitions):
    got = _positions(spark, rows, partitions, 100)
    assert [p for p, _, _ in got] == list(range(100, 100 + len(rows)))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0,
                                           r[1] is None, [-ord(c) for c in (r[1] or "")]))
    assert [(a, b) for _, a, b in got] == expected
    assert got == _positions(spark, list(reversed(rows)), 7, 100)


def test_positions_of_empty_table(spark):
    df = spark.createDataFrame([], "a bigint")
    assert ops.assign_positions(df, ["a"]).count() == 0


def test_row_number_within_handles_a_hot_key(spark):
    rows = [(1, f"{i:05d}") for i in range(300)] + [(2, "b"), (2, "a"), (2, None)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(5)
    numbered = ops.row_number_within(df, "k", [F.col("v").desc_nulls_last()], name="n")
    got = {(r["k"], r["v"]): r["n"] for r in numbered.collect()}
    assert got[(1, "00299")] == 1 and got[(1, "00000")] == 300
    assert (got[(2, "b")], got[(2, "a")], got[(2, None)]) == (1, 2, 3)


def test_top_n_to_columns_orders_by_text(spark):
    # Invented phone numbers.
    rows = [(1, "11900000001"), (1, "6730000000"), (1, "65900000002"),
            (2, "5"), (2, "5"), (2, "4"), (3, None), (4, "9"), (4, None)]
    df = spark.createDataFrame(rows, "k bigint, v string")
    pairs = ops.top_n_to_columns(df, "k", "v", F.col("v").desc_nulls_last(), ["p1", "p2"])
    got = {r["k"]: (r["p1"], r["p2"]) for r in pairs.collect()}
    assert got == {1: ("6730000000", "65900000002"), 2: ("5", "5"), 3: (None, None),
                   4: ("9", None)}


def test_assign_from_pool_takes_keys_in_ascending_order(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "v string")
    pool = spark.createDataFrame([(905,), (None,), (901,), (903,), (903,), (950,)], "queue_id bigint")
    keyed = ops.assign_from_pool(rows, ["v"], pool, "queue_id", "queue_id")
    assert sorted(tuple(r) for r in keyed.collect()) == [(901, "a"), (903, "b"), (905, "c")]


def test_assign_from_pool_fails_when_short(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "v string")
    pool = spark.createDataFrame([(1,)], "queue_id bigint")
    with pytest.raises(ops.KeyPoolTooSmall):
        ops.assign_from_pool(rows, ["v"], pool, "queue_id", "queue_id")


def test_phone_pairs_distinct_option(spark):
    from custmart.plans.feed import phone_pairs
    # Invented phone numbers.
    phones = spark.createDataFrame([(1, "11900000009"), (1, "11900000009"), (1, "11900000001")],
                                   "account_id bigint, mobile_phone string")
    assert [tuple(r) for r in phone_pairs(phones).collect()] == [(1, "11900000009", "11900000009")]
    assert [tuple(r) for r in phone_pairs(phones, distinct=True).collect()] == \
        [(1, "11900000009", "11900000001")]
