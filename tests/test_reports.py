"""Reports over persons, invoices and stores, on rows made up for each case."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from custmart.config import RunParams
from custmart.operators import linked_groups, rows_before
from custmart.plans import propensity, receivables, stores
from custmart.plans.feed import missing_customers
from custmart.schemas import OPTIONAL_SOURCES, SOURCES

D = decimal.Decimal
AS_OF = dt.date(2026, 6, 15)
SCHEMAS = {**SOURCES, **OPTIONAL_SOURCES}


def day(text):
    return dt.date.fromisoformat(text)


def table(spark, name, *rows):
    """A source table; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def by_key(df):
    return {r[0]: r.asDict() for r in df.collect()}


def invoice(n, account, due, amount, **more):
    return {"invoice_id": n, "account_id": account, "due_date": day(due), "sms_code": "S",
            "invoice_amount": None if amount is None else D(amount), **more}


def paid(n, on, amount, account=1):
    return {"invoice_id": n, "account_id": account, "paid_on": day(on), "paid_amount": None if amount is None else D(amount)}


def test_payments_to_any_issue_of_an_invoice_reduce_one_balance(spark):
    invoices = table(spark, "invoices",
                     invoice(1, 1, "2026-06-05", 100), invoice(1, 1, "2026-06-05", 100), invoice(2, 1, "2026-06-05", 100),
                     invoice(3, 1, "2026-03-17", 50), invoice(4, 1, "2026-03-16", 7), invoice(5, 1, "2026-06-15", 99),
                     invoice(6, 2, "2026-05-16", 10), invoice(7, 2, "2026-05-15", 20), invoice(8, 3, "2026-05-15", None),
                     invoice(9, 4, "2026-05-15", 5))
    payments = table(spark, "invoice_payments",
                     paid(1, "2026-06-06", 30), paid(1, "2026-06-06", 30), paid(2, "2026-06-15", 15, account=77),
                     paid(2, "2026-06-16", 25), paid(3, "2026-04-01", None), paid(9, "2026-05-01", 5))
    found = by_key(receivables.receivables_aging(invoices, payments, AS_OF))
    assert found == {
        1: {"account_id": 1, "overdue_invoices": 3, "oldest_due_date": day("2026-03-16"), "balance_1_30": D(25),
            "balance_31_60": D(0), "balance_61_90": D(50), "balance_over_90": D(7), "total_balance": D(82)},
        2: {"account_id": 2, "overdue_invoices": 2, "oldest_due_date": day("2026-05-15"), "balance_1_30": D(10),
            "balance_31_60": D(20), "balance_61_90": D(0), "balance_over_90": D(0), "total_balance": D(30)}}


def test_an_invoice_is_settled_when_its_payments_first_reach_it(spark):
    invoices = table(spark, "invoices", invoice(1, 1, "2026-05-10", 100), invoice(2, 1, "2026-05-10", 100),
                     invoice(3, 1, "2026-04-10", 40), invoice(4, 1, "2026-03-10", 40), invoice(5, 1, "2026-02-10", 0),
                     invoice(6, 2, "2026-05-10", 10))
    payments = table(spark, "invoice_payments",
                     paid(1, "2026-05-01", 60), paid(2, "2026-05-13", 20), paid(2, "2026-05-13", 20),
                     paid(3, "2026-04-10", 40), paid(3, "2026-04-12", -40), paid(4, "2026-03-11", 39), paid(4, "2026-03-11", None))
    found = by_key(receivables.payment_punctuality(invoices, payments, AS_OF))
    assert found[1] == {"account_id": 1, "invoices": 3, "on_time": 1, "late": 1, "unsettled": 1, "mean_delay": 3.0,
                        "longest_delay": 3, "last_settled_on": day("2026-05-13")}
    assert found[2] == {"account_id": 2, "invoices": 1, "on_time": 0, "late": 0, "unsettled": 1, "mean_delay": None,
                        "longest_delay": None, "last_settled_on": None}


def person_tables(spark):
    at = dt.datetime(2026, 6, 1, 10)
    accounts = [{"account_id": 1, "tax_id": "A", "account_limit": D(10), "days_overdue": 3},
                {"account_id": 1, "tax_id": "A", "account_limit": D(10), "days_overdue": 3},
                {"account_id": 2, "tax_id": "A", "account_limit": D(5)}, {"account_id": 3, "tax_id": "B"}]
    buys = [{"purchase_id": n, "account_id": a, "amount": D(7), "status": s, "sold_at": t}
            for n, a, s, t in ((1, 1, "A", at), (1, 1, "A", at), (2, 2, "A", None), (3, 1, "a", at), (4, 9, "A", at))]
    return {
        "accounts": table(spark, "accounts", *accounts), "card_purchases": table(spark, "card_purchases", *buys),
        "instalment_plans": table(spark, "instalment_plans", {"account_id": 2, "status": "A"}),
        "insurance_policies": table(spark, "insurance_policies", {"policy_id": 1, "product_code": "3", "status": "ACTIVE"}),
        "policy_answers": table(spark, "policy_answers", {"policy_id": 1, "field_code": "holder.tax_id", "answer": "B"}),
        "customer_profiles": table(spark, "customer_profiles")}


def test_linked_groups_equal_a_search_by_hand(spark):
    rng = random.Random(3)
    chain = [(i, f"c{j}") for i in range(60) for j in (i, i + 1)]
    rng.shuffle(chain)
    rows = chain + [(100 + rng.randrange(80), f"r{rng.randrange(60)}") for _ in range(70)] + [(500, None), (501, None)]
    expected = {m: {m} for m, _ in rows}
    for _, value in rows:
        if value is not None:
            joined = set().union(*[expected[m] for m, v in rows if v == value])
            for m in joined:
                expected[m] = joined
    found = dict(map(tuple, linked_groups(spark.createDataFrame(rows, "m int, s string"), "m", "s", "low").collect()))
    assert found == {m: min(group) for m, group in expected.items()}


def test_rows_before_counts_strictly_lower_values(spark, monkeypatch):
    from custmart.operators import ordering
    monkeypatch.setattr(ordering, "VALUES_AT_ONCE", 3)
    values = [5, 5, 1, 2, 2, 2, 9, 7, 8, 8, 3]
    found = rows_before(spark.createDataFrame([(v,) for v in values], "v int"), "v", F.col("v").asc(), "n").collect()
    assert dict(map(tuple, found)) == {v: sum(x < v for x in values) for v in values}


def test_propensity_follows_what_insurance_depends_on(spark):
    # Jobs in the same session may have observed metrics before.
    seen = Observation("before")
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    tables, rng = person_tables(spark), random.Random(5)
    people = [(n, rng.choice(["1970", "1985", "2000"]), rng.randrange(4)) for n in range(400)]
    insured = [n for n, year, luck in people if year == "1985" and luck]
    tables |= {
        "accounts": table(spark, "accounts", *[{"account_id": n, "tax_id": f"T{n}"} for n, _, _ in people]),
        "customer_profiles": table(spark, "customer_profiles", *[
            {"account_id": n, "tax_id": f"T{n}", "birth_text": f"{year}-01-01"} for n, year, _ in people]),
        "insurance_policies": table(spark, "insurance_policies", *[
            {"policy_id": n, "product_code": "1", "status": "ACTIVE"} for n in insured]),
        "policy_answers": table(spark, "policy_answers", *[
            {"policy_id": n, "field_code": "holder.tax_id", "answer": f"T{n}"} for n in insured])}
    rows = propensity.insurance_propensity(tables, RunParams()).collect()
    mean = lambda xs: sum(xs) / len(xs)
    assert len(rows) == 400 and abs(mean([r.score for r in rows]) - len(insured) / 400) < 0.01
    assert mean([r.score for r in rows if r.has_insurance]) > 0.6 > 0.2 > mean([r.score for r in rows if not r.has_insurance])
    nobody = {**tables, "insurance_policies": table(spark, "insurance_policies")}
    assert {r.score for r in propensity.insurance_propensity(nobody, RunParams()).collect()} == {0.0}
    empty = {**tables, "accounts": table(spark, "accounts")}
    assert propensity.insurance_propensity(empty, RunParams()).collect() == []


def test_store_reports_count_copies_once(spark):
    listed = spark.createDataFrame([(1, "S1"), (1, "S1"), (2, None), (3, "S1")], "store_code long, store_tax_id string")
    at = dt.datetime(2026, 5, 31, 23, 59)
    buy = lambda n, account, store, sold=at, status="A": {
        "purchase_id": n, "account_id": account, "store_code": store, "sold_at": sold, "status": status, "amount": D(2)}
    buys = table(spark, "card_purchases", buy(1, 1, 1), buy(1, 1, 1), buy(2, 1, 1), buy(3, 2, 1, at + dt.timedelta(days=1)),
                 buy(4, 2, 2), buy(5, 2, None), buy(6, 2, 1, None), buy(7, 2, 1, at, "C"), buy(8, 2, 9))
    may, june = day("2026-05-01"), day("2026-06-01")
    assert {tuple(r) for r in stores.store_month_sales(buys, listed).collect()} == {
        (1, may, "S1", 2, 1, D(4)), (1, june, "S1", 1, 1, D(2)), (2, may, None, 1, 1, D(2))}
    accounts = table(spark, "accounts", *[{"account_id": n, "card_status": s, "origin_store_tax_id": t} for n, s, t in (
        (1, "ACTIVE", "S1"), (1, "ACTIVE", "S1"), (2, "BLOCKED", "S1"), (3, "ACTIVE", "S1"), (4, "ACTIVE", None))])
    assert {tuple(r) for r in stores.store_cardholders(listed, accounts, buys).collect()} == {
        (1, "S1", 3, 2, 2, D(14), D(8)), (2, None, 0, 0, 0, D(0), D(0)), (3, "S1", 3, 2, 2, D(14), D(0))}


def test_feed_missing_customers_names_what_is_missing(spark):
    registered = [(1, "2026-06-13 08:00"), (1, "2026-06-14"), (2, "2026-06-15"), (3, "2026-06-15"), (4, "2026-06-12"), (5, "n/a")]
    found = missing_customers(
        table(spark, "registrations", *[{"account_id": a, "registered_text": t} for a, t in registered]),
        table(spark, "customer_profiles", {"account_id": 1}, {"account_id": 3}),
        table(spark, "phones", {"account_id": 2}, {"account_id": 2}, {"account_id": 3, "mobile_phone": None}), RunParams())
    assert {tuple(r) for r in found.collect()} == {(1, day("2026-06-14"), 1, 0), (2, day("2026-06-15"), 0, 1)}
