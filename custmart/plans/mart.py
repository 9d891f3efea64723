"""The account mart: one row per invoice due this month, with the account's context.

Built as one lazy plan from the nine mart extracts. The invoice's payments
are joined on (invoice, account). The product gate and the insurance flags join
the accounts, so only accounts are shuffled by product or tax ID; everything
then joins on the account ID, so consecutive joins share one hash partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.functions import (
    code_to_flag,
    fill_from_column,
    fill_zero,
    hash_identifier,
    parse_date_lenient,
    to_double,
)
from custmart.operators import invoice_payment_totals
from custmart.plans.flags import add_instalment_flag, add_insurance_flags
from custmart.schemas import ACCOUNT_MART

MART_COLUMNS = ACCOUNT_MART.fieldNames()

# Columns that take part in the de-duplication without being output.
HIDDEN_DISTINCT_COLUMNS = ("account_limit", "open_invoice_amount", "min_billing")


def month_invoice_payments(month_invoices: DataFrame, month_payments: DataFrame) -> DataFrame:
    """Each invoice due this month with this month's invoice-wide paid total and last date.

    Both are null when the invoice has no payment this month.
    """
    return month_invoices.join(invoice_payment_totals(month_payments),
                               ["invoice_id", "account_id"], "left")


def build_account_mart(x: Mapping[str, DataFrame], hash_person_id: bool = False,
                       round_limits: bool = False) -> DataFrame:
    """The 25-column mart from the mart extracts (keyed by extract name).

    Off by default: ``hash_person_id`` makes ``person_id`` the upper-case MD5
    of the tax ID (unsalted, so not anonymous), and ``round_limits`` rounds
    the three limits to cents, halves to even.
    """
    invoices = month_invoice_payments(x["extract_month_invoices"], x["extract_month_payments"])
    accounts = x["extract_accounts"].select(
        "account_id", "tax_id", "account_status", "card_status", "block_reason", "product_id",
        "product_name", "days_overdue", "account_limit", "open_invoice_amount", "origin_store")
    products = x["extract_products"].select("product_id", "min_billing")
    signups = x["extract_applicants"].select(
        "account_id", parse_date_lenient("signup_text").alias("signup_date"))
    spans = x["extract_purchase_span"].select("account_id", "last_purchase_at",
                                              "first_purchase_at")
    limits = x["extract_credit_limits"].select("account_id", "total_limit", "used_limit",
                                               "available_limit")

    # The catalogue gate and the insurance flags join the accounts, not the invoice
    # rows, so only the accounts are ever shuffled by product or tax ID.
    gated_accounts = add_insurance_flags(accounts.join(products, "product_id"),
                                         x["extract_active_policies"])
    rows = (invoices.join(gated_accounts, "account_id")
            .join(signups, "account_id", "left")
            .join(spans, "account_id", "left")
            .join(limits, "account_id", "left"))
    rows = add_instalment_flag(rows, x["extract_active_instalments"])

    person = hash_identifier("tax_id") if hash_person_id else F.col("tax_id")
    used = fill_zero("used_limit")
    total = fill_from_column("total_limit", "account_limit")
    available = fill_zero("available_limit")
    if round_limits:
        used, total, available = (F.bround(c, 2) for c in (used, total, available))
    shaped = rows.select(
        person.alias("person_id"), "card_status", "block_reason",
        used.alias("used_limit"),
        total.alias("total_limit"),
        "has_insurance", "has_dental", "has_instalment_plan", "has_invoice_protection",
        "last_purchase_at", "first_purchase_at", "signup_date", "days_overdue", "origin_store",
        to_double("invoice_amount").alias("invoice_amount"),
        to_double("paid_amount").alias("paid_amount"),
        "account_status", "product_id", "product_name", "account_id", "due_date",
        code_to_flag("sms_code").alias("has_sms"),
        code_to_flag("active_code").alias("is_invoice_active"),
        "last_paid_on",
        available.alias("available_limit"),
        *HIDDEN_DISTINCT_COLUMNS)
    return shaped.distinct().select(*MART_COLUMNS)
