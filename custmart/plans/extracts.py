"""The named extracts the jobs read, and their registry.

Each extract is a function of the source tables and the run parameters that
returns a lazy DataFrame. Filters are written on raw columns so they reach
the Parquet scan; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.config import RunParams
from custmart.functions import dates
from custmart.operators import agg_first_last, filter_equals, filter_in, select_columns

Tables = Mapping[str, DataFrame]

# Insurance enrolments that count as current, and the products the card offers.
CURRENT_POLICY_STATUSES = ("ACTIVE", "PENDING", "INCONSISTENT")
CARD_INSURANCE_PRODUCTS = ("1", "2", "3", "4", "5")
HOLDER_TAX_ID_FIELD = "holder.tax_id"
APPROVED = "A"
ACTIVE_PLAN = "A"

# Constant columns of the customer queue layout.
QUEUE_KEYWORD = "CLIENTE"
QUEUE_COUNTRY = "BRASIL"
INTEGRATION_TYPE = "I"
INTEGRATION_STATUS = "F"


def extract_products(t: Tables, p: RunParams) -> DataFrame:
    """Card product catalogue with the minimum billing of its annual fee."""
    return select_columns(t["card_products"], ["product_name", "product_id", "min_billing"])


def extract_month_invoices(t: Tables, p: RunParams) -> DataFrame:
    """Invoices due in the run date's calendar month (later days included)."""
    invoices = t["invoices"]
    return select_columns(invoices.where(dates.in_month("due_date", p.as_of)),
                          ["invoice_id", "account_id", "due_date", "active_code", "sms_code",
                           "invoice_amount"])


def policy_holder_tax_ids(t: Tables) -> DataFrame:
    """Each policy's holder tax ID answers paired with the policy, unfiltered."""
    answers = filter_equals(t["policy_answers"], "field_code", HOLDER_TAX_ID_FIELD)
    return answers.join(t["insurance_policies"], "policy_id").select(
        "policy_id", F.col("answer").alias("holder_tax_id"), "product_code", "status")


def extract_active_policies(t: Tables, p: RunParams) -> DataFrame:
    """Holder tax IDs of current policies in the card's insurance products, per answer."""
    policies = filter_in(t["insurance_policies"], {"status": CURRENT_POLICY_STATUSES,
                                                   "product_code": CARD_INSURANCE_PRODUCTS})
    answers = filter_equals(t["policy_answers"], "field_code", HOLDER_TAX_ID_FIELD)
    return answers.join(policies, "policy_id").select(
        F.col("answer").alias("tax_id"), F.col("product_code").try_cast("int").alias("product_id"))


def extract_purchase_span(t: Tables, p: RunParams) -> DataFrame:
    """Latest and earliest approved purchase time per account."""
    approved = filter_equals(t["card_purchases"], "status", APPROVED)
    return agg_first_last(approved, "account_id", "sold_at", "first_purchase_at",
                          "last_purchase_at").select("account_id", "last_purchase_at",
                                                     "first_purchase_at")


def extract_month_payments(t: Tables, p: RunParams) -> DataFrame:
    """Invoice payments made in the run date's calendar month."""
    payments = t["invoice_payments"]
    return select_columns(payments.where(dates.in_month("paid_on", p.as_of)),
                          ["invoice_id", "account_id", "paid_on", "paid_amount"])


def extract_accounts(t: Tables, p: RunParams) -> DataFrame:
    """Account rows as delivered: holder, statuses, product, limits and origin store."""
    return select_columns(t["accounts"], [
        "account_id", "tax_id", "account_status", "card_status", "block_reason", "product_id",
        "product_name", "days_overdue", "account_limit", "open_invoice_amount", "income",
        "origin_store_tax_id", "origin_store"])


def extract_applicants(t: Tables, p: RunParams) -> DataFrame:
    """Applicant profile columns, with the sign-up time as raw text."""
    return select_columns(t["customer_profiles"], [
        "account_id", "review_status", "tax_id", "education", "marital_status", "address_extra",
        "signup_text"])


def extract_active_instalments(t: Tables, p: RunParams) -> DataFrame:
    """(account, status) for every instalment plan whose status is exactly active."""
    return select_columns(filter_equals(t["instalment_plans"], "status", ACTIVE_PLAN),
                          ["account_id", "status"])


def extract_credit_limits(t: Tables, p: RunParams) -> DataFrame:
    """Total, used and available limit per limit row."""
    return select_columns(t["credit_limits"],
                          ["account_id", "total_limit", "used_limit", "available_limit"])


def extract_customer_master(t: Tables, p: RunParams) -> DataFrame:
    """Customer profiles in the queue's 24-column layout with tags and null placeholders."""
    c = t["customer_profiles"]
    return c.select(
        F.lit(None).cast("bigint").alias("queue_id"),
        F.lit(p.source_tag).alias("source_system"),
        F.col("name").alias("legal_name"),
        F.col("name").alias("trade_name"),
        "email",
        F.lit(QUEUE_KEYWORD).alias("keyword"),
        F.lit(QUEUE_COUNTRY).alias("country"),
        "state", "district", "street", "postal_code", "street_number", "tax_id",
        F.lit(None).cast("bigint").alias("tax_check"),
        "birth_text",
        F.lit(p.source_tag).alias("origin"),
        F.lit(p.loader_tag).alias("created_by"),
        "sex", "city", "person_type", "identity_number", "account_id",
        F.lit(INTEGRATION_TYPE).alias("integration_type"),
        F.lit(INTEGRATION_STATUS).alias("integration_status"))


def extract_registrations(t: Tables, p: RunParams) -> DataFrame:
    """Registration time text and account."""
    return select_columns(t["registrations"], ["registered_text", "account_id"])


def extract_phones(t: Tables, p: RunParams) -> DataFrame:
    """Account and mobile number, many per account."""
    return select_columns(t["phones"], ["account_id", "mobile_phone"])


STORE_IMPORT_CODE = "S"


def extract_stores(t: Tables, p: RunParams) -> DataFrame:
    """Codes and tax IDs of stores whose sales are imported."""
    stores = filter_equals(t["stores"], "import_code", STORE_IMPORT_CODE)
    return select_columns(stores, ["store_code", "store_tax_id"])


def extract_postal_ranges(t: Tables, p: RunParams | None) -> DataFrame:
    """City ID, first and last postal code and name of cities with a municipality code."""
    cities = t["postal_cities"].where(F.col("municipality_code").isNotNull())
    return select_columns(cities, ["city_id", "range_start", "range_end", "city"])


def extract_key_pool(t: Tables, p: RunParams) -> DataFrame:
    """Queue keys allocated for the next feed load, in no particular order."""
    return select_columns(t["key_pool"], ["queue_id"])


def extract_dependants(t: Tables, p: RunParams) -> DataFrame:
    """Card dependants with name, registration and birth dates, status, sex and tax ID."""
    return select_columns(t["dependants"], [
        "dependant_id", "account_id", "name", "registered_on", "birth_date", "status", "sex",
        "tax_id"])


@dataclass(frozen=True)
class Extract:
    name: str
    reads: tuple[str, ...]
    build: Callable[[Tables, RunParams], DataFrame]


EXTRACTS: dict[str, Extract] = {e.name: e for e in [
    Extract("extract_products", ("card_products",), extract_products),
    Extract("extract_month_invoices", ("invoices",), extract_month_invoices),
    Extract("extract_active_policies", ("policy_answers", "insurance_policies"),
            extract_active_policies),
    Extract("extract_purchase_span", ("card_purchases",), extract_purchase_span),
    Extract("extract_month_payments", ("invoice_payments",), extract_month_payments),
    Extract("extract_accounts", ("accounts",), extract_accounts),
    Extract("extract_applicants", ("customer_profiles",), extract_applicants),
    Extract("extract_active_instalments", ("instalment_plans",), extract_active_instalments),
    Extract("extract_credit_limits", ("credit_limits",), extract_credit_limits),
    Extract("extract_customer_master", ("customer_profiles",), extract_customer_master),
    Extract("extract_registrations", ("registrations",), extract_registrations),
    Extract("extract_phones", ("phones",), extract_phones),
    Extract("extract_stores", ("stores",), extract_stores),
    Extract("extract_postal_ranges", ("postal_cities",), extract_postal_ranges),
    Extract("extract_key_pool", ("key_pool",), extract_key_pool),
    Extract("extract_dependants", ("dependants",), extract_dependants),
]}

# What each job reads from the lake.
MART_EXTRACTS = ("extract_products", "extract_month_invoices", "extract_active_policies",
                 "extract_purchase_span", "extract_month_payments", "extract_accounts",
                 "extract_applicants", "extract_active_instalments", "extract_credit_limits")
FEED_EXTRACTS = ("extract_customer_master", "extract_registrations", "extract_phones")
DAILY_EXTRACTS = MART_EXTRACTS + FEED_EXTRACTS

# Extracts whose tables lie in the sales system's relational database; the warehouse holds the rest.
DATABASE_EXTRACTS = ("extract_stores", "extract_postal_ranges", "extract_key_pool")


class UnknownExtractError(KeyError):
    """The extract name is not in the registry."""


def resolve(names) -> list[Extract]:
    """Registry entries for ``names`` in first-seen order; unknown names fail first."""
    unique = list(dict.fromkeys(names))
    unknown = [n for n in unique if n not in EXTRACTS]
    if unknown:
        raise UnknownExtractError(f"unknown extract(s) {unknown}; known: {sorted(EXTRACTS)}")
    return [EXTRACTS[n] for n in unique]


def build_extracts(tables: Tables, params: RunParams, names=DAILY_EXTRACTS) -> dict[str, DataFrame]:
    return {e.name: e.build(tables, params) for e in resolve(names)}
