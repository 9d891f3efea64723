"""Named queries over a folder of source tables.

Each function takes a Spark session and the folder holding the source
tables (one Parquet dataset per table) and returns a lazy DataFrame, except
the jobs, which also write their snapshots and targets before returning
what they stored. Run parameters are the defaults of ``RunParams``; the
jobs write into a fresh folder under the session's checkpoint folder and,
as target database, an in-process Derby database of their own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custmart import functions as fn
from custmart import operators as ops
from custmart.config import RunParams, fresh_folder
from custmart.plans import extracts as ex
from custmart.plans import feed as feed_plan
from custmart.plans import propensity
from custmart.plans import receivables
from custmart.plans import stores
from custmart.plans.mart import month_invoice_payments as invoices_with_payments
from custmart.sources import SourceTables, catalog_query

PARAMS = RunParams()

# Statement run by the catalog scan: active instalment plans under warehouse-style aliases.
ACTIVE_PLANS_SQL = ("SELECT account_id AS ID_CONTA, status AS FL_STATUS FROM instalment_plans "
                    "WHERE status = 'A'")

# Date range the backfill covers by default.
BACKFILL_FIRST_DAY = dt.date(2026, 6, 10)
BACKFILL_LAST_DAY = dt.date(2026, 6, 16)

# Run dates whose feeds take their keys from the allocated pool.
POOL_FIRST_DAY = dt.date(2026, 6, 14)
POOL_LAST_DAY = dt.date(2026, 6, 15)


def _t(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _x(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ex.EXTRACTS[name].build(_t(spark, source_dir), PARAMS)


def _derby(name: str) -> str:
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"


# Extracts -----------------------------------------------------------------

def extract_products(spark, source_dir):
    """Card product catalogue with the minimum billing of each product's fee."""
    return _x(spark, source_dir, "extract_products")


def extract_month_invoices(spark, source_dir):
    """Invoices due in the run date's calendar month."""
    return _x(spark, source_dir, "extract_month_invoices")


def extract_active_policies(spark, source_dir):
    """Holder tax IDs of current policies in the card's insurance products."""
    return _x(spark, source_dir, "extract_active_policies")


def extract_purchase_span(spark, source_dir):
    """Latest and earliest approved purchase time per account."""
    return _x(spark, source_dir, "extract_purchase_span")


def extract_month_payments(spark, source_dir):
    """Invoice payments made in the run date's calendar month."""
    return _x(spark, source_dir, "extract_month_payments")


def extract_accounts(spark, source_dir):
    """Account rows as delivered."""
    return _x(spark, source_dir, "extract_accounts")


def extract_applicants(spark, source_dir):
    """Applicant profile columns with the raw sign-up text."""
    return _x(spark, source_dir, "extract_applicants")


def extract_active_instalments(spark, source_dir):
    """(account, status) of every active instalment plan row."""
    return _x(spark, source_dir, "extract_active_instalments")


def extract_credit_limits(spark, source_dir):
    """Total, used and available limit per limit row."""
    return _x(spark, source_dir, "extract_credit_limits")


def extract_customer_master(spark, source_dir):
    """Customer profiles in the queue's 24-column layout."""
    return _x(spark, source_dir, "extract_customer_master")


def extract_registrations(spark, source_dir):
    """Registration time text and account."""
    return _x(spark, source_dir, "extract_registrations")


def extract_phones(spark, source_dir):
    """Account and mobile number, many per account."""
    return _x(spark, source_dir, "extract_phones")


def extract_stores(spark, source_dir):
    """Codes and tax IDs of stores whose sales are imported."""
    return _x(spark, source_dir, "extract_stores")


def extract_postal_ranges(spark, source_dir):
    """First and last postal code of every city with a municipality code."""
    return _x(spark, source_dir, "extract_postal_ranges")


def extract_key_pool(spark, source_dir):
    """Queue keys that the database allocated for the next feed load."""
    return _x(spark, source_dir, "extract_key_pool")


def extract_dependants(spark, source_dir):
    """Dependants of card accounts."""
    return _x(spark, source_dir, "extract_dependants")


# Column operators ---------------------------------------------------------

def select_columns(spark, source_dir):
    """Profiles narrowed to tax ID, account and name, in that order."""
    return ops.select_columns(_t(spark, source_dir)["customer_profiles"],
                              ["tax_id", "account_id", "name"])


def rename_columns(spark, source_dir):
    """Registrations with the raw registration text renamed."""
    return ops.rename_columns(_t(spark, source_dir)["registrations"],
                              {"registered_text": "registered_raw"})


def apply_header(spark, source_dir):
    """Phones with columns named by position."""
    return ops.apply_header(_t(spark, source_dir)["phones"], ["id", "mobile", "home"])


def drop_columns(spark, source_dir):
    """Invoices without their status codes."""
    return ops.drop_columns(_t(spark, source_dir)["invoices"], ["active_code", "sms_code"])


def constant_columns(spark, source_dir):
    """Profiles with the queue's constant tags and a typed null placeholder."""
    profiles = _t(spark, source_dir)["customer_profiles"].select("account_id", "name")
    return ops.constant_columns(profiles, {
        "source_system": PARAMS.source_tag, "keyword": ex.QUEUE_KEYWORD,
        "country": ex.QUEUE_COUNTRY, "tax_check": (None, "bigint")})


# Filters ------------------------------------------------------------------

def filter_equals(spark, source_dir):
    """Instalment plans whose status is exactly active."""
    return ops.filter_equals(_t(spark, source_dir)["instalment_plans"], "status", ex.ACTIVE_PLAN)


def filter_in(spark, source_dir):
    """Current policies in the card's insurance products."""
    return ops.filter_in(_t(spark, source_dir)["insurance_policies"], {
        "status": ex.CURRENT_POLICY_STATUSES, "product_code": ex.CARD_INSURANCE_PRODUCTS})


def filter_not_null(spark, source_dir):
    """Payments with an amount."""
    return ops.filter_not_null(_t(spark, source_dir)["invoice_payments"], "paid_amount")


def filter_current_month(spark, source_dir):
    """Card purchases sold in the run month."""
    return ops.filter_current_month(_t(spark, source_dir)["card_purchases"], "sold_at",
                                    PARAMS.as_of)


def filter_recent_days(spark, source_dir):
    """Registrations dated within the look-back window or later, with the date read."""
    registrations = _t(spark, source_dir)["registrations"]
    return ops.filter_recent_days(registrations, "registered_text", PARAMS.as_of,
                                  PARAMS.look_back_days, date_column="registered_on")


# Scalar functions ---------------------------------------------------------


def parse_date_strict(spark, source_dir):
    """Birth dates read strictly; unreadable text gives null here."""
    return _t(spark, source_dir)["customer_profiles"].select(
        "account_id", "birth_text",
        fn.parse_date_strict("birth_text", on_error="null").alias("birth_date"))


def parse_date_lenient(spark, source_dir):
    """Sign-up dates read leniently."""
    return _t(spark, source_dir)["customer_profiles"].select(
        "account_id", "signup_text", fn.parse_date_lenient("signup_text").alias("signup_date"))


def parse_timestamp(spark, source_dir):
    """Registration times read as zone-less timestamps; unreadable text gives null here."""
    return _t(spark, source_dir)["registrations"].select(
        "account_id", "registered_text",
        fn.parse_timestamp("registered_text", on_error="null").alias("registered_at"))


def run_date_parts(spark, source_dir):
    """Due dates with their month keys and the run date's stamp and look-back start."""
    dates = _t(spark, source_dir)["invoices"].select("due_date").distinct()
    key = fn.month_key("due_date")
    return dates.select(
        "due_date", key.alias("month_key"),
        (key == F.lit(fn.run_date_key(PARAMS.as_of))).alias("in_run_month"),
        F.lit(PARAMS.as_of).alias("run_date"),
        F.date_sub(F.lit(PARAMS.as_of), PARAMS.look_back_days).alias("look_back_start"))


# Joins --------------------------------------------------------------------


def join_left_composite(spark, source_dir):
    """This month's invoices with this month's invoice-wide payment totals."""
    t = _t(spark, source_dir)
    return invoices_with_payments(ex.extract_month_invoices(t, PARAMS),
                                  ex.extract_month_payments(t, PARAMS))


def join_attribute_lookup(spark, source_dir):
    """Each policy with its holder tax ID answers."""
    return ex.policy_holder_tax_ids(_t(spark, source_dir))


# Aggregates, windows and ordering -----------------------------------------

def agg_first_last(spark, source_dir):
    """First and last invoice due date per account."""
    return ops.agg_first_last(_t(spark, source_dir)["invoices"], "account_id", "due_date",
                              "first_due_date", "last_due_date")


def distinct_rows(spark, source_dir):
    """Invoice payments without repeated rows."""
    return ops.distinct_rows(_t(spark, source_dir)["invoice_payments"])


def agg_invoice_payments(spark, source_dir):
    """Invoice-wide payment totals of the run month per (invoice, paying account)."""
    return ops.invoice_payment_totals(extract_month_payments(spark, source_dir))


def window_group_sum(spark, source_dir):
    """Every payment row with its invoice's total."""
    summed = ops.window_group_sum(_t(spark, source_dir)["invoice_payments"], "invoice_id",
                                  "paid_amount", "invoice_total")
    return summed.withColumn("invoice_total", F.col("invoice_total").cast("decimal(28,2)"))


def window_group_max(spark, source_dir):
    """Every payment row with its invoice's latest payment date."""
    return ops.window_group_max(_t(spark, source_dir)["invoice_payments"], "invoice_id",
                                "paid_on", "invoice_last_paid_on")


def window_row_number(spark, source_dir):
    """Phone rows numbered per account by descending number text."""
    phones = _t(spark, source_dir)["phones"].select("account_id", "mobile_phone")
    return ops.row_number_within(phones, "account_id", [F.col("mobile_phone").desc_nulls_last()],
                                 name="phone_rank")


def assign_surrogate_keys(spark, source_dir):
    """Registrations keyed gap-free from 1000 in account and text order."""
    registrations = _t(spark, source_dir)["registrations"]
    return ops.assign_positions(registrations, ["account_id", "registered_text"],
                                name="queue_id", start=1000)


def sort_multi_key(spark, source_dir):
    """Phone rows with their place in account, then descending number, order."""
    phones = _t(spark, source_dir)["phones"].select("account_id", "mobile_phone")
    return ops.assign_positions(phones, [F.col("account_id").asc_nulls_last(),
                                         F.col("mobile_phone").desc_nulls_last()],
                                name="position", start=1)


def top_n_to_columns(spark, source_dir):
    """Each account's two top mobile numbers side by side."""
    return feed_plan.phone_pairs(_x(spark, source_dir, "extract_phones"))


def feed_phone_slots(spark, source_dir):
    """Each account's two top mobile numbers as area code and number slots."""
    return feed_plan.phone_slots(_x(spark, source_dir, "extract_phones"))


def catalog_query_scan(spark, source_dir):
    """Active instalment plans through catalog SQL with warehouse-style aliases."""
    t = _t(spark, source_dir)
    return catalog_query(spark, ACTIVE_PLANS_SQL, {"instalment_plans": t["instalment_plans"]})


# Composite views ----------------------------------------------------------


# Jobs ---------------------------------------------------------------------


def feed_repeat_offers(spark, source_dir):
    """Customers the look-back offers to the queue on more than one run date of the backfill range."""
    extracts = ex.build_extracts(_t(spark, source_dir), PARAMS, ex.FEED_EXTRACTS)
    rows = feed_plan.feed_rows(extracts, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY, PARAMS)
    return feed_plan.repeat_offers(rows)


# Reports ------------------------------------------------------------------

def receivables_aging(spark, source_dir):
    """Unpaid balances of overdue invoices per account, by days past due."""
    t = _t(spark, source_dir)
    return receivables.receivables_aging(t["invoices"], t["invoice_payments"], PARAMS.as_of)


def payment_punctuality(spark, source_dir):
    """How many past invoices each account settled on time, late or not at all."""
    t = _t(spark, source_dir)
    return receivables.payment_punctuality(t["invoices"], t["invoice_payments"], PARAMS.as_of)


def insurance_propensity(spark, source_dir):
    """The estimated chance of having insurance for every holder."""
    return propensity.insurance_propensity(_t(spark, source_dir), PARAMS)


def store_month_sales(spark, source_dir):
    """Approved card sales of imported stores per month."""
    return stores.store_month_sales(_t(spark, source_dir)["card_purchases"], extract_stores(spark, source_dir))


def store_cardholders(spark, source_dir):
    """Cards opened at imported stores, and how much of their spending stays there."""
    t = _t(spark, source_dir)
    return stores.store_cardholders(extract_stores(spark, source_dir), t["accounts"], t["card_purchases"])


def feed_missing_customers(spark, source_dir):
    """Newly registered accounts that the feed leaves out for want of a profile or phone row."""
    t = _t(spark, source_dir)
    return feed_plan.missing_customers(t["registrations"], t["customer_profiles"], t["phones"], PARAMS)
