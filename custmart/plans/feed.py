"""The customer feed: newly registered customers, keyed for the CRM queue.

One plan serves a single run date and a range of run dates alike: each
registration is joined once and then repeated for every run date whose
look-back window holds it, so a backfill over many days costs one pass
over the sources and one numbering.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.config import RunParams, as_date
from custmart.functions import (
    QUEUE_WIDTHS,
    parse_date_prefix,
    parse_date_strict,
    phone_area,
    phone_number,
    tax_base,
    tax_check,
    truncate_to_width,
)
from custmart.operators import (
    assign_from_pool,
    assign_positions,
    conditional_flags,
    filter_recent_days,
    postal_city_lookup,
    top_n_to_columns,
)
from custmart.schemas import CUSTOMER_FEED

FEED_COLUMNS = CUSTOMER_FEED.fieldNames()

# Queue order: tax ID first, then every other column in output order.
FEED_ORDER = ["tax_id"] + [c for c in FEED_COLUMNS if c not in ("queue_id", "tax_id")]


def phone_pairs(phones: DataFrame, distinct: bool = False) -> DataFrame:
    """Each account's two top mobile numbers, by descending text with nulls last.

    A number listed twice fills both slots unless ``distinct`` is set, which
    ranks each account's distinct numbers instead.
    """
    source = phones.select("account_id", "mobile_phone")
    if distinct:
        source = source.distinct()
    return top_n_to_columns(source, "account_id", "mobile_phone",
                            F.col("mobile_phone").desc_nulls_last(), ["phone_1", "phone_2"])


def phone_slots(phones: DataFrame, distinct: bool = False) -> DataFrame:
    """The two top numbers split into area code and number, '' where missing or short."""
    pairs = phone_pairs(phones, distinct)
    return pairs.select(
        "account_id",
        phone_area("phone_1").alias("phone1_area"), phone_number("phone_1").alias("phone1_number"),
        phone_area("phone_2").alias("phone2_area"), phone_number("phone_2").alias("phone2_number"))


def feed_rows(x: Mapping[str, DataFrame], first_day: dt.date | str, last_day: dt.date | str,
              params: RunParams, on_error: str = "null") -> DataFrame:
    """Unkeyed feed rows of every run date from ``first_day`` to ``last_day``.

    A registration dated ``r`` is selected by each run date ``d`` with
    ``r >= d - look_back_days``; later dates stay selected. With
    ``on_error="raise"`` unreadable registration or birth text fails the job.
    """
    first, last = as_date(first_day), as_date(last_day)
    back = params.look_back_days
    registrations = x["extract_registrations"].withColumn(
        "registered_on", parse_date_prefix("registered_text", on_error))
    if on_error == "null":
        # Readable text starts with yyyy-mm-dd, so this bound loses nothing and prunes the scan.
        registrations = registrations.where(
            F.col("registered_text") >= (first - dt.timedelta(days=back)).isoformat())
    recent = registrations.where(
        F.col("registered_on") >= F.date_sub(F.lit(first), back))
    phones = x["extract_phones"].join(recent.select("account_id"), "account_id", "left_semi")
    joined = (x["extract_customer_master"].join(recent, "account_id")
              .join(phone_pairs(phones), "account_id")
              .distinct())
    run_dates = F.sequence(F.lit(first),
                           F.least(F.lit(last), F.date_add("registered_on", back)))
    return joined.select(
        "*", F.explode(run_dates).alias("selected_on")).select(
        F.lit(None).cast("bigint").alias("queue_id"),
        "source_system", "legal_name", "trade_name", "email", "keyword", "country", "state",
        truncate_to_width("district", QUEUE_WIDTHS["district"]).alias("district"),
        truncate_to_width("street", QUEUE_WIDTHS["street"]).alias("street"),
        "postal_code", "street_number", "tax_id",
        tax_check("tax_id").alias("tax_check"),
        parse_date_strict("birth_text", on_error).alias("birth_date"),
        "origin", "created_by", "sex",
        truncate_to_width("city", QUEUE_WIDTHS["city"]).alias("city"),
        "person_type", "identity_number", "integration_type", "integration_status",
        "registered_on", "selected_on",
        tax_base("tax_id").alias("tax_base"),
        phone_area("phone_1").alias("phone1_area"), phone_number("phone_1").alias("phone1_number"),
        phone_area("phone_2").alias("phone2_area"), phone_number("phone_2").alias("phone2_number"))


def number_feed(rows: DataFrame, start: int, by_run_date: bool = False,
                key_pool: DataFrame | None = None) -> DataFrame:
    """Queue keys in queue order (run date first for a range).

    Keys run gap-free from ``start``, or, with ``key_pool``, are the pool's
    keys in ascending order (the pool must hold enough of them).
    """
    order = (["selected_on"] if by_run_date else []) + FEED_ORDER
    unkeyed = rows.drop("queue_id")
    if key_pool is not None:
        keyed = assign_from_pool(unkeyed, order, key_pool, "queue_id", "queue_id")
    else:
        keyed = assign_positions(unkeyed, order, name="queue_id", start=start)
    return keyed.select(*FEED_COLUMNS)


def postal_code_number(c: str = "postal_code"):
    """Digits of a postal code, left-padded to eight with zeros, as an integer; else null."""
    digits = F.regexp_replace(F.col(c), "[^0-9]", "")
    return F.when((F.length(digits) >= 1) & (F.length(digits) <= 8),
                  F.lpad(digits, 8, "0").cast("int"))


def add_city_ids(feed: DataFrame, postal_ranges: DataFrame) -> DataFrame:
    """Add ``city_id``: the city whose postal range holds the row's postal code.

    ``postal_ranges`` is ``extract_postal_ranges`` output (city_id, range_start,
    range_end, city). The lowest city ID wins on overlap; no match gives null.
    """
    coded = feed.withColumn("__code", postal_code_number())
    cities = postal_city_lookup(coded.select(F.col("__code").alias("postal_code")),
                                postal_ranges, "postal_code")
    return coded.join(cities.withColumnRenamed("postal_code", "__code"), "__code", "left") \
        .drop("__code")


def build_customer_feed(x: Mapping[str, DataFrame], params: RunParams,
                        on_error: str = "null", key_pool: DataFrame | None = None,
                        postal_ranges: DataFrame | None = None) -> DataFrame:
    """The keyed 30-column feed of one run date, keyed from a start value or a key pool.

    Off by default: with ``postal_ranges`` a 31st column, ``city_id``, names
    each row's city from its postal code.
    """
    feed = number_feed(feed_rows(x, params.as_of, params.as_of, params, on_error),
                       params.start_key, key_pool=key_pool)
    return add_city_ids(feed, postal_ranges) if postal_ranges is not None else feed


def build_feed_backfill(x: Mapping[str, DataFrame], first_day: dt.date | str,
                        last_day: dt.date | str, params: RunParams,
                        on_error: str = "null") -> DataFrame:
    """Keyed feed rows of every run date in a range, keys running on across days."""
    return number_feed(feed_rows(x, first_day, last_day, params, on_error), params.start_key,
                       by_run_date=True)


def missing_customers(registrations: DataFrame, profiles: DataFrame, phones: DataFrame,
                      params: RunParams) -> DataFrame:
    """Newly registered accounts that the feed leaves out for want of a profile or phone row.

    One row per account, with its latest registration date in the look-back
    window. A phone row counts even if its number is null.
    """
    recent = filter_recent_days(registrations, "registered_text", params.as_of, params.look_back_days,
                                date_column="registered_on")
    accounts = recent.groupBy("account_id").agg(F.max("registered_on").alias("registered_on"))
    flagged = conditional_flags(accounts, profiles.select("account_id"), "account_id", {"has_profile": None})
    flagged = conditional_flags(flagged, phones.select("account_id"), "account_id", {"has_phone": None})
    return flagged.where("has_profile = 0 OR has_phone = 0")


def repeat_offers(rows: DataFrame) -> DataFrame:
    """Tax IDs queued on more than one run date, with offer counts and first and last date.

    A three-day look-back with a plain daily append offers a customer on up to
    three consecutive runs; this lists them so the queue's consumer can
    recognise the repeats.
    """
    per_holder = rows.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("selected_on").alias("run_dates"),
        F.min("selected_on").alias("first_selected_on"),
        F.max("selected_on").alias("last_selected_on"))
    return per_holder.where(F.col("run_dates") > 1).select(
        "tax_id", "offers", "run_dates", "first_selected_on", "last_selected_on")
