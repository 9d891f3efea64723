"""Sales of the stores whose sales are imported, and the cards opened there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.plans.extracts import APPROVED

MONEY_SUM = "decimal(28,2)"


def approved_purchases(purchases: DataFrame) -> DataFrame:
    """Approved purchases, each once however often its row was delivered."""
    return purchases.where(F.col("status") == APPROVED).select(
        "purchase_id", "account_id", F.col("store_code").cast("bigint").alias("store_code"), "sold_at", "amount").distinct()


def store_month_sales(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Approved sales per imported store and calendar month of the sale.

    Accounts are counted from one row per store, month and account, so no task
    gathers the accounts of a large store.
    """
    sales = approved_purchases(purchases.where(F.col("sold_at").isNotNull())).join(stores.distinct(), "store_code")
    by_account = sales.groupBy(
        "store_code", F.trunc("sold_at", "month").alias("month"), "store_tax_id", "account_id").agg(
        F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    return by_account.groupBy("store_code", "month", "store_tax_id").agg(
        F.sum("purchases").alias("purchases"), F.count("*").alias("accounts"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"))


def store_cardholders(stores: DataFrame, accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each imported store: the cards opened there, and how much they spend there and anywhere."""
    stores = stores.distinct()
    spent = approved_purchases(purchases).groupBy("account_id", "store_code").agg(F.sum("amount").alias("amount"))
    opened = accounts.select("account_id", "card_status", F.col("origin_store_tax_id").alias("store_tax_id")) \
        .distinct().join(stores, "store_tax_id")
    # One row per account of a store: an account belongs to every store that has its tax ID.
    at_home = F.col("spent_at").eqNullSafe(F.col("store_code"))
    cards = opened.join(spent.withColumnRenamed("store_code", "spent_at"), "account_id", "left").groupBy(
        "store_code", "account_id", "card_status").agg(
        F.count("amount").alias("places"), F.sum("amount").alias("total"),
        F.sum(F.when(at_home, F.col("amount"))).alias("home"))
    totals = cards.groupBy("store_code").agg(
        F.count("*").alias("accounts"), F.count(F.when(F.col("card_status") == "ACTIVE", 1)).alias("active_accounts"),
        F.count(F.when(F.col("places") > 0, 1)).alias("buying_accounts"),
        F.sum("total").alias("purchase_amount"), F.sum("home").alias("home_amount"))
    return stores.join(totals, "store_code", "left").select(
        "store_code", "store_tax_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accounts", "active_accounts", "buying_accounts")],
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("purchase_amount", "home_amount")])
