"""What customers still owe on past invoices, and how punctually they pay.

An invoice may be delivered twice and may be issued again under another ID.
Rows equal in every column but the ID, nulls counting as equal, are therefore
one invoice here, and payments that name any of its IDs reduce it, whichever
account paid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"
INVOICE = ("account_id", "due_date", "active_code", "sms_code", "invoice_amount")

# Days past due: first and last day of each bracket of the aging report.
BRACKETS = {"balance_1_30": (1, 30), "balance_31_60": (31, 60), "balance_61_90": (61, 90),
            "balance_over_90": (91, None)}


def _with_payments(invoices: DataFrame, payments: DataFrame, as_of: dt.date, *by: str) -> DataFrame:
    """Each invoice due before ``as_of`` with what was paid on it up to then, in total or per ``by``.

    Payments are summed before they move. Copies of an invoice row are dropped
    while rows are still dealt out by ID, so that takes no shuffle of its own.
    """
    paid = (payments.where(F.col("paid_on") <= F.lit(as_of)).groupBy("invoice_id", *by)
            .agg(F.sum("paid_amount").alias("paid")))
    due = invoices.where((F.col("due_date") < F.lit(as_of)) & F.col("invoice_amount").isNotNull())
    return (due.select("invoice_id", *INVOICE).join(paid, "invoice_id", "left").distinct()
            .groupBy(*INVOICE, *by).agg(F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("paid")))


def receivables_aging(invoices: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid balances of overdue invoices per account, by days past due."""
    balance, days = F.col("invoice_amount") - F.col("paid"), F.date_diff(F.lit(as_of), "due_date")

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, balance)), F.lit(0)).cast(MONEY_SUM).alias(name)

    return _with_payments(invoices, payments, as_of).where(balance > 0).groupBy("account_id").agg(
        F.count("*").alias("overdue_invoices"), F.min("due_date").alias("oldest_due_date"),
        *[total(days >= low if high is None else days.between(low, high), name)
          for name, (low, high) in BRACKETS.items()],
        total(F.lit(True), "total_balance"))


def payment_punctuality(invoices: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """How many past invoices each account settled on time, late or not at all, and the delays.

    An invoice is settled on the first day by whose end its payments reach its
    amount; a later refund does not undo that. Delays are days past due.
    """
    daily = _with_payments(invoices.where("invoice_amount > 0"), payments, as_of, "paid_on")
    # One row per invoice and day, so no invoice has more rows than the report has days.
    until = Window.partitionBy(*INVOICE).orderBy("paid_on").rowsBetween(Window.unboundedPreceding, 0)
    settled = daily.withColumn("sum", F.sum("paid").over(until)).groupBy(*INVOICE).agg(
        F.min(F.when(F.col("sum") >= F.col("invoice_amount"), F.col("paid_on"))).alias("settled_on"))
    delay = F.date_diff("settled_on", "due_date")
    late = F.when(delay > 0, delay)
    return settled.groupBy("account_id").agg(
        F.count("*").alias("invoices"), F.count(F.when(delay <= 0, 1)).alias("on_time"),
        F.count(late).alias("late"), F.count(F.when(F.col("settled_on").isNull(), 1)).alias("unsettled"),
        F.avg(late).alias("mean_delay"), F.max(late).alias("longest_delay"),
        F.max("settled_on").alias("last_settled_on"))
