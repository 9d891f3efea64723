"""Invoice-wide payment totals of the run month, kept up to date from a stream.

The state store keeps one running (sum, latest date) per (invoice, account)
pair; every identical payment row counts again. The running table holds
those pairs, and the invoice-wide figures are a window over the pairs of
each invoice, computed when the table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custmart.functions import in_month
from custmart.operators.aggregates import PAYMENT_TOTAL_TYPE
from custmart.streaming.running_tables import read_running_table, run_to_completion, write_updates

KEYS = ("invoice_id", "account_id")


def pair_updates(payments: DataFrame, as_of: dt.date) -> DataFrame:
    return (payments.where(in_month("paid_on", as_of))
            .groupBy("invoice_id", "account_id")
            .agg(F.sum("paid_amount").alias("pair_amount"), F.max("paid_on").alias("pair_last")))


def start_month_payments_stream(payments: DataFrame, as_of: dt.date, result_table: str,
                                checkpoint: str, available_now: bool = True):
    writer = (pair_updates(payments, as_of).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_updates(batch, batch_id, result_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def invoice_totals(pairs: DataFrame) -> DataFrame:
    """Invoice-wide total and latest date on each (invoice, account) pair."""
    invoice = Window.partitionBy("invoice_id")
    return pairs.select(
        "invoice_id", "account_id",
        F.coalesce(F.sum("pair_amount").over(invoice), F.lit(0))
        .cast(PAYMENT_TOTAL_TYPE).alias("paid_amount"),
        F.max("pair_last").over(invoice).alias("last_paid_on"))


def run_month_payments_stream(spark: SparkSession, payments: DataFrame, as_of: dt.date,
                              result_table: str, checkpoint: str) -> DataFrame:
    run_to_completion(start_month_payments_stream(payments, as_of, result_table, checkpoint))
    return invoice_totals(read_running_table(spark, result_table, KEYS))
