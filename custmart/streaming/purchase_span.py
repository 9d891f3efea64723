"""Each account's first and last approved purchase time, kept up to date from a stream.

The stream is the card purchase feed in load order. The minimum and maximum
live in Spark's state store, checkpointed with the stream, so late rows
count however old their sale time is, and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custmart.plans.extracts import APPROVED
from custmart.streaming.running_tables import read_running_table, run_to_completion, write_updates

KEYS = ("account_id",)


def purchase_span_updates(purchases: DataFrame) -> DataFrame:
    """Streaming aggregate of approved purchases per account."""
    return (purchases.where(F.col("status") == F.lit(APPROVED))
            .groupBy("account_id")
            .agg(F.max("sold_at").alias("last_purchase_at"),
                 F.min("sold_at").alias("first_purchase_at")))


def start_purchase_span_stream(purchases: DataFrame, result_table: str, checkpoint: str,
                               available_now: bool = True):
    """Start the query that keeps ``result_table`` current; returns the StreamingQuery."""
    writer = (purchase_span_updates(purchases).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_updates(batch, batch_id, result_table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_purchase_span_stream(spark: SparkSession, purchases: DataFrame, result_table: str,
                             checkpoint: str) -> DataFrame:
    """Process all available input, then return the running result."""
    run_to_completion(start_purchase_span_stream(purchases, result_table, checkpoint))
    return read_running_table(spark, result_table, KEYS).select(
        "account_id", "last_purchase_at", "first_purchase_at")
