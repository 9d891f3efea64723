"""Streaming running tables: batches arriving over two runs end equal to the batch extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from custmart.config import RunParams
from custmart.operators import invoice_payment_totals
from custmart.plans import extracts as ex
from custmart.schemas import SOURCES
from custmart.sources import SourceTables
from custmart.streaming import run_month_payments_stream, run_purchase_span_stream
from custmart.streaming.running_tables import read_running_table, write_updates
from tests.conftest import table_dir


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(df, folder, predicate):
    df.where(predicate).coalesce(1).write.mode("append").parquet(folder)


def test_purchase_span_stream_resumes_to_the_batch_result(spark, scratch):
    tables = SourceTables(spark, table_dir("sf0.001"))
    purchases = tables["card_purchases"]
    cut = dt.datetime(2025, 9, 1)
    landing = f"{scratch}/landing"
    stream = lambda: spark.readStream.schema(SOURCES["card_purchases"]) \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    land(purchases, landing, F.col("loaded_at") < F.lit(cut))
    run_purchase_span_stream(spark, stream(), f"{scratch}/result", f"{scratch}/checkpoint")
    land(purchases, landing, F.col("loaded_at") >= F.lit(cut))
    # Late arrivals again: repeated rows must change nothing.
    land(purchases, landing, F.col("loaded_at") >= F.lit(cut))
    result = run_purchase_span_stream(spark, stream(), f"{scratch}/result", f"{scratch}/checkpoint")
    assert sorted_rows(result) == sorted_rows(ex.extract_purchase_span(tables, RunParams()))


def test_month_payment_stream_counts_identical_rows_in_later_batches(spark, scratch):
    tables = SourceTables(spark, table_dir("sf0.001"))
    payments = tables["invoice_payments"]
    landing = f"{scratch}/landing"
    stream = lambda: spark.readStream.schema(SOURCES["invoice_payments"]) \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    as_of = RunParams().as_of
    land(payments, landing, F.lit(True))
    run_month_payments_stream(spark, stream(), as_of, f"{scratch}/r", f"{scratch}/c")
    land(payments, landing, F.lit(True))
    result = run_month_payments_stream(spark, stream(), as_of, f"{scratch}/r", f"{scratch}/c")
    doubled = ex.extract_month_payments(tables, RunParams())
    expected = invoice_payment_totals(doubled.unionAll(doubled))
    assert sorted_rows(result) == sorted_rows(expected)


def test_replayed_batch_gives_the_same_version(spark, scratch):
    table = f"{scratch}/table"
    first = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    second = spark.createDataFrame([(2, 25), (3, 30)], "k bigint, v bigint")
    write_updates(first, 0, table)
    write_updates(second, 1, table)
    write_updates(second, 1, table)
    assert sorted_rows(read_running_table(spark, table, ["k"])) == [(1, 10), (2, 25), (3, 30)]


def test_stream_replays_a_batch_that_failed_after_writing(spark, scratch):
    from custmart.streaming.purchase_span import purchase_span_updates

    tables = SourceTables(spark, table_dir("sf0.001"))
    purchases = tables["card_purchases"]
    landing, result, checkpoint = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/cp"
    for lo, hi in (("2024-01-01", "2025-06-01"), ("2025-06-01", "2026-01-01"),
                   ("2026-01-01", "2027-01-01")):
        land(purchases, landing, (F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
    stream = lambda: spark.readStream.schema(SOURCES["card_purchases"]) \
        .option("maxFilesPerTrigger", 1).parquet(landing)

    def stop_after_writing(batch, batch_id):
        write_updates(batch, batch_id, result)
        if batch_id == 1:
            raise RuntimeError("stopped after writing batch 1, before its commit")

    failing = (purchase_span_updates(stream()).writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint).foreachBatch(stop_after_writing)
               .trigger(availableNow=True).start())
    with pytest.raises(Exception):
        failing.awaitTermination()
    resumed = run_purchase_span_stream(spark, stream(), result, checkpoint)
    assert sorted_rows(resumed) == sorted_rows(ex.extract_purchase_span(tables, RunParams()))


def test_the_newest_of_many_batches_counts_for_null_keys_too(spark, scratch):
    for batch in range(12):
        write_updates(spark.createDataFrame([(None, batch), (batch % 5, batch)], "k int, v int"), batch, f"{scratch}/t")
    found = read_running_table(spark, f"{scratch}/t", ["k"]).collect()
    assert len(found) == 6 and dict(map(tuple, found)) == {None: 11, 0: 10, 1: 11, 2: 7, 3: 8, 4: 9}


def test_a_stream_without_rows_leaves_an_empty_table(spark, scratch):
    write_updates(spark.createDataFrame([], "k int, v int"), 0, f"{scratch}/none")
    found = read_running_table(spark, f"{scratch}/none", ["k"])
    assert found.columns == ["k", "v"] and found.isEmpty()
