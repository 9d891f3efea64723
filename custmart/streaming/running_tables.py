"""Running results of streaming queries, one Parquet folder per micro-batch.

A streaming aggregation in ``update`` mode emits the current values of the
groups that a batch touched. ``write_updates`` stores them under the batch's
ID, and a replayed batch overwrites its own folder, so a restart neither loses
nor doubles anything. ``read_running_table`` keeps each key's newest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_updates(updates: DataFrame, batch_id: int, table: str) -> None:
    updates.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_running_table(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key; null keys equal each other."""
    rows = spark.read.parquet(table)
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")


def run_to_completion(query) -> None:
    """Block until an ``availableNow`` query has processed everything; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
