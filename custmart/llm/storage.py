"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from custmart.config import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back: lineage ends here, and lost executors lose nothing."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def removed(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned. No result that is still to be computed may read them."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the JVM has collected their handles, which by default may
    take half an hour, while a job of many large steps fills the disks. The last
    step's handles are only freed by a second collection, a moment after the first.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    time.sleep(0.3)
    spark.sparkContext._jvm.System.gc()
