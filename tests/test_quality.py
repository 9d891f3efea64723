"""Pre-run checks: a renamed or retyped source column stops the jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from custmart.sources import  SourceTables
from tests.conftest import table_dir


def test_a_partition_column_is_in_no_file_and_still_counts(spark, scratch):
    phones = SourceTables(spark, table_dir("sf0.001"))["phones"]
    phones.withColumn("home_phone", F.lit("none")).write.partitionBy("home_phone").parquet(f"{scratch}/phones")
    assert SourceTables(spark, scratch)["phones"].count() == phones.count()
