"""SQL over catalogued tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def catalog_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None,
                  args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` over the catalog (and ``tables`` as views); column names in lower case.

    ``args`` binds named parameters (``:name``) instead of pasting values into
    the text. An empty result keeps its columns.
    """
    if tables:
        register_views(tables)
    result = spark.sql(sql, args=dict(args) if args else None)
    return result.toDF(*[c.lower() for c in result.columns])
