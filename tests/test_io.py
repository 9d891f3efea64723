"""Snapshots, catalog SQL and JDBC loads on hand-made tables and an in-process Derby database."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from custmart.sources import (
    catalog_query,
)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_query_lower_cases_aliases(spark):
    plans = spark.createDataFrame([(1, "A"), (2, "a")], "account_id bigint, status string")
    df = catalog_query(spark, "SELECT account_id AS ID_CONTA, status AS FL_STATUS "
                              "FROM instalment_plans WHERE status = :status",
                       {"instalment_plans": plans}, {"status": "A"})
    assert df.columns == ["id_conta", "fl_status"] and sorted_rows(df) == [(1, "A")]
    empty = catalog_query(spark, "SELECT account_id AS ID FROM instalment_plans WHERE false")
    assert empty.columns == ["id"] and empty.count() == 0
