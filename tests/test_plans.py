"""Plan shape: no Python in the jobs, month bounds pushed to the scan, no single-partition numbering."""

from __future__ import annotations

from custmart import queries
from custmart.config import RunParams
from custmart.plans import extracts as ex
from custmart.plans.mart import build_account_mart
from custmart.sources import SourceTables
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_runs_without_python(spark):
    tables = SourceTables(spark, table_dir("sf0.001"))
    plan = plan_text(build_account_mart(ex.build_extracts(tables, RunParams(), ex.MART_EXTRACTS)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_month_bounds_reach_the_parquet_scan(spark):
    plan = plan_text(queries.extract_month_invoices(spark, table_dir("sf0.001")))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(due_date,2026-06-01)" in plan
    assert "LessThan(due_date,2026-07-01)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(queries.extract_phones(spark, table_dir("sf0.001")))
    assert "home_phone" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_purchase_span_aggregates_before_the_shuffle(spark):
    plan = plan_text(queries.extract_purchase_span(spark, table_dir("sf0.001")))
    assert "partial_max" in plan and "partial_min" in plan
