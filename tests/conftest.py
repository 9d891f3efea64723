"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]")
               .appName("custmart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="custmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    connections: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in connections:
            con = duckdb.connect()
            for path in glob.glob(os.path.join(folder, "*.parquet")):
                name = os.path.basename(path)[: -len(".parquet")]
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            connections[folder] = con
        return connections[folder]

    yield connect
    for con in connections.values():
        con.close()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="custmart-case-")
