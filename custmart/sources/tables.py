"""Source tables: one Parquet dataset per name under a source folder.

Each table is checked against its declared columns and types as it is
opened, so a renamed or retyped source column stops the job before any
work is done. Only the declared columns are kept; Catalyst then prunes the
scan further to the columns a plan uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from custmart.schemas import OPTIONAL_SOURCES, SOURCES, type_name
from custmart.sources import files


IN_SOME_FILES = "in_some_files"
FOOTER_READERS = 16


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def table_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """``<dir>/<name>.parquet`` when present, else ``<dir>/<name>``."""
    base = source_dir.rstrip("/")
    with_suffix = f"{base}/{name}.parquet"
    return with_suffix if files.exists(spark, with_suffix) else f"{base}/{name}"


def compare_schema(found: T.StructType | None, declared: T.StructType) -> list[dict]:
    """One entry per declared column, plus one per undeclared column found.

    A declared column that only some of the table's files hold counts as missing.
    """
    names = set(declared.names)
    found_types = {} if found is None else {
        f.name: type_name(f.dataType) for f in found.fields
        if not (f.name in names and f.metadata.get(IN_SOME_FILES))}
    rows = []
    for field in declared.fields:
        found_type = found_types.get(field.name)
        expected = type_name(field.dataType)
        rows.append({"column_name": field.name, "expected_type": expected,
                     "found_type": found_type, "ok": found_type == expected})
    for name, found_type in found_types.items():
        if name not in names:
            rows.append({"column_name": name, "expected_type": None,
                         "found_type": found_type, "ok": False})
    return rows


# Schemas found at each location, with what identified its files when read.
_FOUND_SCHEMAS: dict[str, tuple[tuple, T.StructType]] = {}


def found_schema(spark: SparkSession, location: str) -> T.StructType:
    """The schema Spark reads at ``location``.

    One Spark job merges the footers of all files, and a column that files hold
    with different types is an error. A column that some files lack is marked
    ``IN_SOME_FILES`` in its metadata. The schema is remembered per location and
    read again when a file was added, removed or replaced.
    """
    paths = sorted(spark.read.schema("_ int").parquet(location).inputFiles())
    stamp = (files.modified_millis(spark, location), *paths)
    cached = _FOUND_SCHEMAS.get(location)
    if cached is not None and cached[0] == stamp:
        return cached[1]
    try:
        schema = spark.read.option("mergeSchema", True).parquet(location).schema
    except Py4JJavaError as error:
        reason = error.java_exception.getMessage() or ""
        if "[CANNOT_MERGE_SCHEMAS]" not in reason:
            raise
        raise SourceSchemaError(f"files of {location} disagree: {reason}") from error
    if len(paths) > 1:
        with ThreadPoolExecutor(FOOTER_READERS) as pool:
            lacking = set().union(*pool.map(
                lambda path: set(schema.names) - files.parquet_columns(spark, path), paths))
        partitions = set(schema.names) & {part.partition("=")[0] for part in paths[0].split("/") if "=" in part}
        schema = T.StructType([
            T.StructField(f.name, f.dataType, f.nullable, {IN_SOME_FILES: True}
                          if f.name in lacking - partitions else f.metadata) for f in schema.fields])
    _FOUND_SCHEMAS[location] = (stamp, schema)
    return schema


def _require_declared(name: str, found: T.StructType, declared: T.StructType) -> None:
    problems = [r for r in compare_schema(found, declared)
                if not r["ok"] and r["expected_type"] is not None]
    if problems:
        raise SourceSchemaError(f"table {name}: {problems}")


def read_source(spark: SparkSession, source_dir: str, name: str,
                declared: T.StructType | None = None) -> DataFrame:
    """Open one source table, check it and keep its declared columns in declared order."""
    schema = declared if declared is not None else {**SOURCES, **OPTIONAL_SOURCES}[name]
    location = table_location(spark, source_dir, name)
    found = found_schema(spark, location)
    _require_declared(name, found, schema)
    # The check above proved every declared column is present with its declared
    # type, so reading with the declared schema keeps exactly those columns.
    return spark.read.schema(schema).parquet(location)


class SourceTables(Mapping[str, DataFrame]):
    """Lazily opened, checked source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 schemas: Mapping[str, T.StructType] | None = None) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.schemas = dict(schemas) if schemas is not None else {**SOURCES, **OPTIONAL_SOURCES}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.schemas:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_source(self.spark, self.source_dir, name, self.schemas[name])
        return self._opened[name]

    def _present(self) -> list[str]:
        base = self.source_dir.rstrip("/")
        return [n for n in self.schemas
                if files.exists(self.spark, f"{base}/{n}.parquet")
                or files.exists(self.spark, f"{base}/{n}")]

    def __iter__(self) -> Iterator[str]:
        """Names of the declared tables present in the folder."""
        return iter(self._present())

    def __len__(self) -> int:
        return len(self._present())


class OpenedTables(Mapping[str, DataFrame]):
    """Source tables that ``open_table`` finds by name, checked as they are opened.

    ``OpenedTables(spark.table)`` reads the catalogue. A function that calls
    ``jdbc_query`` reads a database. Column names are compared in lower case.
    """

    def __init__(self, open_table: Callable[[str], DataFrame],
                 schemas: Mapping[str, T.StructType] | None = None) -> None:
        self.open_table = open_table
        self.schemas = dict(schemas) if schemas is not None else {**SOURCES, **OPTIONAL_SOURCES}

    def __getitem__(self, name: str) -> DataFrame:
        declared = self.schemas[name]
        df = self.open_table(name)
        df = df.toDF(*[c.lower() for c in df.columns])
        _require_declared(name, df.schema, declared)
        return df.select(*declared.names)

    def __iter__(self) -> Iterator[str]:
        return iter(self.schemas)

    def __len__(self) -> int:
        return len(self.schemas)
