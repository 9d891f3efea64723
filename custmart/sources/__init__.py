"""Readers and writers: source tables, snapshots, catalog SQL and JDBC."""

from custmart.sources.catalog import catalog_query, register_views
from custmart.sources.tables import (
    OpenedTables,
    SourceSchemaError,
    SourceTables,
    compare_schema,
    read_source,
)

__all__ = [
    "OpenedTables", "SourceSchemaError", "SourceTables",
    "catalog_query", "compare_schema",
     "read_source", "register_views",
    
]
