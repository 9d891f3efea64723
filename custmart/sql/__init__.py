"""DuckDB statements of what many queries return, for checking the Spark plans.

Each ``<query>.sql`` file reads the source tables registered as views under
their own names and states the query's result for the default run
parameters (run date 2026-06-15, start key 1, tags 'CARD' and 'LAKE'). They
follow the jobs' step order literally, with no rewrites, so they check the
Spark plans' reordered joins and de-duplication independently.
"""

from __future__ import annotations

from importlib import resources

from custmart.schemas import SOURCES, type_name


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def source_schema_check_sql() -> str:
    """Declared columns of every source table against the columns DuckDB finds."""
    declared = ",\n  ".join(f"('{t}', '{f.name}', '{type_name(f.dataType)}')"
                             for t, schema in SOURCES.items() for f in schema.fields)
    tables = ", ".join(f"'{t}'" for t in SOURCES)
    return f"""WITH declared(table_name, column_name, expected_type) AS (VALUES
  {declared}
), found AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'BOOLEAN' THEN 'boolean'
                        ELSE lower(replace(data_type, ' ', '')) END AS found_type
  FROM information_schema.columns WHERE table_name IN ({tables})
)
SELECT coalesce(d.table_name, f.table_name) AS table_name,
       coalesce(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.found_type,
       coalesce(d.expected_type = f.found_type, false) AS ok
FROM declared d FULL JOIN found f
  ON d.table_name = f.table_name AND d.column_name = f.column_name
"""
