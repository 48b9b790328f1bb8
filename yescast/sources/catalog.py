"""List, create and drop catalog tables."""

from __future__ import annotations

import logging
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from yescast.functions.sql_text import quoted
from yescast.runtime import unique_shared_path, create_local_df, unique_name

log = logging.getLogger(__name__)


class TableExistsError(ValueError):
    """Raised when the target table exists and neither skipping nor dropping it was requested."""


def qualified_name(schema: str, table: str) -> str:
    return f"{quoted(schema)}.{quoted(table)}"


def create_unique_schema(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named schema under the shared directory and return its name."""
    name = unique_name(prefix)
    location = (
        unique_shared_path(spark, prefix).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE SCHEMA {quoted(name)} LOCATION '{location}'")
    return name


def list_tables(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """List the tables and permanent views in one or all schemas as table_schema, table_name and table_type."""
    rows = []
    for schema_name in _list_schemas(spark, schema):
        views = _list_permanent_names(spark, f"SHOW VIEWS IN {quoted(schema_name)}")
        for table in sorted(
            _list_permanent_names(spark, f"SHOW TABLES IN {quoted(schema_name)}")
        ):
            rows.append(
                (schema_name, table, "VIEW" if table in views else "BASE TABLE")
            )
    return create_local_df(
        spark, rows, "table_schema string, table_name string, table_type string"
    )


def table_exists(spark: SparkSession, table: str, schema: str | None = None) -> bool:
    """Check whether a table or view exists in ``schema``, or in any schema if none is given."""
    return any(
        spark.catalog.tableExists(qualified_name(schema_name, table))
        for schema_name in _list_schemas(spark, schema)
    )


def drop_table(spark: SparkSession, schema: str, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name(schema, table)}")


def create_table(
    spark: SparkSession,
    schema: str,
    table: str,
    script: str,
    *,
    skip_if_exists: bool = True,
    drop_if_exists: bool = True,
    script_creates_table: bool = False,
) -> Literal["created", "replaced", "skipped"]:
    """Save a query result as ``schema.table`` and return the action taken.

    If the table exists, ``drop_if_exists`` takes precedence over ``skip_if_exists``; with neither set,
    ``TableExistsError`` is raised. The old table is dropped only after its replacement is written, so a failed
    query loses no data. With ``script_creates_table``, the script is a CREATE statement run as is after the drop.
    """
    target = qualified_name(schema, table)
    existed = table_exists(spark, table, schema)
    if existed and not drop_if_exists:
        if not skip_if_exists:
            raise TableExistsError(f"Table {schema}.{table} already exists")
        log.info("Table %s.%s skipped", schema, table)
        return "skipped"

    if script_creates_table:
        drop_table(spark, schema, table)
        spark.sql(script)
    elif existed:
        staging_table = qualified_name(schema, unique_name(table))
        spark.sql(script).write.saveAsTable(staging_table)
        drop_table(spark, schema, table)
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target}")
    else:
        spark.sql(script).write.saveAsTable(target)
    outcome = "replaced" if existed else "created"
    log.info("Table %s.%s %s", schema, table, outcome)
    return outcome


def read_script(script_dir: Path | str, name: str) -> str:
    """Read a SQL script by name. The ``.sql`` extension is optional."""
    path = Path(script_dir) / f"{name.removesuffix('.sql')}.sql"
    if not path.is_file():
        raise FileNotFoundError(f"No SQL script {path}")
    return path.read_text(encoding="utf-8")


def _list_schemas(spark: SparkSession, schema: str | None) -> list[str]:
    if schema:
        return [schema] if spark.catalog.databaseExists(quoted(schema)) else []
    return [name.strip("`") for (name,) in spark.sql("SHOW SCHEMAS").collect()]


def _list_permanent_names(spark: SparkSession, show_statement: str) -> set[str]:
    return {
        name
        for _, name, is_temporary in spark.sql(show_statement).collect()
        if not is_temporary
    }
