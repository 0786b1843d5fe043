"""Register lakehouse tables in the catalog so that SQL users and dashboards can query them."""

from __future__ import annotations

from farehouse.functions.columns import quoted
from farehouse.operators.modeling import staging_columns
from farehouse.plans.gold import STAGING_VIEW
from farehouse.plans.lakehouse import Lakehouse
from farehouse.sources import files
from farehouse.sources.tables import Table


def get_catalog_tables(lake: Lakehouse) -> dict[str, Table]:
    """Return the tables to register, by name: bronze, silver, quarantine, the run log and any existing models."""
    models = {
        **lake.models,
        "trip_clusters": lake.trip_clusters,
        "dashboard_summary": lake.dashboard_summary,
    }
    return {
        "bronze_trips": lake.bronze,
        "silver_trips": lake.silver,
        "quarantine_trips": lake.quarantine,
        "run_log": lake.run_log,
        **{name: table for name, table in models.items() if table.exists()},
    }


def register_tables(lake: Lakehouse, schema: str) -> None:
    """Create the schema, its external tables and the staging view, without copying any data.

    Tables that have not been written yet, such as the run log of a new lakehouse, are created empty.
    Existing catalog entries are left unchanged.
    """
    spark = lake.spark
    schema_location = files.qualify_path(spark, f"{lake.root}/catalog")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {{folder}}",
        folder=schema_location,
    )
    for name, table in get_catalog_tables(lake).items():
        qualified_name = f"{quoted(schema)}.{name}"
        if not spark.catalog.tableExists(qualified_name):
            _register_table(table, qualified_name)
    if not spark.catalog.tableExists(f"{quoted(schema)}.{STAGING_VIEW}"):
        _create_staging_view(lake, schema)


def refresh_tables(lake: Lakehouse, schema: str) -> None:
    """Refresh registered tables so that readers see newly written partitions, files and columns."""
    for name, table in get_catalog_tables(lake).items():
        qualified_name = f"{quoted(schema)}.{name}"
        if lake.spark.catalog.tableExists(qualified_name):
            _refresh_table(table, qualified_name)
    _create_staging_view(lake, schema)


def _register_table(table: Table, qualified_name: str) -> None:
    table.create()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_columns)})"
        if table.partition_columns
        else ""
    )
    table.spark.sql(
        f"CREATE TABLE {qualified_name} ({table.schema().toDDL()}) USING parquet {partition_clause} LOCATION {{folder}}",
        folder=files.qualify_path(table.spark, table.path),
    )
    _refresh_table(table, qualified_name)


def _refresh_table(table: Table, qualified_name: str) -> None:
    spark = table.spark
    registered_columns = {name.lower() for name in spark.table(qualified_name).columns}
    for field in table.schema():
        if field.name.lower() not in registered_columns:
            spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMN {quoted(field.name)} {field.dataType.simpleString()}"
            )
    if table.partition_columns:
        spark.catalog.recoverPartitions(qualified_name)
    spark.catalog.refreshTable(qualified_name)


def _create_staging_view(lake: Lakehouse, schema: str) -> None:
    silver_table = f"{quoted(schema)}.silver_trips"
    columns = ", ".join(staging_columns(lake.spark.table(silver_table).columns))
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(schema)}.{STAGING_VIEW} AS SELECT {columns} FROM {silver_table}"
    )
