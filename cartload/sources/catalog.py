"""Registration of warehouse tables in the Spark catalog, such as a Hive metastore, for SQL clients and other jobs."""

from __future__ import annotations

from collections.abc import Mapping

from cartload.sources.warehouse import Warehouse


def register_tables(
    warehouse: Warehouse, database: str, comments: Mapping[str, str] | None = None
) -> None:
    """Register every table as an external table of `database`. Call it again after a load to add new partitions."""
    catalog = warehouse.spark.catalog
    warehouse.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    for table in warehouse.tables():
        qualified_name = f"{database}.{table}"
        if not catalog.tableExists(qualified_name):
            schema = warehouse.read(table).schema
            comment = (comments or {}).get(table)
            catalog.createTable(
                qualified_name,
                warehouse.path(table),
                warehouse.file_format,
                schema,
                comment,
            )
        if any(column.isPartition for column in catalog.listColumns(qualified_name)):
            catalog.recoverPartitions(qualified_name)
        catalog.refreshTable(qualified_name)
