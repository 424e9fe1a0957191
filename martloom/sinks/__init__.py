"""Output sinks: a Parquet warehouse, a relational database, or plain files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.database import DATABASE_PREFIX, Database
from martloom.errors import ConfigurationError
from martloom.schema import Table
from martloom.sinks.database import DatabaseWarehouse
from martloom.sinks.files import REJECTS_SETTING
from martloom.sinks.warehouse import Warehouse
from martloom.sources.parquet import dump_path, read_warehouse_dump
from martloom.storage import Location

WarehouseBackend = Warehouse | DatabaseWarehouse
WarehouseLike = str | WarehouseBackend


def open_warehouse(spark: SparkSession, warehouse: WarehouseLike) -> WarehouseBackend:
    """Open ``db:<connection name>`` or a folder of Parquet tables."""
    if isinstance(warehouse, WarehouseBackend):
        return warehouse
    location = str(warehouse)
    rejects_path = spark.conf.get(REJECTS_SETTING, None)
    if not location.startswith(DATABASE_PREFIX):
        return Warehouse(spark, location, rejects_path)
    database = Database.configured(spark, location.removeprefix(DATABASE_PREFIX))
    return DatabaseWarehouse(database, rejects_path)


def has_dump(spark: SparkSession, warehouse: WarehouseLike, table: Table) -> bool:
    """Return whether ``warehouse`` is a folder containing a dump of the table."""
    is_folder = isinstance(warehouse, str) and not warehouse.startswith(DATABASE_PREFIX)
    return is_folder and Location(spark, dump_path(warehouse, table)).exists()


def read_stored_rows(
    spark: SparkSession, warehouse: WarehouseLike, table: Table
) -> DataFrame:
    """Read a table from a warehouse or from a folder containing a warehouse dump."""
    if has_dump(spark, warehouse, table):
        return read_warehouse_dump(spark, warehouse, table)
    return open_warehouse(spark, warehouse).read(table)


def open_parquet_warehouse(
    spark: SparkSession, warehouse: str | Warehouse
) -> Warehouse:
    """Open a warehouse and require the Parquet backend, which jobs that modify stored rows need."""
    backend = open_warehouse(spark, warehouse)
    if not isinstance(backend, Warehouse):
        raise ConfigurationError("this job needs a warehouse folder, not a database")
    return backend
