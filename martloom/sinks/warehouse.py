"""Parquet warehouse backend: Spark tables under one root folder, plus the rows rejected during loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import WarehouseError
from martloom.schema import Table
from martloom.sinks.files import RejectStore
from martloom.sinks.stored_table import StoredTable
from martloom.storage import Location

# Stores a table's column DDL and marks its folder as belonging to the warehouse.
DDL_FILE = "_columns.sql"


class Warehouse:
    """Manages the tables under ``location``, registering each in the session catalog on first use.

    The file system is the source of truth, so no metastore is needed. Each table supports one writer at a time.
    """

    # Maximum number of tables written concurrently.
    concurrency = 3

    def __init__(
        self, spark: SparkSession, location: object, rejects: str | None = None
    ) -> None:
        self.spark = spark
        self.location = Location(spark, location)
        self.rejects = RejectStore(spark, rejects or f"{self.location}/rejects")
        self.database = (
            f"martloom_{hashlib.sha256(str(self.location).encode()).hexdigest()[:12]}"
        )
        self._opened: dict[str, StoredTable] = {}

    def exists(self, table: Table) -> bool:
        return (self.location / f"{table.name}/{DDL_FILE}").exists()

    def create(self, table: Table) -> StoredTable:
        """Create an empty table, dropping any existing table and its data."""
        stored_table = StoredTable(table, self.database, self.location)
        if self.exists(table):
            stored_table.register()
            self.spark.sql(f"DROP TABLE {stored_table.name}")
        elif stored_table.folder.names():
            raise WarehouseError(
                f"{stored_table.folder} holds files but is not a warehouse table"
            )
        (stored_table.folder / DDL_FILE).write_text(stored_table.columns_ddl + "\n")
        stored_table.register()
        self._opened[table.name] = stored_table
        return stored_table

    def table(self, table: Table, fold: bool = True) -> StoredTable:
        """Open a table for writing, first completing any interrupted partition swap.

        The change log is also compacted, unless ``fold`` is False because its stream will continue writing.
        """
        stored_table = self._registered(table)
        stored_table.complete_swap()
        if fold:
            stored_table.fold_amendments()
        return stored_table

    def ensure(self, table: Table, fold: bool = True) -> StoredTable:
        """Open a table for writing, creating it if it does not exist."""
        return self.table(table, fold) if self.exists(table) else self.create(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table without modifying its files."""
        return self._registered(table).read()

    def _registered(self, table: Table) -> StoredTable:
        if table.name not in self._opened:
            if not self.exists(table):
                raise WarehouseError(
                    f"table {table.name} has not been set up in {self.location}"
                )
            stored_table = StoredTable(table, self.database, self.location)
            existing_ddl = (stored_table.folder / DDL_FILE).read_text()
            if _column_names(existing_ddl) != _column_names(stored_table.columns_ddl):
                raise WarehouseError(
                    f"table {table.name} was set up with other columns; set it up again"
                )
            stored_table.register()
            stored_table.find_partitions()
            self._opened[table.name] = stored_table
        elif self._opened[table.name].swap_is_pending():
            self._opened[table.name].find_partitions()
        return self._opened[table.name]


def _column_names(columns_ddl: str) -> set[str]:
    return {line.split()[0] for line in columns_ddl.splitlines()}
