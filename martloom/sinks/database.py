"""Relational database warehouse backend.

Executors bulk-load a staging table; the database then copies it to the target table in one
transaction per tenant. Readers see either a tenant's old rows or its new rows, never a mixture.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from martloom.database import Database, build_partition_predicates, quote_identifier
from martloom.errors import ConfigurationError, WarehouseError
from martloom.functions.temporal import instant_text
from martloom.operators.frames import collect_small, union_all
from martloom.schema import TENANT, Field, Table
from martloom.session import map_concurrently
from martloom.sinks.files import REJECTS_SETTING, RejectStore
from martloom.sources.base import conform_to_schema

STAGING_ATTEMPTS = 3

# Long enough for any schema name and, unlike unbounded text, indexable in every database.
_TENANT_TYPE = "VARCHAR(256)"


class DatabaseWarehouse:
    """A warehouse in the connection's current schema. Rejected rows are written to the ``rejects`` folder."""

    # Write one table at a time, because a single write may reach the connection limit.
    concurrency = 1

    def __init__(self, database: Database, rejects: object | None = None) -> None:
        self.spark = database.spark
        self.database = database
        self._rejects = rejects

    @property
    def rejects(self) -> RejectStore:
        if not self._rejects:
            raise ConfigurationError(
                f"set {REJECTS_SETTING} to the folder for refused rows"
            )
        return RejectStore(self.spark, self._rejects)

    def exists(self, table: Table) -> bool:
        with self.database.connect() as connection:
            return connection.has_table(self.database.table_name(table))

    def create(self, table: Table) -> DatabaseTable:
        """Create an empty table with tenant and id indexes, dropping any existing table and its data."""
        target = DatabaseTable(self.database, table)
        name = self.database.table_name(table)
        with self.database.connect() as connection:
            if connection.has_table(name):
                connection.execute(f"DROP TABLE {target.name}")
            connection.execute(
                f"CREATE TABLE {target.name} ({columns_ddl(self.database, table)})"
            )
            for suffix, column in (
                ("tenant", target.tenant_column),
                ("id", target.id_column),
            ):
                connection.execute(
                    f"CREATE INDEX {quote_identifier(f'{name}_{suffix}')} ON {target.name} ({column})"
                )
        return target

    def table(self, table: Table) -> DatabaseTable:
        if not self.exists(table):
            raise WarehouseError(
                f"table {table.name} has not been set up in the database"
            )
        return DatabaseTable(self.database, table)

    def read(self, table: Table) -> DataFrame:
        return self.table(table).read()


class DatabaseTable:
    """A warehouse table in a database. Columns are resolved by name, not by position."""

    def __init__(self, database: Database, table: Table) -> None:
        self.database, self.table = database, table
        self.name = quote_identifier(database.table_name(table))
        self.tenant_column = quote_identifier(database.column_name(TENANT))
        self.id_column = quote_identifier(
            database.column_name(
                next(f.name for f in table.fields if f.type == "bigint")
            )
        )

    def read(self) -> DataFrame:
        """Read all rows in parallel, range-partitioned on the indexed id, within the connection limit."""
        select_list = ", ".join(
            self.database.selected(field) for field in self.table.fields
        )
        bounds_query = f"SELECT MIN({self.id_column}) AS low, MAX({self.id_column}) AS high FROM {self.name}"
        predicates = build_partition_predicates(
            self.id_column,
            *self.database.query(bounds_query).first(),
            self.database.max_connections,
        )
        partition_dfs = [
            self.database.query(
                f"SELECT {select_list} FROM {self.name} WHERE {predicate}"
            )
            for predicate in predicates or ["1 = 1"]
        ]
        return conform_to_schema(union_all(partition_dfs), self.table)

    def tenants(self) -> set[str]:
        return set(_count_per_tenant(self.database, self.name, self.tenant_column))

    def delete_tenants(self, tenants: Iterable[str]) -> None:
        self._for_each(tenants, self._delete)

    def replace_tenants(self, rows: DataFrame, row_counts: Mapping[str, int]) -> None:
        """Overwrite each tenant in ``row_counts`` with its data in ``rows``, leaving other tenants unchanged."""
        with staged(self.database, self.table, rows, row_counts) as staging_table:
            insert_sql = build_copy_statement(
                self.database, self.table, staging_table, self.name
            )
            self._for_each(
                sorted(row_counts, key=row_counts.get, reverse=True),
                self._delete,
                insert_sql,
            )

    def _for_each(self, tenants: Iterable[str], *statements: str) -> None:
        """Run the statements in one transaction per tenant, within the connection limit."""

        def run_transaction(tenant: str) -> None:
            with self.database.connect() as connection:
                for statement in statements:
                    connection.execute(statement, tenant, tenant)

        max_workers = (
            1 if self.database.dialect.locks_tables else self.database.max_connections
        )
        map_concurrently(self.database.spark, run_transaction, tenants, max_workers)

    @property
    def _delete(self) -> str:
        return f"DELETE FROM {self.name} WHERE {_tenant_predicate(self.tenant_column)}"


@contextmanager
def staged(
    database: Database, table: Table, rows: DataFrame, row_counts: Mapping[str, int]
) -> Iterator[str]:
    """Load rows into a new staging table, yield its quoted name, and drop it on exit.

    If an executor is lost just after committing, its task is retried and inserts duplicate rows.
    The staged counts are therefore checked against ``row_counts``, and the load is retried on a mismatch.
    """
    staging_table = f"{table.name}_staging_{uuid.uuid4().hex[:12]}"
    expected_counts = {tenant: count for tenant, count in row_counts.items() if count}
    timestamp_exprs = {
        f.name: instant_text(f.name, offset="")
        for f in table.fields
        if f.type == "timestamp"
    }
    select_exprs = [
        f"{timestamp_exprs.get(column, column)} AS {column}" for column in table.columns
    ]
    try:
        for _ in range(STAGING_ATTEMPTS):
            database.write(
                rows.selectExpr(*select_exprs),
                quote_identifier(staging_table),
                column_types=f"{TENANT} {_TENANT_TYPE}",
            )
            if (
                _count_per_tenant(
                    database, quote_identifier(staging_table), quote_identifier(TENANT)
                )
                == expected_counts
            ):
                break
        else:
            raise WarehouseError(
                f"the rows staged for {table.name} don't add up; nothing changed"
            )
        with database.connect() as connection:
            connection.execute(
                f"CREATE INDEX {quote_identifier(f'{staging_table}_ix')} ON {quote_identifier(staging_table)} ({quote_identifier(TENANT)})"
            )
        yield quote_identifier(staging_table)
    finally:
        with database.connect() as connection:
            if connection.has_table(staging_table):
                connection.execute(f"DROP TABLE {quote_identifier(staging_table)}")


def build_copy_statement(
    database: Database, table: Table, staging_table: str, target_table: str
) -> str:
    """Build an INSERT that copies one tenant's staged rows by column name. Bind the tenant to both parameters."""
    columns = ", ".join(
        quote_identifier(database.column_name(name)) for name in table.columns
    )
    select_list = ", ".join(
        _cast_staged_column(database, field) for field in table.fields
    )
    return (
        f"INSERT INTO {target_table} ({columns}) "
        f"SELECT {select_list} FROM {staging_table} WHERE {_tenant_predicate(quote_identifier(TENANT))}"
    )


def columns_ddl(database: Database, table: Table) -> str:
    return ", ".join(
        f"{quote_identifier(database.column_name(f.name))} {_column_type(database, f)}{' NOT NULL' * f.required}"
        for f in table.fields
    )


def _cast_staged_column(database: Database, field: Field) -> str:
    if field.type == "timestamp":
        return database.dialect.parsed_instant.format(quote_identifier(field.name))
    return f"CAST({quote_identifier(field.name)} AS {_column_type(database, field)})"


def _column_type(database: Database, field: Field) -> str:
    if field.name == TENANT and field.max_length is None:
        return _TENANT_TYPE
    return database.dialect.column_type(field)


def _tenant_predicate(column: str) -> str:
    """Build a predicate that matches a tenant exactly, even if the database ignores trailing spaces in comparisons."""
    return f"{column} = ? AND {column} || '.' = CAST(? AS {_TENANT_TYPE}) || '.'"


def _count_per_tenant(database: Database, table: str, column: str) -> dict[str, int]:
    subquery = f"SELECT {column} || '.' AS marked FROM {table}"
    counts_df = database.query(
        f"SELECT marked, COUNT(*) AS n FROM ({subquery}) m GROUP BY marked"
    )
    return {tenant[:-1]: count for tenant, count in collect_small(counts_df)}
