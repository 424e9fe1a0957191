"""A relational source with one schema per tenant."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.database import (
    Connection,
    Database,
    build_partition_predicates,
    quote_identifier,
)
from martloom.errors import MissingColumnsError, SourceChangedError
from martloom.functions.json_text import json_string
from martloom.operators.frames import (
    collect_small,
    literal_frame,
    materialise,
    pin,
    summarise,
    union_all,
)
from martloom.operators.tenants import filter_tenants
from martloom.schema import TENANT, Table
from martloom.sources.base import DataFrameSource, Source
from martloom.sources.tables import CATALOG
from martloom.storage import scratch_folder

# Bounds on the target rows per read when a table is partitioned across connections.
MIN_ROWS_PER_READ = 20_000
MAX_ROWS_PER_READ = 1_000_000
TENANTS_PER_QUERY = 16

# Sparse ids inflate a table's estimated row count, so cap the number of reads.
READS_PER_CONNECTION = 8


@dataclass(frozen=True)
class _IdRange:
    """The bounds of the leading id column in one schema's table, which are cheap to get from its index."""

    schema: str
    low: int | None
    high: int | None

    @property
    def rows(self) -> int:
        """The estimated row count, used only to size reads. Avoids a ``COUNT`` query."""
        return 0 if self.low is None else self.high - self.low + 1


class DatabaseSource(Source):
    """Discovers tenants from the database catalog and reads each table across all of them.

    Small tenants are batched into ``UNION ALL`` queries to avoid hundreds of separate scans.
    Large tenants are partitioned by id range to avoid a single long-running task. Schemas
    without the table are skipped.
    """

    # A single scan may use all of the allowed connections.
    concurrency = 1

    def __init__(
        self,
        database: Database,
        tenants: frozenset[str] | None = None,
        rows_per_read: int = MAX_ROWS_PER_READ,
    ) -> None:
        super().__init__(database.spark)
        self.database = database
        self._tenants = tenants
        self._rows_per_read = rows_per_read

    def only(self, tenants: Iterable[str]) -> Source:
        selected_tenants = (
            frozenset(tenants)
            if self._tenants is None
            else self._tenants & frozenset(tenants)
        )
        return DatabaseSource(self.database, selected_tenants, self._rows_per_read)

    @contextmanager
    def frozen(self, tables: Iterable[Table]) -> Iterator[Source]:
        """Yield a consistent snapshot across all of Spark's connections, without blocking writers.

        On PostgreSQL, the connections import the snapshot of one open transaction. On other databases,
        table checksums are compared before and after the block, and a mismatch raises ``SourceChangedError``.
        """
        if self._shares_snapshots:
            with self.database.connect() as connection:
                yield self._sharing_snapshot(connection)
            return
        tables = list(tables)
        initial_manifest = set(collect_small(self._reopened().manifest(tables)))
        yield self._reopened()
        if set(collect_small(self._reopened().manifest(tables))) != initial_manifest:
            raise SourceChangedError("the database was edited while it was being read")

    @contextmanager
    def settled(self, tables: Sequence[Table]) -> Iterator[Source]:
        """Stage the tables sequentially in scratch storage so each is read from the database only once."""
        staging_dir = scratch_folder(self.spark)
        try:
            with (
                self.frozen(tables) if self._shares_snapshots else nullcontext(self)
            ) as source:
                source.open(*tables)
                staged = {
                    table.name: materialise(
                        source.read(table), staging_dir / table.name
                    )
                    for table in tables
                }
            yield DataFrameSource(self.spark, staged)
        finally:
            staging_dir.discard()

    @property
    def _shares_snapshots(self) -> bool:
        return self.database.product == "postgresql"

    def _sharing_snapshot(self, connection: Connection) -> DatabaseSource:
        """Export a snapshot from ``connection`` and return a source that reads it over the remaining connections."""
        isolation = "ISOLATION LEVEL REPEATABLE READ"
        connection.execute(f"SET TRANSACTION {isolation}")
        (snapshot_id,) = connection.execute("SELECT pg_export_snapshot()")
        init_statement = f"BEGIN {isolation}; SET TRANSACTION SNAPSHOT '{snapshot_id}'"
        return self._reopened(
            max_connections=max(self.database.max_connections - 1, 1),
            options={**self.database.options, "sessionInitStatement": init_statement},
        )

    def _reopened(self, **overrides) -> DatabaseSource:
        return DatabaseSource(
            replace(self.database, **overrides), self._tenants, self._rows_per_read
        )

    def _scan(self, table: Table) -> DataFrame:
        if table == CATALOG:
            return (
                self._listing
                if self._tenants is None
                else filter_tenants(self._listing, self._tenants)
            )
        id_ranges = self._extents(table)
        if not id_ranges:
            return literal_frame(self.spark, [], table.schema)
        rows_per_connection = (
            sum(id_range.rows for id_range in id_ranges)
            // self.database.max_connections
        )
        target_rows = min(
            max(rows_per_connection, MIN_ROWS_PER_READ), self._rows_per_read
        )
        large_ranges = [
            id_range for id_range in id_ranges if id_range.rows > target_rows
        ]
        small_ranges = [
            id_range for id_range in id_ranges if id_range.rows <= target_rows
        ]
        dfs = [
            self._read(table, [id_range], self._id_ranges(table, id_range, target_rows))
            for id_range in large_ranges
        ]
        dfs += [
            self._read(table, batch)
            for batch in _batch_id_ranges(small_ranges, target_rows)
        ]
        text_columns = self.database.plain_text.intersection(table.columns)
        json_exprs = {
            name: F.expr(f"IF({name} IS NULL, NULL, {json_string(name)})")
            for name in text_columns
        }
        return (
            union_all(dfs)
            .coalesce(self.database.max_connections)
            .withColumns(json_exprs)
        )

    @cached_property
    def _listing(self) -> DataFrame:
        """The catalog of the selected tenants and the shared schema, using declared table and column names."""
        catalog_df = self.database.query(self.database.dialect.columns_query)
        catalog_df = catalog_df.toDF(TENANT, "table_name", "name", "position")
        name_mappings = {
            "table_name": self.database.table_names,
            "name": self.database.column_names,
        }
        for column, mapping in name_mappings.items():
            if mapping:
                # Exclude unrelated tables or columns whose physical name collides with a declared name.
                catalog_df = catalog_df.filter(
                    ~F.col(column).isin(sorted(set(mapping) - set(mapping.values())))
                )
                catalog_df = catalog_df.replace(
                    {physical: declared for declared, physical in mapping.items()},
                    subset=column,
                )
        if self._tenants is not None:
            catalog_df = filter_tenants(
                catalog_df, self._tenants | {self.database.shared_schema}
            )
        ordered_columns_sql = "sort_array(collect_list(struct(position, name))).name"
        return pin(
            summarise(
                catalog_df, [TENANT, "table_name"], column_names=ordered_columns_sql
            )
        )

    def _schemas_with(self, table: Table) -> list[str]:
        """Return the schemas that contain the table, raising if any lacks a declared column."""
        entries = (
            self._listing.filter(f"table_name = '{table.name}'")
            if table.shared
            else self.listings(table)
        )
        columns_by_schema = {
            row[TENANT]: row.column_names for row in collect_small(entries)
        }
        if table.shared:
            columns_by_schema = {
                self.database.shared_schema: columns_by_schema.get(
                    self.database.shared_schema, []
                )
            }
        errors = [
            f"schema {schema!r} lacks {', '.join(missing)}"
            for schema, actual_columns in sorted(columns_by_schema.items())
            if (
                missing := [
                    name
                    for name in table.without(TENANT).columns
                    if name not in actual_columns
                ]
            )
        ]
        if errors:
            raise MissingColumnsError(f"in table {table.name}, {'; '.join(errors)}")
        return sorted(columns_by_schema)

    def _extents(self, table: Table) -> list[_IdRange]:
        schemas = self._schemas_with(table)
        key = self._key(table)
        queries = [
            f"SELECT {index} AS place, MIN({key}) AS low, MAX({key}) AS high "
            f"FROM {self._physical(schema, table)}"
            for index, schema in enumerate(schemas)
        ]
        if not queries:
            return []
        bounds_df = union_all(
            self.database.query(
                " UNION ALL ".join(queries[start : start + TENANTS_PER_QUERY])
            )
            for start in range(0, len(queries), TENANTS_PER_QUERY)
        )
        bounds_rows = sorted(
            bounds_df.coalesce(self.database.max_connections).collect()
        )
        return [_IdRange(schemas[index], *bounds) for index, *bounds in bounds_rows]

    def _id_ranges(
        self, table: Table, id_range: _IdRange, target_rows: int
    ) -> list[str] | None:
        num_partitions = min(
            math.ceil(id_range.rows / target_rows),
            READS_PER_CONNECTION * self.database.max_connections,
        )
        return build_partition_predicates(
            quote_identifier(table.without(TENANT).columns[0]),
            id_range.low,
            id_range.high,
            num_partitions,
        )

    def _read(
        self,
        table: Table,
        id_ranges: Sequence[_IdRange],
        predicates: list[str] | None = None,
    ) -> DataFrame:
        select_list = ", ".join(
            self.database.selected(field) for field in table.without(TENANT).fields
        )
        sql = " UNION ALL ".join(
            f'SELECT {index} AS "_place", {select_list} FROM {self._physical(id_range.schema, table)}'
            for index, id_range in enumerate(id_ranges)
        )
        tenant_names = F.lit([id_range.schema for id_range in id_ranges])
        return self.database.query(sql, predicates).withColumn(
            TENANT, F.get(tenant_names, "_place")
        )

    def _key(self, table: Table) -> str:
        return quote_identifier(
            self.database.column_name(table.without(TENANT).columns[0])
        )

    def _physical(self, schema: str, table: Table) -> str:
        return f"{quote_identifier(schema)}.{quote_identifier(self.database.table_name(table))}"


def _batch_id_ranges(
    id_ranges: Sequence[_IdRange], max_rows: int
) -> Iterator[list[_IdRange]]:
    """Group consecutive tenants' id ranges into batches small enough for one query."""
    batch: list[_IdRange] = []
    for id_range in id_ranges:
        if (
            len(batch) == TENANTS_PER_QUERY
            or sum(r.rows for r in batch) + id_range.rows > max_rows
        ):
            yield batch
            batch = []
        batch.append(id_range)
    if batch:
        yield batch
