"""The base source interface: table reads that conform to the declared schema, and tenant ownership."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import MissingColumnsError
from martloom.functions.temporal import as_instant
from martloom.operators.frames import collect_small, union_with_label
from martloom.operators.joins import skew_join
from martloom.operators.matching import with_row_location, matching
from martloom.operators.tenants import (
    checksum_per_tenant,
    filter_tenants,
    collect_tenant_names,
)
from martloom.schema import TENANT, Field, Table
from martloom.session import MAX_CONCURRENT_STEPS, map_concurrently
from martloom.sources.tables import CATALOG


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in order and cast them to their types. Other columns are dropped."""
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == [
        (field.name, field.type) for field in table.fields
    ]:
        return df
    if missing := [name for name in table.columns if name not in actual_types]:
        raise MissingColumnsError(f"table {table.name} lacks {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"{_cast_to_declared_type(f, actual_types[f.name])} AS {f.name}"
            for f in table.fields
        )
    )


def _cast_to_declared_type(field: Field, actual_type: str) -> str:
    # Amounts keep their full precision so they are rounded only once, when loaded into the warehouse.
    if actual_type == field.type or (
        field.is_amount and actual_type.startswith("decimal")
    ):
        return field.name
    if field.type == "timestamp":
        return as_instant(field.name)
    return f"CAST({field.name} AS {field.type})"


class Source(ABC):
    """A multi-tenant operational database, exposing each table as one tenant-tagged DataFrame.

    Opened tables are memoized, so create a new source for each run.
    """

    # Maximum number of jobs that may read the source concurrently.
    concurrency = MAX_CONCURRENT_STEPS

    # Whether each table is a single Parquet scan, so rows can be identified by their physical location.
    single_scan = False

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[Table, DataFrame] = {}
        self._owners: dict[str, set[str]] = {}

    @abstractmethod
    def _scan(self, table: Table) -> DataFrame:
        """Return the table's raw rows, before schema enforcement."""

    def read(self, table: Table) -> DataFrame:
        """Return all rows of a table. Fails fast on a missing column, before any job starts."""
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._scan(table), table)
        return self._opened[table]

    def matching(self, table: Table, keys: DataFrame, how: str = "semi") -> DataFrame:
        """Semi or anti join a table on all columns of ``keys``, using null-safe equality."""
        df = self.read(table)
        return (
            matching(with_row_location(df), keys, how)
            if self.single_scan
            else skew_join(df, keys, keys.columns, how)
        )

    def open(self, *tables: Table) -> Source:
        """Open the tables concurrently, which is faster than opening them sequentially."""
        unopened = [
            table for table in dict.fromkeys(tables) if table not in self._opened
        ]
        map_concurrently(self.spark, self.read, unopened, self.concurrency)
        return self

    def schemas(self) -> list[str]:
        """Return every schema that contains a table, including system schemas."""
        return collect_tenant_names(self.read(CATALOG))

    def listings(self, table: Table) -> DataFrame:
        """Return the catalog entries matching this exact table name, one per tenant that has it."""
        return self.read(CATALOG).filter(f"table_name = '{table.name}'")

    def owners(self, table: Table) -> set[str]:
        """Return the tenants that have this table."""
        if table.name not in self._owners:
            tenant_rows = collect_small(self.listings(table).selectExpr(TENANT))
            self._owners[table.name] = {tenant for (tenant,) in tenant_rows}
        return self._owners[table.name]

    def owned(self, table: Table, root: Table | None = None) -> DataFrame:
        """Return a table's rows for the tenants that own it, or that own ``root`` if given."""
        return filter_tenants(self.read(table), self.owners(root or table))

    def manifest(self, tables: Sequence[Table]) -> DataFrame:
        """Return the ``row_count`` and an order-independent ``checksum`` per table and tenant."""
        self.open(*tables)
        return union_with_label(
            "table_name",
            {
                table.name: checksum_per_tenant(self.read(table), table)
                for table in tables
            },
        )

    def only(self, tenants: Iterable[str]) -> Source:
        """Return this source filtered to the given tenants. Shared tables are not filtered."""
        return _TenantSubset(self, frozenset(tenants))

    @contextmanager
    def frozen(self, tables: Iterable[Table]) -> Iterator[Source]:
        """Yield a point-in-time snapshot of ``tables``, valid for the duration of the block.

        Mutable sources override this and raise ``SourceChangedError`` if the snapshot is invalidated.
        """
        yield self

    @contextmanager
    def settled(self, tables: Sequence[Table]) -> Iterator[Source]:
        """Yield a source with repeatable reads of ``tables`` for the duration of the block.

        Loads require this because they join some tables twice and any task may be retried.
        """
        yield self.open(*tables)


class _TenantSubset(Source):
    def __init__(self, source: Source, tenants: frozenset[str]) -> None:
        super().__init__(source.spark)
        self._whole, self._tenants = source, tenants

    def _scan(self, table: Table) -> DataFrame:
        df = self._whole.read(table)
        return df if table.shared else filter_tenants(df, self._tenants)

    @contextmanager
    def frozen(self, tables: Iterable[Table]) -> Iterator[Source]:
        with self._whole.frozen(tables) as snapshot:
            yield snapshot.only(self._tenants)


class DataFrameSource(Source):
    """A source backed by DataFrames keyed by table name. Other tables are read from ``fallback``."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ) -> None:
        super().__init__(spark)
        self._frames, self._fallback = frames, fallback

    def _scan(self, table: Table) -> DataFrame:
        if table.name not in self._frames and self._fallback:
            return self._fallback.read(table)
        return self._frames[table.name]
