"""A Parquet warehouse table, registered in Spark's catalog and partitioned by tenant.

Tenant overwrites are written once, to a staging folder, and the partitions are then swapped into
place. If the swap is interrupted, ``read`` loads the remaining tenants from staging and the next
writer completes it. After a failure at any point, the tenants are therefore all old or all new.

Streaming upserts use merge-on-read to avoid rewriting a tenant for a few rows. They go to a change log
(``_amendments``), which ``read`` merges with the base partitions until it is large enough to compact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.limits import truncate_padding, too_long
from martloom.operators.frames import estimate_size_bytes, summarise
from martloom.operators.joins import skew_join
from martloom.operators.matching import (
    split_into_small_tasks,
    with_row_location,
    matching,
)
from martloom.operators.tenants import filter_tenants, collect_tenant_names
from martloom.schema import TASK, TENANT, Field, Table
from martloom.sinks.batch_log import FAN_IN, SMALL_PAGE_OPTIONS, BatchLog
from martloom.sinks.files import rebalance_for_write
from martloom.storage import COMPRESSION, Location

# The partition column: the tenant name if it is safe on every file system, otherwise a hash of it.
TENANT_KEY = "tenant_key"
_PLAIN_NAME = "[a-z0-9_]{1,64}"

# Spark doesn't persist NOT NULL constraints on Parquet tables, so they are stored in this table
# property and enforced on every write.
_REQUIRED_PROPERTY = "martloom.required"

# The change log is compacted into the base partitions once it reaches this fraction of their size.
_COMPACTION_RATIO = 0.25

# A table is fragmented if its file count exceeds _FILES_PER_TENANT per tenant plus one per _SMALL_FILE_BYTES.
_FILES_PER_TENANT = 4
_SMALL_FILE_BYTES = 1024 * 1024


def tenant_key(tenant: str) -> str:
    return (
        tenant
        if re.fullmatch(_PLAIN_NAME, tenant)
        else f"x-{hashlib.sha224(tenant.encode()).hexdigest()}"
    )


_TENANT_KEY_SQL = (
    rf"IF({TENANT} RLIKE r'\A{_PLAIN_NAME}\z', {TENANT}, 'x-' || sha2({TENANT}, 224))"
)


class StoredTable:
    """A tenant-partitioned Parquet table. Columns are resolved by name, not by position."""

    def __init__(self, table: Table, database: str, root: Location) -> None:
        self.spark, self.table = root.spark, table
        self.name = f"{database}.{table.name}"
        self.folder = root / table.name
        self._database, self._root = database, root
        self._stage = self.folder / "_stage"
        # Marker that exists while fully staged data awaits the swap. It lists the partitions with no new rows.
        self._pending = self._stage / "_pending"
        change_log_schema = f"{table.schema}, _batch bigint, _gone boolean"
        self._amendments = BatchLog(
            self.folder / "_amendments", change_log_schema, sorted_by=table.key[-1]
        )
        self._folded = self.folder / "_folded"

    @property
    def columns_ddl(self) -> str:
        def format_column(field: Field) -> str:
            data_type = (
                field.type
                if field.max_length is None
                else f"varchar({field.max_length})"
            )
            return f"{field.name} {data_type.upper()}{' NOT NULL' if field.required else ''}"

        return ",\n".join(
            [*map(format_column, self.table.fields), f"{TENANT_KEY} STRING"]
        )

    def register(self) -> None:
        """Register the table in the catalog if it is missing, whether or not it has data files."""
        required_columns = ",".join(
            field.name for field in self.table.fields if field.required
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION :path",
            {"path": f"{self._root}/_catalog"},
        )
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.columns_ddl})
            USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({TENANT_KEY})
            TBLPROPERTIES ('{_REQUIRED_PROPERTY}' = '{required_columns}')""")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :path", {"path": str(self.folder)}
        )

    def find_partitions(self) -> None:
        """Sync the catalog's partition metadata with the folders in storage."""
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def describe(self) -> list[Field]:
        """Return the columns from the catalog, with their types, length limits and NOT NULL constraints."""
        properties_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('{_REQUIRED_PROPERTY}')"
        )
        required_columns = properties_df.first().value.split(",")
        fields = []
        for column in self.spark.table(self.name).drop(TENANT_KEY).schema:
            varchar_type = column.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
            max_length = (
                int(varchar_type.removeprefix("varchar(").removesuffix(")"))
                if varchar_type
                else None
            )
            data_type = column.dataType.simpleString()
            fields.append(
                Field(
                    column.name, data_type, max_length, column.name in required_columns
                )
            )
        return fields

    def read(
        self,
        tenants: Collection[str] | None = None,
        ids: Column | None = None,
        batches: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``tenants`` and by the key predicate ``ids``.

        If ``batches`` is given, return the table as of that number of streaming batches.
        """
        base_df = self.located_rows(tenants)
        base_df = base_df if ids is None else base_df.filter(ids)
        changes_df = self._unfolded(
            self._amendments.batches() if batches is None else batches
        )
        if changes_df is None:
            return base_df.selectExpr(*self.table.columns)
        changes_df = (
            changes_df if tenants is None else filter_tenants(changes_df, tenants)
        )
        if ids is None:
            return self._amended(base_df, changes_df)
        # A key lookup returns few rows, so shuffling them is faster than scanning twice.
        changes_df = changes_df.filter(ids)
        columns = self.table.columns
        unchanged_df = skew_join(
            base_df,
            changes_df.selectExpr(*self.table.key).distinct(),
            self.table.key,
            "anti",
        )
        return unchanged_df.selectExpr(*columns).unionByName(
            self._newest(changes_df).filter("NOT _gone").selectExpr(*columns)
        )

    def tenants(self) -> set[str]:
        """Return the tenants that have a partition. Only partitions with a hashed key are scanned."""
        keys = _list_partitions(self.folder)
        plain_keys = {key for key in keys if tenant_key(key) == key}
        hashed_df = self.spark.table(self.name).filter(
            F.col(TENANT_KEY).isin(keys - plain_keys)
        )
        return plain_keys.union(
            collect_tenant_names(hashed_df) if keys - plain_keys else ()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. A length or NOT NULL constraint violation fails the whole write."""
        self._laid_out(df).write.insertInto(self.name)

    def delete_tenants(self, tenants: Iterable[str]) -> None:
        """Drop the given tenants' partitions without reading or rewriting any data."""
        self._alter("DROP IF EXISTS", set(map(tenant_key, tenants)))

    def replace_tenants(self, df: DataFrame, tenants: Collection[str]) -> None:
        """Overwrite each given tenant with its data in ``df``, leaving other tenants unchanged."""
        writer = self._laid_out(df).write.options(
            **SMALL_PAGE_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(
            str(self._stage),
            mode="overwrite",
            partitionBy=TENANT_KEY,
            compression=COMPRESSION,
        )
        empty_partition_keys = set(map(tenant_key, tenants)) - _list_partitions(
            self._stage
        )
        self._pending.publish_text("\n".join(sorted(empty_partition_keys)))
        self.complete_swap()

    def update(
        self, tenants: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the given tenants' rows and overwrite them with the result."""
        if tenants:
            self.replace_tenants(
                transform(self.located_rows(tenants).selectExpr(*self.table.columns)),
                tenants,
            )

    def upsert(self, df: DataFrame, keys: DataFrame) -> None:
        """Replace the stored rows that match ``keys`` with ``df``. ``keys`` must include every key in ``df``.

        Only ``keys`` is evaluated more than once, so it should be cheap to compute. If ``df`` is
        pre-partitioned, neither it nor the unchanged rows are shuffled until small files accumulate.
        """
        if tenants := collect_tenant_names(_enforce_constraints(keys, [Field(TENANT)])):
            size_bytes = self._size(
                _list_partitions(self.folder).intersection(map(tenant_key, tenants))
            )
            unchanged_df = matching(
                split_into_small_tasks(self.located_rows(tenants), size_bytes),
                keys,
                "anti",
            )
            if TASK in df.columns and not self._is_scattered():
                unchanged_df = unchanged_df.withColumn(TASK, F.spark_partition_id())
            self.replace_tenants(
                unchanged_df.unionByName(df.selectExpr(*unchanged_df.columns)), tenants
            )

    def amend(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert a streaming batch idempotently, writing only to the change log.

        Rows in ``df`` replace all stored rows with the same key. Keys that appear only in ``removed`` are deleted.
        """
        fields = self.table.fields
        prepartitioned = TASK in df.columns
        changes_df = _enforce_constraints(df, fields).selectExpr(
            *map(_cast_to_stored_type, fields), "false AS _gone"
        )
        if removed is not None:
            tombstones_df = removed.selectExpr(*self.table.key, "true AS _gone")
            changes_df = changes_df.unionByName(
                tombstones_df.hint("rebalance") if prepartitioned else tombstones_df,
                True,
            )
        changes_df = changes_df.selectExpr("*", f"{batch_id}L AS _batch")
        self._amendments.add(
            changes_df,
            batch_id,
            lambda merged_df: self._newest(self._since_fold(merged_df)),
            prepartitioned,
        )

    def swap_is_pending(self) -> bool:
        return self._pending.exists()

    def complete_swap(self) -> None:
        """Move fully staged partitions into place. Safe to resume after an interruption at any point."""
        if self.swap_is_pending():
            staged_keys = _list_partitions(self._stage)
            stale_keys = staged_keys.union(
                self._pending.read_text().split()
            ) & _list_partitions(self.folder)
            self._alter("DROP IF EXISTS", stale_keys)
            self._stage.move_into(
                self.folder, (f"{TENANT_KEY}={key}" for key in sorted(staged_keys))
            )
            self._alter("ADD IF NOT EXISTS", staged_keys)
            self._pending.rename(self._stage / "_published")

    def fold_amendments(self, batches: int | None = None) -> None:
        """Compact the change log into the base partitions by rewriting the affected tenants."""
        batches = self._amendments.batches() if batches is None else batches
        if (changes_df := self._unfolded(batches)) is not None:
            if tenants := collect_tenant_names(changes_df):
                self.replace_tenants(
                    self._amended(self.located_rows(tenants), changes_df), tenants
                )
            (self._folded / str(batches)).write_text("")

    def fold_if_due(self, batches: int) -> None:
        """Compact once the change log reaches a fraction of the table size, which bounds write amplification."""
        if (
            batches % FAN_IN == 0
            and (changes_df := self._unfolded(batches)) is not None
        ):
            if estimate_size_bytes(changes_df) >= _COMPACTION_RATIO * self._size(
                _list_partitions(self.folder)
            ):
                self.fold_amendments(batches)

    def located_rows(self, tenants: Collection[str] | None = None) -> DataFrame:
        """Read the base partitions without the change log, applying ``with_row_location`` for key matching."""
        df, staged_keys = self.spark.table(self.name), set()
        if self.swap_is_pending():
            staged_keys = _list_partitions(self._stage)
            df = df.filter(
                ~F.col(TENANT_KEY).isin(
                    staged_keys.union(self._pending.read_text().split())
                )
            )
        if tenants is not None:
            keys = set(map(tenant_key, tenants))
            df, staged_keys = (
                df.filter(F.col(TENANT_KEY).isin(keys)),
                staged_keys & keys,
            )
        df = with_row_location(df, *self.table.columns)
        if staged_paths := [f"{self._stage}/{TENANT_KEY}={key}" for key in staged_keys]:
            return df.unionByName(
                with_row_location(
                    self.spark.read.schema(self.table.schema).parquet(*staged_paths)
                )
            )
        return df

    def _folded_batches(self) -> int:
        return max(map(int, self._folded.names()), default=0)

    def _since_fold(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(f"_batch >= {self._folded_batches()}")

    def _unfolded(self, batches: int) -> DataFrame | None:
        return (
            self._since_fold(self._amendments.read(batches))
            if batches > self._folded_batches()
            else None
        )

    def _last_batches(self, changes_df: DataFrame) -> DataFrame:
        return summarise(changes_df, self.table.key, _batch="max(_batch)")

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_batches_df = self._last_batches(changes_df)
        return skew_join(
            changes_df, latest_batches_df, latest_batches_df.columns, "semi"
        )

    def _amended(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_batches_df = self._last_batches(changes_df)
        upserts_df = matching(
            with_row_location(changes_df.filter("NOT _gone")), latest_batches_df
        ).selectExpr(*self.table.columns)
        return matching(
            base_df, latest_batches_df.selectExpr(*self.table.key), "anti"
        ).unionByName(upserts_df)

    def _size(self, keys: Iterable[str]) -> int:
        return sum((self.folder / f"{TENANT_KEY}={key}").size() for key in keys)

    def _is_scattered(self) -> bool:
        excess_files = len(
            self.spark.table(self.name).inputFiles()
        ) - _FILES_PER_TENANT * len(_list_partitions(self.folder))
        return (
            excess_files > 0 and excess_files * _SMALL_FILE_BYTES > self.folder.size()
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Validate rows, append the partition column, and lay them out as a few id-sorted files per tenant."""
        partitioned_df = (
            df
            if TASK in df.columns
            else rebalance_for_write(df.selectExpr(*self.table.columns), TENANT)
        )
        validated_df = _enforce_constraints(
            partitioned_df, self.table.fields
        ).withColumn(TENANT_KEY, F.expr(_TENANT_KEY_SQL))
        # Sorting between validation and truncation keeps the generated code for each small enough for the JVM to compile.
        sorted_df = validated_df.sortWithinPartitions(TENANT_KEY, *self.table.key[1:])
        return sorted_df.selectExpr(
            *map(_cast_to_stored_type, self.table.fields), TENANT_KEY
        )

    def _alter(self, action: str, keys: Collection[str]) -> None:
        if keys:
            separator = ", " if action.startswith("DROP") else " "
            partition_specs = separator.join(
                f"PARTITION ({TENANT_KEY} = '{key}')" for key in sorted(keys)
            )
            self.spark.sql(f"ALTER TABLE {self.name} {action} {partition_specs}")


def _list_partitions(folder: Location) -> set[str]:
    return {
        match[1]
        for name in folder.names()
        if (match := re.fullmatch(rf"{TENANT_KEY}=([\w-]+)", name))
    }


def _enforce_constraints(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select ``fields`` with lazy constraint checks: a violation raises when the tenant column is evaluated."""
    checks = {
        f"{f.name} IS NULL": f"{f.name} must not be null"
        for f in fields
        if f.required or f.name == TENANT
    }
    for field in fields:
        if field.max_length is not None:
            message = f"[EXCEED_LIMIT_LENGTH] {field.name} holds {field.max_length} characters"
            checks[too_long(field.name, field.max_length)] = message
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{message}'" for condition, message in checks.items()
    )
    checked_df = df.selectExpr(
        *(field.name for field in fields), f"CASE {when_clauses} END AS _fault"
    )
    return checked_df.withColumn(
        TENANT, F.expr(f"IF(_fault IS NULL, {TENANT}, raise_error(_fault))")
    ).drop("_fault")


def _cast_to_stored_type(field: Field) -> str:
    value_expr = (
        field.name
        if field.max_length is None
        else truncate_padding(field.name, field.max_length)
    )
    return f"CAST({value_expr} AS {field.type}) AS {field.name}"
