"""Warehouse maintenance: migration, and cleanup of stale tenants and duplicates left by daily loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import ConfigurationError, WarehouseError
from martloom.operators.frames import latest_per_key, materialise, summarise
from martloom.operators.joins import skew_join
from martloom.operators.placement import plan_shuffle_free_write, assign_current_task
from martloom.operators.tenants import collect_tenant_names
from martloom.plans.marts import DAILY_MARTS
from martloom.plans.spec import Mart
from martloom.session import map_concurrently
from martloom.sinks import (
    WarehouseLike,
    has_dump,
    open_parquet_warehouse,
    open_warehouse,
    read_stored_rows,
)
from martloom.sinks.warehouse import Warehouse
from martloom.sources import SourceLike, open_source


def copy_warehouse(
    spark: SparkSession,
    origin: WarehouseLike,
    warehouse: str | Warehouse,
    marts: Sequence[Mart] = DAILY_MARTS,
) -> None:
    """Copy the mart tables from an existing warehouse or its dump into a new warehouse.

    Unlike a rebuild from the source, this preserves tenants that are no longer loaded.
    """
    warehouse = open_parquet_warehouse(spark, warehouse)
    if non_empty_marts := [
        mart.name
        for mart in marts
        if warehouse.exists(mart) and warehouse.table(mart).tenants()
    ]:
        raise WarehouseError(
            f"{warehouse.location} already has rows in {', '.join(non_empty_marts)}"
        )

    def copy_mart(mart: Mart) -> None:
        df = read_stored_rows(spark, origin, mart)
        if (
            has_dump(spark, origin, mart)
            and (writable_df := plan_shuffle_free_write(df)) is not None
        ):
            df = assign_current_task(writable_df)
        warehouse.ensure(mart).append(df)

    map_concurrently(spark, copy_mart, marts, open_warehouse(spark, origin).concurrency)


def purge_vanished_tenants(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike,
    marts: Sequence[Mart] = DAILY_MARTS,
    trust_empty_catalog: bool = False,
) -> dict[str, list[str]]:
    """Delete tenants that are no longer in the source catalog. Regular loads never remove them.

    An empty catalog most likely indicates a broken source, so it is an error unless
    ``trust_empty_catalog`` is set. Returns the deleted tenants for each mart.
    """
    warehouse = open_warehouse(spark, warehouse)
    source_schemas = set(open_source(spark, source).schemas())
    purged = {}
    for mart in marts:
        table = warehouse.table(mart)
        purged[mart.name] = sorted(table.tenants() - source_schemas)
        if purged[mart.name] and not (source_schemas or trust_empty_catalog):
            raise WarehouseError(
                "the source lists no schema at all; refusing to purge every tenant"
            )
        table.delete_tenants(purged[mart.name])
    return purged


def repair_duplicates(
    spark: SparkSession, warehouse: str | Warehouse, mart: Mart
) -> DataFrame:
    """Deduplicate entities that were written more than once by overlapping runs.

    Keeps the row with the latest ``modified``, breaking ties deterministically by the greatest values
    in column order. Only the key columns are read to find duplicates, and only the affected
    tenants are rewritten. Returns each deduplicated entity's key and its ``removed_rows`` count.
    """
    if mart.bridges:
        raise ConfigurationError(
            f"mart {mart.name} is meant to have several rows per entity"
        )
    table = open_parquet_warehouse(spark, warehouse).table(mart)
    duplicate_keys_df = summarise(
        table.read(), mart.key, removed_rows="count(*) - 1"
    ).filter("removed_rows > 0")
    duplicate_keys_df = materialise(duplicate_keys_df)
    value_columns = [name for name in mart.columns if name not in mart.key]
    order_columns = sorted(value_columns, key=lambda name: name != "modified")

    def deduplicate(df: DataFrame) -> DataFrame:
        unique_df, duplicates_df = (
            skew_join(df, duplicate_keys_df, mart.key, how) for how in ("anti", "semi")
        )
        return unique_df.unionByName(
            latest_per_key(duplicates_df, mart.key, order_columns)
        )

    table.update(collect_tenant_names(duplicate_keys_df), deduplicate)
    return duplicate_keys_df
