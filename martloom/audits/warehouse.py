"""Audits that reconcile the warehouse with its source.

Each audit takes a ``warehouse``, which defaults to the dump in the source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.names import names_where
from martloom.operators.frames import count_by_key, union_with_label, summarise
from martloom.operators.tenants import checksum_per_tenant, filter_tenants
from martloom.operators.validation import get_valid_rows
from martloom.plans.flatten import flatten_validated, select_root_columns
from martloom.plans.marts import AGREEMENT_MART, DAILY_MARTS
from martloom.plans.spec import Mart
from martloom.schema import TENANT
from martloom.sinks import WarehouseLike, read_stored_rows
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import CATALOG, DATA_TABLES

_ROOT_TABLES = [mart.root for mart in DAILY_MARTS]


def refresh_dry_run(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Preview the daily loads' action for each tenant and the number of rows they would delete.

    ``action`` is replace, empty (no source rows), keep_unqualified (root table is missing)
    or keep_vanished (tenant no longer exists in the source).
    """
    source_reader = open_source(spark, source, CATALOG, *_ROOT_TABLES)
    counts_by_mart = {
        mart.name: count_by_key(
            [TENANT],
            listed=source_reader.read(CATALOG),
            owns=source_reader.listings(mart.root),
            root_rows=source_reader.read(mart.root),
            old_rows=read_stored_rows(spark, warehouse or source, mart),
        )
        for mart in DAILY_MARTS
    }
    affected_df = union_with_label("mart", counts_by_mart).filter(
        "owns > 0 OR old_rows > 0"
    )
    return affected_df.selectExpr(
        "mart",
        TENANT,
        """CASE WHEN listed = 0 THEN 'keep_vanished' WHEN owns = 0 THEN 'keep_unqualified'
            WHEN root_rows = 0 THEN 'empty' ELSE 'replace' END AS action""",
        "old_rows",
        "IF(owns > 0, root_rows, 0) AS source_rows",
        "IF(owns > 0, old_rows, 0) AS rows_to_delete",
    )


def warehouse_reconcile(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Count missing, surplus and outdated entities per mart and qualifying tenant.

    An entity is outdated if any stored row's ``modified`` timestamp differs from the source. The
    two sides are unioned and aggregated rather than joined, which needs only one shuffle.
    """
    source_reader = open_source(spark, source, CATALOG, *_ROOT_TABLES)

    def reconcile_mart(mart: Mart) -> DataFrame:
        modified_sql = (
            "modified" if "modified" in mart.columns else "timestamp(NULL) AS modified"
        )
        dfs_by_side = {
            "source": select_root_columns(
                mart, source_reader.read(mart.root)
            ).selectExpr(*mart.key, modified_sql),
            "stored": read_stored_rows(spark, warehouse or source, mart).selectExpr(
                *mart.key, modified_sql
            ),
        }
        entities_df = summarise(
            filter_tenants(
                union_with_label("side", dfs_by_side), source_reader.owners(mart.root)
            ),
            mart.key,
            in_source="bool_or(side = 'source')",
            stored="count_if(side = 'stored')",
            times_differ="count(modified) NOT IN (0, count(*)) OR min(modified) < max(modified)",
        )
        return summarise(
            entities_df,
            [TENANT],
            source_ids="count_if(in_source)",
            warehouse_rows="sum(stored)",
            warehouse_ids="count_if(stored > 0)",
            missing_ids="count_if(stored = 0)",
            surplus_ids="count_if(NOT in_source)",
            outdated_ids="count_if(in_source AND times_differ)",
        )

    return union_with_label(
        "mart", {mart.name: reconcile_mart(mart) for mart in DAILY_MARTS}
    )


def stale_tenants(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Report whether a load would change any stored value, per mart and non-empty qualifying tenant.

    Unlike comparing ids and timestamps, this also detects changes to partners, lookup columns and
    focal links. Checksums are computed map-side, so the comparison does not shuffle full rows.
    """
    source_reader = open_source(spark, source, CATALOG, *DATA_TABLES)

    def compute_checksums(mart: Mart) -> DataFrame:
        qualifying_tenants = source_reader.owners(mart.root)
        dfs_by_side = {
            "stored": filter_tenants(
                read_stored_rows(spark, warehouse or source, mart), qualifying_tenants
            ),
            "fresh": get_valid_rows(
                flatten_validated(mart, source_reader), mart.fields
            ),
        }
        return union_with_label(
            "side",
            {side: checksum_per_tenant(df, mart) for side, df in dfs_by_side.items()},
        )

    return summarise(
        union_with_label(
            "mart", {mart.name: compute_checksums(mart) for mart in DAILY_MARTS}
        ),
        ["mart", TENANT],
        stored_rows="sum(IF(side = 'stored', row_count, 0))",
        fresh_rows="sum(IF(side = 'fresh', row_count, 0))",
        stale="count(*) = 1 OR min(checksum) != max(checksum)",
    )


def agreement_change_set(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Return the agreements inserted, updated or deleted in the source since the last load.

    For updates, ``changed_columns`` lists the root-table columns that differ in any stored row.
    """
    mart = AGREEMENT_MART
    source_reader = open_source(spark, source, CATALOG, mart.root)
    source_df = select_root_columns(mart, source_reader.owned(mart.root))
    stored_df = filter_tenants(
        read_stored_rows(spark, warehouse or source, mart),
        source_reader.owners(mart.root),
    )
    # Use one bit per column so differences across an agreement's stored rows combine with bit_or.
    column_bits = {
        name: 1 << position
        for position, name in enumerate(source_df.columns)
        if name not in mart.key
    }
    diff_mask_sql = " | ".join(
        f"IF({name} <=> now.{name}, 0, {bit})" for name, bit in column_bits.items()
    )
    joined_df = stored_df.join(
        source_df.selectExpr(*mart.key, f"struct({', '.join(column_bits)}) AS now"),
        mart.key,
        "left",
    )
    dfs_by_side = {
        "source": source_df.selectExpr(*mart.key, "0 AS differences"),
        "stored": joined_df.selectExpr(
            *mart.key, f"IF(now IS NULL, 0, {diff_mask_sql}) AS differences"
        ),
    }
    changes_df = summarise(
        union_with_label("side", dfs_by_side),
        mart.key,
        change_type="""CASE WHEN bool_and(side = 'source') THEN 'insert'
            WHEN bool_and(side = 'stored') THEN 'delete' ELSE 'update' END""",
        changed="bit_or(differences)",
    )
    changed_columns_sql = names_where(
        {name: f"changed & {bit} != 0" for name, bit in column_bits.items()}
    )
    return changes_df.filter("change_type != 'update' OR changed != 0").selectExpr(
        *mart.key, "change_type", f"{changed_columns_sql} AS changed_columns"
    )
