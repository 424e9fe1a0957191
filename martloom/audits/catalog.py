"""Catalog audits: tenant inventory, load eligibility and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.names import name_array
from martloom.operators.frames import count_by_key, union_with_label, summarise
from martloom.operators.tenants import count_per_tenant
from martloom.plans.marts import DAILY_MARTS
from martloom.schema import TENANT, Table
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import CATALOG, DATA_TABLES, INTERVENTION

_ROOT_TABLES = [mart.root for mart in DAILY_MARTS]


def schema_sizes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the tables and entities in each catalog schema, including system schemas."""
    source = open_source(spark, source, CATALOG, *_ROOT_TABLES)
    entity_dfs = {f"{root.name}s": source.read(root) for root in _ROOT_TABLES}
    return count_by_key([TENANT], tables=source.read(CATALOG), **entity_dfs).filter(
        "tables > 0"
    )


def qualifying_tenants(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the tenants that have each mart's root table, with their row counts in that table."""
    source = open_source(spark, source, CATALOG, *_ROOT_TABLES)
    counts_by_mart = {
        mart.name: count_by_key(
            [TENANT],
            owns=source.listings(mart.root),
            source_rows=source.read(mart.root),
        )
        for mart in DAILY_MARTS
    }
    return union_with_label("mart", counts_by_mart).filter("owns > 0").drop("owns")


def tenant_preflight(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report whether each schema ``qualifies`` for each mart and which joined tables are missing.

    A load only checks that a tenant has the root table. A missing joined table silently produces
    null lookup columns, so a tenant is ``ready`` only if it also has every joined table.
    """
    catalog_df = open_source(spark, source).read(CATALOG)
    known_tables_sql = name_array(table.name for table in DATA_TABLES)
    listed_tables_sql = f"collect_set(table_name) FILTER (WHERE array_contains({known_tables_sql}, table_name))"
    stack_rows = [
        f"'{mart.name}', '{mart.root.name}', "
        + name_array(
            sorted(table.name for table in mart.joined_tables if not table.shared)
        )
        for mart in DAILY_MARTS
    ]
    return (
        summarise(catalog_df, [TENANT], listed=listed_tables_sql)
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (mart, root, joined)",
        )
        .selectExpr(
            TENANT,
            "mart",
            "array_contains(listed, root) AS qualifies",
            "array_except(joined, listed) AS missing_tables",
        )
        .selectExpr("*", "qualifies AND size(missing_tables) = 0 AS ready")
    )


def intervention_layout_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check each tenant's intervention table for schema drift from its 23 declared columns."""
    return layout_audit(spark, source, INTERVENTION)


def layout_audit(spark: SparkSession, source: SourceLike, table: Table) -> DataFrame:
    """Compare a table's columns in each tenant with the declared schema.

    The ``verdict`` is the first match among missing, extra, reordered and ok. Loads resolve columns
    by name, so only a missing column fails them; any drift breaks tools that resolve by position.
    """
    source = open_source(spark, source, CATALOG, table)
    expected_columns_sql = name_array(table.without(TENANT).columns)
    return (
        source.listings(table)
        .selectExpr(TENANT, "array_compact(column_names) AS layout")
        .selectExpr(
            TENANT,
            f"array_except({expected_columns_sql}, layout) AS missing_columns",
            f"sort_array(array_except(layout, {expected_columns_sql})) AS extra_columns",
            f"layout = {expected_columns_sql} AS as_declared",
        )
        .join(count_per_tenant(source.read(table), "row_count"), TENANT, "left")
        .selectExpr(
            TENANT,
            """CASE WHEN as_declared THEN 'ok' WHEN size(missing_columns) > 0 THEN 'missing'
                WHEN size(extra_columns) > 0 THEN 'extra' ELSE 'reordered' END AS verdict""",
            "missing_columns",
            "extra_columns",
            "IF(as_declared, 0, coalesce(row_count, 0)) AS rows_affected",
        )
    )
