"""Raw source table scans, as read by the loads before any joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.frames import union_with_label
from martloom.operators.tenants import count_per_tenant
from martloom.plans.marts import DAILY_MARTS
from martloom.schema import TENANT
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import AGREEMENT, CATALOG, DATA_TABLES, USER


def source_agreements(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the agreements of all tenants that own the table in a single scan."""
    return open_source(spark, source, CATALOG, AGREEMENT).owned(AGREEMENT)


def source_users(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the organisation's shared user table, which is not tenant-scoped."""
    return open_source(spark, source).read(USER)


def source_entities(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the id of every entity read by the daily loads, tagged with its tenant and mart."""
    source = open_source(spark, source, CATALOG, *(mart.root for mart in DAILY_MARTS))
    ids_by_mart = {
        mart.name: source.owned(mart.root).selectExpr(TENANT, "id")
        for mart in DAILY_MARTS
    }
    return union_with_label("mart", ids_by_mart).selectExpr(
        TENANT, "mart", "id AS entity_id"
    )


def source_row_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count rows per table and tenant. Useful as a smoke test that a new source is readable."""
    source = open_source(spark, source, *DATA_TABLES)
    dfs_by_table = {
        t.name: source.read(t).selectExpr(f"{t.owner} AS {TENANT}") for t in DATA_TABLES
    }
    counts = {
        name: count_per_tenant(df, "row_count") for name, df in dfs_by_table.items()
    }
    return union_with_label("table_name", counts)
