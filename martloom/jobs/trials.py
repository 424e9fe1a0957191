"""Dry runs that execute the real jobs against a temporary copy of the warehouse.

Each function copies the tables it needs to scratch space, runs its job there and returns the
result, so a run can be previewed without modifying the real warehouse. The ``warehouse`` to copy
defaults to the dump (``wh_*.parquet``) in the source folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martloom.audits.checksums import row_checksums
from martloom.jobs.incremental import refresh_lookups, upsert_edited
from martloom.jobs.load import load_marts, rebuild, set_up
from martloom.jobs.maintenance import (
    copy_warehouse,
    purge_vanished_tenants,
    repair_duplicates,
)
from martloom.operators.frames import (
    union_with_label,
    literal_frame,
    coalesce_zero,
    pin,
    summarise,
)
from martloom.operators.matching import with_match_flag
from martloom.operators.tenants import count_per_tenant
from martloom.operators.validation import get_valid_rows
from martloom.plans.flatten import flatten_validated
from martloom.plans.marts import (
    AGREEMENT_MART,
    DAILY_MARTS,
    INTERVENTION_MART,
    PARTNER_MART,
    STAFF_MART,
)
from martloom.plans.spec import Mart
from martloom.schema import TENANT
from martloom.session import map_concurrently
from martloom.sinks.warehouse import Warehouse
from martloom.sources import open_source
from martloom.sources.edits import source_as_of
from martloom.storage import scratch_folder

DEFAULT_RELOADED_TENANTS = ("vorava", "007", "d'ormuth", "no_such_tenant")

_MART_TENANT_KEY = ["mart", TENANT]


def copy_to_scratch(spark: SparkSession, warehouse: str, *marts: Mart) -> Warehouse:
    """Copy the given marts to a new warehouse in scratch space and return it."""
    scratch = Warehouse(spark, scratch_folder(spark))
    copy_warehouse(spark, warehouse, scratch, marts)
    return scratch


def _load_into_scratch(
    spark: SparkSession, source: str, warehouse: str | None, mart: Mart, **options
) -> DataFrame:
    scratch = copy_to_scratch(spark, warehouse or source, mart)
    load_marts(spark, source, scratch, [mart], **options)
    return scratch.read(mart)


def load_partner(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the partner table after the daily load."""
    return _load_into_scratch(spark, source, warehouse, PARTNER_MART)


def load_agreement(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the agreement table after the daily load."""
    return _load_into_scratch(spark, source, warehouse, AGREEMENT_MART)


def load_intervention(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the intervention table after the daily load."""
    return _load_into_scratch(spark, source, warehouse, INTERVENTION_MART)


def reload_named_tenants(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    tenants: Sequence[str] = DEFAULT_RELOADED_TENANTS,
) -> DataFrame:
    """Return the agreement table after reloading only the given tenants."""
    return _load_into_scratch(spark, source, warehouse, AGREEMENT_MART, tenants=tenants)


def load_agreement_twice(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the agreement table after running the daily load twice to simulate a scheduler retry."""
    scratch = copy_to_scratch(spark, warehouse or source, AGREEMENT_MART)
    for _ in range(2):
        load_marts(spark, source, scratch, [AGREEMENT_MART])
    return scratch.read(AGREEMENT_MART)


def append_agreements(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the agreement table after an append-only load that simulates overlapping runs."""
    table = copy_to_scratch(spark, warehouse or source, AGREEMENT_MART).table(
        AGREEMENT_MART
    )
    source_df = flatten_validated(AGREEMENT_MART, open_source(spark, source))
    table.append(get_valid_rows(source_df, AGREEMENT_MART.fields))
    return table.read()


def restored_partners(spark: SparkSession, warehouse: str) -> DataFrame:
    """Restore the stored partners to a new table. Fails if any row violates the current constraints."""
    return copy_to_scratch(spark, warehouse, PARTNER_MART).read(PARTNER_MART)


def load_partner_strict(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report per-tenant outcomes of a strict partner load, where one invalid row rejects its whole tenant."""
    scratch = copy_to_scratch(spark, warehouse or source, PARTNER_MART)
    before_df = pin(count_per_tenant(scratch.read(PARTNER_MART), "rows_before"))
    return (
        load_marts(spark, source, scratch, [PARTNER_MART], strict=True)
        .withColumnRenamed("fresh_rows", "source_rows")
        .join(before_df, TENANT, "full")
        .join(
            count_per_tenant(scratch.read(PARTNER_MART), "rows_after"), TENANT, "left"
        )
        .selectExpr(
            TENANT,
            "coalesce(outcome, 'untouched') AS outcome",
            *coalesce_zero("source_rows", "unfit_rows"),
            "first_unfit_id",
            *coalesce_zero("rows_before", "rows_after"),
        )
    )


def init_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the schema of each table created by setup, with row counts before and after."""
    scratch = copy_to_scratch(spark, warehouse, *DAILY_MARTS)

    def count_mart_rows() -> list[int]:
        return map_concurrently(
            spark, lambda mart: scratch.read(mart).count(), DAILY_MARTS
        )

    counts_before = count_mart_rows()
    set_up(spark, scratch)
    columns = [
        (
            mart.name,
            field.name,
            field.type,
            field.max_length,
            field.required,
            rows_before,
            rows_after,
        )
        for mart, rows_before, rows_after in zip(
            DAILY_MARTS, counts_before, count_mart_rows()
        )
        for field in scratch.table(mart).describe()
    ]
    schema = """mart string, column_name string, data_type string, max_length int, required boolean,
        rows_before bigint, rows_after bigint"""
    return literal_frame(spark, columns, schema)


def full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Report per-tenant results of a full rebuild into an empty warehouse."""
    return rebuild(spark, source, Warehouse(spark, scratch_folder(spark)))


def declared_staff_mart(spark: SparkSession, source: str) -> DataFrame:
    """Return the staff table after creating and loading it from its mart definition alone."""
    warehouse = Warehouse(spark, scratch_folder(spark))
    set_up(spark, warehouse, [STAFF_MART])
    load_marts(spark, source, warehouse, [STAFF_MART])
    return warehouse.read(STAFF_MART)


def _count_rows(warehouse: Warehouse, count_col: str) -> DataFrame:
    mart_dfs = {
        mart.name: warehouse.read(mart).selectExpr(TENANT) for mart in DAILY_MARTS
    }
    return summarise(
        union_with_label("mart", mart_dfs), _MART_TENANT_KEY, **{count_col: "count(*)"}
    )


def gated_refresh(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report per-tenant outcomes of the daily loads when tenants missing a joined table are skipped."""
    scratch = copy_to_scratch(spark, warehouse or source, *DAILY_MARTS)
    before_df = pin(_count_rows(scratch, "rows_before"))
    report_df = load_marts(spark, source, scratch, gated=True)
    after_df = summarise(
        row_checksums(spark, scratch),
        _MART_TENANT_KEY,
        rows_after="count(*)",
        checksum="sum(checksum)",
    )
    return (
        report_df.join(before_df, _MART_TENANT_KEY, "full")
        .join(after_df, _MART_TENANT_KEY, "left")
        .selectExpr(
            *_MART_TENANT_KEY,
            "coalesce(outcome, 'untouched') AS outcome",
            "coalesce(missing_tables, array()) AS missing_tables",
            *coalesce_zero("rows_before", "rows_after", "checksum"),
        )
    )


def tenant_purge(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return row counts per mart and tenant before and after purging tenants no longer in the source."""
    scratch = copy_to_scratch(spark, warehouse or source, *DAILY_MARTS)
    before_df = pin(_count_rows(scratch, "rows_before"))
    purge_vanished_tenants(spark, source, scratch, trust_empty_catalog=True)
    return before_df.join(
        _count_rows(scratch, "rows_after"), _MART_TENANT_KEY, "left"
    ).selectExpr(
        *_MART_TENANT_KEY,
        "rows_after IS NULL AS purged",
        "rows_before",
        *coalesce_zero("rows_after"),
    )


def agreement_incremental_upsert(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the agreement table after upserting the rows modified since the last load."""
    scratch = copy_to_scratch(spark, warehouse or source, AGREEMENT_MART)
    upsert_edited(spark, source, scratch, AGREEMENT_MART)
    return scratch.read(AGREEMENT_MART)


def intervention_incremental_upsert(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the intervention table after upserting the source dump, then the source with all edits applied.

    ``merge_no`` is the last merge (1 or 2) that changed the row's intervention, or 0 if neither did.
    """
    mart = INTERVENTION_MART
    scratch = copy_to_scratch(spark, warehouse or source, mart)
    first, second = (
        upsert_edited(spark, version, scratch, mart)
        for version in (source, source_as_of(spark, source))
    )
    df = with_match_flag(
        with_match_flag(scratch.table(mart).located_rows(), first, "_first"),
        second,
        "_second",
    )
    return df.selectExpr(
        *mart.columns,
        "CASE WHEN _second THEN 2 WHEN _first THEN 1 ELSE 0 END AS merge_no",
    )


def agreement_lookup_refresh(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the agreement table after refreshing its partner, signer and manager lookup columns."""
    scratch = copy_to_scratch(spark, warehouse or source, AGREEMENT_MART)
    refresh_lookups(spark, source, scratch, AGREEMENT_MART)
    return scratch.read(AGREEMENT_MART)


def warehouse_duplicate_repair(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the deduplicated agreement table with the number of rows removed per agreement."""
    scratch = copy_to_scratch(spark, warehouse, AGREEMENT_MART)
    removed_counts_df = repair_duplicates(spark, scratch, AGREEMENT_MART)
    deduplicated_df = scratch.read(AGREEMENT_MART).join(
        removed_counts_df, AGREEMENT_MART.key, "left"
    )
    return deduplicated_df.selectExpr(
        *AGREEMENT_MART.columns, *coalesce_zero("removed_rows")
    )
