"""Reports on agreement and intervention activity and user workload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.json_text import member_type, with_members
from martloom.operators.frames import union_with_label, coalesce_zero, summarise
from martloom.operators.joins import lookup
from martloom.plans.marts import INTERVENTION_MART
from martloom.schema import TENANT
from martloom.sinks import WarehouseLike, read_stored_rows
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import AGREEMENT, CATALOG, INTERVENTION, ORG_FOCAL, USER

DEFAULT_FIRST_MONTH = date(2019, 1, 1)
DEFAULT_LAST_MONTH = date(2025, 12, 1)

# Months per bigint bitmask, leaving headroom so that the shifts don't overflow.
_MONTHS_PER_WORD = 62


def agreement_status_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count agreements and distinct partners by tenant, type and status, with rollup subtotals.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    agreements = open_source(spark, source, CATALOG, AGREEMENT).owned(AGREEMENT)
    rollup_columns = [TENANT, "agreement_type", "status"]
    # Pre-aggregate because the rollup duplicates each row once per grouping level.
    partner_counts = summarise(
        agreements,
        [*rollup_columns, "partner_id"],
        n="count(*)",
        signed="count(signed_by_org_date, signed_by_partner_date)",
    )
    totals = partner_counts.rollup(*rollup_columns).agg(
        F.expr(f"int({len(rollup_columns)} - bit_count(grouping_id())) AS depth"),
        F.expr("sum(n) AS agreements"),
        F.expr("sum(signed) AS fully_signed"),
        F.expr(f"count(DISTINCT {TENANT}, partner_id) AS partners"),
    )
    return totals.selectExpr(
        "depth", *rollup_columns, "agreements", "fully_signed", "partners"
    )


def running_interventions_by_month(
    spark: SparkSession,
    source: SourceLike,
    first_month: date = DEFAULT_FIRST_MONTH,
    last_month: date = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Count running, started and ended interventions and their partners per tenant and month.

    Interventions with no start date, or that end before they start, are excluded. A null end date
    is open-ended. Before exploding to months, rows are pre-aggregated to each tenant's distinct
    month ranges or, for partner counts, its distinct bitmasks of active months.
    """
    source = open_source(spark, source, CATALOG, INTERVENTION, AGREEMENT)
    base_month = first_month.year * 12 + first_month.month
    max_offset = last_month.year * 12 + last_month.month - base_month
    month_ranges = (
        source.owned(INTERVENTION)
        .filter("start_date <= coalesce(end_date, start_date)")
        .selectExpr(
            TENANT,
            "agreement_id",
            f"year(start_date) * 12 + month(start_date) - {base_month} AS starts",
            f"year(end_date) * 12 + month(end_date) - {base_month} AS ends",
        )
        .selectExpr(
            "*", "greatest(starts, 0) AS since", f"least(ends, {max_offset}) AS until"
        )
        .filter("since <= until")
    )
    bounds = month_ranges.selectExpr(
        TENANT, "since", "until", "starts = since AS opens", "ends = until AS closes"
    )
    counts = summarise(
        summarise(bounds, bounds.columns, n="count(*)").selectExpr(
            "*", "explode(sequence(since, until)) AS month"
        ),
        [TENANT, "month"],
        running="sum(n)",
        started="sum(IF(opens AND month = since, n, 0))",
        ended="sum(IF(closes AND month = until, n, 0))",
    )
    partner_ranges = lookup(
        month_ranges, source.read(AGREEMENT), "agreement_id", partner_id="partner_id"
    )
    return counts.join(
        _count_partners_by_month(partner_ranges), [TENANT, "month"], "left"
    ).selectExpr(
        TENANT,
        f"add_months(DATE '{first_month.replace(day=1).isoformat()}', month) AS month_start",
        "running",
        "started",
        "ended",
        *coalesce_zero("partners"),
    )


def _count_partners_by_month(partner_ranges: DataFrame) -> DataFrame:
    word_size = _MONTHS_PER_WORD
    mask_expr = f"shiftleft(1L, least(until - word + 1, {word_size})) - shiftleft(1L, greatest(since - word, 0))"
    exploded_ranges = partner_ranges.filter("partner_id IS NOT NULL").selectExpr(
        "*",
        f"explode(sequence(since - since % {word_size}, until, {word_size})) AS word",
    )
    partner_masks = summarise(
        exploded_ranges, [TENANT, "partner_id", "word"], months=f"bit_or({mask_expr})"
    )
    active_months = (
        summarise(partner_masks, [TENANT, "word", "months"], n="count(*)")
        .selectExpr("*", f"explode(sequence(word, word + {word_size - 1})) AS month")
        .filter("bit_get(months, month - word) = 1")
    )
    return summarise(active_months, [TENANT, "month"], partners="sum(n)")


def user_workload(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each shared user's signatory and focal point assignments, and the tenants they span."""
    source = open_source(
        spark, source, CATALOG, USER, AGREEMENT, INTERVENTION, ORG_FOCAL
    )
    interventions = source.owned(INTERVENTION)
    statuses = interventions.selectExpr(
        TENANT, "id AS intervention_id", "status = 'active' AS active"
    )
    focal_links = (
        source.read(ORG_FOCAL).distinct().join(statuses, INTERVENTION_MART.key)
    )

    def select_assignments(
        df: DataFrame, user_column: str, active_expr: str = "false"
    ) -> DataFrame:
        return df.selectExpr(
            TENANT, f"{user_column} AS user_id", f"{active_expr} AS active"
        )

    assignments_by_kind = {
        "signed_agreements": select_assignments(
            source.owned(AGREEMENT), "signed_by_id"
        ),
        "signed_interventions": select_assignments(interventions, "org_signatory_id"),
        "focal_interventions": select_assignments(focal_links, "user_id", "active"),
    }
    count_exprs = {kind: f"count_if(kind = '{kind}')" for kind in assignments_by_kind}
    count_exprs |= {
        "active_focal_interventions": "count_if(active)",
        "tenants": f"count(DISTINCT {TENANT})",
    }
    return (
        source.read(USER)
        .selectExpr("id AS user_id", "email")
        .join(
            summarise(
                union_with_label("kind", assignments_by_kind),
                ["user_id"],
                **count_exprs,
            ),
            "user_id",
            "left",
        )
        .selectExpr("user_id", "email", *coalesce_zero(*count_exprs))
    )


def metadata_key_inventory(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count interventions and tenants per top-level key and value type in the free-form metadata.

    Metadata that is not a valid JSON object is ignored.
    """
    interventions = open_source(spark, source, CATALOG, INTERVENTION).owned(
        INTERVENTION
    )
    metadata_keys = (
        with_members(interventions.selectExpr(TENANT, "metadata"), "metadata")
        # Use inline_outer so that Spark doesn't reparse the JSON to filter out empty results.
        .selectExpr(TENANT, "inline_outer(members)")
        .filter("key IS NOT NULL")
        .selectExpr(TENANT, "key AS json_key", f"{member_type('value')} AS value_type")
    )
    return summarise(
        metadata_keys,
        ["json_key", "value_type"],
        interventions="count(*)",
        tenants=f"count(DISTINCT {TENANT})",
    )


def collapse_fanout(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Aggregate the stored, fanned-out intervention rows to one row per intervention.

    Exact duplicates are aggregated first, so only an intervention's distinct email addresses,
    which the result lists, are collected in a single task.
    """
    stored_df = read_stored_rows(spark, warehouse, INTERVENTION_MART)
    return summarise(
        summarise(stored_df, INTERVENTION_MART.columns, copies="count(*)"),
        INTERVENTION_MART.key,
        stored_rows="sum(copies)",
        distinct_rows="count(*)",
        modified="max(modified)",
        org_focal_emails="sort_array(collect_set(org_focal_point_email))",
        partner_focal_emails="sort_array(collect_set(partner_focal_point_email))",
    )
