"""Referential integrity audits: dangling foreign keys, invalid focal links and their load impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.fanout import count_links, width
from martloom.operators.frames import union_with_label, summarise, union_all
from martloom.operators.joins import lookup
from martloom.plans.flatten import build_sides
from martloom.plans.marts import FOCAL_POINT_BRIDGES, INTERVENTION_MART
from martloom.plans.spec import Bridge
from martloom.schema import SHARED_SCHEMA, TENANT, Table
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import (
    AGREEMENT,
    CATALOG,
    INTERVENTION,
    ORG_FOCAL,
    PARTNER,
    PARTNER_FOCAL,
    REFERENCES,
    STAFF,
    USER,
)


def reference_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each tenant's null and dangling foreign keys, which silently load as null lookup columns.

    ``other_tenant_rows`` counts dangling rows whose id exists in another tenant. These would match
    incorrectly if the tenant were left out of the join key.
    """
    target_tables = (AGREEMENT, PARTNER, STAFF, USER)
    source = open_source(spark, source, CATALOG, INTERVENTION, *target_tables)

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        stack_rows = [
            f"'{reference.name}', '{reference.target.name}', {reference.column}"
            for reference in REFERENCES
            if reference.table == table
        ]
        stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (reference_name, target, id)"
        return source.owned(table).selectExpr(TENANT, stack_sql)

    # Pre-aggregate so the joins process one row per id, however many rows reference it.
    foreign_keys_df = union_all(
        unpivot_foreign_keys(table) for table in (AGREEMENT, INTERVENTION)
    )
    key_counts_df = summarise(
        foreign_keys_df, ["reference_name", TENANT, "target", "id"], uses="count(*)"
    )
    key_counts_df = key_counts_df.selectExpr(
        "*", f"IF(target = '{USER.name}', '{SHARED_SCHEMA}', {TENANT}) AS owner"
    )
    target_keys_df = union_with_label(
        "target",
        {
            t.name: source.read(t).selectExpr(f"{t.owner} AS owner", "id")
            for t in target_tables
        },
    )
    known_ids_df = target_keys_df.selectExpr("target", "id", "true AS known").distinct()
    joined_df = key_counts_df.join(
        target_keys_df.selectExpr("*", "true AS matched"),
        ["target", "owner", "id"],
        "left",
    )
    is_dangling_sql = "id IS NOT NULL AND matched IS NULL"
    return summarise(
        joined_df.join(known_ids_df, ["target", "id"], "left"),
        ["reference_name", TENANT],
        total_rows="sum(uses)",
        null_rows="sum(IF(id IS NULL, uses, 0))",
        matched_rows="sum(IF(matched, uses, 0))",
        dangling_rows=f"sum(IF({is_dangling_sql}, uses, 0))",
        dangling_ids=f"count_if({is_dangling_sql})",
        other_tenant_rows=f"sum(IF({is_dangling_sql} AND known, uses, 0))",
    )


def focal_link_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Classify each tenant's focal links as incomplete, orphaned, unknown person or valid.

    ``repeated_links`` counts valid links beyond the first for each intervention and person. Each
    one adds a set of duplicate rows to the intervention table.
    """
    source = open_source(
        spark, source, CATALOG, INTERVENTION, *INTERVENTION_MART.joined_tables
    )

    def classify_links(bridge: Bridge) -> DataFrame:
        links_df = source.owned(bridge.links, INTERVENTION)
        pairs_df = summarise(links_df, bridge.links.columns, copies="count(*)")
        pairs_df = lookup(
            pairs_df,
            source.read(INTERVENTION),
            bridge.root_key,
            has_intervention="true",
        )
        pairs_df = lookup(
            pairs_df, source.read(bridge.table), bridge.via, has_person="true"
        )
        kind_sql = f"""CASE WHEN {bridge.root_key} IS NULL OR {bridge.via} IS NULL THEN 'incomplete'
            WHEN has_intervention IS NULL THEN 'orphaned'
            WHEN has_person IS NULL THEN 'unknown_person' ELSE 'valid' END"""
        return pairs_df.selectExpr(TENANT, "copies", f"{kind_sql} AS kind")

    link_kinds = ("incomplete", "orphaned", "unknown_person", "valid")
    return summarise(
        union_with_label(
            "side",
            {
                side: classify_links(bridge)
                for side, bridge in FOCAL_POINT_BRIDGES.items()
            },
        ),
        ["side", TENANT],
        links="sum(copies)",
        **{
            f"{kind}_links": f"sum(IF(kind = '{kind}', copies, 0))"
            for kind in link_kinds
        },
        repeated_links="sum(IF(kind = 'valid', copies - 1, 0))",
    )


def fanout_forecast(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Forecast each tenant's intervention mart row count and find its largest fan-out."""
    source = open_source(spark, source, CATALOG, INTERVENTION, ORG_FOCAL, PARTNER_FOCAL)
    join_keys = INTERVENTION_MART.key
    sides = build_sides(INTERVENTION_MART, source)
    linked_sides_sql = " + ".join(f"IF({side.count} > 0, 1, 0)" for side in sides)
    fanout_df = (
        source.owned(INTERVENTION)
        .selectExpr(TENANT, "id AS intervention_id")
        .join(count_links(sides, join_keys), join_keys, "left")
        .selectExpr(
            *join_keys,
            f"{width(sides)} AS width",
            f"{linked_sides_sql} AS linked_sides",
        )
    )
    histogram_df = summarise(
        fanout_df,
        [TENANT, "width", "linked_sides"],
        n="count(*)",
        first_id="min(intervention_id)",
    )
    return summarise(
        histogram_df,
        [TENANT],
        interventions="sum(n)",
        mart_rows="sum(n * width)",
        without_links="sum(IF(linked_sides = 0, n, 0))",
        one_sided="sum(IF(linked_sides = 1, n, 0))",
        widest="max(width)",
        widest_id="min_by(first_id, struct(-width, first_id))",
        blowup="sum(n * width) / sum(n)",
    )


def intervention_outside_agreement(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Find interventions that start before or end after their agreement, and by how many days."""
    source = open_source(spark, source, CATALOG, INTERVENTION, AGREEMENT)
    joined_df = lookup(
        source.owned(INTERVENTION),
        source.read(AGREEMENT),
        "agreement_id",
        partner_id="partner_id",
        agreed_start="start_date",
        agreed_end="end_date",
    )
    return joined_df.filter(
        "start_date < agreed_start OR end_date > agreed_end"
    ).selectExpr(
        TENANT,
        "id AS intervention_id",
        "agreement_id",
        "partner_id",
        "greatest(datediff(agreed_start, start_date), 0) AS days_early",
        "greatest(datediff(end_date, agreed_end), 0) AS days_late",
    )
