"""Cross-tenant entity resolution for partners, whose ids are only meaningful within a tenant."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.components import connected_components
from martloom.operators.frames import materialise, summarise
from martloom.operators.joins import salted_join
from martloom.schema import TENANT
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import CATALOG, PARTNER

# Partners that match on any of these columns are treated as the same organisation.
IDENTIFYING_COLUMNS = ("vendor_number", "email")


def partner_identity_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group partners that are transitively connected by shared vendor numbers or emails.

    Values are trimmed and lowercased (ASCII only) before matching; empty values never match.
    Each partner is returned with its group's smallest member key, size and tenant count.
    """
    partners = open_source(spark, source, CATALOG, PARTNER).owned(PARTNER)
    match_keys_sql = ", ".join(
        f"translate(trim({name}), '{ascii_uppercase}', '{ascii_lowercase}')"
        for name in IDENTIFYING_COLUMNS
    )
    # Materialise so that the generated node ids stay stable across later steps and retries.
    nodes = materialise(
        partners.selectExpr(
            TENANT,
            "id",
            f"array({match_keys_sql}) AS marks",
            "monotonically_increasing_id() AS node",
        )
    )
    # Connect nodes that share a match key to the lowest node id, avoiding all-pairs edges.
    match_keys = nodes.selectExpr("node", "posexplode(marks) AS (kind, mark)").filter(
        "mark != ''"
    )
    key_stats = summarise(
        match_keys, ["kind", "mark"], parent="min(node)", holders="count(*)"
    )
    edges = salted_join(
        match_keys, key_stats.filter("holders > 1"), ["kind", "mark"], "node", "inner"
    )
    components = connected_components(
        edges.filter("node != parent").selectExpr("node", "parent")
    )

    members = nodes.join(components, "node", "left").selectExpr(
        TENANT, "id AS partner_id", "node", "coalesce(parent, node) AS component"
    )
    tenant_stats = summarise(
        members, ["component", TENANT], first_id="min(partner_id)", n="count(*)"
    )
    groups = summarise(
        tenant_stats,
        ["component"],
        group_schema_name=f"min({TENANT})",
        group_partner_id=f"min_by(first_id, {TENANT})",
        group_size="sum(n)",
        group_tenants="count(*)",
    )
    return salted_join(members, groups, ["component"], "node").drop("node", "component")
