"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.frames import union_with_label, summarise
from martloom.plans.marts import FOCAL_POINT_BRIDGES
from martloom.schema import TENANT
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import (
    AGREEMENT,
    CATALOG,
    INTERVENTION,
    ORG_FOCAL,
    PARTNER_FOCAL,
    REFERENCES,
)

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
DISTINCT_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A target is a heavy hitter if at least 1 / HEAVY_HITTER_DIVISOR of the rows reference it.
HEAVY_HITTER_DIVISOR = 200

HEAVY_HITTER_REFERENCES = (
    "agreement.partner_id",
    "agreement.signed_by_id",
    "org_focal.user_id",
    "partner_focal.partnerstaffmember_id",
)


def approx_focal_people(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the number of distinct org and partner focal points, per tenant and overall.

    The overall estimate merges the per-tenant sketches. Shared users count once across tenants,
    while staff from different tenants count separately. The ``links`` count is exact.
    """
    source = open_source(spark, source, CATALOG, ORG_FOCAL, PARTNER_FOCAL)
    people_by_side = {
        side: source.owned(bridge.links, INTERVENTION)
        .filter(f"{bridge.via} IS NOT NULL")
        .selectExpr(TENANT, f"xxhash64({bridge.table.owner}, {bridge.via}) AS person")
        for side, bridge in FOCAL_POINT_BRIDGES.items()
    }
    sketch_expr = f"hll_sketch_agg(person, {DISTINCT_SKETCH_BITS})"
    sketches = summarise(
        union_with_label("side", people_by_side),
        ["side", TENANT],
        n="count(*)",
        sketch=sketch_expr,
    )
    estimates = sketches.groupingSets([["side", TENANT], ["side"]], "side", TENANT).agg(
        F.expr(f"IF(grouping({TENANT}) = 1, 'all', 'tenant') AS scope"),
        F.expr("sum(n) AS links"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
    )
    return estimates.selectExpr("side", "scope", TENANT, "links", "people")


def approx_signing_lead_time(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate p50, p90 and p99 days from intervention submission to final signature, per tenant.

    The count, minimum and maximum are exact. Quantiles are observed values, not interpolated.
    """
    last_signed_expr = "greatest(signed_by_org_date, signed_by_partner_date)"
    lead_times = (
        open_source(spark, source, CATALOG, INTERVENTION)
        .owned(INTERVENTION)
        .dropna(
            subset=["submission_date", "signed_by_org_date", "signed_by_partner_date"]
        )
        .selectExpr(TENANT, f"datediff({last_signed_expr}, submission_date) AS days")
    )
    quantiles_expr = (
        f"percentile_approx(days, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return summarise(
        lead_times,
        [TENANT],
        interventions="count(*)",
        min_days="min(days)",
        p50_days=f"{quantiles_expr}[0]",
        p90_days=f"{quantiles_expr}[1]",
        p99_days=f"{quantiles_expr}[2]",
        max_days="max(days)",
    )


def approx_heavy_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the users, partners and staff referenced by at least 1 in 200 rows of a table.

    Updating one of these heavy hitters affects a large part of the warehouse. A frequent-items
    sketch yields a small candidate set with no false negatives, and a second scan counts only
    those candidates. Neither scan shuffles the ids.
    """
    source = open_source(spark, source, AGREEMENT, ORG_FOCAL, PARTNER_FOCAL)
    targets = {
        reference.name: source.read(reference.table)
        .filter(f"{reference.column} IS NOT NULL")
        .selectExpr(f"{reference.column} || ':' || {reference.target.owner} AS target")
        for reference in REFERENCES
        if reference.name in HEAVY_HITTER_REFERENCES
    }
    sketches = {
        name: df.freqItems(["target"], 0.5 / HEAVY_HITTER_DIVISOR)
        for name, df in targets.items()
    }
    # Safe to broadcast: at most 2 * HEAVY_HITTER_DIVISOR rows per sketch, regardless of table size.
    candidates = F.broadcast(
        union_with_label("reference_name", sketches).selectExpr(
            "reference_name",
            "explode(target_freqItems) AS target",
            "true AS is_candidate",
        )
    )
    masked_targets = (
        union_with_label("reference_name", targets)
        .join(candidates, ["reference_name", "target"], "left")
        .selectExpr("reference_name", "IF(is_candidate, target, NULL) AS target")
    )
    return (
        summarise(masked_targets, masked_targets.columns, estimated_rows="count(*)")
        .selectExpr(
            "*", "sum(estimated_rows) OVER (PARTITION BY reference_name) AS total_rows"
        )
        .filter(
            f"target IS NOT NULL AND estimated_rows * {HEAVY_HITTER_DIVISOR} >= total_rows"
        )
        .selectExpr(
            "reference_name",
            f"split(target, ':', 2)[1] AS {TENANT}",
            "bigint(split(target, ':', 2)[0]) AS target_id",
            "estimated_rows",
            "total_rows",
        )
    )
