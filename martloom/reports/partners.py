"""Reports on partner portfolios, cash amounts and assurance visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.json_text import member_number, with_members
from martloom.functions.limits import round_to_decimal
from martloom.operators.frames import coalesce_zero, summarise
from martloom.operators.joins import lookup
from martloom.plans.marts import CASH_TYPE
from martloom.schema import TENANT
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import AGREEMENT, CATALOG, INTERVENTION, ORG_FOCAL, PARTNER

DEFAULT_EXPOSURE_DAY = date(2025, 1, 1)

_PARTNER_KEY = [TENANT, "partner_id"]


def _with_intervention_counts(
    agreements: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Add an ``interventions`` count to each agreement, aggregating before the join to avoid fan-out."""
    counts = summarise(
        interventions, [TENANT, "agreement_id"], interventions="count(*)"
    )
    return agreements.join(
        counts.withColumnRenamed("agreement_id", "id"), [TENANT, "id"], "left"
    )


def partner_portfolio(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each partner's agreement, intervention and focal user counts, and agreement date range.

    Each metric is aggregated at its own grain to avoid the double counting caused by join fan-out.
    """
    source = open_source(
        spark, source, CATALOG, PARTNER, AGREEMENT, INTERVENTION, ORG_FOCAL
    )
    agreements = source.read(AGREEMENT)
    interventions = source.read(INTERVENTION)
    agreement_stats = summarise(
        _with_intervention_counts(agreements, interventions),
        _PARTNER_KEY,
        agreements="count(*)",
        first_start="min(start_date)",
        last_end="max(end_date)",
        interventions="sum(interventions)",
    )
    partner_interventions = lookup(
        interventions, agreements, "agreement_id", partner_id="partner_id"
    )
    focal_links = lookup(
        source.read(ORG_FOCAL),
        partner_interventions,
        "intervention_id",
        partner_id="partner_id",
    )
    focal_user_counts = summarise(
        focal_links, _PARTNER_KEY, focal_users="count(DISTINCT user_id)"
    )
    return (
        source.owned(PARTNER)
        .selectExpr(TENANT, "id AS partner_id", "name")
        .join(agreement_stats, _PARTNER_KEY, "left")
        .join(focal_user_counts, _PARTNER_KEY, "left")
        .selectExpr(
            *_PARTNER_KEY,
            "name",
            *coalesce_zero("agreements"),
            "first_start",
            "last_end",
            *coalesce_zero("interventions", "focal_users"),
        )
    )


def flagged_partner_exposure(
    spark: SparkSession, source: SourceLike, day: date = DEFAULT_EXPOSURE_DAY
) -> DataFrame:
    """Return blocked, hidden or deleted partners with agreements or interventions running on ``day``.

    Only the start and end dates determine what is running, and a null end date is open-ended. An
    intervention is counted even if its agreement has ended.
    """
    source = open_source(spark, source, CATALOG, PARTNER, AGREEMENT, INTERVENTION)
    date_literal = f"DATE '{day.isoformat()}'"
    is_running = f"start_date <= {date_literal} AND (end_date IS NULL OR end_date >= {date_literal})"
    flag_columns = ("blocked", "hidden", "deleted_flag")
    flagged_df = source.owned(PARTNER).filter(" OR ".join(flag_columns))
    flagged_df = flagged_df.selectExpr(
        TENANT, "id AS partner_id", "name", *flag_columns, "total_ct_cy"
    )
    agreements = source.read(AGREEMENT).join(flagged_df, _PARTNER_KEY, "semi")
    exposure = summarise(
        _with_intervention_counts(
            agreements, source.read(INTERVENTION).filter(is_running)
        ),
        _PARTNER_KEY,
        running_agreements=f"count_if({is_running})",
        running_interventions="coalesce(sum(interventions), 0)",
    )
    return flagged_df.join(
        exposure.filter("running_agreements + running_interventions > 0"), _PARTNER_KEY
    )


def top_partners_by_cash(
    spark: SparkSession, source: SourceLike, top: int = 10
) -> DataFrame:
    """Return each tenant's top partners by current-year cash, with their share of the tenant total.

    Only positive amounts that fit the warehouse's decimal type are included. Spark applies the
    top-N limit in each task before the shuffle, so no single task ranks all of a large tenant.
    """
    partner_cash = (
        open_source(spark, source, CATALOG, PARTNER)
        .owned(PARTNER)
        .selectExpr(
            TENANT,
            "id",
            "name",
            "rating",
            f"{round_to_decimal('total_ct_cy', CASH_TYPE)} AS cash",
        )
        .filter("cash > 0")
    )
    rank_expr = f"row_number() OVER (PARTITION BY {TENANT} ORDER BY cash DESC, id)"
    return (
        partner_cash.selectExpr("*", f"{rank_expr} AS cash_rank")
        .filter(f"cash_rank <= {top:d}")
        .join(summarise(partner_cash, [TENANT], total="sum(cash)"), TENANT)
        .selectExpr(
            TENANT,
            "cash_rank",
            "id AS partner_id",
            "name",
            "rating",
            "cash",
            "double(cash) / double(total) AS cash_share",
        )
    )


def partner_assurance_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare planned and completed assurance visits per tenant, using the partner JSON column.

    A partner is ``reporting`` if both counts are non-negative integers of up to nine digits. One
    partner's extra visits don't offset another's ``visits_outstanding``.
    """

    def extract_visit_count(key: str) -> str:
        value_expr = f"get(filter(members, member -> member.key = '{key}'), 0).value"
        return rf"try_cast(regexp_extract({member_number(value_expr)}, r'\A\d{{1,9}}\z', 0) AS bigint)"

    partners = (
        open_source(spark, source, CATALOG, PARTNER)
        .owned(PARTNER)
        .selectExpr(TENANT, "hact_values")
    )
    visits = with_members(partners, "hact_values").selectExpr(
        TENANT,
        f"{extract_visit_count('visits_planned')} AS planned",
        f"{extract_visit_count('visits_done')} AS done",
    )
    is_reporting = "planned IS NOT NULL AND done IS NOT NULL"
    return summarise(
        visits,
        [TENANT],
        partners="count(*)",
        reporting=f"count_if({is_reporting})",
        visits_planned=f"sum(IF({is_reporting}, planned, 0))",
        visits_done=f"sum(IF({is_reporting}, done, 0))",
        behind="count_if(done < planned)",
        visits_outstanding="sum(greatest(planned - done, 0))",
    )
