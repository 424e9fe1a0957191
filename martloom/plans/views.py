"""Full and projected mart views, queried directly from the source.

Column limits are not enforced and nothing is written. Projected views skip unused joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.flatten import flatten
from martloom.plans.marts import AGREEMENT_MART, INTERVENTION_MART, PARTNER_MART
from martloom.plans.spec import Lookup, Mart
from martloom.schema import TENANT, Field, fields
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import AGREEMENT, INTERVENTION, PARTNER

INTERVENTION_WITH_PARTNER = Mart(
    name="intervention_with_partner",
    root=INTERVENTION,
    lookups=(
        Lookup("agreement", AGREEMENT, via="agreement_id"),
        Lookup("partner", PARTNER, via="agreement.partner_id"),
    ),
    fields=(
        Field(TENANT),
        Field("intervention_id", "bigint", origin="id"),
        *fields("string", "number", "title", "status"),
        Field("agreement_id", "bigint"),
        Field("agreement_number", origin="agreement.agreement_number"),
        Field("agreement_type", origin="agreement.agreement_type"),
        Field("agreement_status", origin="agreement.status"),
        Field("partner_id", "bigint", origin="agreement.partner_id"),
        Field("partner_name", origin="partner.name"),
        Field("partner_type", origin="partner.partner_type"),
        Field("vendor_number", origin="partner.vendor_number"),
        Field("rating", origin="partner.rating"),
    ),
)


def view(
    spark: SparkSession, source: SourceLike, mart: Mart, columns: Sequence[str] = ()
) -> DataFrame:
    """Return a mart's key and the given columns or roles, or the full mart if none are given."""
    return flatten(
        mart.narrowed(*columns) if columns else mart, open_source(spark, source)
    )


def _root_column_names(mart: Mart) -> list[str]:
    return [field.name for field in mart.fields_of(None)]


def mart_partner(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the partners of every tenant that has a partner table."""
    return view(spark, source, PARTNER_MART)


def mart_agreement(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each agreement with its partner, signer and partner manager details."""
    return view(spark, source, AGREEMENT_MART)


def mart_intervention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each intervention with both signatories, one row per org/partner focal point pair."""
    return view(spark, source, INTERVENTION_MART)


def intervention_with_partner(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each intervention with its agreement and that agreement's partner."""
    return view(spark, source, INTERVENTION_WITH_PARTNER)


def partner_directory(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each partner's warehouse key, name and vendor number."""
    return view(spark, source, PARTNER_MART, ["name", "vendor_number"])


def partner_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each partner's flags. Flagged partners are never filtered out."""
    return view(
        spark,
        source,
        PARTNER_MART,
        ["vision_synced", "blocked", "hidden", "deleted_flag"],
    )


def agreement_terms(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each agreement's root columns, without any lookups."""
    return view(spark, source, AGREEMENT_MART, _root_column_names(AGREEMENT_MART))


def agreement_partners(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each agreement with its partner's type and name."""
    return view(spark, source, AGREEMENT_MART, ["partner_id", "partner"])


def agreement_signers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each agreement with its signer from the shared user table."""
    return view(spark, source, AGREEMENT_MART, ["signed_by_id", "signed_by"])


def agreement_managers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each agreement with the partner staff member who manages it."""
    return view(
        spark, source, AGREEMENT_MART, ["partner_manager_id", "partner_manager"]
    )


def agreement_parties(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each agreement's ten lookup columns, prefixed by role."""
    return view(
        spark, source, AGREEMENT_MART, [join.role for join in AGREEMENT_MART.lookups]
    )


def agreements_lacking_details(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return flattened agreements where at least one of the three lookups has only null columns."""
    all_null_conditions = [
        f"coalesce({', '.join(field.name for field in AGREEMENT_MART.fields_of(join.role))}) IS NULL"
        for join in AGREEMENT_MART.lookups
    ]
    return mart_agreement(spark, source).filter(" OR ".join(all_null_conditions))


def intervention_terms(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each intervention's 23 root columns, selected by name regardless of source order."""
    return view(spark, source, INTERVENTION_MART, _root_column_names(INTERVENTION_MART))


def intervention_metadata(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each intervention's metadata as JSON text, using JSON ``null`` when it is missing."""
    return view(spark, source, INTERVENTION_MART, ["metadata"])


def intervention_org_signatories(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each intervention with its org signatory from the shared user table."""
    return view(spark, source, INTERVENTION_MART, ["org_signatory_id", "org_signatory"])


def intervention_partner_signatories(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Return each intervention with the partner staff member who signed it."""
    signatory_id_column = "partner_authorized_officer_signatory_id"
    return view(
        spark, source, INTERVENTION_MART, [signatory_id_column, "partner_signatory"]
    )


def intervention_org_focal_points(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per intervention and org focal point, with nulls if there are none."""
    return view(spark, source, INTERVENTION_MART, ["org_focal_point"])


def intervention_partner_focal_points(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Return one row per intervention and partner focal point, with nulls if there are none."""
    return view(spark, source, INTERVENTION_MART, ["partner_focal_point"])


def intervention_focal_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per intervention and org/partner focal point pair."""
    return view(
        spark, source, INTERVENTION_MART, ["org_focal_point", "partner_focal_point"]
    )


def intervention_emails(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the emails for each intervention's four roles: two from users and two from staff."""
    email_columns = [
        field.name
        for field in INTERVENTION_MART.fields
        if field.source_column == "email"
    ]
    return view(spark, source, INTERVENTION_MART, email_columns)
