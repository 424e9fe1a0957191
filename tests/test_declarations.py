"""Check that a declaration is enough to define a new mart and that invalid declarations fail fast."""

from dataclasses import replace

import pytest

from martloom.errors import DeclarationError
from martloom.plans.marts import AGREEMENT_MART, INTERVENTION_MART
from martloom.plans.spec import Lookup
from martloom.plans.views import INTERVENTION_WITH_PARTNER
from martloom.plans.weights import weighted_findings
from martloom.schema import Field, Json
from martloom.sources import open_source
from martloom.sources.tables import USER
from tests.support.rows import run_sql_definition, values


def test_audits_follow_chained_lookups(spark, awkward):
    def report_last_field(df, fields):
        return df.selectExpr("*", f"string({fields[-1].name}) AS finding").filter(
            "finding IS NOT NULL"
        )

    findings_df = weighted_findings(
        INTERVENTION_WITH_PARTNER, open_source(spark, awkward), report_last_field
    )
    ratings = [
        row["rating"]
        for row in run_sql_definition(awkward, "intervention_with_partner")
    ]
    assert values(findings_df.filter("role = 'partner'"), "finding") == sorted(
        (r,) for r in ratings if r
    )


def test_narrowed_mart_prunes_unused_joins():
    narrowed_mart = INTERVENTION_MART.narrowed("title", "org_focal_point_email")
    assert narrowed_mart.columns == [
        "schema_name",
        "intervention_id",
        "title",
        "org_focal_point_email",
    ]
    assert [table.name for table in narrowed_mart.joined_tables] == [
        "user",
        "org_focal",
    ]
    chained_mart = INTERVENTION_WITH_PARTNER.narrowed("partner_name")
    assert [lookup.role for lookup in chained_mart.lookups] == ["agreement", "partner"]


@pytest.mark.parametrize(
    ("extra", "message"),
    [
        (Field("status"), "declares a column twice"),
        (Field("colour"), "unknown columns: colour"),
        (Field("shade", origin="partner.shade"), "unknown columns: partner.shade"),
        (
            Field("checks", json=Json.VALUE, origin="partner.hact_values"),
            "only the root's columns",
        ),
        (Lookup("partner", USER, via="signed_by_id"), "role partner twice"),
        (Lookup("owner", USER, via="owner_id"), "unknown columns: owner_id"),
    ],
)
def test_invalid_declarations_are_rejected(extra, message):
    attribute = "fields" if isinstance(extra, Field) else "lookups"
    with pytest.raises(DeclarationError, match=message):
        replace(
            AGREEMENT_MART, **{attribute: (*getattr(AGREEMENT_MART, attribute), extra)}
        )


def test_invalid_identifier_is_rejected():
    with pytest.raises(DeclarationError):
        Field("a; b")
