"""Warehouse table definitions. The numbers are maximum column lengths, in code points."""

from martloom.plans.spec import Bridge, Lookup, Mart
from martloom.schema import TENANT, Field, Json, fields, text
from martloom.sources.tables import (
    AGREEMENT,
    INTERVENTION,
    ORG_FOCAL,
    PARTNER,
    PARTNER_FOCAL,
    STAFF,
    USER,
)

CASH_TYPE = "decimal(12,2)"

# Contact fields stored for a person in any role, with their maximum lengths.
USER_FIELD_LENGTHS = {"first_name": 30, "last_name": 30, "email": 254}
STAFF_FIELD_LENGTHS = {
    "title": 64,
    "first_name": 64,
    "last_name": 64,
    "email": 128,
    "phone": 64,
}


def _key(id_column: str, tenant_length: int | None = 50) -> tuple[Field, Field]:
    return (
        text(TENANT, tenant_length, required=True),
        Field(id_column, "bigint", required=True, origin="id"),
    )


def _contact_fields(role: str, max_lengths: dict[str, int | None]) -> tuple[Field, ...]:
    return tuple(
        text(f"{role}_{name}", max_length, origin=f"{role}.{name}")
        for name, max_length in max_lengths.items()
    )


PARTNER_MART = Mart(
    name="partner",
    root=PARTNER,
    fields=(
        *_key("partner_organization_id"),
        text("partner_type", 50),
        text("name", 255),
        text("short_name", 50),
        text("description", 255),
        text("shared_with", 255),
        text("shared_partner", 50),
        text("street_address", 500),
        text("city", 32),
        text("postal_code", 32),
        text("country", 32),
        text("address", 255),
        text("email", 255),
        text("phone_number", 32),
        text("vendor_number", 30),
        Field("alternate_id", "bigint"),
        text("alternate_name", 255),
        text("rating", 50),
        text("type_of_assessment", 50),
        *fields("date", "last_assessment_date", "core_values_assessment_date"),
        text("core_values_assessment", 1024),
        text("cso_type", 50),
        *fields("boolean", "vision_synced", "blocked", "hidden", "deleted_flag"),
        *fields(CASH_TYPE, "total_ct_cp", "total_ct_cy"),
        text("hact_values", 500, json=Json.STANDARD),
    ),
)

AGREEMENT_MART = Mart(
    name="agreement",
    root=AGREEMENT,
    lookups=(
        Lookup("partner", PARTNER, via="partner_id"),
        Lookup("signed_by", USER, via="signed_by_id"),
        Lookup("partner_manager", STAFF, via="partner_manager_id"),
    ),
    fields=(
        *_key("agreement_id"),
        *fields("timestamp", "created", "modified"),
        Field("partner_id", "bigint"),
        *_contact_fields("partner", {"partner_type": 50, "name": 255}),
        Field("country_programme_id", "bigint"),
        text("agreement_type", 10),
        text("agreement_number", 45),
        text("attached_agreement", 255),
        *fields("date", "start_date", "end_date"),
        Field("signed_by_id", "bigint"),
        Field("signed_by_org_date", "date"),
        *_contact_fields("signed_by", USER_FIELD_LENGTHS),
        Field("signed_by_partner_date", "date"),
        Field("partner_manager_id", "bigint"),
        *_contact_fields("partner_manager", STAFF_FIELD_LENGTHS),
        text("status", 32),
    ),
)

ORG_FOCAL_POINTS = Bridge(
    "org_focal_point", USER, links=ORG_FOCAL, root_key="intervention_id", via="user_id"
)
PARTNER_FOCAL_POINTS = Bridge(
    "partner_focal_point",
    STAFF,
    links=PARTNER_FOCAL,
    root_key="intervention_id",
    via="partnerstaffmember_id",
)

# An intervention's two focal point bridges, keyed by the names used in reports.
FOCAL_POINT_BRIDGES = {"org": ORG_FOCAL_POINTS, "partner": PARTNER_FOCAL_POINTS}

INTERVENTION_MART = Mart(
    name="intervention",
    root=INTERVENTION,
    lookups=(
        Lookup("org_signatory", USER, via="org_signatory_id"),
        Lookup(
            "partner_signatory", STAFF, via="partner_authorized_officer_signatory_id"
        ),
    ),
    bridges=(ORG_FOCAL_POINTS, PARTNER_FOCAL_POINTS),
    fields=(
        *_key("intervention_id"),
        *fields("timestamp", "created", "modified"),
        text("document_type", 255),
        text("number", 64),
        text("title", 256),
        text("status", 32),
        *fields("date", "start_date", "end_date"),
        *fields("date", "submission_date", "submission_date_prc", "review_date_prc"),
        text("prc_review_document", 1024),
        *fields("date", "signed_by_org_date", "signed_by_partner_date"),
        text("population_focus", 130),
        Field("agreement_id", "bigint"),
        *fields(
            "bigint", "partner_authorized_officer_signatory_id", "org_signatory_id"
        ),
        text("signed_pd_document", 1024),
        Field("country_programme_id", "bigint"),
        Field("contingency_pd", "boolean"),
        text("metadata", json=Json.VALUE),
        *_contact_fields("org_signatory", USER_FIELD_LENGTHS),
        *_contact_fields("partner_signatory", STAFF_FIELD_LENGTHS),
        *_contact_fields("org_focal_point", USER_FIELD_LENGTHS),
        *_contact_fields("partner_focal_point", STAFF_FIELD_LENGTHS),
    ),
)

# Partner staff and the interventions for which they are focal points. Loaded only on request.
STAFF_MART = Mart(
    name="staff",
    root=STAFF,
    bridges=(
        Bridge(
            "intervention",
            INTERVENTION,
            links=PARTNER_FOCAL,
            root_key="partnerstaffmember_id",
            via="intervention_id",
        ),
    ),
    fields=(
        *_key("staff_id", tenant_length=None),
        *fields("string", *STAFF_FIELD_LENGTHS),
        Field("intervention_id", "bigint", origin="intervention.id"),
        *_contact_fields("intervention", dict.fromkeys(["number", "title", "status"])),
    ),
)

DAILY_MARTS = (PARTNER_MART, AGREEMENT_MART, INTERVENTION_MART)

MARTS = {mart.name: mart for mart in (*DAILY_MARTS, STAFF_MART)}
