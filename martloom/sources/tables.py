"""Table schemas of the operational database. Ids are unique within a tenant; users are shared."""

from typing import NamedTuple

from martloom.schema import TENANT, Field, Table, fields

_TENANT = Field(TENANT)
_ID = Field("id", "bigint")
_AUDIT_TIMESTAMPS = fields("timestamp", "created", "modified")
_SIGNATURE_DATES = fields("date", "signed_by_org_date", "signed_by_partner_date")

# The database's table catalog. A tenant owns a table if it has a row here.
CATALOG = Table(
    "catalog", (_TENANT, Field("table_name"), Field("column_names", "array<string>"))
)

USER = Table("user", (_ID, *fields("string", "first_name", "last_name", "email")))

STAFF = Table(
    "staff",
    (
        _TENANT,
        _ID,
        *fields("string", "title", "first_name", "last_name", "email", "phone"),
    ),
)

PARTNER = Table(
    "partner",
    (
        _TENANT,
        _ID,
        *fields("string", "partner_type", "name", "short_name", "description"),
        *fields("string", "shared_with", "shared_partner"),
        *fields(
            "string", "street_address", "city", "postal_code", "country", "address"
        ),
        *fields("string", "email", "phone_number", "vendor_number"),
        Field("alternate_id", "bigint"),
        *fields("string", "alternate_name", "rating", "type_of_assessment"),
        *fields("date", "last_assessment_date", "core_values_assessment_date"),
        *fields("string", "core_values_assessment", "cso_type"),
        *fields("boolean", "vision_synced", "blocked", "hidden", "deleted_flag"),
        *fields("decimal(14,3)", "total_ct_cp", "total_ct_cy"),
        Field("hact_values"),
    ),
)

AGREEMENT = Table(
    "agreement",
    (
        _TENANT,
        _ID,
        *_AUDIT_TIMESTAMPS,
        *fields("date", "start_date", "end_date"),
        *fields("string", "agreement_type", "agreement_number", "attached_agreement"),
        *_SIGNATURE_DATES,
        *fields("bigint", "partner_id", "partner_manager_id", "signed_by_id"),
        Field("status"),
        Field("country_programme_id", "bigint"),
    ),
)

INTERVENTION = Table(
    "intervention",
    (
        _TENANT,
        _ID,
        *_AUDIT_TIMESTAMPS,
        *fields("string", "document_type", "number", "title", "status"),
        *fields("date", "start_date", "end_date"),
        *fields("date", "submission_date", "submission_date_prc", "review_date_prc"),
        Field("prc_review_document"),
        *_SIGNATURE_DATES,
        Field("population_focus"),
        Field("agreement_id", "bigint"),
        *fields(
            "bigint", "partner_authorized_officer_signatory_id", "org_signatory_id"
        ),
        Field("signed_pd_document"),
        Field("country_programme_id", "bigint"),
        Field("contingency_pd", "boolean"),
        Field("metadata"),
    ),
)

ORG_FOCAL = Table(
    "org_focal", (_TENANT, *fields("bigint", "intervention_id", "user_id"))
)

PARTNER_FOCAL = Table(
    "partner_focal",
    (_TENANT, *fields("bigint", "intervention_id", "partnerstaffmember_id")),
)

DATA_TABLES = (USER, STAFF, PARTNER, AGREEMENT, INTERVENTION, ORG_FOCAL, PARTNER_FOCAL)


class Reference(NamedTuple):
    """A foreign key to another table's id. Its value may be null or dangling."""

    table: Table
    column: str
    target: Table

    @property
    def name(self) -> str:
        return f"{self.table.name}.{self.column}"


# Foreign key dependencies, excluding those from focal links to their parent intervention.
REFERENCES = (
    Reference(AGREEMENT, "partner_id", PARTNER),
    Reference(AGREEMENT, "partner_manager_id", STAFF),
    Reference(AGREEMENT, "signed_by_id", USER),
    Reference(INTERVENTION, "agreement_id", AGREEMENT),
    Reference(INTERVENTION, "org_signatory_id", USER),
    Reference(INTERVENTION, "partner_authorized_officer_signatory_id", STAFF),
    Reference(ORG_FOCAL, "user_id", USER),
    Reference(PARTNER_FOCAL, "partnerstaffmember_id", STAFF),
)
