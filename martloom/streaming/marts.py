"""Streaming jobs that flatten rows into marts incrementally instead of in a daily batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.frames import cached, union_with_label
from martloom.operators.joins import skew_join
from martloom.operators.tenants import filter_tenants
from martloom.operators.validation import IS_VALID, get_valid_rows, get_rejected_rows
from martloom.plans.flatten import flatten, flatten_validated
from martloom.plans.marts import AGREEMENT_MART, INTERVENTION_MART
from martloom.schema import TENANT, Field, Table, fields
from martloom.sinks.batch_log import BatchLog, build_range_filter
from martloom.sources.base import DataFrameSource, Source
from martloom.sources.parquet import dataset_name
from martloom.sources.tables import AGREEMENT, INTERVENTION, ORG_FOCAL, PARTNER_FOCAL
from martloom.streaming.job import StreamJob

# The intervention columns used by the focal point table.
_INTERVENTION_HEADER = Table(
    INTERVENTION.name,
    (Field(TENANT), Field("id", "bigint"), *fields("string", "number", "status")),
)

INTERVENTION_FOCAL = replace(
    INTERVENTION_MART,
    name="intervention_focal",
    root=_INTERVENTION_HEADER,
    lookups=(),
    fields=(
        Field(TENANT, required=True),
        Field("intervention_id", "bigint", required=True, origin="id"),
        *fields("string", "number", "status"),
        Field("user_id", "bigint", origin="org_focal_point.id"),
        Field("org_focal_point_email", origin="org_focal_point.email"),
        Field("partnerstaffmember_id", "bigint", origin="partner_focal_point.id"),
        Field("partner_focal_point_email", origin="partner_focal_point.email"),
    ),
)


class AgreementStream(StreamJob):
    """Flattens and validates incoming agreements. Invalid rows go to the rejects without failing the stream."""

    table = AGREEMENT_MART
    inputs = {AGREEMENT: dataset_name(AGREEMENT)}

    def apply(self, batch: Source, batch_id: int) -> None:
        source = self.static_tables()
        mart = AGREEMENT_MART
        roots = filter_tenants(batch.read(AGREEMENT), source.owners(AGREEMENT))
        with cached(
            flatten_validated(mart, source, roots), *mart.key, IS_VALID
        ) as validated:
            self.warehouse.rejects.write(
                mart.name,
                get_rejected_rows(validated, mart.fields),
                f"batch-{batch_id}",
            )
            self.stored.amend(get_valid_rows(validated, mart.fields), batch_id)


class InterventionFocalStream(StreamJob):
    """Incrementally joins interventions to their focal points from three independent inputs.

    A link may arrive long before or after its intervention, so all input is stored in a log with
    only the required columns. Each batch recomputes only the affected interventions and replaces
    their existing rows, including any placeholder row for a join side that had no links.
    """

    table = INTERVENTION_FOCAL
    inputs = {
        table: dataset_name(table) for table in (INTERVENTION, ORG_FOCAL, PARTNER_FOCAL)
    }

    def apply(self, batch: Source, batch_id: int) -> None:
        mart = INTERVENTION_FOCAL
        static_source = self.static_tables()
        incoming = _union_inputs(batch)
        log = BatchLog(
            self.state / "arrivals", incoming.schema.toDDL(), sorted_by=mart.id_column
        )
        log.add(incoming, batch_id)
        affected_keys = filter_tenants(
            incoming, static_source.owners(INTERVENTION)
        ).selectExpr(*mart.key)
        candidates = log.read(batch_id + 1).filter(
            build_range_filter(affected_keys, mart.id_column)
        )
        with cached(
            skew_join(candidates, affected_keys.distinct(), mart.key, "semi"),
            "table_name",
        ) as history:
            column_renames = {INTERVENTION.name: {"intervention_id": "id"}}
            column_renames |= {
                bridge.links.name: {"person_id": bridge.via} for bridge in mart.bridges
            }
            frames = {
                name: history.filter(f"table_name = '{name}'").withColumnsRenamed(
                    columns
                )
                for name, columns in column_renames.items()
            }
            self.stored.amend(
                flatten(mart, DataFrameSource(self.spark, frames, static_source)),
                batch_id,
            )


def _union_inputs(batch: Source) -> DataFrame:
    """Union interventions and links into a common schema, tagging each row with its ``table_name``."""
    header_cols = ["number", "status"]
    null_cols = ["string(NULL) AS number", "string(NULL) AS status"]
    headers = batch.read(INTERVENTION).selectExpr(
        TENANT, "id AS intervention_id", "bigint(NULL) AS person_id", *header_cols
    )
    frames = {INTERVENTION.name: headers}
    for bridge in INTERVENTION_FOCAL.bridges:
        frames[bridge.links.name] = batch.read(bridge.links).selectExpr(
            TENANT, "intervention_id", f"{bridge.via} AS person_id", *null_cols
        )
    return union_with_label("table_name", frames).filter("intervention_id IS NOT NULL")


def stream_agreement_load(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Load all available agreements and return the warehouse's agreement table."""
    return AgreementStream(spark, landing, warehouse).catch_up()


def stream_intervention_focal(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available interventions and focal point links and return the joined table."""
    return InterventionFocalStream(spark, landing, warehouse).catch_up()
