"""Dry-run previews of how a load would transform source values and affect stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.json_standard import canonical_json
from martloom.functions.json_text import json_string, coalesce_json_null
from martloom.functions.limits import truncate_padding, overflows, too_long
from martloom.functions.names import names_where
from martloom.functions.temporal import instant_text
from martloom.operators.validation import get_valid_rows, stored_value
from martloom.plans.flatten import flatten_validated, select_root_columns
from martloom.plans.marts import AGREEMENT_MART, INTERVENTION_MART, PARTNER_MART
from martloom.plans.spec import Mart
from martloom.schema import TENANT
from martloom.sinks import WarehouseLike, read_stored_rows
from martloom.sources import SourceLike, open_source
from martloom.sources.extracts import (
    TEMPORAL_FIELDS,
    validate_lines,
    with_parsed_temporals,
)
from martloom.sources.tables import AGREEMENT, CATALOG


def _read_root_rows(spark: SparkSession, source: SourceLike, mart: Mart) -> DataFrame:
    return select_root_columns(
        mart, open_source(spark, source, CATALOG, mart.root).owned(mart.root)
    )


def _preview_normalized_json(
    spark: SparkSession, source: SourceLike, mart: Mart
) -> DataFrame:
    (field,) = (field for field in mart.fields if field.json)
    over_limit = (
        too_long("json_text", field.max_length) if field.max_length else "false"
    )
    return (
        _read_root_rows(spark, source, mart)
        .withColumn("json_text", canonical_json(coalesce_json_null(field.name)))
        .selectExpr(
            *mart.key,
            "json_text",
            "length(json_text) AS json_length",
            f"""CASE WHEN {field.name} IS NULL THEN 'missing' WHEN json_text IS NULL THEN 'malformed'
                WHEN {over_limit} THEN 'too_long' ELSE 'ok' END AS state""",
        )
    )


def partner_json_text(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each partner's assurance JSON exactly as it is serialized in the warehouse.

    ``state`` is ok, missing (stored as ``null``), malformed (no text is produced) or too_long.
    """
    return _preview_normalized_json(spark, source, PARTNER_MART)


def intervention_json_text(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each intervention's metadata as canonical JSON, for warehouses that store it as text."""
    return _preview_normalized_json(spark, source, INTERVENTION_MART)


def json_text_column_encode(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Encode each intervention's metadata as a JSON string, for sources that store it as plain text."""
    return (
        _read_root_rows(spark, source, INTERVENTION_MART)
        .selectExpr(*INTERVENTION_MART.key, f"{json_string('metadata')} AS encoded")
        .selectExpr("*", "length(encoded) AS encoded_length")
    )


def partner_stored_text(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Preview partner text columns as stored. Oversized values are nulled and flagged in ``too_long``."""
    limits = {
        field.name: field.max_length
        for field in PARTNER_MART.without(TENANT).fields
        if field.max_length and not field.json
    }
    over_limit = {name: too_long(name, limit) for name, limit in limits.items()}
    return _read_root_rows(spark, source, PARTNER_MART).selectExpr(
        *PARTNER_MART.key,
        *(
            f"IF({over_limit[name]}, NULL, {truncate_padding(name, limit)}) AS {name}"
            for name, limit in limits.items()
        ),
        f"{names_where(over_limit)} AS too_long",
    )


def partner_stored_amounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Round partner cash amounts to cents. Out-of-range values are nulled and flagged in ``overflow``."""
    amount_fields = [field for field in PARTNER_MART.fields if field.is_amount]
    return _read_root_rows(spark, source, PARTNER_MART).selectExpr(
        *PARTNER_MART.key,
        *(f"{stored_value(field)} AS {field.name}" for field in amount_fields),
        f"{names_where({f.name: overflows(f.name, f.type) for f in amount_fields})} AS overflow",
    )


def agreement_times_in_transit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Round-trip each agreement's dates and timestamps, returning the serialized and parsed values."""
    text_exprs = {
        field.name: (
            instant_text(field.name)
            if field.type == "timestamp"
            else f"string({field.name})"
        )
        for field in TEMPORAL_FIELDS
    }
    agreements = open_source(spark, source, CATALOG, AGREEMENT).owned(AGREEMENT)
    serialized = agreements.selectExpr(
        TENANT, "id", *(f"{expr} AS {name}" for name, expr in text_exprs.items())
    )
    return (
        with_parsed_temporals(validate_lines(serialized))
        .drop("bad_columns")
        .withColumnRenamed("id", "agreement_id")
    )


def agreements_kept_by_load(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Return the stored agreements that a load would retain because their tenant is not eligible.

    The warehouse defaults to the dump in the source directory.
    """
    eligible_tenants = open_source(spark, source).owners(AGREEMENT_MART.root)
    return read_stored_rows(spark, warehouse or source, AGREEMENT_MART).filter(
        ~F.col(TENANT).isin(eligible_tenants)
    )


def agreements_after_load(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Preview the agreement table after a load: the retained rows plus the valid incoming rows."""
    opened_source = open_source(spark, source)
    incoming_df = get_valid_rows(
        flatten_validated(AGREEMENT_MART, opened_source), AGREEMENT_MART.fields
    )
    return agreements_kept_by_load(
        spark, opened_source, warehouse or source
    ).unionByName(incoming_df)
