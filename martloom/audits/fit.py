"""Audits of source values against the warehouse's column constraints.

Fan-out rows are counted using weights and are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.limits import round_to_decimal, too_long
from martloom.operators.frames import (
    union_with_label,
    literal_frame,
    coalesce_zero,
    summarise,
)
from martloom.operators.validation import encode_json, has_violation, violations
from martloom.plans.marts import CASH_TYPE, DAILY_MARTS, PARTNER_MART
from martloom.plans.weights import ROOT_ROLE, Inspection, weighted_findings
from martloom.schema import SHARED_SCHEMA, TENANT, Field
from martloom.sources import SourceLike, open_source
from martloom.sources.tables import CATALOG, DATA_TABLES, PARTNER


def _inspect_marts(
    spark: SparkSession, source: SourceLike, inspect: Inspection
) -> DataFrame:
    source = open_source(spark, source, CATALOG, *DATA_TABLES)
    findings_by_mart = {
        mart.name: weighted_findings(mart, source, inspect).withColumnRenamed(
            mart.id_column, "entity_id"
        )
        for mart in DAILY_MARTS
    }
    return union_with_label("mart", findings_by_mart)


def _find_invalid_values(spark: SparkSession, source: SourceLike) -> DataFrame:
    def find_violations(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
        invalid_df = encode_json(df, fields).filter(has_violation(fields))
        return invalid_df.selectExpr("*", f"{violations(fields)} AS finding")

    return _inspect_marts(spark, source, find_violations).selectExpr(
        "*", "inline_outer(finding)"
    )


def load_rejects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the values the daily loads would reject, by entity and column, for tenants to fix.

    ``reason`` is too_long, overflow or malformed_json. ``fresh_rows`` is the number of the
    entity's rows rejected because of that column.
    """
    group_columns = ["mart", TENANT, "entity_id", "column_name", "reason"]
    return summarise(
        _find_invalid_values(spark, source), group_columns, fresh_rows="sum(weight)"
    )


def reject_causes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Trace rejected rows to their source values so fixes can be prioritised by impact.

    One overlong name of a frequently referenced person can cause thousands of rejects across marts.
    Returns the value's table, tenant, row and column, the number of affected ``entities``, and its
    ``occurrences`` in the rows a load would build, counted once for each role in which it appears.
    """
    lineage_rows = [
        (
            mart.name,
            field.name,
            mart.table_of(field).name,
            field.source_column,
            mart.table_of(field).shared,
        )
        for mart in DAILY_MARTS
        for field in mart.fields
    ]
    schema = "mart string, column_name string, table_name string, source_column string, shared boolean"
    # Safe to broadcast: one row per declared column, regardless of table size.
    lineage_df = F.broadcast(literal_frame(spark, lineage_rows, schema))
    causes_df = (
        _find_invalid_values(spark, source)
        .join(lineage_df, ["mart", "column_name"])
        .selectExpr(
            "table_name",
            f"IF(shared, '{SHARED_SCHEMA}', {TENANT}) AS {TENANT}",
            "source_id",
            "source_column",
            "reason",
            f"struct(mart, {TENANT}, entity_id) AS entity",
            "weight",
        )
    )
    group_columns = ["table_name", TENANT, "source_id", "source_column", "reason"]
    return summarise(
        causes_df,
        group_columns,
        entities="count(DISTINCT entity)",
        occurrences="sum(weight)",
    )


def column_fit_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile source lengths for each length-limited, non-JSON text column to see which to widen.

    ``cut_rows`` exceed the limit only by trailing spaces and still load; ``too_long_rows`` are rejected.
    """

    def get_bounded_fields(fields: Sequence[Field]) -> list[Field]:
        return [field for field in fields if field.max_length and not field.json]

    def measure_lengths(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
        """Encode each value as its length, negated if too long, to avoid shuffling text."""
        exprs = [
            f"length({f.name}) * IF({too_long(f.name, f.max_length)}, -1, 1)"
            for f in get_bounded_fields(fields)
        ]
        return df.selectExpr("*", f"array({', '.join(exprs)}) AS finding")

    join_keys = ["mart", "role", "place"]
    lengths_df = _inspect_marts(spark, source, measure_lengths).selectExpr(
        "*", "posexplode_outer(finding) AS (place, size)"
    )
    column_limits = [
        (mart.name, role or ROOT_ROLE, position, field.name, field.max_length)
        for mart in DAILY_MARTS
        for role in dict.fromkeys(field.role for field in mart.fields)
        for position, field in enumerate(get_bounded_fields(mart.fields_of(role)))
    ]
    schema = "mart string, role string, place int, column_name string, max_length int"
    profile_df = summarise(
        literal_frame(spark, column_limits, schema).join(
            summarise(lengths_df, [*join_keys, "size"], n="sum(weight)"),
            join_keys,
            "left",
        ),
        ["mart", "column_name", "max_length"],
        longest="max(abs(size))",
        filled_rows="sum(IF(size IS NULL, 0, n))",
        cut_rows="sum(n) FILTER (WHERE size > max_length)",
        too_long_rows="sum(n) FILTER (WHERE size < 0)",
    )
    # The tenant column is never null, so a mart's highest non-null count equals its row count.
    null_rows_sql = (
        "max(filled_rows) OVER (PARTITION BY mart) - filled_rows AS null_rows"
    )
    return profile_df.selectExpr(
        "mart",
        "column_name",
        "max_length",
        "longest",
        null_rows_sql,
        *coalesce_zero("cut_rows", "too_long_rows"),
    )


def cash_control_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute exact totals of each tenant's two cash columns, before and after rounding to cents.

    Amounts that overflow the warehouse type are counted separately and excluded from both totals.
    """
    partners_df = open_source(spark, source, CATALOG, PARTNER).owned(PARTNER)
    amount_columns = [field.name for field in PARTNER_MART.fields if field.is_amount]
    amounts_df = partners_df.unpivot(TENANT, amount_columns, "column_name", "amount")
    return summarise(
        amounts_df.selectExpr("*", f"{round_to_decimal('amount', CASH_TYPE)} AS cents"),
        [TENANT, "column_name"],
        null_rows="count(*) - count(amount)",
        overflow_rows="count(amount) - count(cents)",
        storable_rows="count(cents)",
        rounded_rows="count_if(cents != amount)",
        source_total="CAST(sum(IF(cents IS NULL, 0, amount)) AS decimal(38,3))",
        stored_total="CAST(sum(coalesce(cents, 0)) AS decimal(38,2))",
    )
