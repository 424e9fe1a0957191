"""Validate rows against field constraints and split them into valid and rejected rows.

Apply ``encode_json`` first, ideally before any join fans out the rows, then ``validate_rows``,
then ``get_valid_rows`` and ``get_rejected_rows`` on the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.json_standard import canonical_json
from martloom.functions.json_text import (
    json_string,
    coalesce_json_null,
    with_malformed_flag,
)
from martloom.functions.limits import (
    truncate_padding,
    overflows,
    round_to_decimal,
    too_long,
)
from martloom.schema import TASK, Field, Json

IS_VALID = "_fits"


def malformed_flag_column(field: Field) -> str:
    """Return the name of the column in which ``encode_json`` flags the field as malformed JSON."""
    return f"_{field.name}_malformed"


def encode_json(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Serialise each JSON field for storage. Malformed JSON is flagged and left unchanged."""
    for field in fields:
        name = field.name
        flag_column = malformed_flag_column(field)
        input_sql = coalesce_json_null(name)
        if field.json is Json.TEXT:
            df = df.withColumns(
                {name: F.expr(json_string(name)), flag_column: F.lit(False)}
            )
        elif field.json is Json.VALUE:
            df = with_malformed_flag(df, name, flag_column).withColumn(
                name, F.expr(input_sql)
            )
        elif field.json is Json.STANDARD:
            encoded_columns = {
                name: F.expr(f"coalesce(_json, {name})"),
                flag_column: F.expr("_json IS NULL"),
            }
            df = (
                df.withColumn("_json", canonical_json(input_sql))
                .withColumns(encoded_columns)
                .drop("_json")
            )
    return df


def _get_validation_rules(field: Field) -> dict[str, str]:
    """Map each of the field's rejection reasons to its SQL condition, most severe first."""
    rules = {}
    if field.required:
        rules["missing"] = f"{field.name} IS NULL"
    if field.json:
        rules["malformed_json"] = malformed_flag_column(field)
    if field.max_length is not None:
        rules["too_long"] = too_long(field.name, field.max_length)
    if field.is_amount:
        rules["overflow"] = overflows(field.name, field.type)
    return rules


def has_violation(fields: Sequence[Field]) -> str:
    """Return a SQL predicate that is true for a row with an invalid value, and false or null otherwise."""
    return (
        " OR ".join(
            rule for field in fields for rule in _get_validation_rules(field).values()
        )
        or "false"
    )


def violations(fields: Sequence[Field]) -> str:
    """Return SQL for an array with the ``column_name`` and ``reason`` of each invalid value."""
    violation_exprs = ["named_struct('column_name', '', 'reason', string(NULL))"]
    for field in filter(_get_validation_rules, fields):
        when_clauses = " ".join(
            f"WHEN {rule} THEN '{reason}'"
            for reason, rule in _get_validation_rules(field).items()
        )
        violation_exprs.append(
            f"named_struct('column_name', '{field.name}', 'reason', CASE {when_clauses} END)"
        )
    return f"filter(array({', '.join(violation_exprs)}), verdict -> verdict.reason IS NOT NULL)"


def stored_value(field: Field) -> str:
    """Return SQL that normalises a valid value for storage, truncating excess padding and rounding amounts."""
    if field.max_length is not None:
        return truncate_padding(field.name, field.max_length)
    return round_to_decimal(field.name, field.type) if field.is_amount else field.name


def validate_rows(
    df: DataFrame, fields: Sequence[Field], validity_column: str = IS_VALID
) -> DataFrame:
    """Add a boolean validity column. Rejection reasons are computed later, for rejected rows only."""
    return df.selectExpr(
        "*", f"({has_violation(fields)}) IS NOT TRUE AS {validity_column}"
    )


def get_valid_rows(validated_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the valid rows, normalised for storage. The ``TASK`` column is preserved if present."""
    task_columns = [TASK] if TASK in validated_df.columns else []
    return validated_df.filter(IS_VALID).selectExpr(
        *(f"{stored_value(f)} AS {f.name}" for f in fields), *task_columns
    )


def get_rejected_rows(validated_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rejected rows, untruncated, once per invalid value with its ``column_name`` and ``reason``."""
    flag_columns = [malformed_flag_column(field) for field in fields if field.json]
    return (
        validated_df.filter(f"NOT {IS_VALID}")
        .selectExpr("*", f"inline({violations(fields)})")
        .drop(IS_VALID, *flag_columns)
    )
