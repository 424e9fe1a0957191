"""Daily agreement extracts to load into the warehouse, with dates and timestamps as strings.

A *run* is a tenant's lines for one ``run_date``: a snapshot of its agreements on that day. Lines
can arrive late or be duplicated, and a retried run resends an id with a higher ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.names import names_where
from martloom.functions.temporal import parse_date, parse_instant
from martloom.operators.frames import latest_per_key
from martloom.schema import TENANT, Field, Table
from martloom.sources.base import conform_to_schema
from martloom.sources.parquet import read_parquet
from martloom.sources.tables import AGREEMENT

_PARSERS = {"timestamp": parse_instant, "date": parse_date}

TEMPORAL_FIELDS = tuple(field for field in AGREEMENT.fields if field.type in _PARSERS)

EXTRACT = Table(
    "agreement_extract",
    (
        Field("line_id", "bigint"),
        Field(TENANT),
        Field("run_date", "date"),
        Field("received_at", "timestamp"),
        *(
            Field(f.name) if f in TEMPORAL_FIELDS else f
            for f in AGREEMENT.without(TENANT).fields
        ),
    ),
)


def extracts_path(folder: str) -> str:
    return f"{folder}/{EXTRACT.name}.parquet"


def read_extracts(spark: SparkSession, extracts: str | DataFrame) -> DataFrame:
    """Read all raw extract lines from a folder or a DataFrame."""
    if not isinstance(extracts, DataFrame):
        extracts = read_parquet(spark, extracts_path(extracts))
    return conform_to_schema(extracts, EXTRACT)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line for each tenant, run and agreement."""
    return latest_per_key(
        lines.filter("id IS NOT NULL"), [TENANT, "run_date", "id"], ["line_id"]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse dates and timestamps for use by ``with_parsed_temporals`` and ``get_invalid_lines``.

    Adds ``bad_columns``: the sorted names of the columns that fail to parse, plus ``id`` if it is null.
    """
    parse_exprs = [f"{_PARSERS[f.type](f.name)} AS _{f.name}" for f in TEMPORAL_FIELDS]
    error_conditions = {
        f.name: f"{f.name} IS NOT NULL AND _{f.name} IS NULL" for f in TEMPORAL_FIELDS
    }
    error_conditions["id"] = "id IS NULL"
    return lines.selectExpr("*", *parse_exprs).selectExpr(
        "*", f"{names_where(error_conditions)} AS bad_columns"
    )


def with_parsed_temporals(validated_df: DataFrame) -> DataFrame:
    """Return the lines with parsed dates and timestamps, null if invalid. Raw strings move to ``<name>_text``."""
    renames = {field.name: f"{field.name}_text" for field in TEMPORAL_FIELDS}
    renames |= {f"_{field.name}": field.name for field in TEMPORAL_FIELDS}
    return validated_df.toDF(
        *(renames.get(name, name) for name in validated_df.columns)
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the distinct lines with non-empty ``bad_columns``, keeping their raw values."""
    return (
        validated_df.filter("size(bad_columns) > 0")
        .selectExpr(*EXTRACT.columns, "bad_columns")
        .distinct()
    )
