"""Batch jobs over the archived daily extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.frames import cached, pin, summarise
from martloom.plans.flatten import select_root_columns, with_lookups
from martloom.plans.marts import AGREEMENT_MART
from martloom.schema import TENANT
from martloom.sinks.files import PartitionedOutput, RejectStore
from martloom.sources import SourceLike, open_source
from martloom.sources.extracts import (
    EXTRACT,
    TEMPORAL_FIELDS,
    validate_lines,
    get_invalid_lines,
    deduplicate_lines,
    read_extracts,
    with_parsed_temporals,
)
from martloom.storage import scratch_folder

DEFAULT_BACKFILL_DAY = date(2020, 2, 28)


def extract_typed(
    spark: SparkSession, extracts: str | DataFrame, rejects: str | None = None
) -> DataFrame:
    """Return the distinct extract lines with parsed dates and timestamps and their validation errors.

    Unparsable values become null and their column is listed in ``bad_columns``, as is a null id. Those
    lines have ``accepted`` set to false and are written with their raw values to
    ``<rejects>/agreement_extract``. ``rejects`` defaults to a new scratch directory.
    """
    validated_df = validate_lines(read_extracts(spark, extracts))
    RejectStore(spark, rejects or scratch_folder(spark)).write(
        EXTRACT.name, get_invalid_lines(validated_df)
    )
    columns = [
        "line_id",
        TENANT,
        "run_date",
        "id",
        *(field.name for field in TEMPORAL_FIELDS),
    ]
    return (
        with_parsed_temporals(validated_df)
        .selectExpr(*columns, "bad_columns", "size(bad_columns) = 0 AS accepted")
        .distinct()
    )


def agreement_backfill_as_of(
    spark: SparkSession,
    extracts: str | DataFrame,
    day: date = DEFAULT_BACKFILL_DAY,
    source: SourceLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill the flattened agreements as of ``day`` from each tenant's latest run on or before that date.

    Lookups use the current ``source``, which defaults to the extracts directory. An agreement
    whose latest line is invalid is excluded, with no fallback to an earlier line. The result
    overwrites ``<output>/agreement_snapshot/as_of=<day>``, and the rejected lines overwrite
    ``<output>/agreement_snapshot_rejects/as_of=<day>``.
    """
    source = open_source(spark, source or extracts, *AGREEMENT_MART.joined_tables)
    output = output or scratch_folder(spark)
    lines_df = read_extracts(spark, extracts).filter(
        f"run_date <= DATE '{day.isoformat()}'"
    )
    latest_runs_df = pin(
        summarise(lines_df, [TENANT], run_date="max(run_date)"), broadcast=True
    )
    lines_df = lines_df.join(latest_runs_df, [TENANT, "run_date"], "semi")
    with cached(
        validate_lines(
            deduplicate_lines(lines_df).unionByName(lines_df.filter("id IS NULL"))
        )
    ) as validated_df:
        PartitionedOutput(spark, f"{output}/agreement_snapshot_rejects").write(
            f"as_of={day}", get_invalid_lines(validated_df)
        )
        valid_df = with_parsed_temporals(validated_df.filter("size(bad_columns) = 0"))
        snapshot_df = with_lookups(
            AGREEMENT_MART,
            source,
            select_root_columns(AGREEMENT_MART, valid_df, "run_date"),
        )
        snapshot_df = snapshot_df.selectExpr(*AGREEMENT_MART.columns, "run_date")
        return PartitionedOutput(spark, f"{output}/agreement_snapshot").write(
            f"as_of={day}", snapshot_df
        )
