"""Change detection between consecutive daily extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.frames import pin, summarise
from martloom.schema import TENANT
from martloom.sources.extracts import deduplicate_lines, read_extracts
from martloom.sources.tables import AGREEMENT

# A change in any of these columns starts a new version of an agreement.
VERSIONED_COLUMNS = ("status", "partner_id", "partner_manager_id", "end_date")

# In both windows, each partition has at most one row per day.
_RUN_WINDOW = f"PARTITION BY {TENANT} ORDER BY run_date"
_AGREEMENT_WINDOW = f"PARTITION BY {TENANT}, id ORDER BY run_date"


def _get_tenant_runs(lines_df: DataFrame) -> DataFrame:
    """Return each tenant's runs with the previous and next run dates, skipping days with no extract."""
    run_dates_df = lines_df.selectExpr(TENANT, "run_date").distinct()
    return run_dates_df.selectExpr(
        "*",
        f"lag(run_date) OVER ({_RUN_WINDOW}) AS previous_run",
        f"lead(run_date) OVER ({_RUN_WINDOW}) AS next_run",
    )


def extract_daily_diff(spark: SparkSession, extracts: str | DataFrame) -> DataFrame:
    """Count the agreements each run added, removed and changed since the tenant's previous run.

    A run that removes most of a tenant's agreements is usually broken. This audit exposes it before
    it overwrites good data.
    """
    lines_df = read_extracts(spark, extracts)
    values_sql = f"struct({', '.join(AGREEMENT.without(TENANT, 'id').columns)})"
    comparison_df = deduplicate_lines(lines_df).selectExpr(
        TENANT,
        "run_date",
        f"lag(run_date) OVER ({_AGREEMENT_WINDOW}) AS last_seen",
        f"lag({values_sql}) OVER ({_AGREEMENT_WINDOW}) = {values_sql} AS same",
    )
    group_counts_df = summarise(comparison_df, comparison_df.columns, n="count(*)")
    run_counts_df = summarise(
        _get_tenant_runs(lines_df).join(group_counts_df, [TENANT, "run_date"], "left"),
        [TENANT, "run_date", "previous_run"],
        agreements="sum(coalesce(n, 0))",
        kept="sum(IF(last_seen = previous_run, n, 0))",
        unchanged="sum(IF(last_seen = previous_run AND same, n, 0))",
    )
    return run_counts_df.selectExpr(
        TENANT,
        "run_date",
        "previous_run",
        "agreements",
        "agreements - kept AS added",
        f"lag(agreements, 1, 0) OVER ({_RUN_WINDOW}) - kept AS removed",
        "kept - unchanged AS changed",
        "unchanged",
    )


def agreement_history(spark: SparkSession, extracts: str | DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each agreement's status, partner, manager and end date.

    A version is valid while the agreement appears unchanged in its tenant's consecutive runs.
    ``valid_to`` is exclusive: the first run in which the agreement was changed or removed.
    """
    lines_df = read_extracts(spark, extracts)
    lines_df = lines_df.selectExpr(
        "line_id", TENANT, "run_date", "id", *VERSIONED_COLUMNS
    )

    def is_unchanged_in(run_column: str, offset_function: str) -> str:
        """Build a SQL predicate: the adjacent row is from the given run and has the same versioned values."""
        values_sql = ", ".join(VERSIONED_COLUMNS)
        adjacent_row_sql = f"{offset_function}(struct(run_date, {values_sql})) OVER ({_AGREEMENT_WINDOW})"
        return f"{adjacent_row_sql} <=> struct({run_column} AS run_date, {values_sql})"

    return (
        deduplicate_lines(lines_df)
        .join(pin(_get_tenant_runs(lines_df), broadcast=True), [TENANT, "run_date"])
        .selectExpr(
            "*",
            f"NOT {is_unchanged_in('previous_run', 'lag')} AS opens",
            f"NOT {is_unchanged_in('next_run', 'lead')} AS closes",
            f"lead(run_date) OVER ({_AGREEMENT_WINDOW}) AS next_seen",
        )
        .selectExpr(
            "*",
            f"int(count_if(opens) OVER ({_AGREEMENT_WINDOW})) AS version_no",
            f"max(IF(opens, run_date, NULL)) OVER ({_AGREEMENT_WINDOW}) AS valid_from",
        )
        .filter("closes")
        .selectExpr(
            TENANT,
            "id AS agreement_id",
            "version_no",
            "valid_from",
            "next_run AS valid_to",
            """CASE WHEN next_seen = next_run THEN 'changed'
                WHEN next_run IS NOT NULL THEN 'removed' END AS closed_by""",
            *VERSIONED_COLUMNS,
        )
    )
