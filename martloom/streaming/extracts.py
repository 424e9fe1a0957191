"""Streaming jobs that load and monitor the daily extracts as their lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.temporal import utc_day
from martloom.operators.frames import count_by_key, latest_per_key, pin, summarise
from martloom.operators.joins import skew_join
from martloom.operators.tenants import collect_tenant_names
from martloom.schema import TENANT, Field, Table, fields
from martloom.sinks.batch_log import BatchLog, build_range_filter
from martloom.sources.base import Source
from martloom.sources.extracts import EXTRACT, deduplicate_lines
from martloom.streaming.job import StreamJob

_RUN_KEY = [TENANT, "run_date"]
_AGREEMENT_KEY = [TENANT, "id"]


class _ExtractStream(StreamJob):
    inputs = {EXTRACT: f"{EXTRACT.name}.parquet"}

    def _stored_before(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows stored before this batch for the agreements in ``lines``."""
        keys = lines.selectExpr(*_AGREEMENT_KEY)
        candidates = self.stored.read(
            collect_tenant_names(keys), build_range_filter(keys, "id"), batch_id
        )
        return skew_join(candidates, keys.distinct(), _AGREEMENT_KEY, "semi")


class NewestRunStream(_ExtractStream):
    """Stores only the agreements from each tenant's latest run.

    The latest run date is tracked separately from the rows. Otherwise a run with no agreements
    would not be recorded, and a late-arriving line from an older run could repopulate the tenant.
    """

    table = Table("agreement_newest_run", EXTRACT.fields, keyed_by="id")

    def apply(self, batch: Source, batch_id: int) -> None:
        incoming = batch.read(EXTRACT)
        run_log = BatchLog(
            self.state / "runs", f"{TENANT} string, run_date date", sorted_by=TENANT
        )
        previous_runs = run_log.read(batch_id).selectExpr("*", "run_date AS before")
        all_runs = previous_runs.unionByName(
            incoming.selectExpr(*_RUN_KEY), allowMissingColumns=True
        )
        latest_runs = pin(
            summarise(
                all_runs, [TENANT], run_date="max(run_date)", before="max(before)"
            ),
            broadcast=True,
        )
        run_log.add(
            latest_runs.filter("NOT before <=> run_date").selectExpr(*_RUN_KEY),
            batch_id,
        )

        lines = incoming.filter("id IS NOT NULL").join(latest_runs, _RUN_KEY, "semi")
        existing = self._stored_before(lines, batch_id).join(
            latest_runs, _RUN_KEY, "semi"
        )
        outdated = self.stored.read(
            collect_tenant_names(latest_runs.filter("before < run_date")),
            batches=batch_id,
        )
        self.stored.amend(
            deduplicate_lines(existing.unionByName(lines)), batch_id, removed=outdated
        )


class LastKnownStream(_ExtractStream):
    """Upserts the latest line for every agreement ever extracted, retaining those since deleted.

    ``run_dates`` lists the runs that contained the agreement. It is a set, so updates are idempotent.
    """

    table = Table(
        "agreement_last_known",
        (*EXTRACT.fields, Field("run_dates", "array<date>")),
        keyed_by="id",
    )

    def apply(self, batch: Source, batch_id: int) -> None:
        lines = batch.read(EXTRACT).filter("id IS NOT NULL")
        order_by = ["run_date", "line_id"]
        incoming = latest_per_key(
            lines, _AGREEMENT_KEY, order_by, run_dates="collect_set(run_date)"
        )
        versions = self._stored_before(lines, batch_id).unionByName(incoming)
        run_dates_expr = "sort_array(array_distinct(flatten(collect_list(run_dates))))"
        self.stored.amend(
            latest_per_key(
                versions, _AGREEMENT_KEY, order_by, run_dates=run_dates_expr
            ),
            batch_id,
        )


class DeliveryMonitor(_ExtractStream):
    """Maintains exact counts of deliveries, duplicates, retries and late lines per tenant and run.

    Line IDs are stored in a log with only the required columns. Each batch looks up its lines in
    that log and adds the resulting deltas to the stored counts.
    """

    _counts = (
        "deliveries",
        "distinct_lines",
        "null_id_lines",
        "late_lines",
        "agreements",
        "resent_lines",
    )
    table = Table(
        "extract_delivery",
        (
            Field(TENANT),
            Field("run_date", "date"),
            *fields("bigint", *_counts),
            *fields("timestamp", "first_received", "last_received"),
        ),
        keyed_by="run_date",
    )

    def apply(self, batch: Source, batch_id: int) -> None:
        # Duplicate lines and lines for the same agreement share a subject key, so one lookup finds both.
        line_key = [*_RUN_KEY, "line_id", "id", "received_at", "subject"]
        incoming = batch.read(EXTRACT).selectExpr(
            *line_key[:-1], "coalesce(id, line_id) AS subject"
        )
        log = BatchLog(
            self.state / "lines", incoming.schema.toDDL(), sorted_by="subject"
        )
        lookup_keys = incoming.selectExpr(*_RUN_KEY, "subject")
        candidates = log.read(batch_id).filter(
            build_range_filter(lookup_keys, "subject")
        )
        existing = skew_join(
            candidates, lookup_keys.distinct(), lookup_keys.columns, "semi"
        )
        line_counts = count_by_key(line_key, before=existing, now=incoming)
        deltas = summarise(
            line_counts.selectExpr("*", "before = 0 AS new"),
            [*_RUN_KEY, "id"],
            deliveries="sum(now)",
            distinct_lines="count_if(new)",
            null_id_lines="count_if(new AND id IS NULL)",
            late_lines=f"count_if(new AND {utc_day('received_at')} > run_date)",
            agreements="bigint(every(new AND id IS NOT NULL))",
            resent_lines="count_if(new AND id IS NOT NULL) - bigint(every(new AND id IS NOT NULL))",
            first_received="min(received_at)",
            last_received="max(received_at)",
        )
        stored = skew_join(
            self.stored.read(batches=batch_id),
            incoming.selectExpr(*_RUN_KEY).distinct(),
            _RUN_KEY,
            "semi",
        )
        totals = summarise(
            stored.unionByName(deltas.drop("id")),
            _RUN_KEY,
            **{name: f"sum({name})" for name in self._counts},
            first_received="min(first_received)",
            last_received="max(last_received)",
        )
        self.stored.amend(totals, batch_id)
        log.add(incoming, batch_id)


def stream_tenant_replace(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available extract lines and return the agreements from each tenant's latest run."""
    return NewestRunStream(spark, landing, warehouse).catch_up()


def stream_agreement_upsert(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert all available extract lines and return the latest line for each agreement.

    ``first_run`` is the earliest run that contained the agreement, and ``runs_seen`` counts those runs.
    """
    df = LastKnownStream(spark, landing, warehouse).catch_up()
    return df.selectExpr(
        *EXTRACT.columns,
        "array_min(run_dates) AS first_run",
        "bigint(size(run_dates)) AS runs_seen",
    )


def stream_delivery_monitor(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available extract lines and return delivery metrics per tenant and run."""
    return DeliveryMonitor(spark, landing, warehouse).catch_up()
