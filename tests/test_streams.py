"""Streams produce the same tables regardless of arrival order, batching and restarts."""

import os
import random
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martloom.errors import WarehouseError
from martloom.schema import TENANT, Field, Table
from martloom.sinks.batch_log import BatchLog, build_range_filter
from martloom.sinks.warehouse import Warehouse
from martloom.sources.extracts import EXTRACT
from martloom.sources.tables import AGREEMENT, INTERVENTION, ORG_FOCAL, PARTNER_FOCAL
from martloom.streaming import job
from martloom.streaming.extracts import (
    DeliveryMonitor,
    LastKnownStream,
    NewestRunStream,
    stream_agreement_upsert,
)
from martloom.streaming.marts import AgreementStream, InterventionFocalStream
from martloom.streaming.sync import WarehouseSync
from tests.support import by_hand
from tests.support.rows import (
    arrow_table,
    assert_same_rows,
    run_sql_definition,
    values,
    write_rows,
    write_source,
)

NUM_BATCHES = 3
STREAMS = [
    AgreementStream,
    InterventionFocalStream,
    NewestRunStream,
    LastKnownStream,
    DeliveryMonitor,
]
FOCAL_TABLES = ["src_intervention", "src_org_focal", "src_partner_focal"]


def write_landing_batch(
    dataset: str, landing_dir: Path, tables: list[str], batch_index: int
) -> None:
    """Write one deterministic random split of each table to the landing directory."""
    for name in tables:
        rows = pq.read_table(f"{dataset}/{name}.parquet")
        indices = random.Random(name).sample(range(rows.num_rows), rows.num_rows)
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(indices[batch_index::NUM_BATCHES]),
            landing_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize(
    ("stream", "tables", "definition"),
    [
        (AgreementStream, ["src_agreement"], "fitting_agreements"),
        (InterventionFocalStream, FOCAL_TABLES, "intervention_focal"),
        (NewestRunStream, ["agreement_extract"], "newest_run"),
        (LastKnownStream, ["agreement_extract"], "last_known_agreements"),
        (DeliveryMonitor, ["agreement_extract"], "extract_deliveries"),
    ],
)
def test_out_of_order_and_replayed_batches_match_sql_definition(
    spark, tmp_path, awkward, stream, tables, definition
):
    class FailBeforeCheckpointStream(stream):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise InterruptedError("stopped on purpose")

    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(awkward, landing_dir, tables, batch_index)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                FailBeforeCheckpointStream(
                    spark, str(landing_dir), warehouse_dir, awkward
                ).catch_up()
        else:
            result_df = stream(
                spark, str(landing_dir), warehouse_dir, awkward
            ).catch_up()
    if stream is LastKnownStream:
        result_df = stream_agreement_upsert(spark, str(landing_dir), warehouse_dir)
    assert_same_rows(result_df, run_sql_definition(awkward, definition))
    if stream is AgreementStream:
        expected_reject_count = sum(
            len(errors)
            for _, errors in by_hand.expected_mart_rows(awkward, "agreement")
        )
        assert (
            Warehouse(spark, warehouse_dir).rejects.read("agreement").count()
            == expected_reject_count
        )


def test_late_focal_link_replaces_null_padded_row(spark, tmp_path):
    source_dir = write_source(tmp_path / "source", ["a"])
    key = {"schema_name": "a", "id": 1, "intervention_id": 1}

    def ingest_row(table, **columns) -> list[tuple]:
        write_rows(
            tmp_path / f"src_{table.name}.parquet" / "only.parquet",
            table,
            [key | columns],
        )
        result_df = InterventionFocalStream(
            spark, str(tmp_path), str(tmp_path / "warehouse"), source_dir
        ).catch_up()
        return values(result_df, "user_id", "partnerstaffmember_id")

    for table in (INTERVENTION, ORG_FOCAL, PARTNER_FOCAL):
        (tmp_path / f"src_{table.name}.parquet").mkdir()
    assert ingest_row(ORG_FOCAL, user_id=5) == []
    assert ingest_row(INTERVENTION) == [(5, None)]
    assert ingest_row(PARTNER_FOCAL, partnerstaffmember_id=8) == [(5, 8)]


def test_late_older_run_does_not_repopulate_emptied_tenant(spark, tmp_path):
    def ingest_line(
        line_id: int, run_day: int, agreement_id: int | None
    ) -> list[tuple]:
        run = {"schema_name": "a", "run_date": date(2020, 1, run_day)}
        line = run | {"line_id": line_id, "id": agreement_id}
        write_rows(
            tmp_path / "agreement_extract.parquet" / f"{line_id}.parquet",
            EXTRACT,
            [line],
        )
        stream = NewestRunStream(spark, str(tmp_path), str(tmp_path / "warehouse"))
        return values(stream.catch_up(), "line_id")

    assert ingest_line(5, run_day=1, agreement_id=1) == [(5,)]
    assert ingest_line(4, run_day=1, agreement_id=1) == [(5,)]
    assert ingest_line(6, run_day=3, agreement_id=None) == []
    assert ingest_line(7, run_day=2, agreement_id=1) == []


def write_landing_ids(
    landing_dir: Path,
    stream,
    file_stem: str,
    ids: list[int],
    without: str | None = None,
) -> None:
    """Write a file to each stream input with one row per ID for each of two tenants."""
    for table, folder in stream.inputs.items():
        rows = arrow_table(
            table,
            [{"schema_name": tenant, "run_date": date(2020, 1, 1)} for tenant in "ab"],
        )
        rows = rows.take([0] * len(ids) + [1] * len(ids))
        for column in {"id", "line_id", "intervention_id"}.intersection(table.columns):
            rows = rows.set_column(
                table.columns.index(column), column, pa.array(ids * 2)
            )
        (landing_dir / folder).mkdir(exist_ok=True)
        pq.write_table(
            rows.select(table.without(without).columns),
            landing_dir / folder / f"{file_stem}.parquet",
        )


@pytest.mark.parametrize("stream", STREAMS)
def test_batch_writes_incrementally_and_writes_nothing_on_missing_column(
    spark, tmp_path, stream
):
    source_dir = write_source(tmp_path / "source", ["a", "b"])
    warehouse_dir = tmp_path / "warehouse"

    def run_and_list_files() -> set[Path]:
        stream(spark, str(tmp_path), str(warehouse_dir), source_dir).catch_up()
        return set(warehouse_dir.rglob("*.parquet"))

    write_landing_ids(tmp_path, stream, "history", list(range(1, 5001)))
    old_files = run_and_list_files()
    write_landing_ids(tmp_path, stream, "again", [2500])
    all_files = run_and_list_files()
    assert (
        old_files < all_files
        and sum(pq.read_metadata(path).num_rows for path in all_files - old_files) < 30
    )

    write_landing_ids(tmp_path, stream, "drifted", [1], without="status")
    with pytest.raises(StreamingQueryException, match="drifted.parquet lacks status"):
        run_and_list_files()
    assert set(warehouse_dir.rglob("*.parquet")) == all_files


def test_parquet_footer_is_read_only_when_a_column_is_all_null(
    spark, tmp_path, monkeypatch
):
    class NoteStream(job.StreamJob):
        table = Table(
            "note",
            (Field(TENANT), Field("id", "bigint"), Field("remark")),
            keyed_by="id",
        )
        inputs = {table: "notes"}

        def apply(self, batch, batch_id):
            self.stored.amend(batch.read(self.table), batch_id)

    def ingest_note(note_id: int, **columns: pa.Array) -> list:
        pq.write_table(
            pa.table({TENANT: ["a"], "id": [note_id], **columns}),
            tmp_path / f"notes/{note_id}.parquet",
        )
        return values(
            NoteStream(spark, str(tmp_path), str(tmp_path / "warehouse")).catch_up(),
            "id",
            "remark",
        )

    (tmp_path / "notes").mkdir()
    monkeypatch.setattr(
        job, "column_names", column_names_spy := Mock(wraps=job.column_names)
    )
    assert ingest_note(1, remark=pa.array(["seen"])) == [(1, "seen")]
    column_names_spy.assert_not_called()
    assert ingest_note(2, remark=pa.nulls(1, pa.string())) == [(1, "seen"), (2, None)]
    column_names_spy.assert_called_once()
    with pytest.raises(StreamingQueryException, match="3.parquet lacks remark"):
        ingest_note(3)


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_id_range_filter_skips_most_history_rows(spark, tmp_path, size):
    def count_scanned_rows(df) -> int:
        assert len(df.collect()) == 2
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    table = Warehouse(spark, tmp_path).create(
        replace(ORG_FOCAL, keyed_by="intervention_id")
    )
    history_df = (
        spark.range(size)
        .selectExpr("'a'", f"id * 7919 % {size}", "id")
        .toDF(*ORG_FOCAL.columns)
    )
    log = BatchLog(table.folder / "_log", ORG_FOCAL.schema, sorted_by="intervention_id")
    log.add(history_df, 0)
    table.replace_tenants(history_df, ["a"])
    range_filter = build_range_filter(
        history_df.filter(f"intervention_id IN (5, {size - 5})"), "intervention_id"
    )
    for df in (log.read(1).filter(range_filter), table.read(["a"], range_filter)):
        # Expect at most one Parquet page per file for each of the two IDs.
        assert count_scanned_rows(df) <= min(2000 * len(df.inputFiles()), size / 10)


def test_different_streams_cannot_share_a_target_table(spark, tmp_path):
    AgreementStream(spark, "anywhere", str(tmp_path))
    with pytest.raises(WarehouseError, match="kept by the stream of src_agreement"):
        WarehouseSync(spark, "anywhere", str(tmp_path))


def test_updated_agreement_is_upserted_regardless_of_file_mtime(spark, tmp_path):
    source_dir = write_source(tmp_path / "source", ["a"])
    for status, year in [("draft", 2024), ("signed", 2001)]:
        path = tmp_path / "src_agreement.parquet" / f"{status}.parquet"
        write_rows(path, AGREEMENT, [{"schema_name": "a", "id": 1, "status": status}])
        os.utime(path, (0, datetime(year, 1, 1, tzinfo=timezone.utc).timestamp()))
        result_df = AgreementStream(
            spark, str(tmp_path), str(tmp_path / "warehouse"), source_dir
        ).catch_up()
        assert values(result_df, "status") == [(status,)]


def test_running_stream_processes_new_files_one_per_batch(spark, tmp_path, awkward):
    write_landing_batch(awkward, tmp_path, [EXTRACT.name], 0)
    monitor = DeliveryMonitor(
        spark, str(tmp_path), str(tmp_path / "warehouse"), files_per_batch=1
    )
    query = monitor.start("1 second")
    try:
        for batch_index in range(1, NUM_BATCHES):
            write_landing_batch(
                awkward, tmp_path / "aside", [EXTRACT.name], batch_index
            )
            relative_path = f"{EXTRACT.name}.parquet/{batch_index}.parquet"
            (tmp_path / "aside" / relative_path).rename(tmp_path / relative_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        monitor.stored.read(), run_sql_definition(awkward, "extract_deliveries")
    )
