"""Tests for file-based sources and sinks: dumps, exports, snapshots, samples and backfills."""

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martloom.errors import ConfigurationError, MissingColumnsError, SourceChangedError
from martloom.jobs.extracts import agreement_backfill_as_of, extract_typed
from martloom.jobs.sample import closed_sample
from martloom.jobs.snapshot import (
    SNAPSHOT_TABLES,
    live_source_snapshot,
    source_manifest,
    take_snapshot,
)
from martloom.plans.views import mart_agreement, mart_intervention
from martloom.schema import TENANT, Table
from martloom.sinks.csv_export import export_csv, read_csv_export
from martloom.sinks.files import PartitionedOutput, RejectStore
from martloom.sources import open_source
from martloom.sources.parquet import ParquetSource
from martloom.sources.tables import AGREEMENT, PARTNER, STAFF, USER
from martloom.sources.tenant_folders import read_tenant_folders
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.rows import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    read_rows,
    values,
    write_rows,
    write_source,
)

DUMPED_STAFF = STAFF.without(TENANT)


def make_staff_row(tenant: str, staff_id: int = 1, **columns) -> dict:
    return {TENANT: tenant, "id": staff_id, **columns}


def test_tenant_partition_values_are_read_as_strings(spark, tmp_path):
    df = make_df(spark, STAFF, [make_staff_row("007"), make_staff_row("7")])
    df.write.parquet(str(tmp_path / "src_staff.parquet"), partitionBy=TENANT)
    assert_same_rows(open_source(spark, str(tmp_path)).read(STAFF), df)


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    timestamp = datetime(2020, 9, 27, 2, 50, 0, 1, tzinfo=timezone.utc)
    path = tmp_path / "src_agreement.parquet"
    write_rows(path, AGREEMENT, [{TENANT: "a", "id": 1}])
    arrow_table = pq.read_table(path).drop_columns("created")
    pq.write_table(
        arrow_table.append_column(
            "created", pa.array([timestamp.replace(tzinfo=None)])
        ),
        path,
    )
    assert values(open_source(spark, str(tmp_path)).read(AGREEMENT), "created") == [
        (timestamp,)
    ]


def test_tenant_folders_are_read_by_column_name(spark, tmp_path):
    hidden_names = ["_archive", ".dot", "_a=b", "_[*]"]
    root = tmp_path / "the dumps"
    tenants = sorted(["007", "7", "o'k", "a b+c", "50%", "名🌱", *hidden_names])
    write_rows(root / "_temporary" / "unfinished.parquet", DUMPED_STAFF, [{"id": 1}])
    drifted_table = Table("staff", (*DUMPED_STAFF.fields[::-1], PARTNER.fields[-1]))
    for index, tenant in enumerate(tenants):
        table = drifted_table if index % 2 else DUMPED_STAFF
        write_rows(
            root / tenant / "day 1" / "rows.parquet",
            table,
            [{"id": 1, "title": tenant}],
        )
    (root / "without rows").mkdir()
    df = read_tenant_folders(spark, str(root), STAFF)
    assert_same_rows(
        df,
        make_df(
            spark, STAFF, [make_staff_row(tenant, title=tenant) for tenant in tenants]
        ),
    )


def test_missing_column_in_one_file_raises_error_naming_tenant_and_column(
    spark, tmp_path
):
    for name in ("whole/1", "drifted/1"):
        write_rows(tmp_path / f"{name}.parquet", DUMPED_STAFF, [{"id": 1}])
    write_rows(
        tmp_path / "drifted/2.parquet", DUMPED_STAFF.without("email"), [{"id": 2}]
    )
    with pytest.raises(MissingColumnsError, match="tenant 'drifted' lacks email$"):
        read_tenant_folders(spark, str(tmp_path), STAFF)


def test_full_source_can_be_read_from_dumps(spark, tmp_path):
    agreement = {"id": 1, "partner_id": 2, "signed_by_id": 3}
    for tenant in ("a", "_b"):
        write_rows(
            tmp_path / f"agreement/{tenant}/1.parquet",
            AGREEMENT.without(TENANT),
            [agreement],
        )
    write_rows(
        tmp_path / "partner/a/1.parquet",
        PARTNER.without(TENANT),
        [{"id": 2, "name": "of a"}],
    )
    write_rows(
        tmp_path / "user/public/1.parquet", USER, [{"id": 3, "last_name": "shared"}]
    )
    for empty_dir in ("staff/a", "agreement/c"):
        (tmp_path / empty_dir).mkdir(parents=True)
    df = mart_agreement(spark, f"dumps:{tmp_path}")
    assert values(df, TENANT, "partner_name", "signed_by_last_name") == [
        ("_b", None, "shared"),
        ("a", "of a", "shared"),
    ]
    assert open_source(spark, f"dumps:{tmp_path}").owners(AGREEMENT) == {"a", "_b", "c"}


def test_csv_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    export_csv(
        make_df(spark, STAFF, [make_staff_row("gone"), make_staff_row("007", 99)]),
        STAFF,
        tmp_path,
    )
    texts = [*EDGE_CASE_TEXTS, "﻿mark", "\x00", '"', '\\"', "\r", "x" * 50_000]
    df = make_df(
        spark,
        STAFF,
        [
            make_staff_row(tenant, title=t, phone=t)
            for t in texts
            for tenant in ("007", "7")
        ],
    )
    export_csv(df, STAFF, tmp_path)
    assert_same_rows(read_csv_export(spark, STAFF, tmp_path), df)
    for tenant in ("007", "7"):
        (path,) = (tmp_path / "csv" / "staff" / f"tenant={tenant}").glob("*.csv")
        assert path.read_text(encoding="utf-8").startswith(
            f"{','.join(STAFF.columns)}\n{tenant},"
        )


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "part").mkdir()
    (tmp_path / "part" / "mine.txt").write_text("keep")
    with pytest.raises(ConfigurationError, match="not an output"):
        PartitionedOutput(spark, tmp_path).write("part", spark.range(1))
    with pytest.raises(ConfigurationError, match="name of a folder"):
        PartitionedOutput(spark, tmp_path / "new").write("../part", spark.range(1))
    assert (tmp_path / "part" / "mine.txt").exists()


def test_run_id_supports_special_characters(spark, tmp_path):
    reject_store = RejectStore(spark, tmp_path)
    run_id = "daily 2020-01-06T02:00:00+00:00/../1"
    reject_store.write("numbers", spark.range(1), run_id)
    assert values(reject_store.read("numbers"), "run_id") == [(run_id,)]


def test_rejected_extract_lines_keep_their_original_text(spark, tmp_path, awkward):
    extract_typed(spark, awkward, str(tmp_path))
    rejected_ids = {
        row["line_id"]
        for row in run_sql_definition(awkward, "extract_typed")
        if not row["accepted"]
    }
    lines_by_id = {
        row["line_id"]: row for row in read_rows(awkward, "agreement_extract")
    }
    rejects_df = (
        RejectStore(spark, tmp_path)
        .read("agreement_extract")
        .drop("bad_columns", "run_id")
    )
    assert_same_rows(rejects_df, [lines_by_id[line_id] for line_id in rejected_ids])


def test_backfill_overwrites_only_its_date_partition(spark, tmp_path, awkward):
    days = [date(2020, 2, 25), date(2020, 2, 28), date(2020, 2, 28), date(2001, 1, 1)]
    output = str(tmp_path)
    counts = {
        day: agreement_backfill_as_of(spark, awkward, day, output=output).count()
        for day in days
    }
    stored_counts_df = (
        spark.read.parquet(str(tmp_path / "agreement_snapshot"))
        .groupBy("as_of")
        .count()
    )
    assert counts.pop(days[-1]) == 0
    assert dict(values(stored_counts_df, "as_of", "count")) == counts
    assert not spark.read.parquet(
        str(tmp_path / "agreement_snapshot_rejects")
    ).isEmpty()


def test_sampled_interventions_flatten_as_in_the_full_source(spark, tmp_path, awkward):
    sampled_df = closed_sample(spark, awkward, str(tmp_path), every=3).filter(
        "table_name = 'intervention'"
    )
    keys_df = sampled_df.selectExpr(TENANT, "id AS intervention_id")
    expected_df = mart_intervention(spark, awkward).join(
        keys_df, keys_df.columns, "semi"
    )
    assert_same_rows(mart_intervention(spark, str(tmp_path)), expected_df)
    with pytest.raises(ConfigurationError, match="empty folder"):
        closed_sample(spark, awkward, str(tmp_path))


def test_snapshot_matches_source(spark, tmp_path, awkward):
    manifest_df = live_source_snapshot(spark, awkward, str(tmp_path))
    assert_same_rows(manifest_df, source_manifest(spark, awkward))
    (snapshot_dir,) = tmp_path.iterdir()
    for table in SNAPSHOT_TABLES:
        assert_same_rows(
            open_source(spark, str(snapshot_dir)).read(table),
            read_rows(awkward, f"src_{table.name}"),
        )


def test_manifest_checksum_differs_when_tenant_rows_differ(spark, tmp_path):
    variants = [
        [{"title": "x"}],
        [{"phone": "x"}],
        [{"title": "x"}] * 2,
        [{"title": "y"}] * 2,
    ]
    manifests = [
        source_manifest(
            spark,
            write_source(
                tmp_path / str(n),
                [],
                staff=[make_staff_row("a", **row) for row in rows],
            ),
        )
        for n, rows in enumerate(variants)
    ]
    assert len(
        {values(manifest_df, "checksum")[0] for manifest_df in manifests}
    ) == len(variants)


def make_concurrently_edited_source(
    source_dir: Path, edits: int
) -> type[ParquetSource]:
    """Return a source class that rewrites staff and users with a new id after the first ``edits`` staff scans."""
    versions = iter(range(2, 2 + edits))

    class ConcurrentlyEditedSource(ParquetSource):
        def _scan(self, table):
            df = super()._scan(table)
            if table == STAFF and (version := next(versions, None)):
                for edited_table in (STAFF, USER):
                    write_rows(
                        source_dir / "_next",
                        edited_table,
                        [make_staff_row("a", version)] * version,
                    )
                    (source_dir / "_next").replace(
                        source_dir / f"src_{edited_table.name}.parquet"
                    )
            return df

    write_source(source_dir, ["a"], staff=[make_staff_row("a")], user=[{"id": 1}])
    return ConcurrentlyEditedSource


def test_snapshot_retries_after_concurrent_edit(spark, tmp_path):
    source = make_concurrently_edited_source(tmp_path / "live", edits=2)(
        spark, str(tmp_path / "live")
    )
    snapshot = open_source(spark, take_snapshot(spark, source, tmp_path / "snapshots"))
    assert (
        values(snapshot.read(STAFF), "id")
        == values(snapshot.read(USER), "id")
        == [(3,)] * 3
    )
    assert len(list((tmp_path / "snapshots").iterdir())) == 1


def test_snapshot_fails_when_source_changes_on_every_attempt(spark, tmp_path):
    source = make_concurrently_edited_source(tmp_path / "live", edits=2)(
        spark, str(tmp_path / "live")
    )
    with pytest.raises(SourceChangedError):
        take_snapshot(spark, source, tmp_path / "snapshots", attempts=2)
    assert not list(tmp_path.glob("snapshots/*"))
