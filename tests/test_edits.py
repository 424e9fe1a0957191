"""Check the edit logs and the jobs that consume them against a sequential replay in plain Python."""

import hashlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from martloom.jobs import trials
from martloom.plans.marts import DAILY_MARTS, INTERVENTION_MART, MARTS
from martloom.sources.edits import EDIT_LOGS, source_as_of
from martloom.sources.tables import DATA_TABLES
from martloom.streaming.sync import WarehouseSync, stream_warehouse_sync
from tests.support import by_hand
from tests.support.rows import assert_same_rows, read_rows, values, write_source
from tests.test_streams import NUM_BATCHES, write_landing_batch

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PERSON_IDS = {"user": "user_id", "staff": "partnerstaffmember_id"}


def reference_source_as_of(
    source_dir: str, as_of: datetime | None = None
) -> dict[str, list[dict]]:
    tables = {}
    for table in DATA_TABLES:
        key_columns = [*table.scope, "id"] if "id" in table.columns else table.columns
        rows_by_key = defaultdict(list)
        for row in read_rows(source_dir, f"src_{table.name}"):
            rows_by_key[*map(row.get, key_columns)].append(row)
        log_name = table.name if table.name in by_hand.ID_COLUMNS else "people"
        raw_edits = read_rows(source_dir, f"edit_{log_name}")
        edits = {
            (row["committed_at"], row["edit_id"]): row
            for row in raw_edits
            if row["committed_at"]
        }
        for (committed_at, _), edit in sorted(edits.items()):
            if (
                edit.get("table_name", log_name) != table.name
                or as_of
                and committed_at > as_of
            ):
                continue
            if (
                table.name in PERSON_IDS
                and edit.setdefault("id", edit[PERSON_IDS[table.name]]) is None
            ):
                continue
            matching_rows = rows_by_key[*map(edit.get, key_columns)]
            if edit["removed"] or "id" in table.columns:
                matching_rows.clear()
            if not edit["removed"]:
                matching_rows.append({name: edit[name] for name in table.columns})
        tables[table.name] = [row for rows in rows_by_key.values() for row in rows]
    return tables


def checksum(mart: str, rows: list[dict]) -> int:
    def serialize(value) -> str:
        if isinstance(value, datetime):
            value = (value - EPOCH) // timedelta(microseconds=1)
        elif isinstance(value, date):
            value = (value - EPOCH.date()).days
        return (
            r"\N"
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    lines = (
        "|".join(
            serialize(row[name]) for name in MARTS[mart].without("metadata").columns
        )
        for row in rows
    )
    return sum(int(hashlib.md5(line.encode()).hexdigest()[:8], 16) for line in lines)


def group_by_key(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[*map(row.get, key_columns)].append(row)
    return groups


def expected_valid_rows(source_dir: str, mart: str) -> list[dict]:
    return [
        row
        for row, errors in by_hand.expected_mart_rows(source_dir, mart)
        if not errors
    ]


@pytest.fixture(scope="module")
def dump(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def final(dump, tmp_path_factory) -> str:
    """Write the source with all edits applied and return its path."""
    source_dir = tmp_path_factory.mktemp("final")
    return write_source(
        source_dir,
        [],
        catalog=read_rows(dump, "src_catalog"),
        **reference_source_as_of(dump),
    )


def test_source_as_of_midnight_matches_reference(spark, dump):
    midnight = datetime(2025, 6, 2, tzinfo=timezone.utc)
    source = source_as_of(spark, dump, midnight)
    expected = reference_source_as_of(dump, midnight)
    for table in DATA_TABLES:
        assert_same_rows(source.read(table), expected[table.name])


def test_sync_with_out_of_order_and_duplicate_edits_matches_full_load(
    spark, tmp_path, dump, final
):
    class FailBeforeCheckpointSync(WarehouseSync):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

    landing = tmp_path / "landing"
    warehouse = str(tmp_path / "warehouse")
    for batch_index in range(NUM_BATCHES):
        write_landing_batch(dump, landing, [log.name for log in EDIT_LOGS], batch_index)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                FailBeforeCheckpointSync(
                    spark, str(landing), warehouse, dump
                ).catch_up()
    WarehouseSync(spark, str(landing), warehouse, dump).catch_up()
    expected = [
        (mart.name, *key, len(rows), checksum(mart.name, rows))
        for mart in DAILY_MARTS
        for key, rows in group_by_key(
            expected_valid_rows(final, mart.name), *mart.key
        ).items()
    ]
    assert values(stream_warehouse_sync(spark, str(landing), warehouse), "*") == sorted(
        expected
    )


def test_upsert_replaces_only_interventions_with_changed_timestamp_or_links(
    spark, dump, final
):
    key_columns = INTERVENTION_MART.key
    diff_columns = [
        "modified",
        *(name for name in INTERVENTION_MART.columns if "focal_point" in name),
    ]
    target = group_by_key(
        (row | {"merge_no": 0} for row in read_rows(dump, "wh_intervention")),
        *key_columns,
    )
    for merge_no, source in enumerate([dump, final], start=1):
        incoming = group_by_key(
            expected_valid_rows(source, "intervention"), *key_columns
        )
        for key in group_by_key(
            (row for row, _ in by_hand.expected_mart_rows(source, "intervention")),
            *key_columns,
        ):
            old, new = (
                Counter(tuple(map(row.get, diff_columns)) for row in rows[key])
                for rows in (target, incoming)
            )
            if old != new:
                target[key] = [row | {"merge_no": merge_no} for row in incoming[key]]
    expected = [row for rows in target.values() for row in rows]
    assert {row["merge_no"] for row in expected} == {0, 1, 2}
    assert_same_rows(trials.intervention_incremental_upsert(spark, dump), expected)


def test_gated_refresh_reports_outcome_for_every_tenant(spark, awkward):
    dependencies = {
        "partner": [],
        "agreement": ["partner", "staff"],
        "intervention": ["org_focal", "partner_focal", "staff"],
    }
    expected = []
    for mart, required_tables in dependencies.items():
        source_tenants = by_hand.owners(awkward, mart)
        existing = group_by_key(read_rows(awkward, f"wh_{mart}"), "schema_name")
        incoming = group_by_key(expected_valid_rows(awkward, mart), "schema_name")
        for tenant in source_tenants.union(*existing):
            missing = [
                name
                for name in required_tables
                if tenant in source_tenants - by_hand.owners(awkward, name)
            ]
            outcome = (
                "held"
                if missing
                else "loaded" if tenant in source_tenants else "untouched"
            )
            after = (incoming if outcome == "loaded" else existing)[tenant,]
            expected.append(
                (
                    mart,
                    tenant,
                    outcome,
                    missing,
                    len(existing[tenant,]),
                    len(after),
                    checksum(mart, after),
                )
            )
    assert {row[2] for row in expected} == {"held", "loaded", "untouched"}
    assert values(trials.gated_refresh(spark, awkward), "*") == sorted(expected)
