"""Tests for warehouse table constraints and recovery from interrupted writes."""

import pytest

from martloom.errors import WarehouseError
from martloom.operators.frames import literal_frame
from martloom.schema import TENANT, Field, Table, text
from martloom.sinks import batch_log, stored_table
from martloom.sinks.stored_table import StoredTable
from martloom.sinks.warehouse import Warehouse
from tests.support.rows import values

NOTES = Table(
    "notes",
    (
        text(TENANT, 300, required=True),
        Field("id", "bigint", required=True),
        text("body", 5),
    ),
    keyed_by="id",
)


@pytest.fixture
def notes(spark):
    return lambda *rows: literal_frame(spark, rows, NOTES.schema)


def read_notes(table: StoredTable) -> list[tuple]:
    return values(table.read(), *NOTES.columns)


def upsert(table: StoredTable, df) -> None:
    table.upsert(df, keys=df.select(NOTES.key))


def list_parquet_files(warehouse_dir, pattern: str) -> set:
    return set((warehouse_dir / "notes").glob(f"{pattern}/*.parquet"))


def test_append_resolves_columns_by_name(spark, tmp_path, notes):
    table = Warehouse(spark, tmp_path).create(NOTES)
    table.append(notes(("a", 1, "fits   ")).select("body", "id", TENANT))
    assert read_notes(table) == [("a", 1, "fits ")]
    assert set(table.describe()) == set(NOTES.fields)


@pytest.mark.parametrize(
    ("bad", "message"),
    [
        (("b", 2, "too long"), "EXCEED_LIMIT_LENGTH"),
        (("b", None, ""), "id must not be null"),
        ((None, 2, ""), "must not be null"),
    ],
)
def test_write_with_invalid_row_leaves_table_unchanged(
    spark, tmp_path, notes, bad, message
):
    table = Warehouse(spark, tmp_path).create(NOTES)
    table.append(notes(("a", 1, "old"), ("b", 1, "old")))
    df = notes(("a", 1, "new"), bad)
    for write in (
        lambda: table.replace_tenants(df, {"a": 1, "b": 1}),
        lambda: upsert(table, df),
    ):
        with pytest.raises(Exception, match=message):
            write()
        assert read_notes(Warehouse(spark, tmp_path).table(NOTES)) == [
            ("a", 1, "old"),
            ("b", 1, "old"),
        ]


def test_partitions_are_recovered_for_table_missing_from_catalog(
    spark, tmp_path, notes
):
    path_unsafe_tenants = ["\x01", "__HIVE_DEFAULT_PARTITION__", "n" * 260, "a\n"]
    tenants = [
        "",
        "007",
        "7",
        "A",
        "a",
        "a/b=%2F",
        "o'k ",
        "名🌱",
        *path_unsafe_tenants,
    ]
    rows = [(tenant, 1, "x") for tenant in sorted(tenants)]
    Warehouse(spark, tmp_path / "before").create(NOTES).append(notes(*rows))
    (tmp_path / "before").rename(tmp_path / "after")
    table = Warehouse(spark, tmp_path / "after").table(NOTES)
    assert read_notes(table) == rows
    table.delete_tenants(["", "7", "a", "a/b=%2F", "o'k", "absent"])
    assert table.tenants() == {"007", "A", "o'k ", "名🌱", *path_unsafe_tenants}


def test_create_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(WarehouseError, match="not a warehouse table"):
        Warehouse(spark, tmp_path).create(NOTES)
    assert (tmp_path / "notes" / "mine.txt").exists()


def test_opening_table_with_mismatched_schema_raises(spark, tmp_path):
    Warehouse(spark, tmp_path).create(NOTES)
    with pytest.raises(WarehouseError, match="other columns"):
        Warehouse(spark, tmp_path).table(NOTES.without("body"))


@pytest.mark.parametrize("moved", [0, 1, 2])
def test_interrupted_partition_swap_is_atomic_for_readers_and_completed_by_next_writer(
    spark, tmp_path, notes, stopping_in_the_swap, moved
):
    warehouse = Warehouse(spark, tmp_path)
    table = warehouse.create(NOTES)
    table.append(
        notes(*((tenant, 1, "old") for tenant in ("a", "b", "emptied", "kept")))
    )
    with stopping_in_the_swap(moved):
        table.replace_tenants(
            notes(("a", 2, "new"), ("b", 2, "new")), {"a": 1, "b": 1, "emptied": 0}
        )
    expected = [("a", 2, "new"), ("b", 2, "new"), ("kept", 1, "old")]
    for reader in (warehouse, Warehouse(spark, tmp_path)):
        assert values(reader.read(NOTES), "*") == expected
    table = Warehouse(spark, tmp_path).table(NOTES)
    assert read_notes(table) == expected and not list_parquet_files(
        tmp_path, "_stage/*"
    )

    table.replace_tenants(notes(("a", 3, "later")), {"a": 1, "b": 0, "kept": 0})
    assert read_notes(Warehouse(spark, tmp_path).table(NOTES)) == [("a", 3, "later")]


def test_upsert_rewrites_only_affected_tenant_partitions(spark, tmp_path, notes):
    table = Warehouse(spark, tmp_path).create(NOTES)
    table.append(notes(("a", 1, "old"), ("b", 1, "old"), ("b", 2, "old")))
    files_before = list_parquet_files(tmp_path, "tenant_key=a")
    upsert(table, notes(("b", 2, "new"), ("b", -1, "new")))
    assert files_before and files_before == list_parquet_files(tmp_path, "tenant_key=a")
    assert read_notes(table) == [
        ("a", 1, "old"),
        ("b", -1, "new"),
        ("b", 1, "old"),
        ("b", 2, "new"),
    ]


def test_amendments_leave_partitions_unchanged_until_compacted_by_another_writer(
    spark, tmp_path, notes
):
    table = Warehouse(spark, tmp_path).create(NOTES)
    table.append(
        notes(("a", 1, "old"), ("a", 2, "old"), ("a", 2, "old"), ("b", 1, "old"))
    )
    files_before = list_parquet_files(tmp_path, "tenant_key=*")
    table.amend(notes(("a", 2, "first"), ("c", 1, "first")), 0)
    for _ in range(2):
        table.amend(
            notes(("a", 2, "new"), ("a", 2, "new")),
            1,
            removed=notes(("a", 2, None), ("b", 1, None)),
        )
    expected = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("c", 1, "first")]
    assert values(Warehouse(spark, tmp_path).read(NOTES), "*") == expected
    assert list_parquet_files(tmp_path, "tenant_key=*") == files_before

    table = Warehouse(spark, tmp_path).table(NOTES)
    assert values(spark.table(table.name), *NOTES.columns) == expected
    table.delete_tenants(["a"])
    assert read_notes(table) == expected[-1:]


def test_merging_and_compacting_amendments_preserves_rows(
    spark, tmp_path, notes, monkeypatch
):
    for module in (batch_log, stored_table):
        monkeypatch.setattr(module, "FAN_IN", 2)
    table = Warehouse(spark, tmp_path).create(NOTES)
    expected = {}
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5]:
        table.fold_if_due(batch_id)
        table.amend(notes(("a", batch_id % 3, str(batch_id))), batch_id)
        expected[batch_id % 3] = str(batch_id)
        assert read_notes(table) == [("a", *row) for row in expected.items()]
    assert (
        list_parquet_files(tmp_path, "tenant_key=a")
        and len(list((tmp_path / "notes/_amendments").iterdir())) == 3
    )
