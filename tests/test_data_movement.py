"""Check that wide rows are shuffled once before join fan-out and never after. All personal data is synthetic."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from martloom.jobs.incremental import upsert_edited
from martloom.jobs.maintenance import copy_warehouse
from martloom.operators import matching, placement
from martloom.plans.flatten import flatten_validated, flatten_with_placement
from martloom.plans.marts import AGREEMENT_MART, INTERVENTION_MART
from martloom.schema import TASK, TENANT
from martloom.sinks.warehouse import Warehouse
from martloom.sources import open_source
from martloom.sources.edits import EDIT_LOGS
from martloom.sources.parquet import dump_path
from martloom.streaming.sync import WarehouseSync
from tests.support.rows import (
    assert_same_rows,
    make_df,
    values,
    write_rows,
    write_source,
)


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(shuffle.issuperset(columns) for shuffle in shuffles)


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    monkeypatch.setattr(matching, "FEW_KEYS_BYTES", -1)


@pytest.fixture
def staged(monkeypatch) -> list[list[set[str]]]:
    """Record the shuffles in each staging write used to overwrite tenants."""
    shuffles_per_write = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(self, path, *args, **options):
        if path.endswith("/_stage"):
            shuffles_per_write.append(get_shuffle_columns(self._df))
        original_write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    return shuffles_per_write


@pytest.fixture
def appended(monkeypatch) -> list[list[set[str]]]:
    """Record the shuffles in each append."""
    shuffles_per_write = []
    original_write = DataFrameWriter.insertInto

    def record_shuffles(self, *args, **options):
        shuffles_per_write.append(get_shuffle_columns(self._df))
        original_write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_shuffles)
    return shuffles_per_write


@pytest.fixture
def large_files(spark, monkeypatch):
    """Lower the thresholds so every table is inspected and read in several scans, with at most ten rows per task."""
    monkeypatch.setattr(placement, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(placement, "MAX_ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        matching, "SMALL_SCAN_BYTES", 20_000 // spark.sparkContext.defaultParallelism
    )


def write_sized_source(path, row_counts: dict[str, int], **tables: list[dict]) -> str:
    """Write the given number of agreements and interventions per tenant, with two focal points per intervention."""
    roots = [
        {TENANT: tenant, "id": n}
        for tenant, count in row_counts.items()
        for n in range(count)
    ]
    links = [
        {**root, "intervention_id": root["id"], "user_id": user_id}
        for root in roots
        for user_id in (1, 2)
    ]
    users = [{"id": 1, "email": "one"}, {"id": 2, "email": "two"}]
    default_tables = {
        "agreement": roots,
        "intervention": roots,
        "org_focal": links,
        "user": users,
    }
    return write_source(path, row_counts, **default_tables | tables)


def read_focal_points(warehouse: Warehouse) -> list[tuple]:
    return values(
        warehouse.read(INTERVENTION_MART), "intervention_id", "org_focal_point_email"
    )


@pytest.mark.parametrize("blocks", [1, 100])
def test_matches_rows_by_location_with_and_without_bitmap_broadcast(
    spark, tmp_path, monkeypatch, blocks
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_BLOCKS", blocks)
    spark.range(10_000, numPartitions=2).selectExpr(
        "id", "nullif(id % 7, 0) AS key"
    ).write.parquet(f"{tmp_path}/a b")
    df = matching.with_row_location(spark.read.parquet(f"{tmp_path}/a b"))
    keys_df = spark.sql("SELECT explode(array(3L, 3L, NULL, 99L)) AS key")
    for how, remainders in {"semi": {0, 3}, "anti": {1, 2, 4, 5, 6}}.items():
        assert values(matching.matching(df, keys_df, how), "id") == [
            (n,) for n in range(10_000) if n % 7 in remainders
        ]


@pytest.mark.parametrize("links", [3, 80])
def test_placement_preserves_results_with_duplicate_null_and_skewed_keys(
    spark, tmp_path, links
):
    roots = [
        {TENANT: "a", "id": key, "org_signatory_id": n % 3}
        for n, key in enumerate([1, 1, 2, None, None])
    ]
    focal = [
        {
            TENANT: tenant,
            "intervention_id": key,
            "user_id": n % 4 or None,
            "partnerstaffmember_id": n,
        }
        for tenant, key in [("a", 1), ("a", None), ("a", 9), ("b", 1)]
        for n in range(links)
    ]
    staff = [{TENANT: tenant, "id": 1, "email": tenant} for tenant in "aab"]
    path = write_sized_source(
        tmp_path,
        {"a": 0},
        intervention=roots,
        org_focal=focal,
        partner_focal=focal,
        staff=staff,
    )
    partitioned_df, _ = flatten_with_placement(
        INTERVENTION_MART, open_source(spark, path)
    )
    assert_same_rows(
        partitioned_df.drop(TASK),
        flatten_validated(INTERVENTION_MART, open_source(spark, path)),
    )
    assert (
        count_shuffles_with_columns(
            get_shuffle_columns(partitioned_df), "document_type"
        )
        == 1
    )


def test_synced_table_is_read_without_a_shuffle(spark, tmp_path):
    landing = write_sized_source(tmp_path / "landing", {"a": 3})
    edit = {
        "edit_id": 1,
        "committed_at": datetime(2025, 1, 1, tzinfo=timezone.utc),
        "removed": True,
        TENANT: "a",
    }
    edits = {
        "edit_intervention": [edit | {"id": 0}],
        "edit_people": [
            edit | {"table_name": "org_focal", "intervention_id": 1, "user_id": 1}
        ],
    }
    for log, name in EDIT_LOGS.items():
        write_rows(tmp_path / "landing" / name, log, edits.get(log.name, []))
    sync = WarehouseSync(spark, landing)
    sync.catch_up()
    assert read_focal_points(sync.warehouse) == [(1, "two"), (2, "one"), (2, "two")]
    assert not get_shuffle_columns(sync.warehouse.read(INTERVENTION_MART))


def test_read_opened_before_compaction_fails_instead_of_returning_duplicates(
    spark, tmp_path
):
    table = Warehouse(spark, tmp_path).create(AGREEMENT_MART)
    df = make_df(spark, AGREEMENT_MART, [{TENANT: "a", "agreement_id": 1}])
    table.append(df)
    table.amend(df, 0)
    stale_df = table.read()
    table.fold_amendments()
    assert table.read().count() == 1
    with pytest.raises(Exception, match="read it again"):
        stale_df.count()


def test_upsert_does_not_shuffle_retained_or_fanned_out_rows(
    spark, tmp_path, staged, monkeypatch
):
    monkeypatch.setattr(
        matching, "SMALL_SCAN_BYTES", 5000 // spark.sparkContext.defaultParallelism
    )
    warehouse = Warehouse(spark, tmp_path / "ware house")
    existing = [(0, "one"), (0, "two"), (1, "one"), (1, "one"), (9, "deleted")]
    rows = [
        {TENANT: "a", "intervention_id": n, "org_focal_point_email": email}
        for n, email in existing
    ]
    warehouse.create(INTERVENTION_MART).append(make_df(spark, INTERVENTION_MART, rows))
    changed_df = upsert_edited(
        spark,
        write_sized_source(tmp_path / "source", {"a": 2}),
        warehouse,
        INTERVENTION_MART,
    )
    assert values(changed_df, "*") == [("a", 1)]
    assert read_focal_points(warehouse) == [
        (0, "one"),
        (0, "two"),
        (1, "one"),
        (1, "two"),
        (9, "deleted"),
    ]
    (shuffles,) = staged
    assert count_shuffles_with_columns(
        shuffles, "document_type"
    ) == 1 and not count_shuffles_with_columns(shuffles, "org_focal_point_email")


def test_file_count_stays_bounded_across_upserts(spark, tmp_path):
    table = Warehouse(spark, tmp_path).create(AGREEMENT_MART)
    for n in range(7):
        df = make_df(
            spark, AGREEMENT_MART, [{TENANT: "a", "agreement_id": n}]
        ).selectExpr("*", f"0 AS {TASK}")
        table.upsert(df, df.select(AGREEMENT_MART.key))
    assert values(table.read(), "agreement_id") == [(n,) for n in range(7)]
    assert len(list(tmp_path.glob("agreement/tenant_key=a/*.parquet"))) <= 5


def test_lookup_shuffles_keys_once_and_replicates_rows_once_per_referencing_task(spark):
    keys_df = spark.range(60).selectExpr(
        f"int(id % 3) AS {TASK}", "nullif(id % 6 div 2, 2) AS id"
    )
    users_df = spark.sql(
        "SELECT * FROM VALUES (0L, 'a'), (1L, 'b'), (1L, 'b'), (7L, 'c'), (NULL, 'd') AS (id, email)"
    )
    replicated_df = placement.Placement(
        spark, {"a": 3 * placement.MAX_ROWS_PER_TASK}
    ).copies(users_df, keys_df)
    expected = [(0, "a"), (0, "b"), (0, "b"), (1, "a"), (2, "b"), (2, "b")]
    assert (
        values(replicated_df.selectExpr("spark_partition_id()", "email"), "*")
        == expected
    )
    assert values(replicated_df, TASK, "email") == expected
    assert (
        sum("email" not in columns for columns in get_shuffle_columns(replicated_df))
        == 1
    )


@pytest.mark.parametrize(
    ("files", "shuffled"),
    [
        (["aaaa", "aabb", "bcde"], 0),
        (["abcdefgh"] * 8, 1),
        (["a" * 21, "b"], 1),
        ([""], 1),
    ],
    ids=["tenant by tenant", "mixed tenants", "too much for one task", "empty"],
)
def test_dump_is_shuffled_only_if_file_layout_requires_it(
    spark, tmp_path, large_files, appended, files, shuffled
):
    parts = [
        [{TENANT: tenant, "agreement_id": n % 3} for n, tenant in enumerate(tenants)]
        for tenants in files
    ]
    for n, rows in enumerate(parts):
        write_rows(
            tmp_path / dump_path("dump", AGREEMENT_MART) / f"{n}.parquet",
            AGREEMENT_MART,
            rows,
        )
    copy = Warehouse(spark, tmp_path / "copy")
    copy_warehouse(spark, str(tmp_path / "dump"), copy, [AGREEMENT_MART])
    assert_same_rows(
        copy.read(AGREEMENT_MART),
        make_df(spark, AGREEMENT_MART, [row for rows in parts for row in rows]),
    )
    assert [len(shuffles) for shuffles in appended] == [shuffled]


def test_copy_without_shuffle_still_enforces_length_limits(
    spark, tmp_path, large_files, appended
):
    rows = [{TENANT: "a", "agreement_id": 1, "status": "x" * 33}]
    write_rows(tmp_path / dump_path("dump", AGREEMENT_MART), AGREEMENT_MART, rows)
    with pytest.raises(Exception, match="status holds 32 characters"):
        copy_warehouse(
            spark, str(tmp_path / "dump"), str(tmp_path / "copy"), [AGREEMENT_MART]
        )
    assert appended == [[]]
