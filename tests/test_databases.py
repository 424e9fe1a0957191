"""Tests for JDBC sources and warehouses, using an in-memory Derby database in the Spark JVM."""

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest

from martloom.database import (
    DIALECTS,
    SETTINGS_PREFIX,
    Connection,
    Database,
    quote_identifier,
)
from martloom.errors import MissingColumnsError, SourceChangedError
from martloom.jobs.maintenance import purge_vanished_tenants
from martloom.plans.marts import AGREEMENT_MART, INTERVENTION_MART
from martloom.schema import TENANT, Table
from martloom.sinks.database import DatabaseWarehouse, columns_ddl
from martloom.sources import open_source
from martloom.sources.database import DatabaseSource
from martloom.sources.tables import AGREEMENT, ORG_FOCAL, STAFF, USER
from tests.support.rows import assert_same_rows, make_df, values, write_source


@pytest.fixture
def connect(spark, configure):
    """Return a factory that configures a named connection to a new, empty database."""

    def create_database(name: str = "main", **settings: object) -> Database:
        settings["url"] = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        configure(
            {
                f"{SETTINGS_PREFIX}.{name}.{key}": value
                for key, value in settings.items()
            }
        )
        return Database.configured(spark, name)

    return create_database


def add_table(database: Database, schema: str, table: Table, *rows: dict) -> None:
    qualified_name = (
        f"{quote_identifier(schema)}.{quote_identifier(database.table_name(table))}"
    )
    with database.connect() as connection:
        connection.execute(
            f"CREATE TABLE {qualified_name} ({columns_ddl(database, table.without(TENANT))})"
        )
        for row in rows:
            columns = ", ".join(
                quote_identifier(database.column_name(column)) for column in row
            )
            insert_sql = f"INSERT INTO {qualified_name} ({columns}) VALUES ({', '.join('?' * len(row))})"
            connection.execute(insert_sql, *map(str, row.values()))


def make_agreements_df(spark, *keys: tuple[str, int]):
    return make_df(
        spark, AGREEMENT_MART, [dict(zip(AGREEMENT_MART.key, key)) for key in keys]
    )


def test_discovers_tenants_with_arbitrary_schema_names(spark, connect):
    database = connect()
    tenants = sorted(
        [
            "007",
            "7",
            "A",
            "a",
            "o'k",
            'say "x"',
            "a-b c",
            "名🌱",
            *(f"t{n}" for n in range(12)),
        ]
    )
    agreement = {"id": 1, "status": "", "created": "2020-09-27 02:50:00.000001"}
    for tenant in tenants:
        add_table(database, tenant, AGREEMENT, agreement)
    add_table(database, "without rows", AGREEMENT)
    add_table(database, "look-alike", replace(AGREEMENT, name="agreements"), {"id": 1})
    source = open_source(spark, "db:main")
    timestamp = datetime(2020, 9, 27, 2, 50, 0, 1, tzinfo=timezone.utc)
    actual = values(
        source.read(AGREEMENT), TENANT, "status", "agreement_type", "created"
    )
    assert actual == [(tenant, "", None, timestamp) for tenant in tenants]
    assert source.owners(AGREEMENT) == {*tenants, "without rows"}
    assert values(source.only(["7", "absent"]).read(AGREEMENT), TENANT) == [("7",)]


def test_partitioned_read_of_large_tenant_respects_max_connections(connect):
    database = connect(maxConnections=3)
    links = [
        {"intervention_id": n, "user_id": n} for n in [-5, *range(40), 7, 7, 2**40]
    ]
    add_table(database, "large", ORG_FOCAL, *links, {"user_id": 99})
    add_table(database, "small", ORG_FOCAL, links[0])
    df = DatabaseSource(database, rows_per_read=5).read(ORG_FOCAL)
    assert df.rdd.getNumPartitions() == 3
    expected = [
        ("small", -5),
        ("large", 99),
        *(("large", link["user_id"]) for link in links),
    ]
    assert values(df, TENANT, "user_id") == sorted(expected)


def test_missing_column_error_identifies_the_tenant(spark, connect):
    database = connect()
    add_table(database, "whole", AGREEMENT)
    add_table(database, "drifted", AGREEMENT.without("status"))
    with pytest.raises(MissingColumnsError, match="'drifted' lacks status"):
        open_source(spark, "db:main").read(AGREEMENT)


def test_tenant_filter_excludes_shared_schema_but_keeps_its_users(connect):
    database = connect()
    add_table(database, "public", USER, {"id": 3})
    for schema in ("a", "public"):
        add_table(database, schema, AGREEMENT, {"id": 1})
    source = DatabaseSource(database).only(["a"])
    assert source.owners(AGREEMENT) == {"a"} and values(
        source.read(AGREEMENT), TENANT
    ) == [("a",)]
    assert values(source.read(USER), "id") == [(3,)]


def test_concurrent_write_is_not_blocked_but_invalidates_snapshot_read(connect):
    database = connect()
    add_table(database, "a", STAFF, {"id": 1})
    with pytest.raises(SourceChangedError), DatabaseSource(database).frozen(
        [STAFF]
    ), database.connect() as writer:
        writer.execute('UPDATE "a"."staff" SET "id" = 2')
    with DatabaseSource(database).frozen([STAFF]) as snapshot:
        assert values(snapshot.read(STAFF), "id") == [(2,)]


def test_timestamp_in_local_dst_gap_is_published_unchanged(spark, connect):
    timestamp = datetime(2020, 9, 27, 2, 50, 0, 10, tzinfo=timezone.utc)
    df = make_df(
        spark, AGREEMENT_MART, [{TENANT: "a", "agreement_id": 1, "created": timestamp}]
    )
    table = DatabaseWarehouse(connect()).create(AGREEMENT_MART)
    table.replace_tenants(df, {"a": 1})
    assert_same_rows(table.read(), df)


def test_tenants_differing_by_trailing_space_are_distinct(spark, tmp_path, connect):
    warehouse = DatabaseWarehouse(connect())
    table = warehouse.create(AGREEMENT_MART)
    table.replace_tenants(
        make_agreements_df(spark, ("a", 1), ("a ", 2)), {"a": 1, "a ": 1}
    )
    purge_vanished_tenants(
        spark, write_source(tmp_path, ["a "]), warehouse, [AGREEMENT_MART]
    )
    assert values(table.read(), *AGREEMENT_MART.key) == [("a ", 2)]


def test_duplicates_staged_by_task_retry_are_not_published(spark, connect, monkeypatch):
    table = DatabaseWarehouse(connect()).create(AGREEMENT_MART)
    original_write, attempts = Database.write, []

    def write_duplicates_on_first_attempt(self, df, *args, **options):
        attempts.append(df)
        original_write(
            self, df.union(df) if len(attempts) == 1 else df, *args, **options
        )

    monkeypatch.setattr(Database, "write", write_duplicates_on_first_attempt)
    table.replace_tenants(
        make_agreements_df(spark, ("a", 1), ("b", 1)), {"a": 1, "b": 1}
    )
    assert values(table.read(), TENANT) == [("a",), ("b",)]
    assert len(attempts) == 2


def test_publishing_respects_max_connections(spark, connect):
    database = connect(maxConnections=3)
    table = DatabaseWarehouse(database).create(AGREEMENT_MART)
    keys = [("a", n) for n in range(8000)]
    session_count_sql = "SELECT COUNT(*) FROM syscs_diag.transaction_table WHERE type = 'UserTransaction'"
    with database.connect() as monitor, ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            table.replace_tenants, make_agreements_df(spark, *keys), {"a": len(keys)}
        )
        session_counts = [
            int(monitor.execute(session_count_sql)[0]) - 1
            for _ in iter(future.done, True)
        ]
    future.result()
    assert max(session_counts) == 3


def test_failure_between_delete_and_insert_rolls_back_the_tenant(
    spark, connect, monkeypatch
):
    database = connect()
    table = DatabaseWarehouse(database).create(AGREEMENT_MART)
    table.replace_tenants(
        make_agreements_df(spark, ("a", 1), ("b", 1)), {"a": 1, "b": 1}
    )
    original_execute = Connection.execute

    def fail_on_second_insert(self, sql, *parameters):
        if sql.startswith("INSERT") and "b" in parameters:
            raise InterruptedError
        return original_execute(self, sql, *parameters)

    monkeypatch.setattr(Connection, "execute", fail_on_second_insert)
    with pytest.raises(InterruptedError):
        table.replace_tenants(
            make_agreements_df(spark, ("a", 2), ("b", 2)), {"a": 1, "b": 1}
        )
    assert values(table.read(), *AGREEMENT_MART.key) == [("a", 2), ("b", 1)]
    with database.connect() as connection:
        tables = connection.execute(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
    assert tables == ["agreement"]


def test_database_repr_omits_credentials(connect):
    # Dummy password, used only in this test.
    database = connect(password="not-a-real-password")
    assert database.options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(database)


def test_postgresql_dialect_uses_native_column_types():
    types = {
        field.name: DIALECTS["postgresql"].column_type(field)
        for field in INTERVENTION_MART.fields
    }
    assert types["metadata"] == "JSONB"
    assert types["created"] == "TIMESTAMP WITH TIME ZONE"
    assert types["title"] == "VARCHAR(256)"


def test_postgresql_readers_share_snapshot_exported_by_one_connection(
    spark, monkeypatch
):
    # The URL and snapshot ID are dummy values; no connection is opened.
    statements = []
    stub_connection = SimpleNamespace(
        execute=lambda sql: statements.append(sql) or ["0001-A"]
    )
    monkeypatch.setattr(Database, "connect", lambda self: nullcontext(stub_connection))
    with DatabaseSource(Database(spark, "jdbc:postgresql://db.invalid/live")).frozen(
        [STAFF]
    ) as snapshot:
        assert snapshot.database.options["sessionInitStatement"].endswith(
            "SET TRANSACTION SNAPSHOT '0001-A'"
        )
        assert snapshot.database.max_connections == 9
    assert statements == [
        "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ",
        "SELECT pg_export_snapshot()",
    ]
