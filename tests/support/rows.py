"""Helpers for reading, writing and comparing small tables as lists of dicts."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from martloom.definitions import load_sql_definition
from martloom.schema import Table
from martloom.sources.tables import CATALOG, DATA_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(14,3)": pa.decimal128(14, 3),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Columns missing from a row are null."""
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in table.fields})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_rows(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def write_source(
    directory: Path, tenants: Iterable[str], **rows_by_table: list[dict]
) -> str:
    """Write the source tables as Parquet. Unless a catalog is given, each tenant owns all non-shared tables."""
    catalog = [
        {
            "schema_name": tenant,
            "table_name": table.name,
            "column_names": table.columns[1:],
        }
        for tenant in tenants
        for table in DATA_TABLES
        if not table.shared
    ]
    rows_by_table = {CATALOG.name: catalog, **rows_by_table}
    for table in (CATALOG, *DATA_TABLES):
        write_rows(
            directory / f"src_{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(directory)


def read_rows(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def run_duckdb_query(directory: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_sql_definition(directory: str, definition: str) -> list[dict]:
    return run_duckdb_query(directory, load_sql_definition(definition))


def as_dicts(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in as_dicts(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, as_dicts(rows))) for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:2]}\n"
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((name, _to_hashable(item)) for name, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
