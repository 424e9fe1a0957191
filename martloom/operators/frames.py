"""Common DataFrame helpers for unions, aggregation, caching and materialisation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.errors import MartloomError
from martloom.storage import COMPRESSION, Location, RunFolder, scratch_folder

MAX_IN_MEMORY_ROWS = 200_000

# Far more tenants or partitions than a catalog could serve.
MAX_COLLECTED_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, pairwise, so that planning stays cheap for hundreds of inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def summarise(
    rows: DataFrame, group_columns: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with each aggregate given as ``name="SQL expression"``."""
    return rows.groupBy(*group_columns).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def count_by_key(key: Sequence[str], /, **dfs: DataFrame) -> DataFrame:
    """Return one row per key found in any input, with a row count for each input, in a single shuffle."""
    tagged_dfs = [
        df.selectExpr(*key, f"{i} AS _frame") for i, df in enumerate(dfs.values())
    ]
    count_exprs = {name: f"count_if(_frame = {i})" for i, name in enumerate(dfs)}
    return summarise(union_all(tagged_dfs), key, **count_exprs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"'{name}' AS {label_column}", "*") for name, df in dfs.items()
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Deduplicate by key, keeping the whole row that sorts highest by ``order``. Nulls sort lowest.

    Uses an aggregate rather than a window, so a hot key is partially aggregated within each task
    before the shuffle. ``aggregates`` are computed over all of a key's rows, and replace any
    column of the same name.
    """
    value_columns = [
        name for name in rows.columns if name not in key and name not in aggregates
    ]
    latest_row_sql = (
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)}))"
    )
    output_columns = dict.fromkeys([*rows.columns, *aggregates])
    return summarise(rows, key, _winner=latest_row_sql, **aggregates).selectExpr(
        *(
            f"_winner.{name}" if name in value_columns else name
            for name in output_columns
        )
    )


def coalesce_zero(*count_columns: str) -> list[str]:
    """Return select expressions that replace null counts from an outer join with 0."""
    return [f"coalesce({name}, 0) AS {name}" for name in count_columns]


@contextmanager
def cached(rows: DataFrame, *apart: str) -> Iterator[DataFrame]:
    """Persist wide rows to executor disk for reuse across actions.

    Lineage is preserved, so losing an executor only causes recomputation. Spark's cache is slow to
    encode strings column by column, so the columns are packed into one struct, which it just
    copies. Columns in ``apart`` stay unpacked, for actions that read only those columns.
    """
    packed_columns = [name for name in rows.columns if name not in apart]
    cached_df = rows.selectExpr(
        *apart, f"struct({', '.join(packed_columns)}) AS _packed"
    )
    cached_df.persist(StorageLevel.DISK_ONLY)
    try:
        yield cached_df.selectExpr(
            *(name if name in apart else f"_packed.{name}" for name in rows.columns)
        )
    finally:
        cached_df.unpersist()


def materialise(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write rows to shared storage and read them back, permanently truncating their lineage."""
    path = str(folder or scratch_folder(rows.sparkSession))
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialise`` function for intermediate results, and delete their files on exit."""
    folder = scratch_folder(spark)
    try:
        yield lambda rows: materialise(rows, RunFolder(folder))
    finally:
        folder.discard()


def pin(
    summary_df: DataFrame, broadcast: bool = False, max_rows: int = MAX_IN_MEMORY_ROWS
) -> DataFrame:
    """Eagerly evaluate a narrow summary once, so that later changes to its inputs can't affect it.

    Up to ``max_rows`` rows are held in memory and optionally broadcast in joins. A larger result
    is written in full to shared storage, and is joined like any other table.
    """
    with cached(summary_df) as cached_df:
        if cached_df.count() > max_rows:
            return materialise(cached_df)
        arrow_table = cached_df.toArrow()
    local_df = summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
    return F.broadcast(local_df) if broadcast else local_df


def collect_small(summary_df: DataFrame) -> list[Row]:
    """Collect a per-tenant or per-partition summary, raising if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = summary_df.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(rows) > MAX_COLLECTED_ROWS:
        raise MartloomError(f"found over {MAX_COLLECTED_ROWS} tenants or partitions")
    return rows


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate: close for files and populated caches, too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
