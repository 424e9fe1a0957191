"""A source backed by Parquet files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from martloom.errors import SourceChangedError
from martloom.operators.frames import count_by_key, pin
from martloom.schema import TENANT, Table
from martloom.sources.base import Source, conform_to_schema


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, keeping any tenant partition column as a string."""
    df = spark.read.parquet(path)
    if dict(df.dtypes).get(TENANT, "string") == "string":
        return df
    # Partition type inference would read tenants 007 and 7 as the same number.
    schema = StructType([field for field in df.schema if field.name != TENANT])
    return spark.read.schema(schema.add(TENANT, StringType())).parquet(path)


def dataset_name(table: Table) -> str:
    """Return the name of a source table's Parquet dataset."""
    return f"src_{table.name}.parquet"


def dump_path(folder: str, table: Table) -> str:
    """Return the path of a table in a warehouse dump."""
    return f"{folder}/wh_{table.name}.parquet"


def read_warehouse_dump(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return conform_to_schema(read_parquet(spark, dump_path(folder, table)), table)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``uri``, ``length`` and ``modificationTime`` of the data files under ``paths``."""
    files = spark.read.option("recursiveFileLookup", True).load(paths, "binaryFile")
    return files.selectExpr("_metadata.file_path AS uri", "length", "modificationTime")


class ParquetSource(Source):
    """Reads each table, for all tenants, from ``<folder>/src_<table>.parquet``. Partitioning is optional."""

    single_scan = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def path(self, table: Table) -> str:
        return f"{self.folder}/{dataset_name(table)}"

    def paths(self, table: Table) -> list[str]:
        """Return the paths that contain all of a table's files."""
        return [self.path(table)]

    def _scan(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, self.path(table))

    @contextmanager
    def frozen(self, tables: Iterable[Table]) -> Iterator[Source]:
        """Yield a snapshot based on a point-in-time file listing.

        A DataFrame caches its file listing, so the source must be free of writes only while the
        tables are being opened. Files added later are safely ignored; replacing or deleting a file
        before the block exits raises ``SourceChangedError``.
        """
        tables = list(tables)
        initial_files = self._files_now(tables)

        def require_unchanged(fail_on_new_files: bool = False) -> None:
            counts = count_by_key(
                initial_files.columns, before=initial_files, now=self._files_now(tables)
            )
            if not counts.filter(
                "now != before" if fail_on_new_files else "now = 0"
            ).isEmpty():
                raise SourceChangedError(
                    f"files in {self.folder} changed while they were being read"
                )

        try:
            snapshot = type(self)(self.spark, self.folder).open(*tables)
            require_unchanged(fail_on_new_files=True)
            yield snapshot
        finally:
            # Check after a failure too, since a deleted file may be the root cause.
            require_unchanged()

    def _files_now(self, tables: Iterable[Table]) -> DataFrame:
        try:
            return pin(
                list_files(
                    self.spark,
                    sorted({path for table in tables for path in self.paths(table)}),
                )
            )
        except Exception as error:
            if not re.search("PATH_NOT_FOUND|FILE_NOT_EXIST", str(error)):
                raise
            raise SourceChangedError(
                f"a table or file is missing from {self.folder}"
            ) from error
