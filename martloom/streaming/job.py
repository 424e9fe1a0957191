"""Base class for streaming jobs with file inputs, a checkpoint and a target table."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martloom.errors import MissingColumnsError, WarehouseError
from martloom.operators.frames import literal_frame, summarise, union_all
from martloom.schema import Table
from martloom.sinks import open_parquet_warehouse
from martloom.sinks.stored_table import StoredTable
from martloom.sinks.warehouse import Warehouse
from martloom.sources import open_source
from martloom.sources.base import DataFrameSource, Source
from martloom.sources.footers import column_names
from martloom.storage import Location, scratch_folder


class StreamJob(ABC):
    """Incrementally updates the warehouse table ``table`` from files that arrive in ``landing``.

    The warehouse defaults to a new one in scratch space. The checkpoint and state are stored in
    the table's directory, so dropping the table also resets the stream. Static tables are read
    from ``source``, which defaults to the landing directory.
    """

    table: Table
    further_tables: tuple[Table, ...] = ()

    # Maps each input table to its directory name under the landing directory.
    inputs: Mapping[Table, str]

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        warehouse: str | Warehouse | None = None,
        source: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.landing = landing
        self.files_per_batch = files_per_batch
        self.warehouse = open_parquet_warehouse(
            spark, warehouse or str(scratch_folder(spark))
        )
        self.targets = {
            table: self._claim(table) for table in (self.table, *self.further_tables)
        }
        self.stored = self.targets[self.table]
        self._source, self.state = source or landing, self.stored.folder / "_stream"

    @abstractmethod
    def apply(self, batch: Source, batch_id: int) -> None:
        """Apply a micro-batch of new rows to the table. The last batch is replayed after an interruption."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``. Without one, stop when caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            union_all(map(self._arriving, self.inputs))
            .writeStream.foreachBatch(self._take)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.state}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the target table."""
        self.start().awaitTermination()
        return self.stored.read()

    def static_tables(self) -> Source:
        """Open the static tables. They are reopened for each batch to pick up current tenants and people."""
        return open_source(self.spark, self._source)

    def _claim(self, table: Table) -> StoredTable:
        """Register this stream as the table's owner. Amendments are numbered by batch, so only one stream may write."""
        stored = self.warehouse.ensure(table, fold=False)
        marker = stored.folder / "_stream/inputs"
        inputs = ", ".join(self.inputs.values())
        if not marker.exists():
            marker.publish_text(inputs)
        elif marker.read_text() != inputs:
            raise WarehouseError(
                f"table {table.name} is kept by the stream of {marker.read_text()}"
            )
        return stored

    def _take(self, df: DataFrame, batch_id: int) -> None:
        _require_columns(df, self.inputs)
        for stored in self.targets.values():
            stored.fold_if_due(batch_id)
        frames = {
            table.name: df.filter(f"_table = '{table.name}'").select(f"{table.name}.*")
            for table in self.inputs
        }
        self.apply(DataFrameSource(self.spark, frames), batch_id)

    def _arriving(self, table: Table) -> DataFrame:
        """Stream an input's files with its declared schema, packing each row in a struct named after the table."""
        reader = self.spark.readStream.schema(table.schema)
        # By default, Spark skips files that are over a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream requires a directory or a glob, so convert a single file's path to a glob.
        path = f"{self.landing}/{self.inputs[table]}"
        df = reader.parquet(
            path
            if Location(self.spark, path).is_folder()
            else re.sub(r"(.)$", r"[\1]", path)
        )
        struct_exprs = {
            other.name: f"CAST(NULL AS struct<{other.schema}>)" for other in self.inputs
        }
        struct_exprs[table.name] = f"struct({', '.join(table.columns)})"
        return df.selectExpr(
            f"'{table.name}' AS _table",
            "_metadata.file_path AS _file",
            *(f"{sql} AS {name}" for name, sql in struct_exprs.items()),
        )


def _require_columns(df: DataFrame, tables: Iterable[Table]) -> None:
    """Raise ``MissingColumnsError`` if an input file lacks a declared column.

    Spark reads missing columns as nulls, which would overwrite valid data. Only an all-null column
    can be missing, so footers are read only for files that have one. Collecting these files is safe
    because they are a subset of the batch's file list, which Spark already holds.
    """
    null_checks = ", ".join(
        f"IF(_table = '{table.name}' AND count({table.name}.{name}) = 0, '{name}', NULL)"
        for table in tables
        for name in table.columns
    )
    files = summarise(
        df, ["_table", "_file"], blank=f"array_compact(array({null_checks}))"
    )
    if not (
        candidate_files := files.filter("size(blank) > 0")
        .select("_file", "blank")
        .collect()
    ):
        return
    footers = literal_frame(
        df.sparkSession, candidate_files, "file string, blank array<string>"
    )
    missing = footers.withColumn("found", column_names("file")).selectExpr(
        "file", "array_except(blank, found) AS missing"
    )
    (first_invalid,) = missing.selectExpr(
        "min(IF(size(missing) > 0, struct(file, missing), NULL))"
    ).first()
    if first_invalid:
        raise MissingColumnsError(
            f"file {first_invalid[0]} lacks {', '.join(first_invalid[1])}"
        )
