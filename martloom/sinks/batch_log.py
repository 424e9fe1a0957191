"""A log of streaming micro-batches, periodically compacted into fewer, larger folders."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.operators.frames import literal_frame, summarise
from martloom.storage import COMPRESSION, Location

FAN_IN = 8

# Parquet skips pages using min/max statistics, so small sorted pages act as an index.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_MAX_RANGES = 32
_BATCHES_FILE = "_batches"


class BatchLog:
    """A micro-batch log with tiered compaction.

    Every 8th batch is merged with the previous seven, every 64th also with the previous seven groups
    of eight, and so on. The base-8 digits of ``n`` therefore determine which folders hold the first
    ``n`` batches. A row is rewritten once per level, and folders are reused after compaction. A
    replayed batch overwrites its own folder, so each batch is recorded exactly once.
    """

    def __init__(self, folder: Location, schema: str, sorted_by: str) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.sorted_by = sorted_by

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = (
            self.folder / f"{name}/{_BATCHES_FILE}" for name in self.folder.names()
        )
        return max(
            (int(marker.read_text()) for marker in markers if marker.exists()),
            default=0,
        )

    def read(self, batches: int) -> DataFrame:
        """Read all batches with an id below ``batches``."""
        return self._scan(_batch_folders(batches))

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        prune: Callable[[DataFrame], DataFrame] | None = None,
        prepartitioned: bool = False,
    ) -> None:
        """Write a batch. If it triggers compaction, ``prune`` may drop obsolete rows.

        Set ``prepartitioned`` if ``df`` already has well-sized partitions, to rebalance only on compaction.
        """
        *retained_folders, target_folder = _batch_folders(batch_id + 1)
        if folders_to_merge := _batch_folders(batch_id)[len(retained_folders) :]:
            df = df.unionByName(self._scan(folders_to_merge))
            df = prune(df) if prune else df
        df = df if prepartitioned and not folders_to_merge else df.hint("rebalance")
        writer = df.sortWithinPartitions(self.sorted_by).write.options(
            **SMALL_PAGE_OPTIONS
        )
        writer.parquet(
            f"{self.folder}/{target_folder}", mode="overwrite", compression=COMPRESSION
        )
        (self.folder / f"{target_folder}/{_BATCHES_FILE}").publish_text(
            str(batch_id + 1)
        )

    def _scan(self, names: list[str]) -> DataFrame:
        if not names:
            return literal_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{name}" for name in names)
        )


def _batch_folders(batches: int, level: int = 0) -> list[str]:
    """Return the folder names for a log with the given batch count, oldest first."""
    if not batches:
        return []
    quotient, remainder = divmod(batches, FAN_IN)
    return [
        *_batch_folders(quotient, level + 1),
        *(f"level{level}-{slot}" for slot in range(remainder)),
    ]


def build_range_filter(keys: DataFrame, id_column: str) -> Column:
    """Build a pushdown predicate from a few ranges that cover the ``id_column`` values in ``keys``."""
    min_id, max_id = keys.selectExpr(f"min({id_column})", f"max({id_column})").first()
    if min_id is None:
        return F.lit(False)
    binned_df = keys.selectExpr(
        id_column, f"{id_column} div {(max_id - min_id) // _MAX_RANGES + 1} AS cell"
    )
    ranges = summarise(
        binned_df, ["cell"], low=f"min({id_column})", high=f"max({id_column})"
    ).collect()
    return reduce(or_, (F.col(id_column).between(row.low, row.high) for row in ranges))
