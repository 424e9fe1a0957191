"""Point-in-time snapshots of a live source, consistent across all tables and tenants.

Reading tables sequentially during concurrent writes produces orphans, such as links without their
intervention or agreements without their partner. Loading from a snapshot prevents that, avoids
re-reading the source for each mart, and ensures that a retried task reads the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import SourceChangedError
from martloom.schema import Table
from martloom.session import map_concurrently
from martloom.sources import SourceLike, open_source
from martloom.sources.base import Source
from martloom.sources.parquet import dataset_name
from martloom.sources.tables import CATALOG, DATA_TABLES
from martloom.storage import Location, RunFolder, scratch_folder

log = logging.getLogger(__name__)

SNAPSHOT_TABLES = (CATALOG, *DATA_TABLES)
SNAPSHOT_ATTEMPTS = 5

# Written last, so a directory without it is partial output from an interrupted run.
SUCCESS_MARKER = "_SUCCESS"


def take_snapshot(
    spark: SparkSession,
    source: SourceLike,
    output: object,
    attempts: int = SNAPSHOT_ATTEMPTS,
) -> str:
    """Copy the whole source into a new directory under ``output``, and return its path.

    The isolation mechanism depends on the source type; see ``Source.frozen``. An attempt invalidated
    by a concurrent write is discarded and retried.
    """
    source = open_source(spark, source)
    for attempt in range(1, attempts + 1):
        snapshot_dir = RunFolder(Location(spark, output))
        try:
            _copy_tables(source, snapshot_dir)
        except SourceChangedError as exc:
            log.warning("snapshot attempt %d of %d failed: %s", attempt, attempts, exc)
            snapshot_dir.discard()
        else:
            (snapshot_dir / SUCCESS_MARKER).write_text("")
            return str(snapshot_dir)
    raise SourceChangedError(f"the source changed during each of {attempts} attempts")


def _copy_tables(source: Source, snapshot_dir: Location) -> None:
    with source.frozen(SNAPSHOT_TABLES) as frozen_source:

        def copy_table(table: Table) -> None:
            frozen_source.read(table).write.parquet(
                f"{snapshot_dir}/{dataset_name(table)}"
            )

        map_concurrently(
            source.spark, copy_table, SNAPSHOT_TABLES, frozen_source.concurrency
        )


def source_manifest(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the ``row_count`` and an order-independent ``checksum`` for each table and tenant.

    Comparing the manifests of two snapshots shows which tenants need reloading.
    """
    return open_source(spark, source).manifest(SNAPSHOT_TABLES)


def live_source_snapshot(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Take a snapshot under ``output`` (by default a new scratch directory) and return its manifest."""
    return source_manifest(
        spark, take_snapshot(spark, source, output or scratch_folder(spark))
    )
