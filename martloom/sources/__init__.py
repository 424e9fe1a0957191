"""Operational data sources: Parquet tables, per-tenant dumps or a database."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martloom.database import DATABASE_PREFIX, Database
from martloom.schema import Table
from martloom.sources.base import Source
from martloom.sources.database import DatabaseSource
from martloom.sources.parquet import ParquetSource
from martloom.sources.tenant_folders import TenantFolderSource

DUMPS_PREFIX = "dumps:"

SourceLike = str | Source


def open_source(spark: SparkSession, source: SourceLike, *tables: Table) -> Source:
    """Open ``db:<connection name>``, ``dumps:<folder>`` or a folder of Parquet tables.

    Pass the ``tables`` that will be read so they can be opened concurrently.
    """
    return (
        source
        if isinstance(source, Source)
        else _source_from_location(spark, str(source))
    ).open(*tables)


def _source_from_location(spark: SparkSession, location: str) -> Source:
    if location.startswith(DATABASE_PREFIX):
        return DatabaseSource(
            Database.configured(spark, location.removeprefix(DATABASE_PREFIX))
        )
    if location.startswith(DUMPS_PREFIX):
        return TenantFolderSource(spark, location.removeprefix(DUMPS_PREFIX))
    return ParquetSource(spark, location)
