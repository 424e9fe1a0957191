"""File outputs other than warehouse tables, and repartitioning for partitioned writes."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import ConfigurationError
from martloom.operators.frames import estimate_size_bytes
from martloom.schema import TASK
from martloom.storage import Location, new_run_id

REJECTS_SETTING = "spark.martloom.rejects"

SMALL_WRITE_BYTES = 8 * 1024 * 1024

# Marks a folder as an output of this library. No other folder is ever overwritten.
OUTPUT_MARKER = "_martloom"


def rebalance_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition so that each output partition is written as a few well-sized files.

    Rebalancing coalesces small tenants into one task and splits large tenants across many. A small table
    would end up in a single task writing every file serially, so it is hash-partitioned across the cores.
    """
    if estimate_size_bytes(df) > SMALL_WRITE_BYTES:
        return df.hint("rebalance", *partition_columns)
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_columns
    )


class PartitionedOutput:
    """A folder of named partitions, such as days or runs. Each write overwrites only its own partition."""

    def __init__(self, spark: SparkSession, folder: object) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def claim(self, partition: str) -> str:
        """Mark the output folder and return the partition's path. Fail if the folder is non-empty and unmarked."""
        if not re.fullmatch(r"\w[\w.%~=-]*", partition):
            raise ConfigurationError(f"{partition!r} can't be the name of a folder")
        marker = self.folder / OUTPUT_MARKER
        if not marker.exists():
            if self.folder.names():
                raise ConfigurationError(
                    f"{self.folder} holds files that are not an output of this job"
                )
            marker.write_text("")
        return f"{self.folder}/{partition}"

    def write(self, partition: str, df: DataFrame) -> DataFrame:
        """Write a partition as Parquet and return a DataFrame that reads it back."""
        path = self.claim(partition)
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)


class RejectStore:
    """Stores each run's rejected rows in ``<folder>/<name>/run_id=<run id>``."""

    def __init__(self, spark: SparkSession, folder: object) -> None:
        self.spark, self.folder = spark, str(folder)

    def write(self, name: str, df: DataFrame, run_id: str | None = None) -> None:
        """Write one run's rejected rows. A retry with the same ``run_id`` overwrites them."""
        output = PartitionedOutput(self.spark, f"{self.folder}/{name}")
        # Rejected rows are sparse and spread across all partitions, so rebalance to avoid small files.
        # Pre-partitioned input already has few enough partitions.
        df = df.drop(TASK) if TASK in df.columns else df.hint("rebalance")
        output.write(f"run_id={quote(run_id or new_run_id(), safe='')}", df)

    def read(self, name: str) -> DataFrame:
        """Read the rejected rows of all runs, including their ``run_id``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")
