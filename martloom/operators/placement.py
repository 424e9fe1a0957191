"""Assign each entity to the task that will join and write it, so that its wide row is shuffled once.

Tenants get consecutive offset ranges sized by their output row counts, and the combined range is
split evenly into tasks. Each entity is hashed to an offset in its tenant's range. A large tenant
therefore spans many tasks, small tenants share one, and the number of output files is at most the
number of tenants plus the number of tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.frames import estimate_size_bytes, literal_frame, summarise
from martloom.operators.joins import skew_join
from martloom.operators.matching import split_into_small_tasks, with_row_location
from martloom.schema import TASK, TENANT

# Task size is capped so that each task can sort in memory; larger inputs get more tasks instead.
MAX_ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 500

# A table up to this size is faster to shuffle across all cores than to inspect.
SMALL_TABLE_BYTES = 8 * 1024 * 1024


class Placement:
    """Partition rows into tasks based on each tenant's output row count."""

    def __init__(self, spark: SparkSession, sizes: Mapping[str, int]) -> None:
        total_rows = max(sum(sizes.values()), 1)
        rows_per_core = ceil(total_rows / spark.sparkContext.defaultParallelism)
        self._rows_per_task = min(
            max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
        )
        # Use at least two tasks: Spark would reshuffle a single partition before joining it.
        self.tasks = max(ceil(total_rows / self._rows_per_task), 2)
        tenant_ranges = zip(
            sizes, accumulate(sizes.values(), initial=0), sizes.values()
        )
        self._stretches = literal_frame(
            spark, tenant_ranges, f"{TENANT} string, _start bigint, _length bigint"
        )

    def assign(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``TASK``, mapping equal keys to the same task. Rows of unknown tenants are dropped."""
        task_sql = f"int((_start + pmod(xxhash64({', '.join(key)}), _length)) div {self._rows_per_task})"
        return df.join(F.broadcast(self._stretches), TENANT).selectExpr(
            *df.columns, f"{task_sql} AS {TASK}"
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition by ``TASK``. Co-partitioned joins whose key includes it need no further shuffle."""
        return df.repartitionById(self.tasks, TASK)

    def copies(self, lookup_df: DataFrame, referenced_keys: DataFrame) -> DataFrame:
        """Replicate each row of ``lookup_df`` once to every task listed for its key in ``referenced_keys``.

        Grouping by the key alone lets the join reuse the same shuffle. However often a key is
        referenced, its collected set is bounded by the number of tasks.
        """
        join_key = [name for name in referenced_keys.columns if name != TASK]
        matched_df = summarise(
            referenced_keys, join_key, _tasks=f"collect_set({TASK})"
        ).join(lookup_df, join_key)
        return self.send(
            matched_df.selectExpr(*lookup_df.columns, f"explode(_tasks) AS {TASK}")
        )

    def matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi join rows already partitioned by ``TASK`` with ``keys``. Only keys are shuffled."""
        task_keys = df.selectExpr(TASK, *keys.columns).distinct()
        matched_keys = self.send(skew_join(task_keys, keys, keys.columns, "semi"))
        return df.join(matched_keys.hint("shuffle_hash"), task_keys.columns, "semi")


def plan_shuffle_free_write(scan_df: DataFrame) -> DataFrame | None:
    """Split a Parquet scan into tasks that can write directly, or return None if it should be shuffled.

    Files already clustered by tenant don't benefit from a shuffle. A job over the tenant column
    checks that the write stays within twice a placement's file count and, since nothing is joined,
    twice its maximum rows per task.
    """
    size_bytes = estimate_size_bytes(scan_df)
    if size_bytes <= SMALL_TABLE_BYTES:
        return None
    df = split_into_small_tasks(with_row_location(scan_df), size_bytes).selectExpr(
        *scan_df.columns
    )
    file_stats = summarise(assign_current_task(df), [TASK, TENANT], _rows="count(*)")
    file_stats = file_stats.selectExpr(
        "*", f"sum(_rows) OVER (PARTITION BY {TASK}) AS _task_rows"
    )
    file_count_condition = (
        f"count(*) <= 2 * (count(DISTINCT {TENANT}) + count(DISTINCT {TASK}))"
    )
    (can_skip_shuffle,) = file_stats.selectExpr(
        f"{file_count_condition} AND max(_task_rows) <= {2 * MAX_ROWS_PER_TASK}"
    ).first()
    return df if can_skip_shuffle else None


def assign_current_task(df: DataFrame) -> DataFrame:
    """Set ``TASK`` to each row's current partition id, so that a warehouse writes it without a shuffle."""
    return df.withColumn(TASK, F.spark_partition_id())
