"""Run NumPy code in Spark tasks on bounded batches, regardless of input size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from martloom.llm.arrays import find_run_offsets, slice_by_weight
from martloom.storage import scratch_folder

# Keep slices small: intermediate arrays use tens of times the memory of their input text.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SUM_SHARDS = 64
_SUM_FAN_IN = 1024

# The columns of an output batch, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]


@cache
def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured.

    With long texts, Spark's default batch size uses hundreds of megabytes of off-heap memory per executor.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors. If already zipped, it was shipped by ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark)
    zip_path = folder / f"{package_dir.name}-{folder.parts[-1]}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    ``func`` receives whole texts in slices of about ``slice_bytes``, with nulls replaced by empty strings.
    """
    prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        texts = pc.fill_null(columns[0].cast(pa.string()), "")
        slices = slice_by_weight(pc.binary_length(texts).to_numpy(), slice_bytes)
        results = [
            func(texts[row_slice], *(column[row_slice] for column in columns[1:]))
            for row_slice in slices
        ]
        release_memory()
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return F.arrow_udf(apply_in_slices, return_type)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows with non-null ``text`` in slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        non_null = (
            batch.filter(batch["text"].is_valid())
            if batch["text"].null_count
            else batch
        )
        for row_slice in slice_by_weight(
            pc.binary_length(non_null["text"]).to_numpy(), SLICE_BYTES
        ):
            yield non_null[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns instead of record batches."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``applyInArrow``, but passes many groups per call to scale to millions of mostly tiny groups.

    ``func`` receives a batch of complete groups and their row offsets. The key columns must be
    non-null integers, and the caller is responsible for bounding the group size.
    """

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            last_group_start = int(find_group_offsets(batch)[-2])
            if (
                last_group_start
                or buffered
                and any(buffered[-1][name][0] != batch[name][0] for name in keys)
            ):
                yield pa.concat_batches([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield pa.concat_batches(buffered)

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(batch[name].to_numpy() for name in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches):
            yield from func(batch, find_group_offsets(batch))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def per_group(
    func: Callable[[pa.RecordBatch], Columns],
) -> Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]]:
    """Wrap a function that maps a single group to NumPy columns for use with ``map_groups``."""

    def apply_to_groups(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        results = [
            func(batch[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]
        yield [np.concatenate(column) for column in zip(*results)]

    return apply_to_groups


def sum_counts(
    df: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    n_counters: int,
) -> np.ndarray:
    """Sum a fixed-size counter array over all texts; ``update_fn`` adds one slice's counts in place.

    Per-task counters are sharded and summed in a two-level tree aggregation. Only the total is collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_counters, np.int64)
        for batch in iter_text_slices(batches):
            update_fn(batch, counts)
        if counts.any():
            yield np.arange(_SUM_SHARDS), [
                _compress_counts(shard) for shard in np.split(counts, _SUM_SHARDS)
            ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for shard, counts in zip(batch["shard"].to_pylist(), batch["counts"]):
                sums[shard] = sums.get(shard, 0) + _decompress_counts(
                    counts.as_py(), n_counters // _SUM_SHARDS
                )
        for shard, counts in sums.items():
            yield [shard], [_compress_counts(counts)]

    schema = "shard int, counts binary"
    task_counts = map_batches(df, count_partition, schema).withColumn(
        "branch", F.floor(F.spark_partition_id() / _SUM_FAN_IN)
    )
    branch_counts = map_batches(
        task_counts.repartition("shard", "branch"), merge_counts, schema
    )
    total = np.zeros((_SUM_SHARDS, n_counters // _SUM_SHARDS), np.int64)
    for shard, counts in map_batches(
        branch_counts.repartition("shard"), merge_counts, schema
    ).collect():
        total[shard] = _decompress_counts(counts, n_counters // _SUM_SHARDS)
    return total.ravel()


def _compress_counts(counts: np.ndarray) -> bytes:
    """Byte-shuffle and compress counts. Small values compress well with their bytes grouped by significance."""
    return pa.compress(
        counts.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_counts(compressed: bytes, n_counters: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, n_counters * 8, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view(np.int64).ravel()
