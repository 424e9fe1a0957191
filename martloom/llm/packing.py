"""Pack tokenized documents into training sequences using best-fit decreasing, with optimality bounds.

Document pieces are hashed into partitions of bounded size, and each is packed independently.
Dual-feasible functions (Fekete and Schepers, 2001) give a lower bound on each partition's sequence
count; a partition that meets its bound is optimal and is not repacked. Underfilled sequences from
the other partitions are reshuffled and repacked, and the result is kept only if it uses fewer sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    offsets_from_lengths,
    concat_ranges,
    to_binary,
    to_lists,
    to_structs,
)
from martloom.llm.tasks import Columns, per_group, map_groups, make_text_udf
from martloom.llm.tokenizing import id_encoder
from martloom.operators.frames import materialise, work_tables

PIECES_PER_PARTITION = 32_768
REPACK_ROUNDS = 3

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = "item bigint, length bigint, sequence_id bigint, offset bigint, room bigint, gap bigint"

# Highest order of the rounding functions tried for the lower bound, starting from order 1.
_MAX_ORDER = 20


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split into pieces only if longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with ids as little-endian unsigned 32-bit integers.
    A null or empty text yields only the EOS token. Rows with a null or duplicate ``doc_id`` are kept,
    so every copy of an upsampled document is packed. Other columns are ignored.
    """

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = id_encoder(tokenizer)(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // capacity)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        length = np.minimum(
            np.repeat(lengths, piece_counts) - piece * capacity, capacity
        )
        pieces = to_structs(
            piece=piece,
            start=piece * capacity,
            length=length,
            ids=to_binary(ids, offsets_from_lengths(length)),
        )
        return to_lists(pieces, offsets_from_lengths(piece_counts))

    # Every document has at least one piece. inline_outer stops Spark from rerunning the UDF to check for empty arrays.
    return docs.select(
        "doc_id",
        F.inline_outer(
            make_text_udf(docs.sparkSession, tokenize_and_split, _PIECES_SCHEMA)("text")
        ),
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = PIECES_PER_PARTITION,
    exchanges: int = REPACK_ROUNDS,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity``, aiming for the fewest sequences.

    Adds ``sequence_id``, ``offset`` (contiguous from 0) and ``gap``, replacing columns of those names.
    ``gap`` is the optimality gap, in sequences, of the partition that last packed the row; 0 proves
    that partition optimal. Duplicate rows are placed separately. A row whose length is null, below 1
    or above the capacity is kept with null placement columns. Empty input gives empty output.
    """
    input_df = pieces.drop("sequence_id", "offset", "gap")
    with work_tables(pieces.sparkSession) as store:
        rows = store(
            input_df.select(
                F.monotonically_increasing_id().alias("item"),
                F.struct("*").alias("row"),
            )
        )
        # Start with one sequence per piece. The packing rounds shuffle only lengths, not row payloads.
        pending = rows.filter(F.col("row.length").between(1, capacity)).selectExpr(
            "item",
            "bigint(row.length) AS length",
            "item AS sequence_id",
            "0L AS offset",
        )
        needs_repack = F.expr("gap > 0 AND room > 0")
        finished_dfs = []
        n_pending = pending.count()
        for iteration in range(exchanges + 1):
            n_partitions = max(1, -(-n_pending // partition_size))
            partitioned = pending.withColumn(
                "partition",
                F.pmod(
                    F.xxhash64("sequence_id", F.lit(iteration)), F.lit(n_partitions)
                ),
            )
            repack = per_group(partial(_repack, capacity=capacity))
            placements = store(
                map_groups(partitioned, ["partition"], repack, _PLACEMENT_SCHEMA)
            )
            pending = placements.filter(needs_repack)
            if (
                iteration == exchanges
                or n_partitions == 1
                or not (n_pending := pending.count())
            ):
                break
            finished_dfs.append(placements.filter(~needs_repack))
        for finished_df in finished_dfs:
            placements = placements.unionByName(finished_df)
        return materialise(
            rows.join(placements, "item", "left").select(
                "row.*", "sequence_id", "offset", "gap"
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _repack(partition: pa.RecordBatch, capacity: int) -> Columns:
    """Repack a partition of complete sequences if that reduces their count, and compute its optimality gap."""
    ordered = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, seq_ids, offsets = (
        ordered[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = pack_best_fit(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets == 0):
        seq_ids, offsets = items[bin_ids], new_offsets
    unique_ids, seq_indices = np.unique(seq_ids, return_inverse=True)
    free_space = (
        capacity - np.bincount(seq_indices, lengths).astype(np.int64)[seq_indices]
    )
    return (
        items,
        lengths,
        seq_ids,
        offsets,
        free_space,
        np.full(len(items), len(unique_ids) - bin_count_lower_bound(lengths, capacity)),
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in input order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the first item in that bin) and its offset within the bin.
    """
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths.tolist()):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space, bin_id = capacity, item
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, using exact integer arithmetic.

    A dual-feasible function resizes items so that any feasible bin stays feasible, so the resized
    total also gives a lower bound. Two families are combined. A threshold function drops items below
    the threshold and rounds items above ``capacity - threshold`` up to a full bin. A rounding function
    of order ``k`` rounds sizes down to units of ``1 / (k + 1)`` of a bin and counts ``k`` units as a full bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    # The bound can only increase at thresholds that round another size up to a full bin.
    thresholds = np.append(capacity + 1 - sizes[2 * sizes > capacity], 0)
    first_kept = np.searchsorted(sizes, thresholds)
    first_full = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bins = len(lengths) - offsets_from_lengths(counts)[first_full]

    def compute_bound(resized: np.ndarray, bin_size: int) -> int:
        prefix_sums = offsets_from_lengths(resized * counts)
        return int(
            (
                full_bins
                - (prefix_sums[first_kept] - prefix_sums[first_full]) // bin_size
            ).max()
        )

    def round_sizes(order: int) -> np.ndarray:
        units, remainder = np.divmod(sizes * (order + 1), capacity)
        return np.where(remainder == 0, sizes * order, units * capacity)

    orders = range(1, _MAX_ORDER + 1)
    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(order), order * capacity) for order in orders),
    )
