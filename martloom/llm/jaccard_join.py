"""Exact n-gram Jaccard self-join using prefix filtering and prefix trees.

Shingles are sorted globally by ascending document frequency. Two similar sets must share one of
their first few shingles in that order, so these prefixes determine the candidate buckets
(``set_join`` groups the candidates and ``prefix_tree`` joins them). Boilerplate sorts last, so it
does not generate candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.arrays import (
    offsets_after_drop,
    offsets_from_lengths,
    from_binary,
    sum_lists,
    owners,
    concat_ranges,
    mix64,
    slice_by_weight,
    to_binary,
)
from martloom.llm.set_join import Similarity, cluster_documents, profile_sets
from martloom.llm.tasks import Columns, map_batches, map_groups, sum_counts
from martloom.llm.words import build_shingle_sets, sort_lists
from martloom.operators.frames import work_tables

COUNTER_BITS = 22

# Counts are quantised to log-scale levels and stored in the top byte of a shingle's sort key.
_LEVELS_PER_DOUBLING = 6
_LEVEL_SHIFT = np.uint64(56)

# A shingle is a hot key if its count exceeds four times the median, clipped to this range of document counts.
# Hot keys are salted so their rows don't land in one partition before being counted and split into tiles.
_SKEW_THRESHOLDS = (1 << 8, 1 << 20)

_POSTINGS_SCHEMA = "shingle bigint, salt int, set_id bigint, size int, reach int"
_POSTINGS_PER_BATCH = 1 << 18


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    counter_bits: int = COUNTER_BITS,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents with similar shingle sets, with no false negatives.

    Returns ``doc_id``, ``n_shingles``, ``n_links`` (the number of directly linked documents) and
    ``component_id`` (the smallest id in the connected component). Text is split on ASCII whitespace
    with A-Z lowercased, and shingles are compared by 64-bit hash. They are ordered using
    ``2**counter_bits`` shared counters, which are broadcast as one byte each and only affect performance.

    Counting links is quadratic in the size of a near-duplicate group. Disabling ``count_links`` omits
    ``n_links`` and skips comparing documents already known to be connected; the components are the same.

    A text with fewer words than the shingle width has one shingle. A null or blank text has none and
    is never linked. Rows are deduplicated by id, keeping the longest text. Rows with a null id collapse
    into one row with no links and a null ``component_id``. Other columns are ignored.
    """
    (sort_key_fn, skew_level), ratio = (
        _build_frequency_order(docs, similarity.width, counter_bits),
        similarity.ratio,
    )

    def extract_prefixes(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
        keys = sort_key_fn(shingles)
        sizes = np.diff(bounds)
        sort_lists(keys, bounds)
        lengths = np.minimum(
            sizes,
            sizes * (ratio.denominator - ratio.numerator) // ratio.denominator + 1,
        )
        return to_binary(
            keys[concat_ranges(bounds[:-1], lengths)], offsets_from_lengths(lengths)
        )

    with work_tables(docs.sparkSession) as store:
        profiles = store(profile_sets(docs, similarity, extract_prefixes))
        emit_postings = partial(_emit_prefix_postings, ratio=ratio, crowded=skew_level)
        postings = map_batches(
            profiles.select("set_id", "size", "signature"),
            emit_postings,
            _POSTINGS_SCHEMA,
        )
        candidates = map_groups(
            postings,
            ["shingle", "salt"],
            _build_candidate_buckets,
            "bucket bigint, set_id bigint",
            order=["size", "set_id"],
        )
        return cluster_documents(
            docs, profiles, candidates, similarity, sort_key_fn, count_links
        )


def _build_frequency_order(
    docs: DataFrame, width: int, counter_bits: int
) -> tuple[Callable[[np.ndarray], np.ndarray], int]:
    """Return a sort key function based on approximate document frequency, and the hot-key threshold level."""
    shift = np.uint64(64 - counter_bits)

    def count_shingles(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        np.add.at(
            counts,
            (build_shingle_sets(batch["text"], width)[0] >> shift).view(np.int64),
            1,
        )

    counts = sum_counts(docs.select("text"), count_shingles, 1 << counter_bits)
    # Subtract the baseline that rare shingles add to every counter, which grows with the corpus.
    adjusted_counts = (counts - counts.min()).astype(np.float32)
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_level(adjusted_counts))

    def get_sort_keys(shingles: np.ndarray) -> np.ndarray:
        level = levels.value[(shingles >> shift).view(np.int64)].astype(np.uint64)
        return level << _LEVEL_SHIFT | shingles >> np.uint64(8)

    return get_sort_keys, int(
        _frequency_level(np.clip(4 * np.median(adjusted_counts), *_SKEW_THRESHOLDS))
    )


def _frequency_level(doc_counts: np.ndarray) -> np.ndarray:
    return (np.log2(doc_counts + 1) * _LEVELS_PER_DOUBLING).astype(np.uint8)


def _emit_prefix_postings(
    batches: Iterator[pa.RecordBatch], ratio: Fraction, crowded: int
) -> Iterator[Columns]:
    """Yield a posting for each prefix shingle of each distinct set, salting frequency levels above ``crowded``.

    ``reach`` is the size of the largest matching set for which this can be the first shared shingle.
    """
    numerator, denominator = ratio.as_integer_ratio()
    for batch in batches:
        keys, bounds = from_binary(batch["signature"], np.uint64)
        ids, first_idx = np.unique(batch["set_id"].to_numpy(), return_index=True)
        sizes, starts, lengths = (
            batch["size"].to_numpy()[first_idx],
            bounds[first_idx],
            np.diff(bounds)[first_idx],
        )
        for chunk in slice_by_weight(lengths, _POSTINGS_PER_BATCH):
            set_id, size, start = (
                np.repeat(column[chunk], lengths[chunk])
                for column in (ids, sizes, starts)
            )
            key_idx = concat_ranges(starts[chunk], lengths[chunk])
            max_size = (size - (key_idx - start)) * (
                denominator + numerator
            ) // numerator - size
            salt = np.where(
                keys[key_idx] >> _LEVEL_SHIFT > crowded, set_id.astype(np.int32) | 1, 0
            )
            yield keys[key_idx].view(np.int64), salt, set_id, size, max_size.clip(
                max=np.iinfo(np.int32).max
            )


def _build_candidate_buckets(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Filter each shingle's size-sorted postings to the sets that may match another within the size limits.

    The bucket id is a hash of its members, so the many shingles shared by two near-duplicates map to one bucket.
    Salted rows pass through unfiltered, with their shingle as the bucket id.
    """
    shingle, salt, set_id, size, max_size = (
        column.to_numpy() for column in batch.columns
    )
    yield shingle[salt != 0], set_id[salt != 0]

    group = owners(bounds)
    is_first_unsalted = np.append(
        True, (group[1:] != group[:-1]) | (set_id[1:] != set_id[:-1])
    ) & (salt == 0)
    bounds = offsets_after_drop(bounds, ~is_first_unsalted)
    group, set_id, size, max_size = (
        column[is_first_unsalted] for column in (group, set_id, size, max_size)
    )
    # Pack the group index into the high bits so a single running maximum covers all groups.
    running_max = np.maximum.accumulate(group << 32 | max_size)
    is_candidate = np.zeros(len(group), bool)
    is_candidate[:-1] = (group[1:] == group[:-1]) & (size[1:] <= max_size[:-1])
    is_candidate[1:] |= (running_max[:-1] >= group[1:] << 32 | size[1:]) & (
        size[bounds[group[1:]]] <= max_size[1:]
    )
    bucket_ids = sum_lists(
        mix64(set_id[is_candidate].view(np.uint64)),
        offsets_after_drop(bounds, ~is_candidate),
    )
    yield bucket_ids[group[is_candidate]].view(np.int64), set_id[is_candidate]
