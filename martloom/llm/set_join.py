"""Cluster near-duplicate documents by exact verification of bucketed candidate shingle sets.

Candidates arrive in overlapping buckets, keyed by rare shingle or MinHash band, and a long document
falls into thousands of them. Shuffling its text to each would take space quadratic in its length, so
buckets are prefiltered using parity bitmaps of about one bit per shingle, whose Hamming distance never
exceeds that of the sets (Sandes et al., "Bitmap filter", 2020). Pairs that pass form candidate components.
Each text is then shuffled only to its own component, where a prefix tree finds the exact links.

Identical sets are deduplicated. Large buckets and components are split into tiles, and a tile emits
one row per document, never per pair. Only link counting requires comparing every pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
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
    mix64,
    to_binary,
    to_structs,
)
from martloom.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    count_blocks,
    label_components,
    summarise_links,
    bloom_might_contain,
    find_spanning_edges,
    assign_tiles,
    with_components,
)
from martloom.llm.prefix_tree import find_similar_pairs
from martloom.llm.tasks import Columns, per_group, map_groups, make_text_udf
from martloom.llm.words import build_shingle_sets, sort_lists
from martloom.operators.components import connected_components
from martloom.operators.frames import (
    latest_per_key,
    materialise,
    summarise,
    work_tables,
)
from martloom.operators.joins import skew_join

_PROFILE_SCHEMA = "struct<set_id: bigint, set_check: bigint, size: bigint, bitmap: binary, signature: binary>"

# When deduplicating by doc_id, keep the row that ranks highest on these expressions.
_TIEBREAKERS = {"text_bytes": "octet_length(text)", "text_hash": "xxhash64(text)"}

# Sets above the baseline size use more of a block's capacity. A block holds _BITMAPS_PER_SET times
# as many bitmaps as sets.
_BASELINE_SET_SIZE = 2048
_BITMAPS_PER_SET = 8
_WEIGHT = f"greatest(1, size / {_BASELINE_SET_SIZE})"


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8
    sets_per_block: int = 1024

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "needs a width of at least 1 and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point error cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def profile_sets(
    docs: DataFrame,
    similarity: Similarity,
    signature_fn: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Compute each row's shingle set profile: 128-bit digest, size, bitmap and ``signature`` from ``signature_fn``."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, similarity.width)
        hashes = mix64(shingles)
        return to_structs(
            set_id=sum_lists(hashes, offsets).view(np.int64),
            set_check=sum_lists(shingles, offsets).view(np.int64),
            size=np.diff(offsets),
            bitmap=_build_parity_bitmaps(hashes, offsets, similarity.threshold),
            signature=signature_fn(shingles, offsets),
        )

    profile_col = make_text_udf(docs.sparkSession, compute_profiles, _PROFILE_SCHEMA)(
        "text"
    )
    return (
        _with_tiebreakers(docs)
        .withColumn("profile", profile_col)
        .select("doc_id", *_TIEBREAKERS, "profile.*")
    )


def cluster_documents(
    docs: DataFrame,
    profiles: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    order: Callable[[np.ndarray], np.ndarray] = np.asarray,
    count_links: bool = True,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``n_links`` (only with ``count_links``) and ``component_id``.
    ``candidates`` maps ``set_id`` to ``bucket``; every similar pair that shares a bucket is found.
    ``order`` maps shingles to their sort keys in the prefix tree.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        texts = latest_per_key(
            _with_tiebreakers(docs).filter(bloom_might_contain("doc_id", tiles)),
            ["doc_id"],
            list(_TIEBREAKERS),
        )
        with_text = tiles.join(texts.select("doc_id", "text").hint("merge"), "doc_id")
        join_fn = per_group(partial(_join_tile, similarity=similarity, order=order))
        return map_groups(
            with_text, ["home", "tile"], join_fn, LINK_SUMMARY_SCHEMA, order=["doc_id"]
        )

    with work_tables(docs.sparkSession) as store:
        documents = latest_per_key(
            profiles.drop("bitmap", "signature"), ["doc_id"], list(_TIEBREAKERS)
        )
        documents = store(
            documents.drop(*_TIEBREAKERS).selectExpr(
                "*", "size > 0 AND doc_id IS NOT NULL AS linkable"
            )
        )
        set_keys = ["set_id", "set_check", "size", "linkable"]
        sets = summarise(
            documents.filter("linkable"),
            set_keys,
            node="min(doc_id)",
            copies="count(*)",
        )

        candidate_components = _find_candidate_components(
            candidates, profiles, similarity, store
        )
        candidate_docs = store(
            sets.join(candidate_components, "set_id").selectExpr(
                "node AS doc_id", "copies", "size", "home"
            )
        )
        if count_links:
            block_counts = count_blocks(
                candidate_docs, "home", _WEIGHT, similarity.sets_per_block
            )
            summaries = store(
                verify_tiles(
                    assign_tiles(candidate_docs, block_counts, "home", "doc_id")
                )
            )
        else:
            summaries = find_spanning_edges(
                candidate_docs,
                "home",
                "doc_id",
                _WEIGHT,
                similarity.sets_per_block,
                verify_tiles,
                store,
            )

        members = skew_join(documents, sets, set_keys).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(node, doc_id) AS node",
            "coalesce(copies, 1) AS copies",
        )
        components = with_components(members, summaries)
        return materialise(components if count_links else components.drop("n_links"))


def _with_tiebreakers(docs: DataFrame) -> DataFrame:
    tiebreaker_exprs = [f"{sql} AS {name}" for name, sql in _TIEBREAKERS.items()]
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text", *tiebreaker_exprs)


def _build_parity_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray, threshold: float
) -> pa.Array:
    """Build a bitmap for each set by toggling one bit per hash.

    Widths are powers of two and several times the maximum distance allowed by the threshold.
    """
    sizes = np.diff(offsets)
    max_distances = 2 * sizes * (1 - threshold) / (1 + threshold)
    widths = 2 ** np.ceil(np.log2(np.maximum(6 * max_distances, 128))).astype(np.int64)
    starts = offsets_from_lengths(widths)
    positions = np.repeat(starts[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    return to_binary(
        np.packbits(np.bincount(positions, minlength=starts[-1]).astype(np.uint8) & 1),
        starts // 8,
    )


def _find_candidate_components(
    candidates: DataFrame,
    profiles: DataFrame,
    similarity: Similarity,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the component id (``home``) of each ``set_id`` that may have a match. Similar sets share a component."""

    def prefilter_tiles(tiles: DataFrame) -> DataFrame:
        with_bitmaps = tiles.join(
            profiles.select("set_id", "size", "bitmap").distinct().hint("merge"),
            ["set_id", "size"],
        )
        prefilter_fn = per_group(partial(_prefilter_tile, ratio=similarity.ratio))
        # Sort each tile so that edges point to the smallest set_id and are deterministic across retries.
        edges = map_groups(
            with_bitmaps,
            ["bucket", "tile"],
            prefilter_fn,
            "node bigint, parent bigint",
            order=["set_id"],
        )
        return edges.distinct()

    members = store(
        candidates.distinct().join(
            profiles.select("set_id", "size").distinct().hint("merge"), "set_id"
        )
    )
    capacity = similarity.sets_per_block * _BITMAPS_PER_SET
    components = connected_components(
        find_spanning_edges(
            members, "bucket", "set_id", _WEIGHT, capacity, prefilter_tiles, store
        )
    )
    return components.selectExpr(
        "explode(array(node, parent)) AS set_id", "parent AS home"
    ).distinct()


def _prefilter_tile(tile: pa.RecordBatch, ratio: Fraction) -> Columns:
    """Return edges connecting the sets that pass the size and bitmap filters."""
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    words, offsets = from_binary(tile["bitmap"], np.uint64)
    widths, (numer, denom) = np.diff(offsets), ratio.as_integer_ratio()

    def find_edges(width: int) -> np.ndarray:
        """Find edges at one bitmap width. Each pair is compared at its narrower width by XOR-folding the wider bitmap."""
        selected = np.flatnonzero(
            (widths >= width) & (sizes * numer <= sizes[widths == width].max() * denom)
        )
        reshaped = (
            words[offsets[set_idx] : offsets[set_idx + 1]].reshape(-1, width)
            for set_idx in selected
        )
        bitmaps = np.array([np.bitwise_xor.reduce(chunks) for chunks in reshaped])
        set_sizes = sizes[selected]

        def may_match(idx: int, others: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(bitmaps[others] ^ bitmaps[idx]).sum(
                axis=1, dtype=np.int64
            )
            min_distance = np.maximum(
                hamming_distance, np.abs(set_sizes[others] - set_sizes[idx])
            )
            return min_distance * (denom + numer) <= (
                set_sizes[others] + set_sizes[idx]
            ) * (denom - numer)

        return ids[
            np.stack([selected, selected[label_components(len(selected), may_match)]])
        ]

    node, parent = np.concatenate(
        [find_edges(width) for width in set(widths.tolist())], axis=1
    )
    return node[node != parent], parent[node != parent]


def _join_tile(
    tile: pa.RecordBatch,
    similarity: Similarity,
    order: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    shingles, offsets = build_shingle_sets(tile["text"], similarity.width)
    distinct, codes, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared_codes = np.flatnonzero(counts > 1)
    rank_by_code = np.full(len(distinct), -1)
    rank_by_code[
        shared_codes[np.argsort(order(distinct[shared_codes]), kind="stable")]
    ] = np.arange(len(shared_codes))
    ranks = rank_by_code[codes]
    paths = ranks[ranks >= 0]
    path_offsets = offsets_after_drop(offsets, ranks < 0)
    sort_lists(paths, path_offsets)
    side = tile["side"].to_numpy()
    stored = np.flatnonzero(side >= 0)
    probes = np.flatnonzero(side <= 0)
    matches = find_similar_pairs(
        np.split(paths, path_offsets[1:-1]),
        np.diff(offsets),
        stored,
        probes,
        similarity.ratio,
    )
    return summarise_links(
        tile["doc_id"].to_numpy(), tile["copies"].to_numpy(), matches
    )
