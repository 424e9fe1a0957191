"""MinHash text fingerprints (Broder, 1997) and near-duplicate clustering with LSH banding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import mix64, slice_by_weight, to_binary, to_structs
from martloom.llm.linking import bloom_might_contain
from martloom.llm.set_join import Similarity, cluster_documents, profile_sets
from martloom.llm.tasks import SLICE_BYTES, make_text_udf
from martloom.llm.words import build_shingle_sets
from martloom.operators.frames import summarise, work_tables

# Only 16 bits of each minimum are kept, so unrelated values collide with probability 1/65,536.
_VALUE = np.dtype("<u2")

# Sized so that a chunk stays in the CPU cache while all permutations are applied to it.
_SHINGLES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """A family of permutations. Fingerprints are only comparable for the same family and shingle width."""

    permutations: int = 128
    rows_per_band: int = 6
    seed: int = 0

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each set's MinHash signature using multiply-add-shift hashing, a strongly universal family."""
        seeds = mix64(np.array([self.seed + 1], np.uint64)) + np.arange(
            2 * self.permutations, dtype=np.uint64
        )
        coefficients = mix64(seeds).reshape(-1, 2)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        stops = offsets[non_empty + 1]
        keys = shingles >> np.uint64(32)
        minima = np.empty((self.permutations, len(non_empty)), np.uint64)
        for batch in slice_by_weight(stops - starts, _SHINGLES_PER_CHUNK):
            chunk = keys[starts[batch][0] : stops[batch][-1]]
            chunk_offsets = starts[batch] - starts[batch][0]
            permuted = np.empty_like(chunk)
            for permutation_minima, (multiplier, increment) in zip(
                minima, coefficients
            ):
                np.multiply(chunk, multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(
                    permuted, chunk_offsets, out=permutation_minima[batch]
                )
        signatures = np.full(
            (len(offsets) - 1, self.permutations), np.iinfo(_VALUE).max, _VALUE
        )
        signatures[non_empty] = mix64(minima.T).astype(_VALUE)
        return to_binary(
            signatures.ravel(), np.arange(len(offsets)) * self.permutations
        )

    def bands(self, fingerprint: Column) -> Column:
        """Hash each LSH band of a fingerprint. Trailing values that don't fill a band are ignored."""
        band_bytes = self.rows_per_band * _VALUE.itemsize
        num_bands = self.permutations // self.rows_per_band
        return F.array(
            *(
                F.xxhash64(
                    F.lit(band), fingerprint.substr(band * band_bytes + 1, band_bytes)
                )
                for band in range(num_bands)
            )
        )


def with_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, str],
    width: int = 5,
    family: MinHash = MinHash(),
) -> DataFrame:
    """Add or replace a binary fingerprint column for each ``name: text column`` in ``text_cols``.

    Each full text is split into shingles of ``width`` words, with A-Z lowercased; a shorter text is one
    shingle. Equal texts have equal fingerprints. Null and blank texts share a sentinel fingerprint that
    is distinct from all others. Rows are processed independently, and other columns are preserved.
    """

    def compute_signatures(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(
            [column.cast(pa.string()).fill_null("") for column in columns]
        ).dictionary_encode()
        fingerprints = family.sign(*build_shingle_sets(encoded.dictionary, width)).take(
            encoded.indices
        )
        num_rows = len(columns[0])
        return to_structs(
            **{
                f"text_{n}": fingerprints[n * num_rows : (n + 1) * num_rows]
                for n in range(len(columns))
            }
        )

    fields = ", ".join(f"text_{n}: binary" for n in range(len(text_cols)))
    signature_udf = make_text_udf(
        df.sparkSession,
        compute_signatures,
        f"struct<{fields}>",
        SLICE_BYTES // len(text_cols),
    )
    signatures = signature_udf(*text_cols.values())
    return df.withColumns(
        {name: signatures[f"text_{n}"] for n, name in enumerate(text_cols)}
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching values in their fingerprints."""
    size = F.lit(_VALUE.itemsize)
    positions = F.sequence(F.lit(1), F.length(left), size)
    return F.size(
        F.filter(
            positions, lambda pos: left.substr(pos, size) == right.substr(pos, size)
        )
    ) / F.size(positions)


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    family: MinHash = MinHash(),
    count_links: bool = True,
) -> DataFrame:
    """Find candidate pairs by LSH banding, and link those whose exact Jaccard similarity meets the threshold.

    There are no false positives. With the default 21 bands of 6 values, the false negative rate is 1 in
    600 at similarity 0.8 and 1 in 8 million at 0.9. Columns, ``count_links`` and edge cases are as in
    ``jaccard_join``: blank texts are never linked, the longest text is used for a duplicate id, and a
    null id has no cluster.
    """
    with work_tables(docs.sparkSession) as store:
        profiles = store(profile_sets(docs, similarity, family.sign))
        bucket = F.explode(family.bands(F.col("signature"))).alias("bucket")
        banded = profiles.filter("size > 0").select(bucket, "set_id")
        shared_buckets = store(
            summarise(banded, ["bucket"], mixed="min(set_id) < max(set_id)").filter(
                "mixed"
            )
        )
        candidates = banded.filter(bloom_might_contain("bucket", shared_buckets))
        return cluster_documents(
            docs, profiles, candidates, similarity, count_links=count_links
        )
