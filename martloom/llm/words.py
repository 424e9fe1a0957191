"""Split batches of texts into words, word shingles and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martloom.llm.arrays import (
    offsets_after_drop,
    offsets_from_lengths,
    concat_ranges,
    mix64,
)

# Odd multiplier (2**64 divided by the golden ratio) for order-dependent hash combining.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (U+0009 to U+000D and space)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = offsets_from_lengths(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        ).without_empty()

    def respelled(self, replacements: pa.Array) -> Words:
        """Return a copy with each vocabulary word mapped to the corresponding entry in ``replacements``."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def without_empty(self) -> Words:
        is_empty = self.codes == self.vocabulary.index("").as_py()
        return Words(
            self.vocabulary,
            self.codes[~is_empty],
            offsets_after_drop(self.bounds, is_empty),
        )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with per-text offsets.

    ASCII letters are lowercased. A text shorter than ``shingle_size`` words produces a single shingle
    of all its words, and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    lengths = np.diff(words.bounds)

    # Zero-pad each text so that a short text's shingle doesn't include words from the next text.
    starts = offsets_from_lengths(lengths + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = offsets_from_lengths(counts)
    sort_lists(shingles, offsets)
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets_after_drop(offsets, is_duplicate)


def sort_lists(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, along with per-string offsets."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets_from_lengths(
        pc.utf8_length(strings).to_numpy()
    )


def hash_character_ngrams(
    vocabulary: pa.Array, sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, padded with a space on both sides, into ``2**bits`` buckets.

    Return the flat array of bucket indices in word order, along with per-word offsets.
    """
    chars, offsets = code_points(pc.binary_join_element_wise("", vocabulary, "", " "))
    lengths = np.diff(offsets)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(chars))
    padded = np.concatenate([chars, np.zeros(max(sizes), chars.dtype)])
    ngram_hashes = np.zeros(len(chars), np.uint64)
    buckets = []
    for size in range(1, max(sizes) + 1):
        ngram_hashes = mix64(ngram_hashes + padded[size - 1 : size - 1 + len(chars)])
        if size in sizes:
            buckets.append((ngram_hashes >> np.uint64(64 - bits)).astype(np.int32))
    fits_in_word = remaining_chars[:, None] >= np.sort(sizes)
    counts = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    return np.stack(buckets, axis=1)[fits_in_word], offsets_from_lengths(counts)
