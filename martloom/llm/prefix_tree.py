"""Jaccard similarity join over one tile of sets, using a prefix tree (trie).

Stored sets are indexed as token paths in a global order, so sets with a common prefix share a
branch. All probe sets traverse the tree together, each tracking its overlap with the current path,
so a branch is compared only once for all the sets below it. A subtree is pruned for a probe as soon
as the remaining tokens of either one are too few to reach the overlap that the threshold requires.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from martloom.llm.arrays import offsets_from_lengths, owners

# Probes are encoded as bitsets with one bit per token, in chunks of at most this many bits.
MAX_PROBE_BITS = 1 << 29


@dataclass
class Branch:
    """A tree node holding a run of tokens shared by all sets in its subtree, and its pruning bounds."""

    tokens: np.ndarray
    ending_here: np.ndarray
    smallest_set: int
    longest_rest: int
    children: list[Branch] = field(default_factory=list)


def find_similar_pairs(
    paths: list[np.ndarray],
    sizes: np.ndarray,
    stored: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a boolean matrix of the (stored, probe) pairs with Jaccard similarity of at least ``threshold``.

    Each path lists a set's token ranks in ascending order. Paths may omit tokens that are unique
    to one set, so the true ``sizes`` are passed separately.
    """
    matches = np.zeros((len(paths), len(paths)), bool)
    if len(stored):
        root = build_tree(paths, sizes, stored)
        n_bits = 64 * (
            max((int(path[-1]) for path in paths if len(path)), default=0) // 64 + 1
        )
        chunk_size = max(1, MAX_PROBE_BITS // n_bits)
        for start in range(0, len(probes), chunk_size):
            _traverse(
                root,
                paths,
                sizes,
                probes[start : start + chunk_size],
                n_bits,
                threshold,
                matches,
            )
    return matches


def build_tree(
    paths: list[np.ndarray], sizes: np.ndarray, stored: np.ndarray
) -> Branch:
    """Build a compressed prefix tree of the stored sets.

    Sorting lexicographically makes each subtree's sets contiguous. A branch ends where two of them diverge.
    """
    order = np.array(
        sorted(stored, key=lambda set_idx: paths[set_idx].astype(">u4").tobytes())
    )
    lengths = np.array([len(paths[set_idx]) for set_idx in order])
    prefix_lengths = np.array(
        [_common_prefix_length(paths[i], paths[j]) for i, j in pairwise(order)],
        np.int64,
    )
    roots = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        end = prefix_lengths[low : high - 1].min(initial=lengths[low])
        child_start = low + np.count_nonzero(lengths[low:high] == end)
        max_suffix = lengths[low:high].max() - end
        branch = Branch(
            paths[order[low]][depth:end],
            order[low:child_start],
            sizes[order[low:high]].min(),
            max_suffix,
        )
        siblings.append(branch)
        if child_start < high:
            splits = (
                child_start
                + 1
                + np.flatnonzero(prefix_lengths[child_start : high - 1] == end)
            )
            stack.extend(
                (branch.children, *child_range, end)
                for child_range in pairwise([child_start, *splits, high])
            )
    return roots[0]


def _traverse(
    root: Branch,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    probes: np.ndarray,
    n_bits: int,
    threshold: Fraction,
    matches: np.ndarray,
) -> None:
    offsets = offsets_from_lengths([len(paths[probe]) for probe in probes])
    positions = (
        np.concatenate([paths[probe] for probe in probes]) + owners(offsets) * n_bits
    )
    bitsets = _to_bitset(positions, len(probes) * n_bits // 64).reshape(len(probes), -1)
    probe_sizes = sizes[probes]

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    stack = [
        (
            root,
            np.arange(len(probes)),
            np.zeros(len(probes), np.int64),
            np.diff(offsets),
        )
    ]
    while stack:
        branch, active, overlap, remaining = stack.pop()
        if len(branch.tokens):
            first, last = branch.tokens[[0, -1]] // 64
            intersection = bitsets[active, first : last + 1] & _to_bitset(
                branch.tokens - first * 64, last + 1 - first
            )
            overlap = overlap + np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
            remaining = offsets[active + 1] - np.searchsorted(
                positions, active * n_bits + branch.tokens[-1], "right"
            )
        for set_idx in branch.ending_here:
            matches[set_idx, probes[active]] = meets_threshold(
                overlap, probe_sizes[active] + sizes[set_idx]
            )
        can_match = meets_threshold(
            overlap + np.minimum(remaining, branch.longest_rest),
            probe_sizes[active] + branch.smallest_set,
        )
        if branch.children and can_match.any():
            probe_state = active[can_match], overlap[can_match], remaining[can_match]
            stack.extend((child, *probe_state) for child in branch.children)


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    mismatches = np.flatnonzero(one[: len(other)] != other[: len(one)])
    return mismatches[0] if len(mismatches) else min(len(one), len(other))


def _to_bitset(positions: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(n_words, np.uint64)
    np.add.at(bits, positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64))
    return bits
