"""Tests for lattice-hash deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from martloom.llm.embedding_dedup import (
    E8_ROOTS,
    LatticeHash,
    find_near_duplicate_vectors,
    nearest_e8,
)
from martloom.llm.queries import embedding_classes
from martloom.operators.frames import literal_frame
from tests.llm.corpus import summarize_components, with_conflicting_columns
from tests.support.rows import read_rows, values

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, dimensions: int, seed: int
) -> np.ndarray:
    """Generate vectors where rows ``2i`` and ``2i + 1`` have the given cosine similarity."""
    base, noise = np.random.default_rng(seed).normal(size=(2, count, dimensions))
    base = l2_normalize(base)
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    return np.hstack(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    ).reshape(-1, dimensions)


def brute_force_dedup(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = np.triu(
        (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93)
        & (labels[:, None] == labels),
        1,
    )
    components = summarize_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, degree, component_id, n == component_id)
        for n, (degree, component_id) in sorted(components.items())
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


@pytest.mark.parametrize("dimensions", [5, 64, 384])
def test_recall_at_similarity_threshold(dimensions):
    matrix = make_pairs_with_cosine(0.93, 1500, dimensions, seed=1)

    def recall(lattice: LatticeHash) -> float:
        cells = lattice.cells(matrix)
        return (cells[::2] == cells[1::2, :, :1]).any(axis=(1, 2)).mean()

    assert recall(LatticeHash()) > 0.98 > recall(LatticeHash(probes=0))


def test_links_only_pairs_above_threshold(spark):
    matrix = np.vstack(
        [
            make_pairs_with_cosine(0.930001, 300, 64, seed=2),
            make_pairs_with_cosine(0.929999, 300, 64, seed=3),
        ]
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [(n, row, 0) for n, row in enumerate(matrix.tolist())]
        )
    )
    link_counts = np.array([count for _, count in values(result, "vec_id", "n_links")])
    assert (
        link_counts.max() == 1
        and link_counts[:600].mean() > 0.97
        and not link_counts[600:].any()
    )


def test_large_duplicate_clusters_are_tiled_without_double_counting_links(spark):
    rng = np.random.default_rng(4)
    centres = l2_normalize(rng.normal(size=(40, 64)))
    matrix = (
        centres[rng.choice([0] * 20 + list(range(40)), 500)]
        + rng.normal(size=(500, 64)) * 0.012
    )
    matrix = np.vstack([matrix, matrix[:3].repeat(30, axis=0), matrix[:20] * 7])
    labels = rng.integers(2, size=len(matrix))
    df = make_embeddings_df(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    )
    result = find_near_duplicate_vectors(df, LatticeHash(vectors_per_block=16))
    assert values(result, *RESULT_COLUMNS) == brute_force_dedup(matrix, labels)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e200, 2e200], 1),
        (22, [1e-200, 2e-200], 1),
    ]
    assert values(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)), *RESULT_COLUMNS
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(15)),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
    ]
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_sample_embeddings_match_brute_force(spark, corpus):
    rows = sorted(read_rows(corpus, "embeddings"), key=lambda row: row["vec_id"])
    matrix, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert values(
        embedding_classes(spark, corpus), *RESULT_COLUMNS
    ) == brute_force_dedup(matrix, labels)
