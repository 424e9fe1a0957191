"""Near-duplicate vector detection using multi-probe LSH on the E8 lattice (based on Jégou et al., 2008).

Each hash table projects the unit vectors onto a few random eight-dimensional blocks and quantises
each block to the nearest point of E8, the best known lattice quantiser in eight dimensions. Those
points define a vector's home cell; it also probes the closest neighbouring cells. Candidate pairs
that collide in a cell are verified by cosine similarity in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.arrays import mix64
from martloom.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    summarise_links,
    bloom_might_contain,
    assign_tiles,
    with_components,
)
from martloom.llm.tasks import Columns, map_batches, map_groups
from martloom.operators.frames import (
    latest_per_key,
    materialise,
    summarise,
    work_tables,
)
from martloom.operators.joins import skew_join

# The 240 shortest vectors of E8: the offsets from a lattice point to its neighbouring cells.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Projections are scaled so that a pair at the threshold differs by about this much per coordinate.
_PROJECTION_SCALE = 0.155

_VECTORS_PER_CHUNK = 2048

# ``lives`` is true for a vector's home cell (one per hash table) and false for the neighbours it probes.
_PROBE_SCHEMA = "cell bigint, node bigint, lives boolean"

_IS_VALID_VECTOR = """coalesce(vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> abs(x) < double('inf')), false)"""


@dataclass(frozen=True)
class LatticeHash:
    """E8 lattice LSH. The defaults give about 99% recall at the threshold and nearly 100% above it.

    Very large label groups need more ``blocks`` to reduce random collisions, which then requires more ``tables``.
    """

    threshold: float = 0.93
    tables: int = 20
    blocks: int = 3
    probes: int = 4
    seed: int = 0
    vectors_per_block: int = 1024

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell hashes indexed by vector, table and probe. Probe 0 is the vector's home cell."""
        hashes = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(unit_vectors), _VECTORS_PER_CHUNK):
            chunk = slice(start, start + _VECTORS_PER_CHUNK)
            for table in range(self.tables):
                hashes[chunk, table] = self._probe(
                    unit_vectors[chunk],
                    *_build_hash_params(self, table, unit_vectors.shape[1]),
                )
        return hashes

    def _probe(
        self,
        unit_vectors: np.ndarray,
        projection: np.ndarray,
        shift: np.ndarray,
        coeffs: np.ndarray,
    ) -> np.ndarray:
        """Hash the home and probe cells. The hash is linear in the lattice point, so each probe is one addition."""
        points = (unit_vectors @ projection + shift).reshape(-1, 8)
        nearest = nearest_e8(points)
        home_cell = (2 * nearest).astype(np.int64).reshape(
            len(unit_vectors), -1
        ) @ coeffs[:-1] + coeffs[-1]
        hash_deltas = (
            coeffs[:-1].reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)
        ).ravel()
        probe_scores = ((points - nearest) @ E8_ROOTS.T).reshape(len(unit_vectors), -1)
        cells = [home_cell]
        for _ in range(self.probes):
            closest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(unit_vectors)), closest] = -np.inf
            cells.append(home_cell + hash_deltas[closest])
        return np.stack(cells, axis=1)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 points, choosing between D8 (integer points with an even sum) and D8 + 1/2."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer, half_integer)


def find_near_duplicate_vectors(
    vectors: DataFrame, lattice: LatticeHash = LatticeHash()
) -> DataFrame:
    """Link ``vec_id, embedding, label`` rows that share a label and meet the cosine similarity threshold.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest id
    in the connected component) and ``kept``. No link is below the threshold, and identical vectors always link.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has
    no label. Vectors of different dimensions are not linked to each other. Rows are deduplicated by id,
    keeping the greatest by label and embedding. Rows with a null id collapse into one kept row with
    a null ``component_id``. Other columns are ignored.
    """
    with work_tables(vectors.sparkSession) as store:
        df = vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            "label",
            "embedding",
            f"{_IS_VALID_VECTOR} AS usable",
        )
        df = latest_per_key(df, ["vec_id"], ["label", "embedding"])
        dedup_key = ["label", "embedding", "usable"]
        nodes = store(
            summarise(
                df.filter("usable"), dedup_key, node="min(vec_id)", copies="count(*)"
            )
        )
        scoped = nodes.selectExpr("*", "xxhash64(label, size(embedding)) AS scope")

        # Shuffle only ids at first; join the embeddings back for cells with more than one vector.
        probe_fn = partial(_probe_cells, lattice=lattice)
        probes = map_batches(
            scoped.select("node", "scope", "embedding"), probe_fn, _PROBE_SCHEMA
        )
        cells = summarise(
            probes, ["cell"], members="count(*)", inhabited="bool_or(lives)"
        )
        cells = cells.filter("members > 1 AND inhabited")
        blocks = store(
            cells.selectExpr(
                "cell", f"ceil(members / {lattice.vectors_per_block}) AS blocks"
            )
        )
        tiles = assign_tiles(
            probes.filter(bloom_might_contain("cell", blocks)), blocks, "cell", "node"
        ).join(scoped, "node")
        summaries = store(
            map_groups(
                tiles,
                ["cell", "tile"],
                partial(_verify_candidates, lattice=lattice),
                LINK_SUMMARY_SCHEMA,
            )
        )

        members = skew_join(df, nodes, dedup_key).selectExpr(
            "vec_id", "coalesce(node, vec_id) AS node", "coalesce(copies, 1) AS copies"
        )
        return materialise(
            with_components(members, summaries).selectExpr(
                "*", "vec_id <=> component_id AS kept"
            )
        )


@cache
def _build_hash_params(
    lattice: LatticeHash, table: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a hash table's scaled orthogonal projection, random shift and cell hash coefficients."""
    rng = np.random.default_rng([lattice.seed, table])
    projected_dims = 8 * lattice.blocks
    padded_dims = max(dimensions, projected_dims)
    distance = max(np.sqrt(2 - 2 * lattice.threshold), 1e-3)
    basis = np.linalg.qr(rng.standard_normal((padded_dims, projected_dims)))[0][
        :dimensions
    ]
    coeffs = rng.integers(-(2**63), 2**63, projected_dims + 1)
    return (
        basis * np.sqrt(padded_dims) * _PROJECTION_SCALE / distance,
        rng.uniform(0, 2, projected_dims),
        coeffs,
    )


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, round the one with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(error).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, error[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct vector dimension.

    Each vector is scaled by a power of two, which is exact, to prevent overflow when squaring.
    """
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = batch["embedding"].take(rows).flatten().to_numpy(zero_copy_only=False)
        matrix = values.astype(np.float64).reshape(-1, length)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _hash_scoped_cells(
    matrix: np.ndarray, scope: np.ndarray, lattice: LatticeHash
) -> np.ndarray:
    cells = lattice.cells(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    return mix64((cells + scope[:, None, None]).view(np.uint64)).view(np.int64)


def _probe_cells(
    batches: Iterator[pa.RecordBatch], lattice: LatticeHash
) -> Iterator[Columns]:
    for batch in batches:
        for rows, matrix in _group_by_dimension(batch):
            cells = _hash_scoped_cells(matrix, batch["scope"].to_numpy()[rows], lattice)
            is_home = np.arange(cells.size) % cells.shape[2] == 0
            yield cells.ravel(), np.repeat(
                batch["node"].to_numpy()[rows], cells[0].size
            ), is_home


def _verify_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, lattice: LatticeHash
) -> Iterator[Columns]:
    """Verify and summarise each tile's links, counting a pair once even if it collides in several cells.

    A pair is counted in the first hash table where the vector with the smaller id probes the other's home cell.
    """
    node, cell, side, copies, scope = (
        batch[name].to_numpy() for name in ("node", "cell", "side", "copies", "scope")
    )
    label = batch["label"].dictionary_encode().indices.to_numpy()
    is_home = batch["lives"].to_numpy(zero_copy_only=False)
    for rows, matrix in _group_by_dimension(batch):
        _, first_idx, inverse_idx = np.unique(
            node[rows], return_index=True, return_inverse=True
        )
        node_hashes = _hash_scoped_cells(
            matrix[first_idx], scope[rows[first_idx]], lattice
        )
        norms = np.linalg.norm(matrix, axis=1)
        for start, stop in pairwise(np.unique(np.searchsorted(rows, bounds)).tolist()):
            tile = rows[start:stop]
            vectors = matrix[start:stop]
            tile_norms = norms[start:stop]
            linked = (
                vectors @ vectors.T / np.outer(tile_norms, tile_norms)
                >= lattice.threshold
            )
            linked &= (node[tile, None] < node[tile]) & is_home[tile]
            linked &= (side[tile, None] == -side[tile]) & (
                label[tile, None] == label[tile]
            )
            probe_idx, home_idx = np.nonzero(linked)
            hashes = node_hashes[inverse_idx[start:stop]]
            for earlier_table in range(
                (hashes[0] == cell[tile[0]]).any(axis=1).argmax()
            ):
                if not len(probe_idx):
                    break
                is_duplicate = (
                    hashes[probe_idx, earlier_table]
                    == hashes[home_idx, earlier_table, :1]
                ).any(axis=1)
                linked[probe_idx[is_duplicate], home_idx[is_duplicate]] = False
                probe_idx = probe_idx[~is_duplicate]
                home_idx = home_idx[~is_duplicate]
            if len(probe_idx):
                yield summarise_links(node[tile], copies[tile], linked)
