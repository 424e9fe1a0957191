"""Compute connected components in graphs with arbitrarily long paths and high-degree nodes.

Implements the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014), whose iteration count grows logarithmically with the longest path.
Before each iteration, edges are also contracted locally within each partition, which saves
iterations once the graph is small.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from martloom.operators.frames import materialise, summarise
from martloom.operators.joins import skew_join
from martloom.storage import scratch_folder

# Pickle this module by value so that the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_SCHEMA = "node bigint, parent bigint"

EDGES_PER_CONTRACTION = 4_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected ``node, parent`` edges.

    The result has the same two columns and omits the row for each component's smallest node.
    """
    previous_dir = None
    while True:
        scratch_dir = scratch_folder(edges.sparkSession)
        rebalanced = edges.hint("rebalance", "parent")
        edges = materialise(
            rebalanced.mapInPandas(_make_contraction_task(chunk_size), _EDGE_SCHEMA),
            scratch_dir,
        )
        if previous_dir:
            previous_dir.discard()
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
        previous_dir = scratch_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_parents = summarise(edges, ["node"], smallest="min(parent)").toDF(
        "parent", "smallest"
    )
    return skew_join(edges, min_parents, ["parent"]).selectExpr(
        "node", "least(parent, smallest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = summarise(edges, ["node"], smallest="min(parent)")
    return (
        skew_join(edges, min_parents, ["node"])
        .selectExpr("IF(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = summarise(
        endpoints, ["node"], is_child="bool_or(is_child)", degree="count(*)"
    )
    return degrees.where("is_child AND degree > 1").isEmpty()


def _make_contraction_task(chunk_size: int):
    """Return a ``mapInPandas`` function that contracts each chunk of edges into stars, preserving connectivity."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.empty((0, 2), dtype=np.int64)
        buffer, num_buffered = [edges], 0
        for batch in batches:
            buffer.append(batch[["node", "parent"]].to_numpy())
            num_buffered += len(batch)
            while num_buffered >= chunk_size:
                edges = np.concatenate(buffer)
                yield contract_to_stars(edges[:chunk_size])
                buffer = [edges[chunk_size:]]
                num_buffered = num_buffered - chunk_size
        yield contract_to_stars(np.concatenate(buffer))

    return contract_partition


def contract_to_stars(edges: np.ndarray) -> pd.DataFrame:
    """Return an edge from each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes != nodes[root]
    return pd.DataFrame({"node": nodes[is_child], "parent": nodes[root][is_child]})
