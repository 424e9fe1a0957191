"""Shared helpers for the similarity operators: tiling of large groups, connected components and Bloom filters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.tasks import Columns
from martloom.operators.components import connected_components
from martloom.operators.frames import summarise
from martloom.operators.joins import skew_join

# Instead of emitting pairs, a tile emits one row per linked node, with its parent and link count.
LINK_SUMMARY_SCHEMA = "node bigint, parent bigint, links bigint"

MAX_BLOOM_FILTER_WORDS = 1 << 22


def count_blocks(
    members: DataFrame,
    group_col: str,
    weight_expr: str,
    capacity: int,
    **aggregates: str,
) -> DataFrame:
    """Return the number of ``blocks`` needed by weight, plus any ``aggregates``, for each group of two or more."""
    counts = summarise(
        members,
        [group_col],
        members="count(*)",
        blocks=_block_count_expr(weight_expr, capacity),
        **aggregates,
    )
    return counts.filter("members > 1").drop("members")


def assign_tiles(
    members: DataFrame, block_counts: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Split large groups into tiles, so that every pair of members shares a tile and no task gets a whole group.

    Members are hashed into their group's blocks, and each pair of blocks is a ``tile``. ``side`` is
    -1 or 1 for the two blocks of a tile, and 0 when a block is paired with itself.
    """
    joined = skew_join(members, block_counts, [group_col], "inner")
    return _explode_block_pairs(
        joined, members.columns, f"pmod(xxhash64({id_col}), blocks)", "blocks"
    )


def find_spanning_edges(
    members: DataFrame,
    group_col: str,
    id_col: str,
    weight_expr: str,
    capacity: int,
    build_edges: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges that give the same components as evaluating every tile from ``assign_tiles``.

    This takes linear time for a group of near-duplicates. A group's smallest member is its hub, and is
    compared with each block once. Members connected to the hub are already in one component, so they
    need no further comparison with each other. The remaining members are compared with the whole group.

    ``build_edges`` turns tiles into ``node, parent`` edges, with the smallest node reached as the parent.
    """
    id_hash = f"xxhash64({id_col})"
    groups = store(
        count_blocks(members, group_col, weight_expr, capacity, hub=f"min({id_col})")
    )
    tile_expr = f"explode(IF({id_col} = hub, sequence(0, blocks - 1), array(pmod({id_hash}, blocks)))) AS tile"
    edges = store(
        build_edges(
            skew_join(members, groups, [group_col], "inner").selectExpr(
                *members.columns, tile_expr, "0 AS side"
            )
        )
    )

    split_groups = groups.filter("blocks > 1").select(group_col, "hub")
    if split_groups.isEmpty():
        return edges
    hub_edges = edges.selectExpr(
        f"node AS {id_col}", "parent AS hub", "true AS tied"
    ).distinct()
    flagged = skew_join(
        skew_join(members, split_groups, [group_col], "inner"),
        hub_edges,
        [id_col, "hub"],
    )
    flagged = store(
        flagged.selectExpr(*members.columns, f"coalesce(tied, {id_col} = hub) AS tied")
    )
    block_counts = summarise(
        flagged,
        [group_col],
        stray_blocks=_block_count_expr(f"IF(tied, NULL, {weight_expr})", capacity),
        tied_blocks=_block_count_expr(f"IF(tied, {weight_expr}, NULL)", capacity),
    )
    joined = skew_join(
        flagged, block_counts.filter("stray_blocks > 0"), [group_col], "inner"
    )
    block_expr = f"IF(tied, stray_blocks + pmod({id_hash}, tied_blocks), pmod({id_hash}, stray_blocks))"
    tiles = _explode_block_pairs(
        joined, members.columns, block_expr, "stray_blocks + IF(tied, 0, tied_blocks)"
    )
    return (
        edges
        if flagged.filter("NOT tied").isEmpty()
        else edges.unionByName(store(build_edges(tiles)))
    )


def _block_count_expr(weight_expr: str, capacity: int) -> str:
    """Build a SQL aggregate for the number of blocks needed to hold the members with a non-null weight."""
    return f"least(count({weight_expr}), bigint(ceil(sum({weight_expr}) / {capacity})))"


def _explode_block_pairs(
    df: DataFrame, columns: list[str], block_expr: str, num_blocks_expr: str
) -> DataFrame:
    """Replicate each row to every ``tile`` that pairs its block with one of the first ``num_blocks_expr`` blocks."""
    low = f"least({block_expr}, opposite)"
    high = f"greatest({block_expr}, opposite)"
    return df.withColumn(
        "opposite", F.expr(f"explode(sequence(0, {num_blocks_expr} - 1))")
    ).selectExpr(
        *columns,
        f"shiftleft({high}, 32) + {low} AS tile",
        f"int(sign({block_expr} - opposite)) AS side",
    )


def label_components(
    num_nodes: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component.

    ``is_linked(node, others)`` returns a boolean mask of the node's neighbours. It is only passed
    unvisited nodes as ``others``, so a dense group needs about one comparison per member.
    """
    labels = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            mask = is_linked(frontier.pop(), unvisited)
            neighbours = unvisited[mask]
            unvisited = unvisited[~mask]
            labels[neighbours] = root
            frontier.extend(neighbours)
    return labels


def summarise_links(
    nodes: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> Columns:
    """Reduce a tile's adjacency matrix to one row per linked node. A link need only be set in one direction."""
    adjacency = adjacency | adjacency.T
    np.fill_diagonal(adjacency, False)
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    nodes, adjacency = (
        nodes[linked_indices],
        adjacency[linked_indices][:, linked_indices],
    )
    parents = label_components(len(nodes), lambda node, others: adjacency[node, others])
    return (
        nodes,
        nodes[parents],
        np.einsum("ij,j->i", adjacency, copies[linked_indices]),
    )


def with_components(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` from the per-tile link summaries.

    Each member is represented by its ``node``, the smallest id among its ``copies`` exact duplicates.
    Those duplicates count as linked with each other.
    """
    edges = summaries.filter("node <> parent").select("node", "parent")
    node_stats = summarise(summaries, ["node"], links="sum(links)").join(
        connected_components(edges), "node", "left"
    )
    return skew_join(members, node_stats, ["node"]).selectExpr(
        *members.drop("node", "copies").columns,
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(parent, node) AS component_id",
    )


def bloom_might_contain(
    column: str, values: DataFrame, max_words: int = MAX_BLOOM_FILTER_WORDS
) -> Column:
    """Return a Bloom filter predicate that tests whether an integer column's value is in that column of ``values``.

    The filter keeps wide rows out of a join's shuffle, and uses at most ``max_words`` 64-bit words.
    False positives are rare but increase when there are too many values, so an exact check must follow.
    """
    num_words = min(max_words, values.count() // 4 + 1)
    value = F.col(column).cast("bigint")
    word_index = F.pmod(F.xxhash64(value), F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(bigint({column}), {n}) & 63))"
            for n in range(4)
        )
    )
    nonzero_words = (
        values.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = values.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            masks.to_numpy() & ~broadcast_bitset.value[word_indices.to_numpy()] == 0
        )

    return F.arrow_udf(might_contain, "boolean")(word_index, mask)


def keep_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with the smallest id in their cluster and rows with no cluster or id."""
    duplicate_ids = clusters.filter("doc_id <> component_id").select("doc_id")
    maybe_duplicate = bloom_might_contain("doc_id", duplicate_ids)
    return docs.filter(~maybe_duplicate).unionByName(
        docs.filter(maybe_duplicate).join(duplicate_ids, "doc_id", "left_anti")
    )
