"""Expand root rows by joining them with their many-to-many links.

A root with U links on one side and P on another produces max(1, U) * max(1, P) rows: duplicate
links are preserved, and a side without links contributes one row of nulls.

Each side is enriched with its lookup columns first and all sides are then joined on the root key,
so the expanded rows are never shuffled. That puts all of a root's rows in one task, and Spark can't
split the right side of a left join. Skewed roots are therefore split into cells beforehand: each
side's links are distributed across slices, and each cell (a combination of slices) is joined
independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martloom.operators.frames import count_by_key, pin, summarise
from martloom.operators.joins import skew_join

# A root that produces more rows than this is split into cells of roughly this size. The root is
# replicated to every cell, so the cell size grows as needed to cap the cell count near MAX_CELLS.
ROWS_PER_CELL = 5_000
MAX_CELLS = 100_000


@dataclass(frozen=True)
class Side:
    """One many-to-many relationship: its links (root key and linked id) and a function to enrich them."""

    name: str
    links: DataFrame
    resolve: Callable[[DataFrame], DataFrame]

    @property
    def count(self) -> str:
        """The name of this side's count column in the output of ``count_links``."""
        return f"{self.name}_links"


def count_links(sides: Sequence[Side], key: Sequence[str]) -> DataFrame:
    """Return the link count per side for each key that has at least one link."""
    return count_by_key(key, **{side.count: side.links for side in sides})


def width(sides: Sequence[Side]) -> str:
    """Return SQL for a root's fan-out factor across these sides, over the output of ``count_links``."""
    return " * ".join(["1L", *(f"greatest({side.count}, 1)" for side in sides)])


def fan_out(
    roots: DataFrame,
    sides: Sequence[Side],
    key: Sequence[str],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return one row per root and combination of its links.

    Eagerly runs one job over the link keys to detect skewed roots.
    """
    if not sides:
        return roots
    link_counts = count_links(sides, key).dropna(subset=list(key))
    skew_candidates = pin(
        find_skewed_keys(link_counts, sides, key, rows_per_cell), broadcast=True
    )
    if not skew_candidates.isEmpty():
        # Orphaned links, whose root is deleted or absent from the input, produce no rows.
        skewed_keys = pin(
            roots.select(*key).join(skew_candidates, list(key)).distinct(),
            broadcast=True,
        )
        if not skewed_keys.isEmpty():
            return _fan_out_in_cells(roots, sides, key, skewed_keys)
    for side in sides:
        roots = roots.join(side.resolve(side.links), list(key), "left")
    return roots


def find_skewed_keys(
    link_counts: DataFrame,
    sides: Sequence[Side],
    key: Sequence[str],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return the ``count_links`` keys whose fan-out exceeds ``rows_per_cell``, with a slice count per side."""
    cell_size_sql = f"greatest({rows_per_cell}, {width(sides)} / {MAX_CELLS})"

    def build_slice_count_sql(side: Side) -> str:
        """Aim for square cells to minimise replication, unless the other sides are too small to fill one."""
        other_width_sql = width([other for other in sides if other is not side])
        links_per_slice = f"greatest(pow({cell_size_sql}, 1 / {len(sides)}), {cell_size_sql} / ({other_width_sql}))"
        return f"ceil({side.count} / {links_per_slice}) AS _{side.name}_slices"

    skewed_keys = link_counts.filter(f"{width(sides)} > {rows_per_cell}")
    return skewed_keys.selectExpr(*key, *map(build_slice_count_sql, sides))


def _fan_out_in_cells(
    roots: DataFrame, sides: Sequence[Side], key: Sequence[str], crowded: DataFrame
) -> DataFrame:
    join_key = cell_key(sides, key)
    roots, *link_dfs = split_into_cells(roots, sides, key, crowded)
    # An explicit partition count stops Spark from coalescing cells, whose inputs look deceptively small.
    num_partitions = int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_cells(
        roots.repartition(num_partitions, *join_key), sides, link_dfs, join_key
    )


def cell_key(sides: Sequence[Side], key: Sequence[str]) -> list[str]:
    return [*key, *(f"_{side.name}_slice" for side in sides)]


def split_into_cells(
    roots: DataFrame, sides: Sequence[Side], key: Sequence[str], crowded: DataFrame
) -> list[DataFrame]:
    """Return the roots followed by each side's resolved links, replicated to every cell they belong to."""
    cell_dfs = [_replicate_across_slices(skew_join(roots, crowded, key), sides)]
    for side in sides:
        links = side.resolve(_assign_slices(skew_join(side.links, crowded, key), side))
        links = _replicate_across_slices(
            links, [other for other in sides if other is not side]
        )
        cell_dfs.append(links.drop(*_slice_count_columns(sides)))
    return cell_dfs


def join_cells(
    df: DataFrame,
    sides: Sequence[Side],
    link_dfs: Sequence[DataFrame],
    join_key: Sequence[str],
) -> DataFrame:
    """Join the roots and links returned by ``split_into_cells``, restoring duplicate links."""
    for side, links in zip(sides, link_dfs):
        df = df.join(links, list(join_key), "left")
        # An empty slice must not produce the null row that represents a side without links.
        df = df.filter(
            f"_{side.name}_copies IS NOT NULL OR greatest(_{side.name}_slices, 1) = 1"
        )
    for side in sides:
        copies_column = f"_{side.name}_copies"
        df = df.selectExpr(
            "*", f"explode(array_repeat(0, coalesce({copies_column}, 1))) AS _copy"
        )
        df = df.drop("_copy", copies_column, f"_{side.name}_slice")
    return df.drop(*_slice_count_columns(sides))


def _slice_count_columns(sides: Sequence[Side]) -> list[str]:
    return [f"_{side.name}_slices" for side in sides]


def _replicate_across_slices(df: DataFrame, sides: Sequence[Side]) -> DataFrame:
    for side in sides:
        last_slice_sql = f"greatest(_{side.name}_slices, 1) - 1"
        df = df.selectExpr(
            "*", f"explode(sequence(0, {last_slice_sql})) AS _{side.name}_slice"
        )
    return df


def _assign_slices(links: DataFrame, side: Side) -> DataFrame:
    """Distribute a side's links across its slices. Each output row represents ``copies`` identical links.

    Duplicate links hash to the same value, and a random salt could drop or duplicate rows when a
    task is retried. Duplicates are therefore counted and assigned to slices round-robin.
    """
    slice_count_column, slice_column, copies_column = (
        f"_{side.name}_{suffix}" for suffix in ("slices", "slice", "copies")
    )
    unsplit_links = links.filter(f"greatest({slice_count_column}, 1) = 1").selectExpr(
        "*", f"0L AS {slice_column}", f"1 AS {copies_column}"
    )
    return unsplit_links.unionByName(
        summarise(
            links.filter(f"{slice_count_column} > 1"), links.columns, _total="count(*)"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(_total, {slice_count_column}) - 1)) AS _turn",
        )
        .selectExpr(
            *links.columns,
            f"pmod(hash({', '.join(side.links.columns)}) + _turn, {slice_count_column}) AS {slice_column}",
            f"int((_total - _turn - 1) div {slice_count_column} + 1) AS {copies_column}",
        )
    )
