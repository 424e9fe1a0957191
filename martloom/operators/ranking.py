"""Number a group's rows in id order without sorting the whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martloom.operators.frames import summarise

# Ids are grouped into blocks by dropping the low 16 bits, and blocks into parent blocks by dropping 24 more.
BLOCK_BITS = (16, 24)


def with_position(
    df: DataFrame,
    group_columns: Sequence[str],
    id_column: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``position``, each row's zero-based rank by id within its group.

    Ids must be integers that are unique in their group. A row's position is its rank within its
    block of neighbouring ids plus the sizes of all earlier blocks, a prefix sum computed
    recursively. Regardless of the id distribution, no window partition exceeds 2**24 rows.
    """
    weighted_df = df.selectExpr("*", "1L AS _size")
    return _with_prefix_sum(
        weighted_df, list(group_columns), id_column, block_bits
    ).drop("_size")


def _with_prefix_sum(
    df: DataFrame, group_columns: list[str], order: str, block_bits: Sequence[int]
) -> DataFrame:
    def build_prefix_sum_sql(*partition_columns: str) -> str:
        window = f"PARTITION BY {', '.join(partition_columns)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
        return f"sum(_size) OVER ({window}) - _size"

    if not block_bits:
        return df.selectExpr("*", f"{build_prefix_sum_sql(*group_columns)} AS position")
    block_column = f"_block_{len(block_bits)}"
    df = df.selectExpr(
        "*", f"shiftright(bigint({order}), {block_bits[0]}) AS {block_column}"
    )
    block_sizes = summarise(df, [*group_columns, block_column], _size="sum(_size)")
    block_offsets = _with_prefix_sum(
        block_sizes, group_columns, block_column, block_bits[1:]
    ).selectExpr(*group_columns, block_column, "position AS _start")
    return (
        df.join(block_offsets, [*group_columns, block_column])
        .selectExpr(
            "*",
            f"_start + {build_prefix_sum_sql(*group_columns, block_column)} AS position",
        )
        .drop(block_column, "_start")
    )
