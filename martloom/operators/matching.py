"""Match wide Parquet rows against a large key set without shuffling those rows.

Only each row's key and file location are joined with the keys. The result is a bitmap with one bit
per row, which can be broadcast to a second scan even when the keys are far too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martloom.operators.frames import estimate_size_bytes, pin, summarise, union_all
from martloom.operators.joins import skew_join

# Key sets up to this size are joined directly, as Spark will broadcast them.
FEW_KEYS_BYTES = 128 * 1024

# A bitmap block is 64 words of 64 bits. This many take about 50 MB; larger bitmaps fall back to a shuffle join.
MAX_BROADCAST_BLOCKS = 100_000

SMALL_SCAN_BYTES = 16 * 1024 * 1024
_MAX_SCANS = 64

_ROW_LOCATION_COLUMNS = {
    "_file_id": "xxhash64(_metadata.file_path)",
    "_row_index": "_metadata.row_index",
}
_BLOCK = "_row_index div 4096"
_WORD = "int(_row_index div 64 % 64)"
_BIT = "int(_row_index % 64)"


def with_row_location(scan_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default) from a Parquet scan, adding each row's file id and row index."""
    return scan_df.selectExpr(
        *(columns or scan_df.columns),
        *(f"{sql} AS {name}" for name, sql in _ROW_LOCATION_COLUMNS.items()),
    )


def split_into_small_tasks(df: DataFrame, size: int) -> DataFrame:
    """Split a ``with_row_location`` scan of ``size`` bytes into tasks small enough to sort in memory.

    Spark would otherwise pack a task with files that decode to gigabytes of rows. It spreads every
    scan over all cores, so distributing the files across several scans makes the tasks smaller.
    """
    num_scans = min(
        size // (SMALL_SCAN_BYTES * df.sparkSession.sparkContext.defaultParallelism)
        + 1,
        _MAX_SCANS,
    )
    return (
        union_all(
            df.filter(f"pmod(_file_id, {num_scans}) = {i}") for i in range(num_scans)
        )
        if num_scans > 1
        else df
    )


def matching(df: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Perform a null-safe semi or anti join of ``with_row_location`` output on all columns of ``keys``."""
    if estimate_size_bytes(keys) <= FEW_KEYS_BYTES:
        return skew_join(df.drop(*_ROW_LOCATION_COLUMNS), keys, keys.columns, how)
    condition = {"semi": "_matched", "anti": "NOT _matched"}[how]
    return (
        with_match_flag(df, keys, "_matched")
        .filter(condition)
        .drop("_matched", *_ROW_LOCATION_COLUMNS)
    )


def with_match_flag(df: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` to ``with_row_location`` output, true where the row's key is in ``keys``.

    Large key sets are matched eagerly in a separate job. If the files are replaced after that,
    reading the result fails.
    """
    if estimate_size_bytes(keys) <= FEW_KEYS_BYTES:
        joined_df = skew_join(
            df, keys.distinct().selectExpr("*", "true AS _found"), keys.columns
        )
        return joined_df.selectExpr(*df.columns, f"_found IS NOT NULL AS {flag}")
    block_key = ["_file_id", "_block"]
    row_locations = skew_join(
        df.selectExpr(*keys.columns, *_ROW_LOCATION_COLUMNS),
        keys.selectExpr("*", "1L AS _found"),
        keys.columns,
    )
    row_locations = row_locations.selectExpr(
        "*", f"{_BLOCK} AS _block", f"{_WORD} AS _word"
    )
    bitmap_words = summarise(
        row_locations, [*block_key, "_word"], _bits=f"bit_or(shiftleft(_found, {_BIT}))"
    )
    bitmap_blocks = summarise(
        bitmap_words,
        block_key,
        _words="map_from_entries(collect_list(struct(_word, _bits)))",
    )
    bitmap_blocks = bitmap_blocks.selectExpr(
        *block_key,
        "transform(sequence(0, 63), n -> try_element_at(_words, n)) AS _words",
    )
    stale_table_error_sql = (
        "raise_error('the table was rewritten after it was opened; read it again')"
    )
    return (
        df.selectExpr("*", f"{_BLOCK} AS _block")
        .join(
            pin(bitmap_blocks, broadcast=True, max_rows=MAX_BROADCAST_BLOCKS),
            block_key,
            "left",
        )
        .selectExpr(
            *df.columns,
            f"IF(_words IS NULL, {stale_table_error_sql}, getbit(_words[{_WORD}], {_BIT}) <=> 1) AS {flag}",
        )
    )
