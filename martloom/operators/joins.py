"""Tenant-scoped many-to-one joins that let Spark split hot keys.

The many side is always on the left, where adaptive query execution can split a skewed partition.
No join hints are used: every table here grows with the data, so Spark broadcasts one only when
its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martloom.schema import TASK, TENANT

SALT_BUCKETS = 1024


def skew_join(
    left_df: DataFrame, right_df: DataFrame, join_key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe many-to-one join that is eligible for Spark's skew join optimisation.

    Spark splits a hot key only in a join that has its own shuffle on both sides and whose
    partitioning isn't reused downstream. Packing the join key into one struct guarantees both,
    even next to an aggregate or another join on that key.
    """
    packed_key_sql = f"struct({', '.join(join_key)}) AS _key"
    value_columns = [name for name in right_df.columns if name not in join_key]
    return (
        left_df.selectExpr("*", packed_key_sql)
        .join(right_df.selectExpr(packed_key_sql, *value_columns), "_key", how)
        .drop("_key")
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Perform a salted ``skew_join``, for narrow rows that may compress too well for Spark to detect skew.

    Each key is split into up to ``SALT_BUCKETS`` buckets by ``row_id``, and ``right_df`` is
    replicated to the buckets in use.
    """
    salted_df = left_df.selectExpr(
        "*", f"pmod(xxhash64({row_id}), {SALT_BUCKETS}) AS _salt"
    )
    replicated_df = skew_join(
        salted_df.selectExpr(*join_key, "_salt").distinct(), right_df, join_key, "inner"
    )
    return skew_join(salted_df, replicated_df, [*join_key, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame, lookup_df: DataFrame, via: str, /, **column_exprs: str
) -> DataFrame:
    """Left join on the foreign key ``via`` and add ``column_exprs``, SQL expressions over ``lookup_df``.

    Ids repeat across tenants, so a lookup table with a tenant column is joined on tenant and id,
    and a shared one on id alone. Rows with a null or unmatched id are kept, with nulls in the added
    columns. A lookup table that was replicated to the rows' tasks is also joined on the task.
    """
    scope_columns = [name for name in (TASK, TENANT) if name in lookup_df.columns]
    select_exprs = [f"{sql} AS {name}" for name, sql in column_exprs.items()]
    return df.join(
        lookup_df.selectExpr(*scope_columns, f"id AS {via}", *select_exprs),
        [*scope_columns, via],
        "left",
    )
