"""Filter and aggregate rows by tenant. Names are always compared as values, never interpolated into SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.frames import collect_small, summarise
from martloom.schema import TENANT, Table


def filter_tenants(df: DataFrame, tenants: Iterable[str]) -> DataFrame:
    """Return the rows that belong to the given tenants.

    Uses a filter rather than a join: it enables partition pruning on tables partitioned by tenant,
    and avoids shuffling on a key that may be heavily skewed.
    """
    return df.filter(F.col(TENANT).isin(sorted(tenants)))


def collect_tenant_names(df: DataFrame) -> list[str]:
    """Return the distinct tenant names in ``df``, sorted."""
    return sorted(
        row[TENANT] for row in collect_small(df.selectExpr(TENANT).distinct())
    )


def count_per_tenant(df: DataFrame, count_column: str) -> DataFrame:
    """Return one row per tenant present in ``df``, with its row count in ``count_column``."""
    return summarise(df, [TENANT], **{count_column: "count(*)"})


def row_hash(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of the columns. Null flags are included because xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def checksum_per_tenant(df: DataFrame, table: Table) -> DataFrame:
    """Return each tenant's ``row_count`` and an order-independent ``checksum`` of its rows."""
    hashes = df.selectExpr(
        f"{table.owner} AS {TENANT}", f"{row_hash(table.columns)} AS row_hash"
    )
    # Sum the hashes, because duplicate rows would cancel out under XOR.
    checksum_sql = f"bigint(pmod(sum(CAST(row_hash AS decimal(28,0))), {2**63 - 1}))"
    return summarise(hashes, [TENANT], row_count="count(*)", checksum=checksum_sql)
