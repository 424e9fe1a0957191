"""Portable checksums of warehouse rows, for comparing copies across database systems.

A row's checksum is the integer value of the first eight hex digits of the MD5 of its values, cast
to strings and joined by ``|``. An entity's checksum is the sum of its row checksums. JSON columns
that preserve source formatting are excluded because equal values may be serialised differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.frames import union_with_label, summarise
from martloom.plans.marts import DAILY_MARTS
from martloom.plans.spec import Mart
from martloom.schema import TENANT, Json
from martloom.sinks import WarehouseLike, read_stored_rows

# Hash dates as epoch days and timestamps as epoch microseconds to be independent of time zone.
_EPOCH_FUNCTIONS = {"date": "unix_date", "timestamp": "unix_micros"}


def row_checksums(
    spark: SparkSession, warehouse: WarehouseLike, marts: Sequence[Mart] = DAILY_MARTS
) -> DataFrame:
    """Return the ``mart``, tenant, ``entity_id`` and ``checksum`` of every stored row."""

    def compute_checksums(mart: Mart) -> DataFrame:
        fields = [field for field in mart.fields if field.json is not Json.VALUE]
        values_sql = ", ".join(
            rf"coalesce(string({_EPOCH_FUNCTIONS.get(f.type, '')}({f.name})), r'\N')"
            for f in fields
        )
        checksum_sql = (
            f"bigint(conv(left(md5(concat_ws('|', {values_sql})), 8), 16, 10))"
        )
        stored_df = read_stored_rows(spark, warehouse, mart)
        return stored_df.selectExpr(
            TENANT, f"{mart.id_column} AS entity_id", f"{checksum_sql} AS checksum"
        )

    return union_with_label(
        "mart", {mart.name: compute_checksums(mart) for mart in marts}
    )


def entity_checksums(
    spark: SparkSession, warehouse: WarehouseLike, marts: Sequence[Mart] = DAILY_MARTS
) -> DataFrame:
    """Return the row count and checksum of each stored entity, including duplicate rows."""
    checksums_df = row_checksums(spark, warehouse, marts)
    return summarise(
        checksums_df,
        ["mart", TENANT, "entity_id"],
        stored_rows="count(*)",
        checksum="sum(checksum)",
    )
