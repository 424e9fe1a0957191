"""Per-tenant export of warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.marts import PARTNER_MART
from martloom.plans.spec import Mart
from martloom.sinks import WarehouseLike, read_stored_rows
from martloom.sinks.csv_export import export_csv, read_csv_export
from martloom.storage import scratch_folder


def tenant_export(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output: str | None = None,
    mart: Mart = PARTNER_MART,
) -> DataFrame:
    """Export a warehouse table to one CSV directory per tenant, then read the export back and return it.

    ``output`` defaults to a new scratch directory.
    """
    output = output or scratch_folder(spark)
    export_csv(read_stored_rows(spark, warehouse, mart), mart, output)
    return read_csv_export(spark, mart, output)
