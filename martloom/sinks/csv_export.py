"""Per-tenant CSV exports that round-trip losslessly.

Files are UTF-8 with a header row and RFC 4180 quoting. A null is written as an empty field, and an
empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martloom.schema import TENANT, Table
from martloom.sinks.files import PartitionedOutput, rebalance_for_write

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Set explicitly to preserve line breaks inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def export_csv(df: DataFrame, table: Table, folder: object) -> None:
    """Write ``<folder>/csv/<table>/tenant=<name>/``, overwriting any previous export of the table.

    A tenant's rows may span several files; each file also includes the tenant column.
    """
    path = PartitionedOutput(df.sparkSession, f"{folder}/csv").claim(table.name)
    export_df = df.selectExpr(*table.columns, f"{TENANT} AS tenant")
    writer = (
        rebalance_for_write(export_df, "tenant")
        .write.partitionBy("tenant")
        .mode("overwrite")
    )
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static").csv(path)


def read_csv_export(spark: SparkSession, table: Table, folder: object) -> DataFrame:
    """Read all tenants' exported rows with the declared schema. Fail on a malformed file or header."""
    # Spark substitutes nullValue for empty fields and then parses it as null. With the default, an
    # empty string, quoted empty strings would become null too.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(table.schema).options(
        **_CSV_OPTIONS,
        nullValue=null_marker,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    return reader.csv(f"{folder}/csv/{table.name}", recursiveFileLookup=True)
