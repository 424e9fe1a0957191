"""Per-tenant dumps: one folder of Parquet files per tenant, without a tenant column."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import MissingColumnsError
from martloom.functions.names import name_array
from martloom.operators.frames import collect_small, literal_frame, summarise
from martloom.schema import SHARED_SCHEMA, TENANT, Table
from martloom.sources.footers import column_names
from martloom.sources.parquet import ParquetSource, list_files
from martloom.sources.tables import CATALOG
from martloom.storage import Location

# A folder is named after its tenant, either literally or as a Hive-style partition.
_PARTITION_PREFIX = f"{TENANT}="
_UNNAMED_PARTITION = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"

_HIDDEN_FROM_SPARK = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)

# Spark and Hadoop staging and metadata folders. Every other folder belongs to a tenant.
_WORK_FOLDER = re.compile(r"_temporary|_spark_metadata|\.spark-staging-.*")


def read_tenant_folders(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read ``<root>/<tenant>/...`` as one table in a single scan, deriving the tenant from the folder.

    Columns are matched by name, so their order may drift and extra ones are dropped. Spark would
    fill a missing column with nulls, so every file's footer is validated first, on the executors.
    """
    folder = Location(spark, root)
    stored_table = table.without(TENANT)
    paths = _tenant_scan_paths(folder)
    _require_columns(folder, paths, stored_table)
    df = spark.read.schema(stored_table.schema).parquet(
        *paths, recursiveFileLookup=True
    )
    return _with_tenant(df, _folder_name_sql("_metadata.file_path", folder))


def _tenant_scan_paths(folder: Location) -> list[str]:
    """Return the table folder, plus tenant folders that Spark skips as hidden unless listed explicitly."""
    hidden_folders = [
        name
        for name in _list_tenant_folders(folder)
        if _HIDDEN_FROM_SPARK.fullmatch(name)
    ]
    return [
        str(folder),
        *(
            f"{folder}/" + re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
            for name in hidden_folders
        ),
    ]


def _require_columns(folder: Location, paths: list[str], table: Table) -> None:
    files = _with_tenant(
        _read_file_columns(folder.spark, paths), _folder_name_sql("uri", folder)
    )
    missing_sql = f"array_except({name_array(table.columns)}, column_names)"
    missing_df = files.selectExpr(TENANT, f"explode({missing_sql}) AS missing")
    missing_by_tenant = collect_small(
        summarise(missing_df, [TENANT], missing="sort_array(collect_set(missing))")
    )
    if missing_by_tenant:
        details = "; ".join(
            f"tenant {t!r} lacks {', '.join(names)}"
            for t, names in sorted(missing_by_tenant)
        )
        raise MissingColumnsError(f"in the dumps of {table.name}, {details}")


def _read_file_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    return list_files(spark, paths).withColumn("column_names", column_names("uri"))


def _with_tenant(df: DataFrame, folder_sql: str) -> DataFrame:
    """Prepend a tenant column, parsed from the folder name that ``folder_sql`` evaluates to."""
    partition_value_sql = _unescape_sql(
        f"substring(_folder, {len(_PARTITION_PREFIX) + 1})"
    )
    tenant_sql = f"""CASE WHEN NOT startswith(_folder, '{_PARTITION_PREFIX}') THEN _folder
        WHEN _folder = '{_UNNAMED_PARTITION}' THEN '' ELSE {partition_value_sql} END AS {TENANT}"""
    return df.selectExpr("*", f"{folder_sql} AS _folder").selectExpr(
        tenant_sql, *df.columns
    )


def _folder_name_sql(uri_column: str, root: Location, level: int = 1) -> str:
    """Build SQL that extracts the folder name at depth ``level`` below ``root`` from a file URI.

    The expression runs for every row, so it avoids regexes and only decodes names that contain escapes.
    """
    slash_count_sql = (
        f"{len(root.parts) + level + 1} + IF(contains({uri_column}, '://'), 2, 0)"
    )
    return _unescape_sql(
        f"substring_index(substring_index({uri_column}, '/', {slash_count_sql}), '/', -1)"
    )


def _unescape_sql(expr: str) -> str:
    return f"IF(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def _list_tenant_folders(table_dir: Location) -> list[str]:
    return [
        name
        for name in table_dir.names()
        if not _WORK_FOLDER.fullmatch(name) and (table_dir / name).is_folder()
    ]


def _list_table_folders(root: Location) -> list[str]:
    return [
        name
        for name in root.names()
        if name[0] not in "._" and (root / name).is_folder()
    ]


class TenantFolderSource(ParquetSource):
    """A full source dump laid out as ``<folder>/<table>/<tenant>/``, with shared tables under ``public``.

    A tenant owns the tables for which it has a folder, even an empty one.
    """

    single_scan = False

    def path(self, table: Table) -> str:
        return self.folder if table == CATALOG else f"{self.folder}/{table.name}"

    def paths(self, table: Table) -> list[str]:
        root = Location(self.spark, self.folder)
        table_names = _list_table_folders(root) if table == CATALOG else [table.name]
        return [
            path for name in table_names for path in _tenant_scan_paths(root / name)
        ] or [self.folder]

    def _scan(self, table: Table) -> DataFrame:
        if table == CATALOG:
            return self._catalog()
        df = read_tenant_folders(self.spark, self.path(table), table)
        return df.filter(f"{TENANT} = '{SHARED_SCHEMA}'") if table.shared else df

    def _catalog(self) -> DataFrame:
        root = Location(self.spark, self.folder)
        key_columns = [TENANT, "table_name"]
        tables = _list_table_folders(root)
        entries = [
            (table, name)
            for table in tables
            for name in _list_tenant_folders(root / table)
        ]
        folders = literal_frame(self.spark, entries, "table_name string, folder string")
        files = _with_tenant(
            _read_file_columns(self.spark, self.paths(CATALOG)),
            _folder_name_sql("uri", root, level=2),
        )
        files = files.selectExpr("*", f"{_folder_name_sql('uri', root)} AS table_name")
        return (
            _with_tenant(folders, "folder")
            .join(
                summarise(files, key_columns, column_names="min(column_names)"),
                key_columns,
                "left",
            )
            .selectExpr(*key_columns, "coalesce(column_names, array()) AS column_names")
        )
