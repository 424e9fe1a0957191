"""Change data capture (CDC): replay edit logs on top of a source dump.

Edits are applied in order of commit time, then edit id. Rolled-back edits are ignored. An edit
upserts or deletes a whole row by id. In a link table, it inserts another copy of the link or
deletes all existing copies. Duplicate deliveries of an edit are applied only once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.frames import latest_per_key, summarise
from martloom.operators.joins import skew_join
from martloom.schema import TENANT, Field, Table, fields
from martloom.sources.base import Source
from martloom.sources.parquet import ParquetSource
from martloom.sources.tables import (
    AGREEMENT,
    DATA_TABLES,
    INTERVENTION,
    PARTNER,
    STAFF,
    USER,
)

_EDIT_FIELDS = (
    Field("edit_id", "bigint"),
    Field("committed_at", "timestamp"),
    Field("removed", "boolean"),
)
_EDIT_ORDER = ["committed_at", "edit_id"]

_ENTITY_LOGS = {
    table: Table(f"edit_{table.name}", (*_EDIT_FIELDS, *table.fields))
    for table in (PARTNER, AGREEMENT, INTERVENTION)
}

# Users, staff and both focal link tables share one edit log.
PEOPLE_LOG = Table(
    "edit_people",
    (
        *_EDIT_FIELDS,
        *fields("string", "table_name", TENANT),
        *fields("bigint", "intervention_id", "user_id", "partnerstaffmember_id"),
        *STAFF.without(TENANT, "id").fields,
    ),
)
_PERSON_IDS = {USER: "user_id", STAFF: "partnerstaffmember_id"}

EDIT_LOGS = {log: f"{log.name}.parquet" for log in (*_ENTITY_LOGS.values(), PEOPLE_LOG)}


def get_table_edits(logs: Source, table: Table) -> DataFrame:
    """Return the committed edits for a source table, with that table's columns."""
    if table in _ENTITY_LOGS:
        edits = logs.read(_ENTITY_LOGS[table])
    else:
        edits = logs.read(PEOPLE_LOG).filter(f"table_name = '{table.name}'")
    if table in _PERSON_IDS:
        edits = edits.withColumnRenamed(_PERSON_IDS[table], "id").filter(
            "id IS NOT NULL"
        )
    return edits.filter("committed_at IS NOT NULL").selectExpr(
        *_EDIT_ORDER, "removed", *table.columns
    )


class EditedSource(Source):
    """The ``base`` dump with the committed edits in ``logs`` applied, up to ``as_of`` if given."""

    def __init__(
        self, base: Source, logs: Source, as_of: datetime | None = None
    ) -> None:
        super().__init__(base.spark)
        self._base = base
        self._logs = logs
        self._moment = as_of

    def matching(self, table: Table, keys: DataFrame, how: str = "semi") -> DataFrame:
        """Push a semi join on the entity key down to the dump and the edits before merging them."""
        key_columns = [*table.scope, "id"]
        if table not in DATA_TABLES or how != "semi" or keys.columns != key_columns:
            return super().matching(table, keys, how)
        edits = self._edits(table)
        unchanged_df = self._base.matching(
            table,
            skew_join(
                keys, edits.selectExpr(*key_columns).distinct(), key_columns, "anti"
            ),
        )
        return _merge_edits(
            unchanged_df, skew_join(edits, keys, key_columns, "semi"), key_columns
        )

    def _scan(self, table: Table) -> DataFrame:
        if table not in DATA_TABLES:
            return self._base.read(table)
        edits = self._edits(table)
        key_columns = [*table.scope, "id"]
        if "id" not in table.columns:
            return _apply_link_edits(self._base.read(table), edits)
        return _merge_edits(
            self._base.matching(
                table, edits.selectExpr(*key_columns).distinct(), "anti"
            ),
            edits,
            key_columns,
        )

    def _edits(self, table: Table) -> DataFrame:
        edits = get_table_edits(self._logs, table)
        return (
            edits.filter(F.col("committed_at") <= self._moment)
            if self._moment
            else edits
        )


def source_as_of(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> Source:
    """Rebuild the source from the dump and edit logs in ``folder``, up to ``as_of`` if given."""
    return EditedSource(ParquetSource(spark, folder), _LogFolder(spark, folder), as_of)


class _LogFolder(ParquetSource):
    def path(self, table: Table) -> str:
        return f"{self.folder}/{EDIT_LOGS[table]}"


def _merge_edits(
    unchanged_df: DataFrame, edits: DataFrame, key_columns: list[str]
) -> DataFrame:
    return unchanged_df.unionByName(
        latest_per_key(edits, key_columns, _EDIT_ORDER)
        .filter("NOT removed")
        .selectExpr(*unchanged_df.columns)
    )


def _apply_link_edits(links: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the rows inserted after each link's latest delete, if any. Dump rows precede all edits."""
    edit_order_sql = f"struct({', '.join(_EDIT_ORDER)})"
    latest_deletes = summarise(
        edits.filter("removed"), links.columns, last_removal=f"max({edit_order_sql})"
    )
    all_links = links.unionByName(
        edits.filter("NOT removed").distinct(), allowMissingColumns=True
    )
    active_links = skew_join(all_links, latest_deletes, links.columns).filter(
        f"last_removal IS NULL OR {edit_order_sql} > last_removal"
    )
    return active_links.selectExpr(*links.columns)
