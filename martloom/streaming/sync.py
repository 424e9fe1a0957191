"""Change data capture (CDC) sync of the whole warehouse from the source's edit logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martloom.audits.checksums import entity_checksums
from martloom.errors import WarehouseError
from martloom.jobs.load import load_marts, source_tables
from martloom.operators.frames import cached, union_all, work_tables
from martloom.operators.joins import skew_join
from martloom.operators.validation import IS_VALID, get_valid_rows, get_rejected_rows
from martloom.plans.flatten import flatten_with_placement
from martloom.plans.marts import DAILY_MARTS
from martloom.plans.spec import Bridge, Lookup, Mart
from martloom.schema import TENANT, Table
from martloom.session import map_concurrently, run_concurrently
from martloom.sinks.batch_log import BatchLog
from martloom.sources.base import DataFrameSource, Source
from martloom.sources.edits import EDIT_LOGS, EditedSource, get_table_edits
from martloom.streaming.job import StreamJob


class WarehouseSync(StreamJob):
    """Loads the three marts from the source snapshot, then applies edits incrementally.

    Each batch recomputes the affected entities from the snapshot and the full edit history, so
    late-arriving edits are applied in commit order. Rows of deleted or newly invalid entities are
    removed. Finding the entities that reference an edited person requires a scan of the snapshot,
    but only those entities' rows are written.
    """

    table, further_tables = DAILY_MARTS[0], DAILY_MARTS[1:]
    inputs = EDIT_LOGS

    def start(self, every: str | None = None) -> StreamingQuery:
        markers = [stored.folder / "_stream/loaded" for stored in self.targets.values()]
        if not all(marker.exists() for marker in markers):
            if (self.state / "checkpoint").exists():
                raise WarehouseError(
                    "one of this stream's tables was set up again; set up all three"
                )
            load_marts(self.spark, self.static_tables(), self.warehouse, run_id="dump")
            for marker in markers:
                marker.write_text("")
        return super().start(every)

    def apply(self, batch: Source, batch_id: int) -> None:
        def update_history(log: Table) -> tuple[str, DataFrame]:
            history = BatchLog(self.state / log.name, log.schema, sorted_by="edit_id")
            history.add(batch.read(log), batch_id)
            return log.name, history.read(batch_id + 1)

        logs = DataFrameSource(
            self.spark, dict(map_concurrently(self.spark, update_history, EDIT_LOGS))
        )
        current = EditedSource(self.static_tables(), logs).open(
            *source_tables(DAILY_MARTS)
        )
        map_concurrently(
            self.spark, partial(self._refresh, current, batch, batch_id), DAILY_MARTS
        )

    def _refresh(
        self, current: Source, batch: Source, batch_id: int, mart: Mart
    ) -> None:
        with work_tables(self.spark) as materialize:
            affected_keys = materialize(_get_affected_keys(mart, current, batch))
            root_keys = {
                mart.root: "id",
                **{bridge.links: bridge.root_key for bridge in mart.bridges},
            }
            # Root and link tables are read several times, so materialize them to avoid reapplying their edits.
            frames = {
                table.name: materialize(
                    current.matching(table, affected_keys.toDF(TENANT, column))
                )
                for table, column in root_keys.items()
            }
            flattened, _ = flatten_with_placement(
                mart, DataFrameSource(self.spark, frames, current)
            )
            with cached(flattened, IS_VALID) as validated:
                run_concurrently(
                    self.spark,
                    lambda: self.targets[mart].amend(
                        get_valid_rows(validated, mart.fields),
                        batch_id,
                        removed=affected_keys,
                    ),
                    lambda: self.warehouse.rejects.write(
                        mart.name,
                        get_rejected_rows(validated, mart.fields),
                        f"batch-{batch_id}",
                    ),
                )


def _get_affected_keys(mart: Mart, current: Source, batch: Source) -> DataFrame:
    """Return the keys of entities whose root row, links or referenced rows were edited in this batch."""

    def get_referencing_keys(
        table: Table, join: Lookup | Bridge, root_key: str
    ) -> DataFrame:
        edited_keys = (
            get_table_edits(batch, join.table)
            .selectExpr(*join.table.scope, f"id AS {join.via}")
            .distinct()
        )
        return skew_join(
            current.read(table), edited_keys, edited_keys.columns, "semi"
        ).selectExpr(TENANT, root_key)

    keys = [get_table_edits(batch, mart.root).selectExpr(TENANT, "id")]
    keys += [get_referencing_keys(mart.root, lookup, "id") for lookup in mart.lookups]
    for bridge in mart.bridges:
        keys.append(
            get_table_edits(batch, bridge.links).selectExpr(TENANT, bridge.root_key)
        )
        keys.append(get_referencing_keys(bridge.links, bridge, bridge.root_key))
    return union_all(df.toDF(*mart.key) for df in keys).dropna().distinct()


def stream_warehouse_sync(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Apply all available edits and return each stored entity's row count and checksum."""
    sync = WarehouseSync(spark, landing, warehouse)
    sync.catch_up()
    return entity_checksums(spark, sync.warehouse)
