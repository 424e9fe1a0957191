"""Source sampling that preserves referential integrity, for testing loads on a small dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import ConfigurationError
from martloom.operators.frames import union_with_label, materialise, union_all
from martloom.operators.ranking import with_position
from martloom.plans.marts import INTERVENTION_MART
from martloom.schema import TENANT, Table
from martloom.session import map_concurrently
from martloom.sources import SourceLike, open_source
from martloom.sources.parquet import dataset_name
from martloom.sources.tables import (
    AGREEMENT,
    CATALOG,
    DATA_TABLES,
    INTERVENTION,
    PARTNER,
    REFERENCES,
    STAFF,
    USER,
)
from martloom.storage import Location, scratch_folder


def closed_sample(
    spark: SparkSession, source: SourceLike, output: str | None = None, every: int = 10
) -> DataFrame:
    """Sample every nth intervention per tenant by id (1st, 11th, 21st... by default), with all referenced rows.

    The sample in ``output`` (by default a new scratch directory) is a complete source: it includes the
    catalog and the sampled interventions' focal links, and they flatten to the same rows as in the
    full source. Returns the ``table_name``, tenant and ``id`` of every sampled row.
    """
    source = open_source(spark, source, CATALOG, *DATA_TABLES)
    output_dir = Location(spark, output) if output else scratch_folder(spark)
    if output_dir.names():
        raise ConfigurationError(
            f"a sample needs an empty folder, which {output_dir} is not"
        )
    samples: dict[Table, DataFrame] = {}

    def sample_tables(keys_by_table: dict[Table, DataFrame | None]) -> None:
        """Copy each table's rows that match its keys (all rows for None). Later steps read these smaller copies."""

        def copy_table(table: Table) -> DataFrame:
            df = source.read(table)
            keys_df = keys_by_table[table]
            df = df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")
            return materialise(df, output_dir / dataset_name(table))

        samples.update(
            zip(
                keys_by_table,
                map_concurrently(spark, copy_table, keys_by_table, source.concurrency),
            )
        )

    def get_referenced_keys(target: Table) -> DataFrame:
        return union_all(
            samples[reference.table].selectExpr(
                *target.scope, f"{reference.column} AS id"
            )
            for reference in REFERENCES
            if reference.target == target
        ).distinct()

    ranked_df = with_position(
        source.owned(INTERVENTION).selectExpr(TENANT, "id"), [TENANT], "id"
    )
    sample_tables(
        {
            CATALOG: None,
            INTERVENTION: ranked_df.filter(f"position % {every:d} = 0").drop(
                "position"
            ),
        }
    )
    bridge_keys = {
        bridge.links: samples[INTERVENTION].selectExpr(
            TENANT, f"id AS {bridge.root_key}"
        )
        for bridge in INTERVENTION_MART.bridges
    }
    sample_tables({**bridge_keys, AGREEMENT: get_referenced_keys(AGREEMENT)})
    sample_tables(
        {table: get_referenced_keys(table) for table in (PARTNER, STAFF, USER)}
    )
    sampled_keys = {
        table.name: samples[table].selectExpr(f"{table.owner} AS {TENANT}", "id")
        for table in (INTERVENTION, AGREEMENT, PARTNER, STAFF, USER)
    }
    return union_with_label("table_name", sampled_keys)
