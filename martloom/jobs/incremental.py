"""Incremental mart updates between full loads, for changes to root, bridge and lookup tables.

Each job compares against the stored rows first and rewrites only the tenants that have changes.
The jobs are idempotent: a rerun modifies no files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martloom.errors import ConfigurationError
from martloom.jobs.load import source_tables
from martloom.operators.frames import cached, materialise, pin, summarise, work_tables
from martloom.operators.joins import skew_join
from martloom.operators.tenants import row_hash, collect_tenant_names
from martloom.operators.validation import (
    IS_VALID,
    get_valid_rows,
    validate_rows,
    get_rejected_rows,
    stored_value,
)
from martloom.plans.flatten import flatten_with_placement, with_lookups
from martloom.plans.spec import Mart
from martloom.schema import TASK, TENANT
from martloom.sinks import open_parquet_warehouse
from martloom.sinks.warehouse import Warehouse
from martloom.sources import SourceLike, open_source


def upsert_edited(
    spark: SparkSession, source: SourceLike, warehouse: str | Warehouse, mart: Mart
) -> DataFrame:
    """Upsert only the entities that have changed in the source, and return their keys.

    Without bridge tables, the candidates are root rows whose ``modified`` is null or at or after the
    tenant's high-water mark (its latest stored ``modified``). Invalid candidates leave the stored row
    unchanged. High-water marks advance only with the rows, so a retry neither skips nor duplicates any.

    Bridge rows have no modification time, so in a mart with bridges every root row is a candidate. If its
    incoming and stored rows differ in ``modified`` or the bridge columns, its valid incoming rows are upserted.

    Root rows deleted from the source are not detected.
    """
    if "modified" not in mart.columns:
        raise ConfigurationError(
            f"mart {mart.name} keeps no edit time, so it can only be loaded in full"
        )
    warehouse = open_parquet_warehouse(spark, warehouse)
    table = warehouse.table(mart)
    with open_source(spark, source).settled(source_tables([mart])) as stable_source:
        root_df, stored_df = stable_source.owned(mart.root), table.read(
            stable_source.owners(mart.root)
        )
        if mart.bridges:
            compare_columns = [
                "modified",
                *(
                    f.name
                    for f in mart.fields_of(*(bridge.role for bridge in mart.bridges))
                ),
            ]
        else:
            watermarks_df = pin(
                summarise(stored_df, [TENANT], _mark="max(modified)"), broadcast=True
            )
            root_df, compare_columns = (
                root_df.join(watermarks_df, TENANT, "left").filter(
                    "(modified < _mark) IS NOT TRUE"
                ),
                mart.columns,
            )
        flattened_df, placement = flatten_with_placement(mart, stable_source, root_df)
        with cached(flattened_df, TASK, *mart.key, IS_VALID) as incoming_df:
            # Write rejects first and never overwrite them: on a retry, the high-water mark may be past these rows.
            warehouse.rejects.write(
                mart.name, get_rejected_rows(incoming_df, mart.fields)
            )
            valid_df = get_valid_rows(incoming_df, mart.fields)
            candidate_keys_df = (
                (incoming_df if mart.bridges else valid_df)
                .selectExpr(*mart.key)
                .distinct()
            )
            changed_keys_df = materialise(
                skew_join(
                    _find_changed_keys(stored_df, valid_df, mart.key, compare_columns),
                    candidate_keys_df,
                    mart.key,
                    "semi",
                )
            )
            table.upsert(
                placement.matching(valid_df, changed_keys_df), keys=changed_keys_df
            )
    return changed_keys_df


def _find_changed_keys(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys whose rows differ in ``columns``, counting duplicates. Only hash sums are shuffled."""
    stored_df, incoming_df = (
        df.selectExpr(
            *key,
            f"{sign} AS _sign",
            f"CAST({row_hash(columns)} AS decimal(20,0)) AS _row",
        )
        for sign, df in ((-1, stored_df), (1, incoming_df))
    )
    diff_df = summarise(
        stored_df.unionByName(incoming_df),
        key,
        _rows="sum(_sign)",
        _hashes="sum(_sign * _row)",
    )
    return diff_df.filter("_rows != 0 OR _hashes != 0").selectExpr(*key)


def refresh_lookups(
    spark: SparkSession, source: SourceLike, warehouse: str | Warehouse, mart: Mart
) -> None:
    """Refresh the lookup columns of the stored rows using their stored foreign keys.

    Updating a partner or a person doesn't change ``modified`` on the rows that reference them.
    A row is left entirely unchanged if any of its new values fails validation, as are all rows of tenants
    that don't own the mart's root table.
    """
    if not mart.lookups:
        return
    source = open_source(spark, source, *(join.table for join in mart.lookups))
    table = open_parquet_warehouse(spark, warehouse).table(mart)
    prefix = "_new_"
    new_fields = {
        field.name: replace(field, name=prefix + field.name)
        for field in mart.fields_of(*(join.role for join in mart.lookups))
    }
    stored_df = table.read(source.owners(mart.root))
    validated_df = validate_rows(
        with_lookups(mart, source, stored_df, prefix), list(new_fields.values())
    )
    is_unchanged = " AND ".join(
        f"{stored_value(field)} <=> {name}" for name, field in new_fields.items()
    )
    # Versions of one entity may have different foreign keys, so identify a row by a hash of all its columns.
    row_identity = [*mart.key, f"{row_hash(mart.columns)} AS _row"]
    with work_tables(spark) as write_work_table:
        lookup_exprs = (
            f"{stored_value(field)} AS {field.name}" for field in new_fields.values()
        )
        updates_df = validated_df.filter(
            f"{IS_VALID} AND NOT ({is_unchanged})"
        ).selectExpr(*row_identity, *lookup_exprs, "true AS _outdated")
        updates_df = write_work_table(updates_df.distinct())

        def apply_updates(df: DataFrame) -> DataFrame:
            df = skew_join(
                df.selectExpr("*", row_identity[-1]), updates_df, [*mart.key, "_row"]
            )
            update_exprs = {
                name: f"IF(_outdated, {field.name}, {name}) AS {name}"
                for name, field in new_fields.items()
            }
            return df.selectExpr(
                *(update_exprs.get(name, name) for name in mart.columns)
            )

        table.update(collect_tenant_names(updates_df), apply_updates)
