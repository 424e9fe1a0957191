"""Intervention contact views that avoid the cross product of org and partner focal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.frames import union_with_label, summarise, union_all
from martloom.operators.joins import lookup
from martloom.plans.marts import INTERVENTION_MART, STAFF_FIELD_LENGTHS
from martloom.schema import TENANT
from martloom.sources import SourceLike, open_source
from martloom.sources.base import Source
from martloom.sources.tables import CATALOG, INTERVENTION, STAFF, USER

_KEY = INTERVENTION_MART.key


def _open_source_with_interventions(
    spark: SparkSession, source: SourceLike
) -> tuple[Source, DataFrame]:
    source = open_source(
        spark, source, CATALOG, INTERVENTION, *INTERVENTION_MART.joined_tables
    )
    return source, source.owned(INTERVENTION).withColumnRenamed("id", "intervention_id")


def intervention_nested(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per intervention, with org and partner focal points as two arrays sorted by id.

    Every link produces an element, including duplicate links and links to unknown people. Each
    array must fit in a single row; ``intervention_contacts`` has no such limit.
    """
    source, interventions = _open_source_with_interventions(spark, source)
    columns = [*_KEY, "number", "title", "status"]
    nested_df = interventions.selectExpr(*columns)
    for bridge in INTERVENTION_MART.bridges:
        detail_columns = bridge.table.without(TENANT, "id").columns
        people = source.read(bridge.table)
        links = lookup(
            source.read(bridge.links),
            people,
            bridge.via,
            **dict(zip(detail_columns, detail_columns)),
        )
        array_column = f"{bridge.role}s"
        person_struct = f"struct({bridge.via} AS id, {', '.join(detail_columns)})"
        arrays_df = summarise(
            links, _KEY, **{array_column: f"sort_array(collect_list({person_struct}))"}
        )
        nested_df = nested_df.join(arrays_df, _KEY, "left")
        columns.append(f"coalesce({array_column}, array()) AS {array_column}")
    return nested_df.selectExpr(*columns)


def intervention_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per intervention, role and person, covering all signatories and focal points.

    ``matched`` indicates whether the person still exists. Title and phone are null for users.
    """
    source, interventions = _open_source_with_interventions(spark, source)
    intervention_keys = interventions.selectExpr(*_KEY)
    contact_dfs = []
    for table in (USER, STAFF):
        dfs_by_role = {}
        for join in INTERVENTION_MART.lookups:
            if join.table == table:
                dfs_by_role[join.role] = interventions.selectExpr(
                    *_KEY, f"{join.via} AS person_id"
                )
        for bridge in INTERVENTION_MART.bridges:
            if bridge.table == table:
                links = source.read(bridge.links).selectExpr(
                    *_KEY, f"{bridge.via} AS person_id"
                )
                dfs_by_role[bridge.role] = links.distinct().join(
                    intervention_keys, _KEY, "semi"
                )
        detail_exprs = {
            name: name if name in table.columns else "string(NULL)"
            for name in STAFF_FIELD_LENGTHS
        }
        assignments = union_with_label("role", dfs_by_role).filter(
            "person_id IS NOT NULL"
        )
        contact_dfs.append(
            lookup(
                assignments,
                source.read(table),
                "person_id",
                found="true",
                **detail_exprs,
            )
        )
    return union_all(contact_dfs).selectExpr(
        *_KEY, "role", "person_id", "found IS NOT NULL AS matched", *STAFF_FIELD_LENGTHS
    )
