"""Count findings across a mart's rows without materialising the mart.

Each source table is first reduced to a compact finding per row. Only ids and findings are joined,
and bridge fan-out is computed from link counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from martloom.operators.fanout import Side, width
from martloom.operators.frames import count_by_key, union_with_label, union_all
from martloom.operators.joins import skew_join
from martloom.plans.flatten import (
    id_column,
    select_root_columns,
    build_sides,
    with_lookups,
)
from martloom.plans.spec import Bridge, Lookup, Mart
from martloom.schema import Field
from martloom.sources.base import Source

# Role label for fields from the root table.
ROOT_ROLE = ""

# Composite key for a row of a joined table: its owning schema and its id.
_TARGET_KEY = ["owner", "source_id"]

# Callback that checks the given fields and adds a ``finding`` column. It may drop rows with no finding.
Inspection = Callable[[DataFrame, Sequence[Field]], DataFrame]


def weighted_findings(mart: Mart, source: Source, inspect: Inspection) -> DataFrame:
    """Return the ``finding`` for each root row and each row it references via a lookup or bridge.

    Each output row has the mart key, the inspected row's ``source_id``, its ``role``, and a
    ``weight``: the number of mart rows in which it appears in that role.
    """
    root_df = select_root_columns(mart, source.owned(mart.root))
    sides = build_sides(mart, source)
    output_columns = [*mart.key, "source_id", "finding"]
    root_findings = inspect(
        root_df.selectExpr("*", f"{mart.id_column} AS source_id"), mart.fields_of(None)
    )
    findings = union_with_label(
        "role", {ROOT_ROLE: root_findings.selectExpr(*output_columns)}
    )
    if joins := [*mart.lookups, *mart.bridges]:
        findings_by_role = {
            join.role: inspect(
                _select_target_rows(mart, source, join), mart.fields_of(join.role)
            ).select(*_TARGET_KEY, "finding")
            for join in joins
        }
        target_findings = _collect_references(mart, source, root_df, sides).join(
            union_with_label("role", findings_by_role), ["role", *_TARGET_KEY]
        )
        findings = findings.unionByName(
            target_findings.selectExpr("role", *output_columns)
        )
    return (
        _add_weights(findings, root_df, sides, mart.key)
        if sides
        else findings.selectExpr("*", "1L AS weight")
    )


def _collect_references(
    mart: Mart, source: Source, root_df: DataFrame, sides: Sequence[Side]
) -> DataFrame:
    """Pair each root key with every row it references. All lookup ids are unpivoted in one scan."""
    reference_dfs = [
        side.links.toDF(*mart.key, "source_id").selectExpr(
            "*", f"'{bridge.role}' AS role", f"{bridge.table.owner} AS owner"
        )
        for bridge, side in zip(mart.bridges, sides)
    ]
    if any("." in join.via for join in mart.lookups):
        root_df = with_lookups(
            replace(mart, fields=tuple(mart.fields_of(None))), source, root_df
        )
    if stack_rows := [
        f"'{join.role}', {join.table.owner}, {id_column(mart, join.via)}"
        for join in mart.lookups
    ]:
        reference_dfs.append(
            root_df.selectExpr(
                *mart.key,
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (role, owner, source_id)",
            )
        )
    return union_all(reference_dfs)


def _select_target_rows(mart: Mart, source: Source, join: Lookup | Bridge) -> DataFrame:
    """Select a joined table's key and the columns the mart uses, aliased to their mart names."""
    select_exprs = [
        f"{field.source_column} AS {field.name}" for field in mart.fields_of(join.role)
    ]
    return source.read(join.table).selectExpr(
        f"{join.table.owner} AS owner", "id AS source_id", *select_exprs
    )


def _add_weights(
    findings: DataFrame, root_df: DataFrame, sides: Sequence[Side], key: Sequence[str]
) -> DataFrame:
    """Add ``weight`` and drop findings for orphaned links that have no root row."""
    counts = count_by_key(
        key, roots=root_df, **{side.count: side.links for side in sides}
    )
    # A link appears once for each combination of the other sides' links.
    cases = [
        f"WHEN '{side.name}' THEN {width([s for s in sides if s is not side])}"
        for side in sides
    ]
    weight_expr = f"CASE role {' '.join(cases)} ELSE {width(sides)} END AS weight"
    return skew_join(findings, counts.filter("roots > 0"), key, "inner").selectExpr(
        *findings.columns, weight_expr
    )
