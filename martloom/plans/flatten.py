"""Build a mart's denormalised DataFrame from its definition, for all tenants at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from martloom.functions.json_text import coalesce_json_null
from martloom.operators.fanout import (
    ROWS_PER_CELL,
    Side,
    cell_key,
    find_skewed_keys,
    split_into_cells,
    fan_out,
    join_cells,
    width,
)
from martloom.operators.frames import (
    cached,
    collect_small,
    count_by_key,
    pin,
    summarise,
    union_all,
)
from martloom.operators.joins import lookup
from martloom.operators.placement import (
    Placement,
    plan_shuffle_free_write,
    assign_current_task,
)
from martloom.operators.tenants import filter_tenants
from martloom.operators.validation import (
    IS_VALID,
    validate_rows,
    encode_json,
    malformed_flag_column,
)
from martloom.plans.spec import Bridge, Mart
from martloom.schema import TASK, TENANT, Table
from martloom.sources.base import Source
from martloom.sources.tables import CATALOG


def flatten(mart: Mart, source: Source) -> DataFrame:
    """Return the mart's rows without validation. Values are unchanged, except missing JSON becomes ``null``.

    No rows are filtered out, regardless of their flags or unmatched foreign keys.
    """
    roots = source.open(CATALOG, mart.root, *mart.joined_tables).owned(mart.root)
    entities = with_lookups(mart, source, select_root_columns(mart, roots))
    return fan_out(entities, build_sides(mart, source), mart.key).selectExpr(
        *(
            f"{coalesce_json_null(f.name)} AS {f.name}" if f.json else f.name
            for f in mart.fields
        )
    )


def flatten_validated(
    mart: Mart, source: Source, roots: DataFrame | None = None
) -> DataFrame:
    """Return the mart's validated rows, ready for ``get_valid_rows`` and ``get_rejected_rows``.

    ``roots`` are rows of the root table to use in place of all the qualifying tenants' rows. Each
    root and each link is validated once, before the fan-out.
    """
    entities = _validate_entities(mart, source.read, _encode_roots(mart, source, roots))
    return fan_out(
        entities, build_sides(mart, source, checked=True), mart.key
    ).selectExpr(*_validated_columns(mart))


def flatten_with_placement(
    mart: Mart, source: Source, roots: DataFrame | None = None
) -> tuple[DataFrame, Placement]:
    """Return the ``flatten_validated`` rows, partitioned by the ``TASK`` that writes them, and their placement.

    Roots and links are shuffled to their task once, and the lookup rows they reference are
    replicated there. Neither the joins nor the warehouse write shuffle them again. Eagerly runs one
    job over the keys to count each tenant's output rows. Only qualifying tenants are included.
    """
    roots, tenants = _encode_roots(mart, source, roots), source.owners(mart.root)

    def apply_tenant_filter(df: DataFrame) -> DataFrame:
        """Filter every table identically, so that roles reading the same table reuse its shuffles."""
        return filter_tenants(df, tenants) if TENANT in df.columns else df

    roots = apply_tenant_filter(roots)
    unresolved_sides = [
        replace(
            side,
            links=apply_tenant_filter(side.links).dropna(subset=mart.key),
            resolve=lambda links: links,
        )
        for side in build_sides(mart, source)
    ]
    placement, skewed_keys = _plan_placement(roots, unresolved_sides, mart.key)
    if skewed_keys is None:
        join_key, input_dfs = mart.key, [
            roots,
            *(side.links for side in unresolved_sides),
        ]
    else:
        join_key, input_dfs = cell_key(unresolved_sides, mart.key), split_into_cells(
            roots, unresolved_sides, mart.key, skewed_keys
        )
    roots, *link_dfs = (placement.assign(input_df, join_key) for input_df in input_dfs)
    # Hint a sort-merge join: the inputs are co-partitioned, so a broadcast would only move them again.
    lookup_dfs = {
        table: placement.copies(
            apply_tenant_filter(source.read(table)), union_all(referenced_ids)
        ).hint("merge")
        for table, referenced_ids in _get_referenced_ids(
            mart, source, roots, link_dfs
        ).items()
    }
    mart_df = _validate_entities(mart, lookup_dfs.get, placement.send(roots))
    link_dfs = [
        _resolve_bridge_links(
            mart, bridge, placement.send(links), lookup_dfs[bridge.table], checked=True
        ).hint("merge")
        for bridge, links in zip(mart.bridges, link_dfs)
    ]
    if skewed_keys is None:
        for links in link_dfs:
            mart_df = mart_df.join(links, [TASK, *join_key], "left")
    else:
        mart_df = join_cells(mart_df, unresolved_sides, link_dfs, [TASK, *join_key])
    return mart_df.selectExpr(*_validated_columns(mart), TASK), placement


def flatten_for_write(mart: Mart, source: Source) -> DataFrame:
    """Return the ``flatten_with_placement`` rows, skipping the shuffle where possible for marts without joins."""
    if (
        source.single_scan
        and not mart.joined_tables
        and (roots := plan_shuffle_free_write(source.owned(mart.root))) is not None
    ):
        return assign_current_task(flatten_validated(mart, source, roots))
    partitioned_df, _ = flatten_with_placement(mart, source)
    return partitioned_df


def _plan_placement(
    roots: DataFrame, sides: Sequence[Side], key: Sequence[str]
) -> tuple[Placement, DataFrame | None]:
    """Return a placement sized for the fan-out of these roots and links, and the skewed keys if any."""
    if not sides:
        tenant_sizes = collect_small(summarise(roots, [TENANT], size="count(*)"))
        return Placement(roots.sparkSession, dict(sorted(tenant_sizes))), None
    counts = count_by_key(
        key, roots=roots, **{side.count: side.links for side in sides}
    )
    # Orphaned links produce no output rows, but still count towards their task's size.
    size_sql = f"sum(IF(roots > 0, roots * {width(sides)}, {' + '.join(side.count for side in sides)}))"
    max_fan_out_sql = f"max(IF(roots > 0, {width(sides)}, 0))"
    with cached(counts) as counts:
        tenant_stats = sorted(
            collect_small(
                summarise(counts, [TENANT], size=size_sql, widest=max_fan_out_sql)
            )
        )
        placement = Placement(
            roots.sparkSession, {row[TENANT]: row.size for row in tenant_stats}
        )
        if all(row.widest <= ROWS_PER_CELL for row in tenant_stats):
            return placement, None
        return placement, pin(
            find_skewed_keys(counts.filter("roots > 0"), sides, key), broadcast=True
        )


def _get_referenced_ids(
    mart: Mart, source: Source, roots: DataFrame, link_dfs: Sequence[DataFrame]
) -> dict[Table, list[DataFrame]]:
    """Return the ids that roots and links reference in each joined table, with the referencing task."""
    referenced_ids = defaultdict(list)
    for join in mart.lookups:
        df = with_lookups(mart, source, roots) if "." in join.via else roots
        referenced_ids[join.table].append(
            df.selectExpr(TASK, *join.table.scope, f"{id_column(mart, join.via)} AS id")
        )
    for bridge, df in zip(mart.bridges, link_dfs):
        referenced_ids[bridge.table].append(
            df.selectExpr(
                TASK, *bridge.table.scope, f"{_linked_id_column(bridge)} AS id"
            )
        )
    return referenced_ids


def _encode_roots(mart: Mart, source: Source, roots: DataFrame | None) -> DataFrame:
    source.open(*mart.joined_tables, *([CATALOG, mart.root] if roots is None else []))
    return encode_json(
        select_root_columns(mart, source.owned(mart.root) if roots is None else roots),
        mart.fields,
    )


def _validate_entities(
    mart: Mart, read_table: Callable[[Table], DataFrame], roots: DataFrame
) -> DataFrame:
    return validate_rows(
        _apply_lookups(mart, read_table, roots),
        mart.fields_of(None, *(join.role for join in mart.lookups)),
    )


def _validated_columns(mart: Mart) -> list[str]:
    validity_conditions = [
        IS_VALID,
        *(f"{_validity_column(bridge)} IS NOT FALSE" for bridge in mart.bridges),
    ]
    flag_columns = [malformed_flag_column(field) for field in mart.fields if field.json]
    return [
        *mart.columns,
        *flag_columns,
        f"{' AND '.join(validity_conditions)} AS {IS_VALID}",
    ]


def with_lookups(
    mart: Mart, source: Source, df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the mart's lookup columns, prefixed with ``prefix``, to a DataFrame that has the foreign keys."""
    return _apply_lookups(mart, source.read, df, prefix)


def _apply_lookups(
    mart: Mart,
    read_table: Callable[[Table], DataFrame],
    df: DataFrame,
    prefix: str = "",
) -> DataFrame:
    for join in mart.lookups:
        column_exprs = {
            prefix + f.name: f.source_column for f in mart.fields_of(join.role)
        }
        for other_join in mart.lookups:
            if other_join.via.startswith(f"{join.role}."):
                column_exprs[id_column(mart, other_join.via)] = (
                    other_join.via.partition(".")[2]
                )
        df = lookup(
            df, read_table(join.table), id_column(mart, join.via), **column_exprs
        )
    return df


def select_root_columns(mart: Mart, roots: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the root columns aliased to their mart names, the lookups' foreign keys, and ``extra_exprs``."""
    column_mapping = {field.name: field.source_column for field in mart.fields_of(None)}
    column_mapping |= {
        id_column(mart, join.via): join.via
        for join in mart.lookups
        if "." not in join.via
    }
    return roots.selectExpr(
        *(f"{column} AS {name}" for name, column in column_mapping.items()),
        *extra_exprs,
    )


def id_column(mart: Mart, via: str) -> str:
    """Return a lookup's foreign key column: the mart's own column if it has one, otherwise a helper column."""
    matching_columns = [
        field.name for field in mart.fields_of(None) if field.source_column == via
    ]
    return matching_columns[0] if matching_columns else "_" + via.replace(".", "_")


def build_sides(mart: Mart, source: Source, checked: bool = False) -> list[Side]:
    """Build a ``Side`` for each bridge, with its links keyed by the mart's key."""
    return [_build_side(mart, source, bridge, checked) for bridge in mart.bridges]


def _build_side(mart: Mart, source: Source, bridge: Bridge, checked: bool) -> Side:
    links = source.read(bridge.links).selectExpr(
        TENANT,
        f"{bridge.root_key} AS {mart.id_column}",
        f"{bridge.via} AS {_linked_id_column(bridge)}",
    )
    return Side(
        bridge.role,
        links,
        lambda df: _resolve_bridge_links(
            mart, bridge, df, source.read(bridge.table), checked
        ),
    )


def _resolve_bridge_links(
    mart: Mart, bridge: Bridge, links: DataFrame, lookup_df: DataFrame, checked: bool
) -> DataFrame:
    foreign_key = _linked_id_column(bridge)
    fields = mart.fields_of(bridge.role)
    column_exprs = {f.name: f.source_column for f in fields if f.source_column != "id"}
    id_exprs = [f"{foreign_key} AS {f.name}" for f in fields if f.source_column == "id"]
    df = lookup(links, lookup_df, foreign_key, **column_exprs)
    df = df.selectExpr("*", *id_exprs) if id_exprs else df
    return validate_rows(df, fields, _validity_column(bridge)) if checked else df


def _linked_id_column(bridge: Bridge) -> str:
    return f"_{bridge.role}_id"


def _validity_column(bridge: Bridge) -> str:
    return f"_{bridge.role}{IS_VALID}"
