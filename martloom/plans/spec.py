"""Declarative mart specs: a root table, the tables joined to it, and the output columns.

Adding a mart only requires a spec, which drives flattening, validation, table creation, loading
and audits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from martloom.errors import DeclarationError
from martloom.schema import TENANT, Field, Table, validate_identifier


@dataclass(frozen=True)
class Lookup:
    """A many-to-one join to ``table``, aliased as ``role`` in the mart.

    ``via`` is the foreign key: a root column, or ``role.column`` from an earlier lookup.
    """

    role: str
    table: Table
    via: str


@dataclass(frozen=True)
class Bridge:
    """A many-to-many join from the root to ``table`` through the bridge table ``links``.

    In ``links``, ``root_key`` references the root and ``via`` references ``table``. The mart can
    read ``via`` as ``role.id`` even if it is unmatched. Root rows fan out to one row per link.
    """

    role: str
    table: Table
    links: Table
    root_key: str
    via: str


@dataclass(frozen=True, kw_only=True)
class Mart(Table):
    """A denormalized table built from ``root`` across all tenants that own that table."""

    root: Table
    lookups: tuple[Lookup, ...] = ()
    bridges: tuple[Bridge, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        known_columns = set(self.root.columns)
        for join in (*self.lookups, *self.bridges):
            validate_identifier(join.role)
            if isinstance(join, Lookup):
                self._require([join.via], known_columns)
            else:
                self._require([join.root_key, join.via], set(join.links.columns))
            if f"{join.role}.id" in known_columns:
                raise DeclarationError(
                    f"mart {self.name} declares the role {join.role} twice"
                )
            known_columns |= {f"{join.role}.{name}" for name in join.table.columns}
        self._require(
            [field.origin or field.name for field in self.fields], known_columns
        )
        if any(field.role and (field.required or field.json) for field in self.fields):
            raise DeclarationError(
                f"in mart {self.name}, only the root's columns can be required or JSON"
            )

    def _require(self, names: list[str], known_columns: set[str]) -> None:
        if unknown_columns := [name for name in names if name not in known_columns]:
            raise DeclarationError(
                f"mart {self.name} refers to unknown columns: {', '.join(unknown_columns)}"
            )

    @property
    def id_column(self) -> str:
        """The name of the column that holds the root table's id."""
        return next(
            field.name for field in self.fields if (field.origin or field.name) == "id"
        )

    @property
    def key(self) -> list[str]:
        """The entity key columns. Multiple rows can share a key if the mart has bridges."""
        return [TENANT, self.id_column]

    @property
    def joined_tables(self) -> list[Table]:
        """The source tables that the mart reads in addition to its root."""
        tables = [join.table for join in (*self.lookups, *self.bridges)]
        return list(
            dict.fromkeys([*tables, *(bridge.links for bridge in self.bridges)])
        )

    def table_of(self, field: Field) -> Table:
        """Return the source table for a field."""
        tables_by_role = {
            join.role: join.table for join in (*self.lookups, *self.bridges)
        }
        return tables_by_role.get(field.role, self.root)

    def fields_of(self, *roles: str | None) -> list[Field]:
        """Return the fields sourced from the given roles. Pass None for the root table."""
        return [field for field in self.fields if field.role in roles]

    def narrowed(self, *names: str) -> Mart:
        """Return a copy with only the key and the given columns or roles, pruning unused joins."""
        self._require(
            list(names), {*self.columns, *(field.role for field in self.fields)}
        )
        selected_names = {*self.key, *names}
        selected_fields = tuple(
            field for field in self.fields if {field.name, field.role} & selected_names
        )
        required_roles = {field.role for field in selected_fields}
        for lookup in reversed(self.lookups):
            if lookup.role in required_roles:
                required_roles.add(lookup.via.rpartition(".")[0])
        return replace(
            self,
            fields=selected_fields,
            lookups=tuple(
                lookup for lookup in self.lookups if lookup.role in required_roles
            ),
            bridges=tuple(
                bridge for bridge in self.bridges if bridge.role in required_roles
            ),
        )
