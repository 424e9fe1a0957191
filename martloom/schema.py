"""Table declarations: the single source of truth for column names, types and constraints."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

from martloom.errors import DeclarationError

TENANT = "schema_name"

# Holds the Spark partition id. A DataFrame with this column is pre-partitioned and is written without a shuffle.
TASK = "_task"

# Reports list rows that belong to no tenant, such as users, under this name.
SHARED_SCHEMA = "public"


def validate_identifier(name: str) -> None:
    """Require a plain lower-case identifier, because declared names are used unquoted in SQL."""
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise DeclarationError(f"{name!r} is not a plain lower-case identifier")


class Json(Enum):
    """How a column's source text is converted to the JSON stored in the warehouse."""

    VALUE = "JSON, stored in the spelling it came in"
    STANDARD = "JSON, rewritten in standard form"
    TEXT = "plain text, stored as one JSON string"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``max_length`` is measured in code points. ``origin`` is the source of the value in a mart: a
    column of its root table, or ``role.column`` for a joined table. It defaults to the root table's
    column of the same name.
    """

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    json: Json | None = None
    origin: str | None = None

    def __post_init__(self) -> None:
        for name in (self.name, *(self.origin or self.name).split(".")):
            validate_identifier(name)

    @property
    def is_amount(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def role(self) -> str | None:
        """The joined table that supplies the value, or None for the root table."""
        return (self.origin or "").rpartition(".")[0] or None

    @property
    def source_column(self) -> str:
        return (self.origin or self.name).rpartition(".")[2]


@dataclass(frozen=True)
class Table:
    """A table definition. A table without the tenant column is shared by all tenants.

    For stored tables that receive streaming upserts, ``keyed_by`` names the entity key within a tenant.
    """

    name: str
    fields: tuple[Field, ...]
    keyed_by: str | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)
        if len(set(self.columns)) != len(self.fields):
            raise DeclarationError(f"table {self.name} declares a column twice")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def shared(self) -> bool:
        return TENANT not in self.columns

    @property
    def scope(self) -> list[str]:
        """The columns within which the table's ids are unique."""
        return [] if self.shared else [TENANT]

    @property
    def key(self) -> list[str]:
        return [*self.scope, self.keyed_by] if self.keyed_by else self.scope

    @property
    def owner(self) -> str:
        """The SQL expression for a row's owning schema: its tenant, or ``SHARED_SCHEMA`` in a shared table."""
        return f"'{SHARED_SCHEMA}'" if self.shared else TENANT

    @property
    def schema(self) -> str:
        """The DDL schema string for Spark readers, without constraints."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def without(self, *names: str) -> Table:
        return Table(
            self.name, tuple(field for field in self.fields if field.name not in names)
        )


def text(name: str, max_length: int | None = None, **options) -> Field:
    """Create a string field, optionally limited to ``max_length`` code points."""
    return Field(name, "string", max_length, **options)


def fields(data_type: str, *names: str) -> tuple[Field, ...]:
    """Create an unconstrained field of ``data_type`` for each name."""
    return tuple(Field(name, data_type) for name in names)
