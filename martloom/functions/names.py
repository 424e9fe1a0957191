"""Expressions that build arrays of declared table or column names."""

from collections.abc import Iterable, Mapping


def name_array(names: Iterable[str]) -> str:
    literals = ", ".join(f"'{name}'" for name in names)
    return f"CAST(array({literals}) AS array<string>)"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in ascending order."""
    elements = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in sorted(conditions.items())
    )
    return f"array_compact(array({elements}))"
