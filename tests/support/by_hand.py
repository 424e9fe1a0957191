"""Row-by-row Python reference implementations for results that can't be expressed in SQL."""

import json
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

from tests.support.rows import run_sql_definition, read_rows

ID_COLUMNS = {
    "partner": "partner_organization_id",
    "agreement": "agreement_id",
    "intervention": "intervention_id",
}

MALFORMED = object()


class JsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_json(text: str | None, **hooks):
    """Parse RFC 8259 JSON, returning ``MALFORMED`` if the text is invalid or ``None``."""
    try:
        return (
            MALFORMED if text is None else json.loads(text, parse_constant=int, **hooks)
        )
    except ValueError:
        return MALFORMED


def normalize_json(text: str | None) -> str | None:
    value = None if text is None else parse_json(text)
    return None if value is MALFORMED else json.dumps(value)


def json_members(text: str | None) -> dict:
    value = parse_json(text, parse_int=JsonNumber, parse_float=JsonNumber)
    return value if isinstance(value, dict) else {}


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def owners(directory: str, table: str) -> set[str]:
    return {
        row["schema_name"]
        for row in read_rows(directory, "src_catalog")
        if row["table_name"] == table
    }


def expected_mart_rows(
    directory: str, mart: str, as_stored: bool = True
) -> Iterator[tuple[dict, dict[str, str]]]:
    """Yield each recomputed mart row with its validation errors by column, coerced for storage if ``as_stored``."""
    max_lengths = {
        row["column_name"]: row["max_length"]
        for row in run_sql_definition(directory, "length_limits")
        if row["mart"] == mart
    }
    for raw_row in run_sql_definition(directory, f"mart_{mart}"):
        row, errors = dict(raw_row), {}
        for name, max_length in max_lengths.items():
            if row[name] and row[name][max_length:].strip(" "):
                errors[name] = "too_long"
            elif row[name]:
                row[name] = row[name][:max_length]
        if mart == "intervention" and parse_json(row["metadata"]) is MALFORMED:
            errors["metadata"] = "malformed_json"
        if mart == "partner":
            _coerce_partner_row(row, errors)
        yield row if as_stored else raw_row, errors


def _coerce_partner_row(row: dict, errors: dict[str, str]) -> None:
    row["hact_values"] = normalize_json(row["hact_values"])
    if row["hact_values"] is None:
        errors["hact_values"] = "malformed_json"
    elif len(row["hact_values"]) > 500:
        errors["hact_values"] = "too_long"
    for name in ("total_ct_cp", "total_ct_cy"):
        if row[name] is not None:
            row[name] = row[name].quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(row[name]) >= 10**10:
                errors[name] = "overflow"


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            [component_by_node[src], component_by_node[dst]], key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
