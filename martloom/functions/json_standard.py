"""Pandas UDFs for canonicalisation and fallback parsing of JSON of any size and depth.

The canonical form preserves the source's key order, uses ``", "`` and ``": "`` as separators, escapes
everything outside printable ASCII, and writes integers in full and other numbers as the shortest
representation of their double value. Spark's own encoder sorts keys and formats numbers differently.

Spark's parser also fails on very long numbers and keys, and on deep nesting. The few values
that it rejects are therefore re-parsed here before being treated as malformed.
"""

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]|\\.)*")|Infinity')

# JSON has no infinity literal; this is the shortest number that parses back to infinity.
_INFINITY = "2e+308"

# Matches optional whitespace followed by an RFC 8259 scalar or a single character.
_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
    |-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)|(.?))""",
    re.VERBOSE | re.DOTALL,
)


def parse(text: str) -> list | dict | str:
    """Parse JSON into nested lists and dicts, keeping scalars as raw text. Raises ValueError on invalid JSON.

    Unlike the standard library's parser, this one is iterative and supports any nesting depth.
    """
    tokens = (match.groups() for match in _TOKEN.finditer(text))
    root = []
    stack = [root]
    scalar, delimiter = next(tokens)
    while True:
        parent, key = stack[-1], None
        if isinstance(parent, dict):
            if not (scalar or "").startswith('"') or next(tokens)[1] != ":":
                raise ValueError("expected a key")
            key, (scalar, delimiter) = json.loads(scalar), next(tokens)
        if not scalar and delimiter not in ("[", "{"):
            raise ValueError("expected a value")
        value = scalar or ([] if delimiter == "[" else {})
        if key is None:
            parent.append(value)
        else:
            parent[key] = value
        is_container, (scalar, delimiter) = not scalar, next(tokens)
        if is_container:
            stack.append(value)
            if delimiter != _brackets(value)[1]:
                continue
        while len(stack) > 1 and delimiter == _brackets(stack[-1])[1]:
            stack.pop()
            scalar, delimiter = next(tokens)
        if delimiter != ("," if len(stack) > 1 else ""):
            raise ValueError("expected a comma or the end")
        if not delimiter:
            return root[0]
        scalar, delimiter = next(tokens)


def _brackets(container: list | dict) -> str:
    return "{}" if isinstance(container, dict) else "[]"


def _iter_canonical_tokens(value: list | dict | str) -> Iterator[str]:
    """Yield the canonical JSON tokens for a result of ``parse``, without recursion."""
    stack = [("", value)]
    while stack:
        prefix, value = stack.pop()
        yield prefix
        if isinstance(value, str):
            yield json.dumps(json.loads(value))
        elif value is not None:
            yield _brackets(value)[0]
            if isinstance(value, dict):
                items = [(f"{json.dumps(key)}: ", item) for key, item in value.items()]
            else:
                items = [("", item) for item in value]
            stack.append((_brackets(value)[1], None))
            stack += reversed(
                [
                    *items[:1],
                    *((f", {key_prefix}", item) for key_prefix, item in items[1:]),
                ]
            )


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def standardise(texts: pd.Series) -> pd.Series:
    """Convert each string to canonical JSON, or to None if it is null or isn't valid RFC 8259 JSON."""
    decode = json.JSONDecoder(parse_constant=_reject_constant).decode

    def reserialise(text: str) -> str:
        try:
            return json.dumps(decode(text))
        except RecursionError:
            return "".join(_iter_canonical_tokens(parse(text)))

    def canonicalise(text: str) -> str | None:
        try:
            serialised = reserialise(text)
        except ValueError:
            return None
        if "Infinity" in serialised:
            return _STRING_OR_INFINITY.sub(
                lambda match: match[1] or _INFINITY, serialised
            )
        return serialised

    original_digit_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        return texts.map(canonicalise, na_action="ignore")
    finally:
        sys.set_int_max_str_digits(original_digit_limit)


def _extract_members(texts: pd.Series) -> pd.Series:
    def parse_entries(text: str) -> list[dict] | None:
        try:
            value = parse(text)
        except ValueError:
            return None
        return [
            # An unpaired surrogate can't be stored, so replace it with a question mark as Spark does.
            {
                "key": key.encode(errors="replace").decode(),
                "value": item if isinstance(item, str) else _brackets(item),
            }
            for key, item in (value.items() if isinstance(value, dict) else ())
        ]

    return texts.map(parse_entries, na_action="ignore")


def canonical_json(text: str) -> Column:
    """Apply ``standardise`` to a SQL expression as a pandas UDF."""
    # Marked nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return F.pandas_udf(standardise, "string").asNondeterministic()(F.expr(text))


def parse_members(text: str) -> Column:
    """Parse a JSON object into ``key``/``value`` structs. Returns an empty array for other JSON, null if invalid."""
    return F.pandas_udf(
        _extract_members, "array<struct<key: string, value: string>>"
    ).asNondeterministic()(F.expr(text))
