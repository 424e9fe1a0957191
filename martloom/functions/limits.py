"""Expressions that emulate the VARCHAR length and DECIMAL precision limits of relational databases."""


def too_long(value: str, max_length: int) -> str:
    """Check whether a string exceeds ``max_length`` code points, ignoring trailing spaces; null for null input."""
    return f"(octet_length({value}) > {max_length} AND length(rtrim({value})) > {max_length})"


def truncate_padding(value: str, max_length: int) -> str:
    """Trim trailing spaces beyond ``max_length``. Assumes ``too_long`` is false for the value."""
    return f"IF(octet_length({value}) > {max_length}, substring({value}, 1, {max_length}), {value})"


def round_to_decimal(value: str, decimal_type: str) -> str:
    """Round the value half away from zero to the type's scale, returning null on overflow."""
    return f"try_cast({value} AS {decimal_type})"


def overflows(value: str, decimal_type: str) -> str:
    """Check whether the rounded value exceeds the type's precision."""
    return f"({value} IS NOT NULL AND {round_to_decimal(value, decimal_type)} IS NULL)"
