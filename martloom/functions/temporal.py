"""Date and timestamp parsing and formatting, independent of the session time zone."""

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_INSTANT = rf"{_DAY} {_HOUR_AND_MINUTE}:[0-5]\d(\.\d{{1,6}})?([+-]{_HOUR_AND_MINUTE})?"

_MICROS_PER_MINUTE = 60_000_000


def parse_date(text: str) -> str:
    """Parse ``YYYY-MM-DD`` as a date, returning null for other formats and invalid dates."""
    return rf"IF({text} RLIKE r'\A{_DAY}\z', try_cast({text} AS date), NULL)"


def parse_instant(text: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff][+HH:MM]`` as a timestamp, returning null for any other input.

    Values without an offset are treated as UTC.
    """
    has_offset = f"substring({text}, -6, 1) IN ('+', '-')"
    local_datetime = f"IF({has_offset}, left({text}, length({text}) - 6), {text})"
    sign = f"IF(substring({text}, -6, 1) = '-', -1, 1)"
    offset_minutes = f"int(substring({text}, -5, 2)) * 60 + int(substring({text}, -2))"
    offset_micros = (
        f"IF({has_offset}, {sign} * ({offset_minutes}) * {_MICROS_PER_MINUTE}L, 0)"
    )
    epoch_micros = f"unix_micros(try_cast({local_datetime} || 'Z' AS timestamp_ltz)) - {offset_micros}"
    return (
        rf"IF({text} RLIKE r'\A{_INSTANT}\z', timestamp_micros({epoch_micros}), NULL)"
    )


def as_instant(value: str) -> str:
    """Cast a ``timestamp_ntz`` or a database-formatted timestamp string to ``timestamp_ltz``.

    Values without a time zone are treated as UTC. Unlike ``parse_instant``, this accepts any format
    that Spark can cast, and fails on anything else.
    """
    text = f"string({value})"
    has_time_zone = rf"{text} RLIKE r':\d\d(\.\d+)? ?(Z|[+-][\d:]+)\z'"
    return f"CAST(IF({has_time_zone}, {text}, {text} || 'Z') AS timestamp_ltz)"


def to_utc_ntz(instant: str) -> str:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return f"(timestamp_ntz'1970-01-01' + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"


def utc_day(instant: str) -> str:
    return f"date({to_utc_ntz(instant)})"


def instant_text(instant: str, offset: str = "+00:00") -> str:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC, followed by ``offset``."""
    utc_text = f"string({to_utc_ntz(instant)})"
    return f"IF(length({utc_text}) > 19, rpad({utc_text}, 26, '0'), {utc_text}) || '{offset}'"
