"""Strict JSON handling using built-in expressions.

Spark's JSON functions tolerate single quotes, trailing text and more, while ``parse_json``
rejects duplicate keys. The warehouse accepts exactly RFC 8259, so those rules are implemented here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.json_standard import parse_members

_STRICT_PARSE_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ASCII_WRITE_OPTIONS = "map('writeNonAsciiCharacterAsCodePoint', 'true')"

# Tokens of valid JSON. The groups capture a string's content and a number's digits.
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(-?\d[\d.eE+-]*+)"


def coalesce_json_null(text: str) -> str:
    """Replace a SQL null with the JSON literal ``null``, which is how missing values are stored."""
    return f"coalesce({text}, 'null')"


def with_malformed_flag(rows: DataFrame, text: str, flag: str) -> DataFrame:
    """Add the boolean column ``flag``, true where ``text`` is non-null and not exactly one JSON value.

    Spark's parser handles most rows. Only values it rejects, possibly for their size, fall back to the Python UDF.
    """
    prechecked_df = rows.selectExpr(
        "*", f"IF({_is_parsable(text)}, NULL, {text}) AS _doubted"
    )
    is_malformed = F.col("_doubted").isNotNull() & parse_members("_doubted").isNull()
    return prechecked_df.withColumn(flag, is_malformed).drop("_doubted")


def with_members(rows: DataFrame, text: str) -> DataFrame:
    """Add a ``members`` column with each top-level ``key`` and ``value``, if the text is a JSON object.

    Duplicate keys keep their last value. Read values with ``member_type`` and
    ``member_number``. Only objects that Spark can't parse fall back to the Python UDF.
    """
    fallback_input = rf"IF(members IS NULL AND {text} RLIKE r'\A\s*+\{{', {text}, NULL)"
    parsed_df = rows.selectExpr("*", f"{_extract_members(text)} AS members")
    return parsed_df.withColumn(
        "members", F.coalesce("members", parse_members(fallback_input))
    )


def _is_parsable(text: str) -> str:
    """Check that the text is exactly one JSON value and within the size limits of Spark's parser.

    The text is parsed once as an object member and once as an array element. Any trailing content
    after the first value fails at least one of the two checks.
    """
    parsed_object = f"""from_json('{{"value":' || {text} || ',"closed":true}}', 'closed boolean', {_STRICT_PARSE_OPTIONS})"""
    array_length = f"json_array_length('[' || {text} || ']')"
    return f"coalesce({array_length} = 1 AND {parsed_object}.closed, false)"


def _extract_members(text: str) -> str:
    """Extract the members of a JSON object that passes ``_is_parsable``; otherwise return null."""
    # Parsed as strings, "7" and 7.0 would be indistinguishable from 7. To preserve types, strings are
    # tagged with a leading quote, and numbers are converted to strings with a trailing quote.
    tagged_json = rf"""regexp_replace({text}, r'{_STRING}|{_NUMBER}', r'"$2\\"$1"')"""
    entries = f"map_entries(from_json({tagged_json}, 'map<string,string>'))"
    sorted_entries = f"""sort_array(transform({entries}, (entry, place) ->
        named_struct('key', substring(entry.key, 2), 'place', place, 'value', entry.value)))"""
    # The one-element array binds the sorted entries to a lambda variable, so they are computed only once.
    deduplicated_entries = f"""transform(array({sorted_entries}), found ->
        filter(found, (entry, n) -> entry.key IS DISTINCT FROM get(found, n + 1).key))[0]"""
    pairs = f"transform({deduplicated_entries}, entry -> named_struct('key', entry.key, 'value', entry.value))"
    return f"IF({_is_parsable(text)}, {pairs}, NULL)"


def member_type(value: str) -> str:
    """Return the JSON type of a value produced by ``with_members``."""
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN 'n' THEN 'null' WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def member_number(value: str) -> str:
    """Return the original numeric literal of a ``with_members`` value, or null if it isn't a number."""
    return rf"""nullif(regexp_extract({value}, r'\A{_NUMBER}'), '')"""


def json_string(text: str) -> str:
    r"""Encode text as a JSON string in printable ASCII, with lower-case ``\uxxxx`` escapes.

    A SQL null is encoded as the JSON literal ``null``.
    """
    quoted = f"btrim(to_json(array({text}), {_ASCII_WRITE_OPTIONS}), '[]')"
    printable = rf"replace({quoted}, chr(127), r'\u007f')"
    # Spark writes upper-case hex digits. Temporarily replace escaped backslashes with a control
    # character, which can't occur unescaped, so that every remaining backslash starts an escape.
    segments = rf"split(replace({printable}, r'\\', chr(1)), r'(?=\\u)')"
    lowercased = f"""transform({segments}, (piece, place) ->
        IF(place = 0, piece, lower(left(piece, 6)) || substring(piece, 7)))"""
    return rf"replace(array_join({lowercased}, ''), chr(1), r'\\')"
