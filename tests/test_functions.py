"""Tests that compare column expressions with Python's JSON, decimal and datetime handling.

The malformed JSON, dates and timestamps are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import partial

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.functions import json_text, limits, temporal
from martloom.functions.json_standard import parse, standardise
from martloom.operators.frames import literal_frame
from tests.support import by_hand
from tests.support.awkward import JSON_TEXTS, EDGE_CASE_TEXTS, OVERSIZED_JSON
from tests.support.rows import as_dicts

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=12,
)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Evaluate a SQL expression for each input value, with and without Spark's ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expr(
        build_expr, inputs, input_type="string", prepare=lambda df, column: df
    ):
        df = literal_frame(
            spark, enumerate(inputs), f"place int, given {input_type}"
        ).repartition(2)
        df = prepare(df, "given")
        results = as_dicts(
            df.selectExpr("place", f"{build_expr('given')} AS result").orderBy("place")
        )
        return [row["result"] for row in results]

    return evaluate_expr


def check_json_validity(evaluate, texts) -> list[bool]:
    add_malformed_flag = partial(json_text.with_malformed_flag, flag="malformed")
    return evaluate(
        lambda column: f"{column} IS NOT NULL AND NOT malformed",
        texts,
        prepare=add_malformed_flag,
    )


def typed_members(evaluate, texts) -> list[list]:
    types_expr = (
        f"transform(members, m -> array(m.key, {json_text.member_type('m.value')}))"
    )
    return [
        sorted(members or [])
        for members in evaluate(
            lambda _: types_expr, texts, prepare=json_text.with_members
        )
    ]


def generate_mutated_json(count: int) -> list[str]:
    """Return sample JSON strings with a few characters randomly inserted, removed or replaced."""
    rng = random.Random(3)
    texts = [text for text in JSON_TEXTS if text is not None and len(text) < 200]
    tokens = [
        *"{}[]\",:'\\/ \t\n\r\x00\x0c\x7f-+.eE019untfé  ﻿",
        "",
        "",
        "\\u00e9",
        "null",
        ",0]",
    ]
    mutated = []
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            text = text[:index] + rng.choice(tokens) + text[index + rng.randrange(2) :]
        mutated.append(text)
    return mutated


def test_json_validation_accepts_exactly_rfc_8259(evaluate):
    texts = [
        *JSON_TEXTS,
        *generate_mutated_json(20_000),
        "1] [2",
        "1,0] 2",
        "/**/1",
        '"\\\'"',
        "-",
        "1.",
        ".5",
        "+1",
    ]
    mismatches = [
        text
        for text, is_valid in zip(texts, check_json_validity(evaluate, texts))
        if is_valid != (by_hand.parse_json(text) is not by_hand.MALFORMED)
    ]
    assert mismatches == []


def test_members_keep_the_last_value_of_each_key(evaluate):
    texts = [*JSON_TEXTS, *generate_mutated_json(10_000)]
    for text, actual in zip(texts, typed_members(evaluate, texts)):
        expected = [
            [key, by_hand.json_type(value)]
            for key, value in by_hand.json_members(text).items()
        ]
        assert actual == sorted(expected), text


def test_long_json_is_not_truncated(evaluate):
    long_json = json.dumps(
        {"text": 'a"\\é' * 200_000, "list": list(range(100_000)), "last": 1}
    )
    assert check_json_validity(
        evaluate, [long_json, long_json[:-1], long_json + "x"]
    ) == [True, False, False]
    assert typed_members(evaluate, [long_json]) == [
        [["last", "number"], ["list", "array"], ["text", "string"]]
    ]
    assert evaluate(json_text.json_string, [long_json]) == [json.dumps(long_json)]


def test_member_parsing_scales_to_objects_with_many_keys(evaluate):
    wide_json = "{" + ", ".join(f'"{n % 150_000}": {n}' for n in range(200_000)) + "}"
    assert evaluate(
        lambda _: "size(members)", [wide_json], prepare=json_text.with_members
    ) == [150_000]


def test_json_has_no_limit_on_numbers_keys_or_depth(evaluate):
    invalid = [
        variant
        for text in OVERSIZED_JSON
        for variant in (text[:-1], f"{text}}}", f"{text[:-1]},}}")
    ]
    assert check_json_validity(evaluate, [*OVERSIZED_JSON, *invalid]) == [True] * len(
        OVERSIZED_JSON
    ) + [False] * len(invalid)
    types = [
        [json_type for _, json_type in pairs]
        for pairs in typed_members(evaluate, [*OVERSIZED_JSON, *invalid])
    ]
    assert types == [
        ["number"] * 3,
        ["boolean"],
        ["null"],
        ["array"],
        ["object"],
        *[[]] * len(invalid),
    ]
    minified = [text.replace(" ", "") for text in OVERSIZED_JSON]
    assert standardise(pd.Series([*minified, *invalid])).tolist() == [
        *OVERSIZED_JSON,
        *[None] * len(invalid),
    ]


def test_iterative_parser_matches_standard_library():
    for text in [*JSON_TEXTS[1:], *generate_mutated_json(20_000)]:
        if by_hand.parse_json(text) is by_hand.MALFORMED:
            with pytest.raises(ValueError):
                parse(text)
        else:
            parse(text)
    valid = ",".join(
        text for text in JSON_TEXTS if by_hand.parse_json(text) is not by_hand.MALFORMED
    )
    (nested,) = standardise(pd.Series(["[" * 20_000 + valid + "]" * 20_000]))
    assert nested[19_999:-19_999] == by_hand.normalize_json(f"[{valid}]")


def test_json_string_escapes_any_text_to_ascii(evaluate):
    unicode_sample = "".join(
        map(chr, [*range(0x300), 0x2028, 0xFFFF, 0x10000, 0x10FFFF])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *JSON_TEXTS,
        unicode_sample,
        "[]]",
        "\\uABCD",
        "\\\\é",
        "éABCD",
        "\\\x01",
    ]
    assert evaluate(json_text.json_string, texts) == [
        json.dumps(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("text", "standard"),
    [
        ('{"bb":1.10,"a":"é"}', '{"bb": 1.1, "a": "\\u00e9"}'),
        ('{"a":1,"b":2,"a":3}', '{"a": 3, "b": 2}'),
        (
            "[1e2,2.5E-7,1E16,0.0001,-0.0,-0]",
            "[100.0, 2.5e-07, 1e+16, 0.0001, -0.0, 0]",
        ),
        (' "\\/🌱\x7f" ', '"/\\ud83c\\udf31\\u007f"'),
        ('[1e999,"Infinity"]', '[2e+308, "Infinity"]'),
        pytest.param("9" * 5000, "9" * 5000, id="long integer"),
        ("NaN", None),
        ("", None),
    ],
)
def test_standardise_normalises_json(text, standard):
    assert standardise(pd.Series([text])).tolist() == [standard]


@settings(database=None, deadline=None)
@given(JSON_VALUES, st.sampled_from([None, 0, 2]))
def test_standardise_preserves_value_and_is_idempotent(value, indent):
    standardised = standardise(
        pd.Series([json.dumps(value, indent=indent, ensure_ascii=False)])
    )
    assert json.loads(standardised[0]) == value
    assert standardise(standardised).equals(standardised)


def test_only_trailing_spaces_may_exceed_length_limit(evaluate):
    texts = [
        None,
        "",
        "abcde",
        "abcde  ",
        "ab      ",
        "🌱" * 5 + " ",
        "abcdef",
        "abcde\t",
        "🌱" * 6,
        "abcde x",
    ]
    assert evaluate(lambda column: limits.too_long(column, 5), texts) == [
        None,
        *[False] * 5,
        *[True] * 4,
    ]
    truncated = evaluate(lambda column: limits.truncate_padding(column, 5), texts[:6])
    assert truncated == [None, "", "abcde", "abcde", "ab   ", "🌱" * 5]


def test_amounts_round_half_away_from_zero(evaluate):
    amounts = [
        None,
        *map(Decimal, ["1.005", "-1.005", "9999999999.994", "-9999999999.995"]),
    ]
    rounded = evaluate(
        lambda amount: limits.round_to_decimal(amount, "decimal(12,2)"),
        amounts,
        "decimal(14,3)",
    )
    assert rounded == [
        None,
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("9999999999.99"),
        None,
    ]
    overflows = evaluate(
        lambda amount: limits.overflows(amount, "decimal(12,2)"),
        amounts,
        "decimal(14,3)",
    )
    assert overflows == [False, False, False, False, True]


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        None,
        "",
        "2019-02-29",
        "2020-13-01",
        "2020-2-9",
        "2020-02-09 ",
        "2020-02-09\n",
        "٢٠٢٠-02-09",
    ]
    assert evaluate(temporal.parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_timestamps_without_offset_default_to_utc(evaluate):
    valid = [
        "2020-09-27 02:50:00",
        "2017-01-02 03:04:05.123456+02:00",
        "2020-01-01 00:00:00.5-23:59",
    ]
    invalid = [
        None,
        "2020-01-01",
        "2020-02-30 10:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 10:00:00+0200",
    ]
    expected = [datetime.fromisoformat(text) for text in valid]
    expected[0] = expected[0].replace(tzinfo=timezone.utc)
    assert evaluate(temporal.parse_instant, [*valid, *invalid]) == [
        *expected,
        *[None] * len(invalid),
    ]


def test_timestamps_round_trip_through_strings(evaluate):
    start = datetime(1969, 12, 31, tzinfo=timezone.utc)
    timestamps = [
        start + timedelta(hours=step * 997, microseconds=step * 100)
        for step in range(600)
    ]
    texts = evaluate(temporal.instant_text, timestamps, "timestamp")
    assert texts == [str(timestamp) for timestamp in timestamps]
    assert (
        evaluate(temporal.parse_instant, texts)
        == evaluate(temporal.as_instant, texts)
        == timestamps
    )
    assert evaluate(temporal.utc_day, timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]
