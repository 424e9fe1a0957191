"""Detect license notices with ordered signature rules, using only SQL expressions and no shuffle.

Each text is tokenised into words, with A-Z lowercased, so that punctuation, comment markers and
line breaks don't affect matching. Then:

1. A single hash intersection finds the rule keywords in the text. Most texts short-circuit here.
2. At each keyword occurrence, the rules that start with it are tried in order; the first match wins.
3. A detection contained in a longer one is suppressed. Of the remaining detections, any that overlaps
   one from an earlier rule is also suppressed, so "GNU Lesser General Public License" is not also
   reported as the GPL.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.license_rules import BASE_RULES, SIGNATURE_RULES, Rule

# Size of the match window. No rule may require more words than this.
MAX_RULE_WORDS = 24

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DETECTION_SCHEMA = (
    "struct<start: int, stop: int, label: string, priority: int, confidence: double>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = SIGNATURE_RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and two arrays of license spans, in text order, for each row.

    ``detections`` holds the matches left after overlap suppression, in which ``base_rules`` have the
    lowest priority. ``base`` holds every base rule match, suppressed or not. A span has ``start`` and
    ``stop`` (zero-based word offsets, stop exclusive), ``label``, ``priority`` (0 is highest) and
    ``confidence``.

    A null text is treated as empty: no words and empty arrays. Texts of any length are scanned in full,
    in linear time. Rows are scanned independently, regardless of id; other columns are ignored.
    """
    ranked_rules = list(enumerate([*rules, *base_rules]))
    keywords = sorted(
        {keyword for _, rule in ranked_rules for keyword in rule.keywords}
    )
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    window_expr = (
        f"concat(array_join(slice(words, at + 1, {MAX_RULE_WORDS}), ' '), ' ')"
    )
    positions_expr = "array_compact(transform(words, (word, at) -> IF(array_contains(present, word), at, NULL)))"
    return (
        docs.select(
            "doc_id",
            F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0).alias("words"),
        )
        .withColumn(
            "present",
            F.expr(
                f"array_intersect(words, array({', '.join(map(_quote_literal, keywords))}))"
            ),
        )
        .selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"""transform(IF(size(present) > 0, {positions_expr}, array()),
                at -> named_struct('at', at, 'keyword', words[at], 'window', {window_expr})) AS places""",
        )
        .withColumns(
            {
                "found": _find_first_matches(ranked_rules),
                "base": _find_first_matches(ranked_rules[len(rules) :]),
            }
        )
        .withColumn(
            "outermost",
            _suppress_overlaps(
                "found", "rival.start < span.start AND rival.stop >= span.stop"
            ),
        )
        .select(
            "doc_id",
            "n_words",
            _suppress_overlaps("outermost", _OVERLAPS_HIGHER_PRIORITY).alias(
                "detections"
            ),
            "base",
        )
    )


_OVERLAPS_HIGHER_PRIORITY = "rival.priority < span.priority AND rival.start < span.stop AND span.start < rival.stop"


def _find_first_matches(ranked_rules: Sequence[tuple[int, Rule]]) -> Column:
    """Return the span of the first matching rule, if any, for each keyword occurrence in ``places``."""
    cases_by_keyword = defaultdict(list)
    for priority, rule in ranked_rules:
        pattern = _quote_literal(f"^(?:{rule.pattern})(?= )")
        length = f"size(split(regexp_extract(place.window, {pattern}, 0), ' '))"
        span = f"struct(place.at, place.at + {length}, {_quote_literal(rule.label)}, {priority}, {rule.confidence}D)"
        for keyword in rule.keywords:
            cases_by_keyword[keyword].append(
                f"WHEN place.window RLIKE {pattern} THEN CAST({span} AS {_DETECTION_SCHEMA})"
            )
    if not cases_by_keyword:
        return F.array().cast(f"array<{_DETECTION_SCHEMA}>")
    branches = (
        f"WHEN {_quote_literal(keyword)} THEN CASE {' '.join(cases)} END"
        for keyword, cases in cases_by_keyword.items()
    )
    matches = f"transform(places, place -> CASE place.keyword {' '.join(branches)} END)"
    return F.expr(f"filter({matches}, span -> span IS NOT NULL)")


def _suppress_overlaps(spans_col: str, condition: str) -> Column:
    """Drop each ``span`` for which a nearby span, bound to ``rival``, satisfies ``condition``.

    Start offsets are distinct, so only spans within ``MAX_RULE_WORDS`` positions can overlap.
    """
    neighbours = f"slice({spans_col}, greatest(1, n + 1 - {MAX_RULE_WORDS}), {2 * MAX_RULE_WORDS})"
    return F.expr(
        f"filter({spans_col}, (span, n) -> NOT exists({neighbours}, rival -> {condition}))"
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
