"""Tests for the license scan, using SQL and Python reference implementations and synthetic notices."""

import random
import re

import pytest

from martloom.llm import __main__ as command_line
from martloom.llm.license_rules import BASE_RULES, SIGNATURE_RULES, Rule
from martloom.llm.licenses import scan_licenses
from martloom.llm.queries import license_scan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, lowercase_ascii
from tests.support.rows import as_dicts, assert_same_rows, run_sql_definition, values

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public Licence": ["agpl"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Released under the MIT License. ALL RIGHTS\n * RESERVED": ["mit", "reserved"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "for non-commercial use only": ["non-commercial"],
    "Er kam mit dem Apache-Hubschrauber; the general public has all rights.": [],
    "acc by, cc byé, général public license": [],
}


def reference_license_scan(text: str) -> list[tuple]:
    """Scan by trying every rule at every word position, without prefiltering or windowing."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    rules = [*SIGNATURE_RULES, *BASE_RULES]
    spans = []
    for start in range(len(words)):
        suffix = " ".join(words[start:]) + " "
        for priority, rule in enumerate(rules):
            if match := re.match(f"(?:{rule.pattern}) ", suffix):
                spans.append((start, start + match[0].count(" "), rule.label, priority))
                break
    outer = [
        span
        for span in spans
        if not any(other[0] < span[0] and other[1] >= span[1] for other in spans)
    ]
    return [
        span
        for span in outer
        if not any(o[3] < span[3] and o[0] < span[1] and span[0] < o[1] for o in outer)
    ]


def test_base_phrases_match_sql_definition_and_retain_labels(spark, corpus):
    scan = license_scan(spark, corpus)
    assert_same_rows(
        scan.drop("labels", "score"), run_sql_definition(corpus, "license_base_phrases")
    )
    for row in as_dicts(scan):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert bool(row["labels"]) == (0 < row["score"] <= 1)
    assert not re.search(
        "Python|Exchange", scan._jdf.queryExecution().executedPlan().toString()
    )


def test_cli_writes_scan_results(spark, tmp_path, corpus, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["licenses", "--tables", corpus, "--output", str(tmp_path / "scan")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scan")), license_scan(spark, corpus)
    )


def test_most_specific_rule_determines_label(spark):
    results = values(
        scan_licenses(make_documents_df(spark, list(NOTICES))),
        "doc_id",
        "detections.label",
    )
    assert dict(zip(NOTICES, (labels for _, labels in results))) == NOTICES


def test_prefiltered_windowed_scan_matches_reference(spark):
    rng = random.Random(2)
    fragments = [
        *NOTICES,
        "gnu",
        "lesser",
        "general public license",
        "version 2",
        "cc by",
        "sa",
        "bsd",
        "3 clause",
        "gpl",
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(60)]
    for doc_id, spans in values(
        scan_licenses(make_documents_df(spark, texts)), "doc_id", "detections"
    ):
        assert [tuple(span.values())[:4] for span in spans] == reference_license_scan(
            texts[doc_id]
        )


def test_handles_edge_cases_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        "filler " * 200_000 + "all rights reserved",
        "cc by",
        "cc by",
    ]
    ids = [*range(len(texts) - 2), None, None]
    counts = scan_licenses(make_documents_df(spark, texts, ids)).selectExpr(
        "doc_id", "n_words", "size(base)"
    )
    edge_case_counts = [
        (n, num_words, 0) for n, num_words in enumerate([0, 0, 0, 1, 2, 1, 2, 4, 2])
    ]
    assert values(counts, "*") == [
        (None, 2, 1),
        (None, 2, 1),
        *edge_case_counts,
        (9, 40_000, 20_000),
        (10, 200_003, 1),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rule_must_start_with_keywords():
    assert len(SIGNATURE_RULES) > 200 and all(rule.keywords for rule in SIGNATURE_RULES)
    with pytest.raises(ValueError, match="keyword"):
        assert Rule("any", "licen[cs]e", 1).keywords
