"""Test mixing targets against hand-computed values, and the guarantees of pivotal rounding."""

import random
from collections import Counter, defaultdict

import pytest

from martloom.llm.mixing import cyclic_weights, explicit_weights, apply_mix, plan_mix
from martloom.llm.queries import source_mix
from martloom.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support.rows import as_dicts, assert_same_rows, run_sql_definition, values


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id bigint, source string, text string")
    )


def weights(spark, **by_source):
    return explicit_weights(
        literal_frame(spark, by_source.items(), "source string, weight double")
    )


def assert_near_targets(plan: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
        assert row["taken"] == row["copies"] * row["size"]
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
    for rows in by_source.values():
        abs_error = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert abs_error <= max(row["size"] for row in rows) / 2 + 1e-6


def test_sample_corpus_targets_match_sql_definition(spark, corpus):
    plan = source_mix(spark, corpus)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        run_sql_definition(corpus, "mix_targets"),
    )
    assert_near_targets(as_dicts(plan))


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    # Sorted by code point, nulls last, the sources get weights 1, 2, 3 and 1. Capping the third pushes the second over its cap.
    sizes = {"Z": 700, "a": 100, "é": 10, None: 190}
    docs = make_source_documents_df(
        spark,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())],
    )
    targets = dict(values(plan_mix(docs, cyclic_weights(1, 2, 3)), "source", "target"))
    assert targets == pytest.approx({"Z": 335, "a": 300, "é": 30, None: 335})


def test_deep_tree_meets_targets_without_size_bias(spark):
    rng = random.Random(1)
    docs = make_source_documents_df(
        spark, [(n, rng.choice("aab"), "w " * rng.choice([1, 40])) for n in range(6000)]
    )
    plans = [
        as_dicts(
            plan_mix(
                docs.repartition(num_partitions), weights(spark, a=1, b=4), fan_in=16
            )
        )
        for num_partitions in (1, 7)
    ]
    assert_same_rows(*plans)
    assert_near_targets(plans[0])
    for source, size in [("a", 1), ("a", 40), ("b", 1), ("b", 40)]:
        rows = [
            row for row in plans[0] if (row["source"], row["size"]) == (source, size)
        ]
        sampling_rate = rows[0]["target"] / rows[0]["source_size"]
        assert sum(row["copies"] for row in rows) / len(rows) == pytest.approx(
            sampling_rate, abs=0.05
        )


def test_edge_case_rows_are_planned_and_mixed(spark):
    rows = [
        (n, "a", text) for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        (None, "a", "no id"),
        (50, "a", "same id"),
        (50, "a", "same id"),
        (60, None, "unlisted"),
        (61, "b", None),
    ]
    docs = make_source_documents_df(spark, rows)
    plan = plan_mix(docs, weights(spark, a=1, b=1), share=100)
    expected_sizes = Counter()
    for doc_id, _, text in rows:
        expected_sizes[doc_id] += len(split_words(text))
    assert dict(values(plan, "doc_id", "size")) == expected_sizes
    assert_same_rows(
        apply_mix(docs, plan),
        [row for row in as_dicts(docs) if row["source"] == "a"] * 3,
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_source_documents_df(spark, [])
    assert apply_mix(docs, plan_mix(docs, cyclic_weights(1))).isEmpty()
