"""Tests that compare the DataFrame operators with brute-force reference results."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from martloom.errors import MartloomError
from martloom.operators import frames
from martloom.operators.components import connected_components
from martloom.operators.fanout import Side, fan_out
from martloom.operators.frames import cached, latest_per_key, literal_frame, pin
from martloom.operators.joins import skew_join, lookup
from martloom.operators.ranking import with_position
from tests.support import by_hand
from tests.support.rows import assert_same_rows, values


def test_lookup_matches_only_within_tenant(spark):
    df = literal_frame(
        spark,
        [("a", 1), ("b", 1), ("b", 2), ("b", None)],
        "schema_name string, ref bigint",
    )
    targets = [("a", 1, "a1"), ("a", 2, "a2"), ("b", 1, "b1"), ("b", None, "no id")]
    targets = literal_frame(
        spark, targets, "schema_name string, id bigint, name string"
    )
    result_df = lookup(df, targets, "ref", name="name")
    assert values(result_df, "schema_name", "ref", "name") == [
        ("a", 1, "a1"),
        ("b", None, None),
        ("b", 1, "b1"),
        ("b", 2, None),
    ]


def test_lookup_joins_shared_table_on_id_only_and_keeps_duplicate_matches(spark):
    df = literal_frame(spark, [("a", 1), ("b", 2)], "schema_name string, ref bigint")
    shared_df = literal_frame(
        spark, [(1, "x"), (2, "y"), (2, "z")], "id bigint, name string"
    )
    result_df = lookup(df, shared_df, "ref", name="name")
    assert values(result_df, "schema_name", "name") == [
        ("a", "x"),
        ("b", "y"),
        ("b", "z"),
    ]


def test_skew_join_matches_null_keys(spark):
    left_df = literal_frame(spark, [(1,), (None,), (3,)], "key int")
    right_df = literal_frame(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert values(skew_join(left_df, right_df, ["key"]), "key", "name") == [
        (None, "none"),
        (1, "one"),
        (3, None),
    ]


@pytest.mark.parametrize("rows_per_cell", [1, 3, 50, 100_000])
def test_fan_out_returns_all_combinations_for_any_cell_size(spark, rows_per_cell):
    rng = random.Random(rows_per_cell)
    person_ids = [7, 7, None, *range(5)]
    links = {
        name: [
            (rng.choice([0, 0, 0, exclusive_key, 3, 99, None]), rng.choice(person_ids))
            for _ in range(60)
        ]
        for name, exclusive_key in [("left", 1), ("right", 2)]
    }
    sides = [
        Side(
            name,
            literal_frame(spark, pairs, f"root bigint, {name}_id bigint"),
            lambda df: df,
        )
        for name, pairs in links.items()
    ]
    expected = Counter(
        (root, *pair)
        for root in range(5)
        for pair in product(
            *(
                [person_id for key, person_id in pairs if key == root] or [None]
                for pairs in links.values()
            )
        )
    )
    result_df = fan_out(spark.range(5).toDF("root"), sides, ["root"], rows_per_cell)
    assert result_df.columns == ["root", "left_id", "right_id"]
    assert Counter(values(result_df, *result_df.columns)) == expected


@pytest.mark.parametrize("block_bits", [(), (1, 2), (16, 24)])
def test_positions_follow_id_order_within_each_group(spark, block_bits):
    boundary_ids = [-(2**63), -70_000, -1, 0, 2**16, 2**40, 2**63 - 1]
    ids = sorted({*boundary_ids, *random.Random(1).sample(range(300), 80)})
    groups = {"all": ids, "some": ids[::3]}
    expected = [
        (name, i, position)
        for name in groups
        for position, i in enumerate(groups[name])
    ]
    df = literal_frame(
        spark,
        [(name, i) for name, i, _ in reversed(expected)],
        "name string, id bigint",
    )
    assert (
        values(with_position(df, ["name"], "id", block_bits), "name", "id", "position")
        == expected
    )


@pytest.mark.parametrize("chunk_size", [7, 100_000])
def test_connected_components_handles_long_chains_hubs_and_random_edges(
    spark, chunk_size
):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(400), 400)),
        *pairwise(range(400, 700)),
        *((1999, spoke) for spoke in range(1000, 1300)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)),
        (5000, 5000),
    ]
    components = by_hand.components([node for edge in edges for node in edge], edges)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    result_df = connected_components(
        literal_frame(spark, edges, "node bigint, parent bigint"), chunk_size
    )
    assert values(result_df, "node", "parent") == expected


def test_connected_components_handles_empty_graph(spark):
    assert connected_components(
        literal_frame(spark, [], "node bigint, parent bigint")
    ).isEmpty()


def test_latest_per_key_keeps_one_full_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 5, "old"),
        (1, 9, None),
        (1, None, "undated"),
        (2, None, "only"),
        (2, None, "only"),
    ]
    latest_df = latest_per_key(
        literal_frame(spark, rows, "key int, at int, text string"),
        ["key"],
        ["at"],
        n="count(*)",
    )
    assert values(latest_df, "key", "at", "text", "n") == [
        (1, 9, None, 3),
        (2, None, "only", 2),
    ]


def test_pin_writes_large_result_to_checkpoint_dir(spark):
    df = spark.range(50)
    assert pin(df, max_rows=50).inputFiles() == []
    checkpointed_df = pin(df, max_rows=49)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in checkpointed_df.inputFiles()
    )
    assert_same_rows(checkpointed_df, df)


def test_pin_evaluates_a_large_result_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    assert (
        pin(
            spark.range(50, numPartitions=2).mapInArrow(count_rows, "id bigint"),
            max_rows=10,
        ).count()
        == 50
    )
    assert row_counter.value == 50


def test_cached_dataframe_is_unchanged_and_usable_after_unpersist(spark):
    df = literal_frame(
        spark, [("a", 1, None), (None, 2, [1])], "text string, id int, items array<int>"
    )
    with cached(df, "id") as cached_df:
        assert cached_df.dtypes == df.dtypes
        assert_same_rows(cached_df, df)
    assert_same_rows(cached_df, df)


def test_collect_small_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_COLLECTED_ROWS", 3)
    assert len(frames.collect_small(spark.range(3))) == 3
    with pytest.raises(MartloomError):
        frames.collect_small(spark.range(4))
