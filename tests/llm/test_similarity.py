"""Test the Jaccard join, its prefix tree and MinHash against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martloom.llm import prefix_tree, queries
from martloom.llm.jaccard_join import jaccard_join
from martloom.llm.linking import (
    count_blocks,
    keep_representatives,
    bloom_might_contain,
    find_spanning_edges,
    assign_tiles,
)
from martloom.llm.minhash import estimate_jaccard, near_duplicates, with_fingerprints
from martloom.llm.set_join import Similarity
from martloom.llm.tasks import per_group, map_groups
from martloom.llm.words import build_shingle_sets
from martloom.operators.frames import materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_with_duplicates,
    make_documents_df,
    apply_random_edits,
    jaccard,
    jaccard_classes,
    generate_text,
    shingles,
)
from tests.support.rows import assert_same_rows, run_sql_definition, values

COMPONENT_COLUMNS = ["doc_id", "n_shingles", "n_links", "component_id"]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aAbé \n ", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts), width)
    actual = np.split(hashes, offsets[1:-1])
    expected = [shingles(text, width) for text in texts]
    assert [len(doc_hashes) for doc_hashes in actual] == [
        len(doc_shingles) for doc_shingles in expected
    ]
    assert [len(set(doc_hashes) & set(actual[0])) for doc_hashes in actual] == [
        len(doc_shingles & expected[0]) for doc_shingles in expected
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
)
def test_prefix_tree_pairs_match_brute_force(sets, tenths):
    paths = [np.array(sorted(tokens)) * 23 for tokens in sets]
    all_indices = np.arange(len(sets))
    threshold = Fraction(tenths, 10)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MAX_PROBE_BITS", 1000)
        adjacency = prefix_tree.find_similar_pairs(
            paths,
            np.array([len(tokens) for tokens in sets]),
            all_indices,
            all_indices,
            threshold,
        )
    assert adjacency.tolist() == [
        [jaccard(left, right) >= threshold for right in sets] for left in sets
    ]


def test_sets_with_common_prefix_share_branch():
    paths = [np.array(path) for path in ([1, 2, 3], [1, 2, 4, 5], [1, 2])]
    root = prefix_tree.build_tree(paths, np.array([3, 4, 2]), np.arange(3))
    assert (root.tokens.tolist(), root.ending_here.tolist(), root.longest_rest) == (
        [1, 2],
        [2],
        2,
    )
    assert sorted(child.tokens.tolist() for child in root.children) == [[3], [4, 5]]


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, "0.9", 1024), (5, "0.8", 8), (1, "0.5", 64)]
)
def test_jaccard_join_finds_all_edges_regardless_of_block_size(
    spark, width, threshold, block
):
    texts = make_corpus_with_duplicates()
    components_df = jaccard_join(
        make_documents_df(spark, texts),
        Similarity(width, float(threshold), block),
        counter_bits=18,
    )
    assert values(components_df, *COMPONENT_COLUMNS) == jaccard_classes(
        dict(enumerate(texts)), width, threshold
    )


@pytest.mark.parametrize(
    ("operator", "block"), [(jaccard_join, 2), (near_duplicates, 8)]
)
def test_components_are_unchanged_when_count_links_is_disabled(spark, operator, block):
    texts = make_corpus_with_duplicates(seed=2)
    components_df = operator(
        make_documents_df(spark, texts),
        Similarity(sets_per_block=block),
        count_links=False,
    )
    expected = jaccard_classes(dict(enumerate(texts)), 5, "0.8")
    assert values(components_df, "*") == [
        (doc_id, size, component_id) for doc_id, size, _, component_id in expected
    ]


def test_members_matched_to_hub_are_compared_only_with_unmatched_members(spark):
    members_df = spark.range(5000).selectExpr("7L AS bucket", "id")
    unmatched_ids = {11, 2222, 4999}
    passes = []

    def fake_find_edges(tiles_df):
        passes.append(
            [
                set(ids)
                for (ids,) in values(
                    tiles_df.groupBy("tile").agg(F.array_agg("id").alias("ids")), "ids"
                )
            ]
        )
        return tiles_df.filter(~F.col("id").isin(unmatched_ids)).selectExpr(
            "id AS node", "0L AS parent"
        )

    find_spanning_edges(
        members_df, "bucket", "id", "1", 100, fake_find_edges, materialise
    )
    hub_tiles, unmatched_tiles = passes
    assert all(0 in tile for tile in hub_tiles) and all(
        unmatched_ids <= tile for tile in unmatched_tiles
    )
    for tiles in passes:
        assert set().union(*tiles) == set(range(5000))
        assert max(map(len, tiles)) < 200 and sum(map(len, tiles)) < 5500


def test_sample_corpus_components_match_sql_definition(spark, corpus):
    assert_same_rows(
        queries.jaccard_classes(spark, corpus),
        run_sql_definition(corpus, "jaccard_classes"),
    )


@pytest.mark.parametrize("operator", [jaccard_join, near_duplicates])
def test_handles_null_ids_duplicate_ids_and_pair_at_threshold(spark, operator):
    nine_words = "a b c d e f g h i"
    rows = [
        (None, nine_words),
        (-5, nine_words),
        (-5, nine_words),
        (2**62, f"{nine_words} j"),
        (2**62, "shorter"),
        (7, f"{nine_words} k l"),
    ]
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    components_df = operator(docs, Similarity(1, 0.9))
    assert values(components_df, *COMPONENT_COLUMNS) == [
        (None, 9, 0, None),
        (-5, 9, 1, -5),
        (7, 11, 0, 7),
        (2**62, 10, 1, -5),
    ]
    deduplicated_df = keep_representatives(docs, components_df)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [(None,), (-5,), (-5,), (7,)]


@pytest.mark.parametrize("operator", [jaccard_join, near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()


def test_lsh_banding_finds_near_duplicates(spark):
    texts = make_corpus_with_duplicates(seed=2)
    components_df = near_duplicates(make_documents_df(spark, texts))
    assert values(components_df, *COMPONENT_COLUMNS) == jaccard_classes(
        dict(enumerate(texts)), 5, "0.8"
    )


def test_minhash_estimates_jaccard_similarity_over_full_texts(spark):
    rng = random.Random(3)
    original = generate_text(rng, 400)
    long_text = generate_text(rng, 50_000)
    pairs = [
        (original, apply_random_edits(rng, original, num_edits))
        for num_edits in range(0, 200, 5)
    ]
    pairs += [
        (long_text, f"{long_text} {generate_text(rng, 50_000)}"),
        (original, None),
        (original, long_text),
    ]
    equal_pairs = [(None, ""), *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs + equal_pairs)],
        ["n", "one", "other"],
    )
    fingerprints_df = with_fingerprints(pairs_df, {"one": "one", "other": "other"})
    estimates = [
        estimate
        for _, estimate in values(
            fingerprints_df, "n", estimate_jaccard(F.col("one"), F.col("other"))
        )
    ]
    errors = [
        estimate - jaccard(shingles(left, 5), shingles(right, 5))
        for estimate, (left, right) in zip(estimates, pairs)
    ]
    assert max(map(abs, errors)) < 0.15 and abs(np.mean(errors)) < 0.02
    assert estimates[len(pairs) :] == [1] * len(equal_pairs)


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    probe_df = spark.range(30_000)
    keys_df = spark.range(0, 30_000, 100)
    for max_words, max_matches in [(1 << 20, 600), (2, 30_000)]:
        matched_ids = {
            value
            for (value,) in values(
                probe_df.filter(bloom_might_contain("id", keys_df, max_words)), "id"
            )
        }
        assert (
            matched_ids >= set(range(0, 30_000, 100))
            and len(matched_ids) <= max_matches
        )


def test_skewed_group_is_split_into_bounded_tiles(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    members_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, id div 3) AS bucket", "id"
    )
    tiles_df = assign_tiles(
        members_df, count_blocks(members_df, "bucket", "1", 100), "bucket", "id"
    )

    def count_rows_and_pairs(tile):
        num_left, num_diagonal, num_right = np.bincount(
            tile["side"].to_numpy() + 1, minlength=3
        )
        return np.array([len(tile)]), np.array(
            [num_left * num_right + num_diagonal * (num_diagonal - 1) // 2]
        )

    tile_stats = values(
        map_groups(
            tiles_df,
            ["bucket", "tile"],
            per_group(count_rows_and_pairs),
            "size bigint, pairs bigint",
        ),
        "*",
    )
    assert max(size for size, _ in tile_stats) < 300
    assert sum(num_pairs for _, num_pairs in tile_stats) == 1000 * 999 // 2 + 1000
