"""Test sequence packing with the reference tokenizer, an exact round trip and exhaustive search."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martloom.llm import tokenizing
from martloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack,
    tokenize_pieces,
)
from martloom.llm.queries import PACKING_VOCABULARY, packed_sequences
from martloom.llm.tokenizing import id_encoder, vocabulary_path
from martloom.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import as_dicts, read_rows, values


def reference_token_ids(texts, vocabulary: str = PACKING_VOCABULARY) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*loads[:n], load + first, *loads[n + 1 :]]))
        for n, load in enumerate([*loads, 0])
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def count_valid_sequences(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8), st.integers(24, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    sorted_lengths = np.array(sorted(lengths, reverse=True))
    bins_used = len(set(pack_best_fit(sorted_lengths, capacity)[0]))
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(sorted_lengths, capacity)
        <= min_bin_count(lengths, capacity)
        <= bins_used
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([35] * 100, 50), ([51] * 10, 10), ([80] * 10 + [25] * 8, 12)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = pack_best_fit(np.array([7, 4, 4, 2]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 4, 8])


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 300)
    rng = random.Random(1)
    fragments = [
        *"aZ9.'  \n\t\v\x1c\x85 ́̌JΣİ名🌱\x00",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["", " ", *("".join(rng.choices(fragments, k=25)) for _ in range(1500))]
    actual = []
    for start in range(0, len(texts), 100):
        ids, offsets = id_encoder(vocabulary_path(vocabulary))(
            pa.array(texts[start : start + 100])
        )
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(texts, vocabulary)


def test_sample_corpus_packing_is_near_optimal(spark, corpus):
    docs = read_rows(corpus, "documents")
    packed_df = packed_sequences(spark, corpus)
    expected = []
    for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs)):
        for piece, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = np.array([*ids, 1][start : start + 4096], "<u4")
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        count_valid_sequences(as_dicts(packed_df), 4096)
        <= sum(row[3] for row in expected) / 4096 + 2
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(random.Random(2), 5000),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(1, len(texts) - 2), 99, 99]
    pieces_df = tokenize_pieces(
        make_documents_df(spark, texts, doc_ids),
        vocabulary_path(PACKING_VOCABULARY),
        64,
        1,
    )
    actual = defaultdict(list)
    for row in as_dicts(assemble_sequences(pack(pieces_df, 64))):
        for doc_id, piece_tokens in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:]),
        ):
            actual[doc_id].append(piece_tokens.tolist())
    expected = defaultdict(list)
    for doc_id, tokens in zip(doc_ids, reference_token_ids(texts)):
        expected[doc_id] += [
            [*tokens, 1][start : start + 64] for start in range(0, len(tokens) + 1, 64)
        ]
    assert actual.keys() == expected.keys()
    assert all(
        sorted(actual[doc_id]) == sorted(pieces) for doc_id, pieces in expected.items()
    )


def test_exchanging_pieces_between_partitions_with_optimality_gaps_reduces_sequence_count(
    spark,
):
    rng = random.Random(3)
    pieces_df = literal_frame(
        spark, [(n, rng.randint(100, 700)) for n in range(3000)], "n int, length int"
    )
    baseline, exchanged = (
        as_dicts(pack(pieces_df, 1000, partition_size=100, exchanges=rounds))
        for rounds in (0, 3)
    )
    assert sorted(row["n"] for row in exchanged) == list(range(3000))
    assert count_valid_sequences(exchanged, 1000) < count_valid_sequences(
        baseline, 1000
    )
    optimal_rows = [row for row in baseline if row["gap"] == 0]
    assert optimal_rows and all(row in exchanged for row in optimal_rows)


def test_unpackable_rows_are_kept_with_null_offset(spark):
    pieces_df = with_conflicting_columns(
        literal_frame(spark, [(None,), (0,), (5,), (5,), (11,)], "length int")
    )
    packed_df = pack(pieces_df, 10)
    assert values(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (5, 0),
        (5, 5),
        (11, None),
    ]
    assert set(values(packed_df, "item", "row")) == {("clash", "clash")}
    assert pack(
        tokenize_pieces(
            make_documents_df(spark, []), vocabulary_path(PACKING_VOCABULARY), 8, 1
        ),
        8,
    ).isEmpty()
