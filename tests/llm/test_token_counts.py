"""Test token attribution against a brute-force loop over every token and section."""

import random
import re

import pytest
from tokenizers import Tokenizer

from martloom.llm.queries import COUNTING_VOCABULARY, token_counts
from martloom.llm.token_counts import BoundaryPolicy, count_tokens, concat_fields
from martloom.llm.tokenizing import vocabulary_path
from martloom.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support.rows import as_dicts, read_rows, values

SECTIONED_SCHEMA = (
    "doc_id int, text string, parts array<struct<name: string, start: int, stop: int>>"
)


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes untrimmed token spans with the ``tokenizers`` copy of the same vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.post_processor, tokenizer.encode_special_tokens = None, True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_attribution(
    spans, sections, policy: BoundaryPolicy
) -> tuple[list[float], int, int]:
    section_counts = [0.0] * len(sections)
    num_crossing = 0
    num_outside = 0
    for start, stop in spans:
        overlaps = {
            n: size
            for n, (a, b) in enumerate(sections)
            if (size := min(stop, b) - max(start, a)) > 0
        }
        num_crossing = num_crossing + (len(overlaps) > 1)
        num_outside = num_outside + (not overlaps)
        if overlaps and policy is not BoundaryPolicy.SHARED:
            overlaps = {
                min(
                    overlaps,
                    key=lambda n: (
                        -overlaps[n] * (policy is BoundaryPolicy.LARGEST),
                        sections[n][0],
                    ),
                ): 1
            }
        for n, size in overlaps.items():
            section_counts[n] += size / sum(overlaps.values())
    return section_counts, num_crossing, num_outside


@pytest.mark.parametrize("rule", BoundaryPolicy)
def test_handles_sections_with_overlaps_and_gaps(spark, spans_of, rule):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(generate_text(rng, 12, "theéand名🌱") for _ in range(60)),
    ]
    sections = [
        [(rng.randrange(60), rng.randrange(70)) for _ in range(rng.randrange(7))]
        for _ in texts
    ]
    rows = [
        (n, text, [{"name": "s", "start": a, "stop": b} for a, b in sections[n]])
        for n, text in enumerate(texts)
    ]
    counts = count_tokens(
        literal_frame(spark, rows, SECTIONED_SCHEMA),
        vocabulary_path(COUNTING_VOCABULARY),
        "parts",
        rule,
    )
    for row in as_dicts(counts):
        spans = spans_of(texts[row["doc_id"]])
        section_counts, *boundary_counts = reference_token_attribution(
            spans, sections[row["doc_id"]], rule
        )
        assert [section["tokens"] for section in row["sections"]] == pytest.approx(
            section_counts
        )
        assert [row["n_tokens"], row["n_crossing"], row["n_outside"]] == [
            len(spans),
            *boundary_counts,
        ]


def test_sample_corpus_total_and_per_line_counts_match_reference(
    spark, corpus, spans_of
):
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(corpus, "documents")}
    counts = as_dicts(token_counts(spark, corpus))
    assert len(counts) == len(texts)
    for row in counts:
        spans = spans_of(text := texts[row["doc_id"]])
        assert row["n_tokens"] == len(spans) == row["lead_tokens"] + row["body_tokens"]
        if len(text) < 1000:
            line_spans = [line.span() for line in re.finditer(r"[^\n]*\n|[^\n]+", text)]
            assert (
                row["line_tokens"]
                == reference_token_attribution(
                    spans, line_spans, BoundaryPolicy.LARGEST
                )[0]
            )


@pytest.mark.parametrize("vocabulary", [COUNTING_VOCABULARY, "word_bpe_49k.json"])
def test_token_spanning_two_fields_is_attributed_by_largest_overlap(spark, vocabulary):
    docs = literal_frame(
        spark,
        [(1, "he", None, "llo world")],
        "doc_id int, title string, note string, body string",
    )
    concatenated_df = concat_fields(docs, ["title", "note", "body"], separator="")
    counts = count_tokens(concatenated_df, vocabulary_path(vocabulary), "sections")
    assert values(counts, "n_tokens", "n_crossing", "sections.tokens") == [
        (2, 1, [0, 0, 2])
    ]


def test_handles_null_sections_long_texts_and_empty_input(spark):
    tokenizer_path = vocabulary_path(COUNTING_VOCABULARY)
    invalid_sections = [
        None,
        {"start": None, "stop": 5},
        {"start": 0, "stop": None},
        {"start": -9, "stop": 99},
    ]
    docs = literal_frame(
        spark,
        [
            (None, "hello", None),
            (1, "hello", invalid_sections),
            (1, None, invalid_sections),
        ],
        SECTIONED_SCHEMA,
    )
    actual = values(
        count_tokens(docs, tokenizer_path, "parts"),
        "doc_id",
        "n_outside",
        "sections.tokens",
    )
    assert actual == [(None, 1, []), (1, 0, [0, 0, 0, 0]), (1, 0, [0, 0, 0, 1])]
    long_docs = make_documents_df(
        spark,
        [
            "hello\n" * 200_000,
            "a" * 400_000,
            " " * 1_200_000 + "a",
            *EDGE_CASE_TEXTS[:2],
        ],
    )
    counts = count_tokens(long_docs, tokenizer_path).selectExpr(
        "doc_id", "n_tokens", "size(sections)"
    )
    assert values(counts, "*") == [
        (0, 400_000, 200_000),
        (1, 100_000, 1),
        (2, 1_200_000, 1),
        (3, 0, 0),
        (4, 0, 0),
    ]
    assert count_tokens(make_documents_df(spark, []), tokenizer_path).isEmpty()
