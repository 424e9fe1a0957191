"""Tests for the language ID and toxicity classifiers, using held-out data and synthetic languages and insults."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martloom.llm import toxicity
from martloom.llm.arrays import offsets_from_lengths
from martloom.llm.language import viterbi_decode, fit_language_model
from martloom.llm.queries import document_languages, toxicity_scores
from martloom.llm.toxicity import fit_toxicity
from martloom.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import as_dicts, assert_same_rows, read_rows, values

ALPHABETS = {"one": "aeitnsrh", "two": "aoukmpzh", "cyr": "абвгдеж"}
INSULTS = ["grumbleworm", "snarfblatter", "dunderquoll"]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id bigint, text string, lang string")
    )


def identify_languages(spark, model, texts) -> list[dict]:
    return [
        result
        for _, result in values(
            make_documents_df(spark, texts), "doc_id", model.identify(spark, "text")
        )
    ]


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in values(
            make_documents_df(spark, texts), "doc_id", model.score(spark, "text")
        )
    ]


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS, "one"] * 40)
    ]
    rows += [(None, None, "one"), (1, "unlabelled", None), (1, "123", "letterless")]
    return fit_language_model(make_labelled_df(spark, rows), sample_per_language=30)


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(0)
    scores = rng.integers(-6, 1, (3, 20)).astype(np.float32)
    offsets = offsets_from_lengths(rng.integers(0, 7, 150))
    codes = rng.integers(0, 20, offsets[-1])
    starts, languages = viterbi_decode(scores, codes, offsets, 3)
    decoded = np.repeat(languages, np.diff([*starts, len(codes)]))

    def score_path(path, words) -> float:
        return sum(
            scores[language, word] for language, word in zip(path, words)
        ) - 3 * np.count_nonzero(np.diff(path))

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(path, codes[start:stop])
            for path in product(range(3), repeat=stop - start)
        )
        assert score_path(decoded[start:stop], codes[start:stop]) == best_score


def test_segments_mixed_language_text_but_ignores_isolated_word(spark, languages):
    rng = random.Random(2)
    parts = [
        (lang, generate_text(rng, n, ALPHABETS[lang]) + " ")
        for lang, n in [("one", 20), ("two", 50), ("cyr", 1)]
    ]
    texts = [text for _, text in parts]
    mixed, isolated = identify_languages(
        spark, languages, ["".join(texts), f"{texts[0]}kumzo {texts[0]}"]
    )
    offsets = offsets_from_lengths([len(text) for _, text in parts]).tolist()
    assert mixed["spans"] == [
        {"start": a, "stop": b, "lang": lang}
        for (a, b), (lang, _) in zip(pairwise(offsets), parts)
    ]
    assert mixed["lang"] == "two" and 0.6 < mixed["score"] < 0.8
    assert [span["lang"] for span in isolated["spans"]] == ["one"] and isolated[
        "score"
    ] > 0.99


def test_language_id_handles_edge_cases_and_unknown_scripts(spark, languages):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 10_000, ALPHABETS['one'])} {generate_text(rng, 30_000, ALPHABETS['two'])}"
    results = identify_languages(spark, languages, [*EDGE_CASE_TEXTS, long_text])
    for text, result in zip(EDGE_CASE_TEXTS, results):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (result["lang"] in ALPHABETS)
            if has_letter
            else (result == {"lang": "und", "score": 0, "spans": []})
        )
    assert (results[-2]["lang"], results[-2]["score"], results[-1]["lang"]) == (
        "one",
        0,
        "two",
    )
    assert identify_languages(spark, languages, []) == []
    assert {
        result["lang"]
        for result in identify_languages(
            spark, fit_language_model(make_labelled_df(spark, [])), EDGE_CASE_TEXTS
        )
    } == {"und"}


def write_mislabelled_corpus(corpus: str, output_dir, held_out: set[int]) -> str:
    """Write a copy of the corpus with incorrect labels for the held-out documents and return its path."""
    wrong_labels = {"documents": {"lang": "xx", "source": None}, "labels": {"toxic": 1}}
    for name, overrides in wrong_labels.items():
        rows = [
            row | overrides if row["doc_id"] in held_out else row
            for row in read_rows(corpus, name)
        ]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "accuracy"),
    [
        (document_languages, "documents", "lang", "lang_pred", 0.99),
        (toxicity_scores, "labels", "toxic", "predicted", 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, corpus, query, table, truth, prediction, accuracy
):
    results = as_dicts(query(spark, corpus))
    held_out = {row["doc_id"]: row[prediction] for row in results if row["held_out"]}
    correct = [
        held_out[row["doc_id"]] == row[truth]
        for row in read_rows(corpus, table)
        if row["doc_id"] in held_out
    ]
    assert len(correct) > 50 and np.mean(correct) >= accuracy
    assert all(0 <= row["score"] <= 1 for row in results)
    assert_same_rows(
        query(spark, write_mislabelled_corpus(corpus, tmp_path, set(held_out))), results
    )


def test_unseen_misspellings_of_insults_are_toxic(spark):
    rng = random.Random(4)

    def make_text_with(*words: str) -> str:
        return " ".join([generate_text(rng, 30), *words, generate_text(rng, 30)])

    texts = [
        make_text_with(*rng.choices(INSULTS, k=rng.randint(1, 3) * (n % 4 == 0)))
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
        (400, 0),
    ]
    docs = make_documents_df(spark, [*texts, None, "short"], [*range(401), 0])
    model = fit_toxicity(docs, literal_frame(spark, labels, "doc_id bigint, toxic int"))
    misspelled = [
        make_text_with("GRUMBLEW0RM!", "snarfblater", "dunderquolls", "grumbleeworm")
        for _ in range(10)
    ]
    trailing_insults = f"{generate_text(rng, 50_000)} {' '.join(INSULTS * 1000)}"
    assert min(score_texts(spark, model, [*misspelled, trailing_insults])) > 0.5
    assert (
        max(
            score_texts(
                spark, model, [*EDGE_CASE_TEXTS, *(make_text_with() for _ in range(50))]
            )
        )
        < 0.5
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, toxic, _: sorted(zip(toxic, texts.to_pylist()))
    )
    docs = make_documents_df(spark, ["tiny", "ten bytes."] * 50)
    labels = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic")
    sample = fit_toxicity(docs, labels, rows_per_class=5, bytes_per_class=35)
    assert sample == [(0, "tiny")] * 5 + [(1, "ten bytes.")] * 3


@pytest.mark.parametrize("texts", [[], ["only clean"], [None, ""]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, texts):
    model = fit_toxicity(
        make_documents_df(spark, texts),
        spark.range(2).selectExpr("id AS doc_id", "id AS toxic"),
    )
    assert all(0 <= score < 0.5 for score in score_texts(spark, model, EDGE_CASE_TEXTS))
