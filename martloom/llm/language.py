"""Span-level language identification.

Each word is scored per language by naive Bayes over its character n-grams. Only languages observed
in the word's script during training are candidates. Viterbi decoding then assigns a language to
every word with a penalty for each switch, so an isolated foreign word takes the surrounding
language while a foreign sentence becomes a separate span.
"""

from __future__ import annotations

import re
import string
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    offsets_from_lengths,
    sum_lists,
    owners,
    concat_ranges,
    to_lists,
    to_structs,
)
from martloom.llm.tasks import SLICE_BYTES, sum_counts, make_text_udf
from martloom.llm.words import Words, hash_character_ngrams, code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 5_000

# In natural-log units. A single word cannot force a switch unless its script rules out a language.
SWITCH_PENALTY = 14.0
_MAX_WORD_EVIDENCE = 8.0

# Unicode scripts the model distinguishes. Letters from all other scripts share one catch-all id.
_SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya
    Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer
    Mongolian Hiragana Katakana Han""".split()
_SCRIPT_SLOTS = 64
_MIN_SCRIPT_SHARE = 0.01

_NGRAM_SIZES = (1, 2, 3, 4)
_BUCKET_BITS = 17

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: bigint, stop: bigint, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and scripts per language, with the most frequent language first."""

    languages: list[str]
    ngram_scores: np.ndarray
    uses_script: np.ndarray
    script_of: np.ndarray

    def identify(
        self, spark: SparkSession, text: Column | str, penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct column with the text's ``lang``, a ``score`` from 0 to 1, and ``spans`` covering it.

        ``lang`` is the language whose spans contain the most letters; ties go to the more frequent language.
        ``score`` is those spans' share of all letters multiplied by that language's probability for them,
        so it is 0 for text in a script that no language uses. Span offsets are in code points, with
        ``stop`` exclusive. Texts are not truncated. Null texts and texts without letters return ``und``
        with score 0 and no spans, as does every text if the model has no languages.
        """
        model_bc = spark.sparkContext.broadcast(self)
        slice_bytes = SLICE_BYTES * 8 // max(8, len(self.languages))
        return make_text_udf(
            spark,
            lambda texts: model_bc.value.label(texts, penalty),
            _RESULT_SCHEMA,
            slice_bytes,
        )(text)

    def label(self, texts: pa.Array, penalty: float = SWITCH_PENALTY) -> pa.Array:
        """Compute the ``identify`` result for one batch of non-null texts."""
        if not self.languages:
            return pa.array(
                [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
            )
        words = _normalise_words(texts)
        n_letters, script_ids = _get_letter_stats(words.vocabulary, self.script_of)
        is_candidate = self.uses_script[:, script_ids]
        scores = self._word_scores(words.vocabulary, is_candidate, penalty)
        span_starts, lang_idx = viterbi_decode(
            scores, words.codes, words.bounds, penalty
        )

        text_idx = np.searchsorted(words.bounds, span_starts, "right") - 1
        span_offsets = np.append(span_starts, len(words.codes))
        letters_by_lang = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letters_by_lang,
            (text_idx, lang_idx),
            sum_lists(
                (n_letters * is_candidate.any(axis=0))[words.codes], span_offsets
            ),
        )
        top_lang = letters_by_lang.argmax(axis=1)
        total_letters = sum_lists(n_letters[words.codes], words.bounds)

        is_top_lang = lang_idx == top_lang[text_idx]
        logits = [
            np.bincount(
                text_idx,
                sum_lists(row[words.codes], span_offsets) * is_top_lang,
                len(texts),
            )
            for row in scores
        ]
        probability = np.exp(
            np.array(logits)[top_lang, np.arange(len(texts))]
            - np.logaddexp.reduce(logits)
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        has_letters = total_letters[text_idx] > 0
        word_idx = span_starts - words.bounds[text_idx]
        return to_structs(
            lang=labels.take(
                np.where(total_letters > 0, top_lang, len(self.languages))
            ),
            score=(
                letters_by_lang.max(axis=1) / np.maximum(total_letters, 1) * probability
            ).clip(0, 1),
            spans=_to_character_spans(
                texts,
                text_idx[has_letters],
                word_idx[has_letters],
                labels.take(lang_idx[has_letters]),
            ),
        )

    def _word_scores(
        self, vocabulary: pa.Array, is_candidate: np.ndarray, penalty: float
    ) -> np.ndarray:
        """Return log-odds by language and word, relative to the word's best candidate, or 0 if it has none."""
        buckets, offsets = hash_character_ngrams(vocabulary, _NGRAM_SIZES, _BUCKET_BITS)
        # Each character appears in n-grams of every size, so average over sizes to avoid overcounting.
        log_probs = np.array(
            [sum_lists(row[buckets], offsets) for row in self.ngram_scores]
        ) / len(_NGRAM_SIZES)
        best = np.where(is_candidate, log_probs, log_probs.min(axis=0)).max(axis=0)
        excluded_score = -2 * (penalty + _MAX_WORD_EVIDENCE) * is_candidate.any(axis=0)
        return np.where(
            is_candidate,
            np.maximum(log_probs - best, -_MAX_WORD_EVIDENCE),
            excluded_score,
        ).astype(np.float32)


def fit_language_model(
    labelled_df: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Train on the ``text`` of about ``sample_per_language`` rows per ``lang``, sampled by id hash.

    Rows with a null ``lang`` are ignored, as are languages whose texts contain no letters. The model uses
    half a megabyte per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    lang_counts_df = labelled_df.filter("lang IS NOT NULL").groupBy("lang").count()
    lang_counts = dict(
        lang_counts_df.orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"found over {MAX_LANGUAGES} languages")
    languages = list(lang_counts)
    script_table = _build_script_table()
    n_buckets = 1 << _BUCKET_BITS
    if not languages:
        return LanguageModel(
            [],
            np.empty((0, n_buckets)),
            np.empty((0, _SCRIPT_SLOTS), bool),
            script_table,
        )

    def count_features(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for lang in batch["lang"].unique():
            words = _normalise_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            n_letters, script_ids = _get_letter_stats(words.vocabulary, script_table)
            word_counts = np.bincount(words.codes, minlength=len(n_letters)) * (
                n_letters > 0
            )
            ngrams, offsets = hash_character_ngrams(
                words.vocabulary, _NGRAM_SIZES, _BUCKET_BITS
            )
            row = counts.reshape(len(languages), -1)[languages.index(lang.as_py())]
            np.add.at(row, ngrams, np.repeat(word_counts, np.diff(offsets)))
            np.add.at(row[n_buckets:], script_ids, word_counts * n_letters)

    lang_count = F.create_map(
        *(F.lit(value) for item in lang_counts.items() for value in item)
    )[F.col("lang")]
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("doc_id"), lang_count) < sample_per_language
    ).select("text", "lang")
    counts = sum_counts(
        sample_df, count_features, len(languages) * (n_buckets + _SCRIPT_SLOTS)
    ).reshape(len(languages), -1)
    trained_idx = np.flatnonzero(counts.any(axis=1))
    ngram_counts = counts[trained_idx, :n_buckets]
    script_counts = counts[trained_idx, n_buckets:]
    # Use the same smoothing floor for all languages so unseen n-grams don't favour those with little training data.
    totals = ngram_counts.sum(axis=1, keepdims=True)
    scores = np.log(ngram_counts / totals + 0.5 / totals.max(initial=n_buckets)).astype(
        np.float32
    )
    uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [languages[i] for i in trained_idx], scores, uses_script, script_table
    )


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on all texts at once and return each span's first word index and language.

    ``scores`` is indexed by language and vocabulary word. Step ``n`` processes the ``n``-th word of
    every text that has one, so words are stored in step-major order with the longest text first.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = offsets_from_lengths(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_idx = (
        step_offsets[concat_ranges(np.zeros_like(lengths), lengths)]
        + length_rank[owners(offsets)]
    )
    packed_codes = np.empty_like(codes)
    packed_codes[packed_idx] = codes

    # Forward pass: score the best path ending in each language relative to the best path overall.
    path_scores = scores.take(packed_codes, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in pairwise(step_offsets.tolist()):
        current = path_scores[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= current.max(axis=0)
        previous = current

    # Backtrack: a span starts just after the last word where its language trailed by more than the penalty.
    switch_points = np.append(
        -1, np.flatnonzero((path_scores < -penalty).take(packed_idx, axis=1))
    )
    starts = [np.empty(0, np.int64)]
    languages = [np.empty(0, np.int64)]
    first = offsets[:-1][lengths > 0]
    last = offsets[1:][lengths > 0] - 1
    while len(last):
        language = path_scores[:, packed_idx[last]].argmax(axis=0)
        row_offset = language * len(codes)
        start = np.maximum(
            switch_points[np.searchsorted(switch_points, row_offset + last) - 1]
            - row_offset
            + 1,
            first,
        )
        starts.append(start)
        languages.append(language)
        first, last = first[start > first], start[start > first] - 1
    sort_order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[sort_order], np.concatenate(languages)[sort_order]


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Non-letters map to 0."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    char_classes = [
        r"\p{L}",
        *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in _SCRIPTS),
    ]
    for script_id, char_class in enumerate(char_classes, start=1):
        for match in regex.finditer(f"{char_class}+", all_chars, regex.V1):
            table[match.start() : match.end()] = script_id
    return table


def _normalise_words(texts: pa.Array) -> Words:
    words = Words.split(texts)
    return words.respelled(
        pc.utf8_lower(
            pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
        )
    )


def _get_letter_stats(
    vocabulary: pa.Array, script_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's letter count and script id. Mixed-script words use the one listed last in ``_SCRIPTS``."""
    chars, offsets = code_points(vocabulary)
    char_scripts = script_table[chars]
    word_scripts = np.zeros(len(vocabulary), np.uint8)
    np.maximum.at(word_scripts, owners(offsets), char_scripts)
    return sum_lists((char_scripts > 0).astype(np.int32), offsets), word_scripts


def _to_character_spans(
    texts: pa.Array, text_idx: np.ndarray, word_idx: np.ndarray, lang: pa.Array
) -> pa.Array:
    """Convert spans given by text index and starting word index to per-text lists of code point ranges."""
    offsets = offsets_from_lengths(np.bincount(text_idx, minlength=len(texts)))
    start = np.zeros(len(text_idx), np.int64)
    stop = pc.utf8_length(texts).to_numpy()[text_idx]
    for multilingual_idx in np.flatnonzero(np.diff(offsets) > 1):
        first, end = offsets[multilingual_idx : multilingual_idx + 2]
        word_starts = np.array(
            [match.start() for match in _WORD.finditer(texts[multilingual_idx].as_py())]
        )
        start[first + 1 : end] = stop[first : end - 1] = word_starts[
            word_idx[first + 1 : end]
        ]
    return to_lists(to_structs(start=start, stop=stop, lang=lang), offsets)
