"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks", 2017.

A word embedding is the mean of its hashed character n-gram embeddings, and a text embedding is the
mean of its word embeddings. A linear layer with softmax, trained jointly with the embeddings, produces
class probabilities. Unseen misspellings and inflections of an insult share most of their n-grams with
the forms seen in training, so they get similar embeddings.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    offsets_after_drop,
    sum_lists,
    owners,
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
)
from martloom.llm.tasks import release_memory, make_text_udf
from martloom.llm.words import Words, hash_character_ngrams
from martloom.operators.frames import (
    latest_per_key,
    literal_frame,
    summarise,
    work_tables,
)

SAMPLE_ROWS_PER_CLASS = 3_000
SAMPLE_BYTES_PER_CLASS = 8 << 20

_CLASSES = (0, 1)
_NGRAM_SIZES = (3, 4, 5, 6)
_BUCKET_BITS = 20

# Number of zero vectors included in each text's mean, so one ambiguous word can't dominate a very short text.
_PADDING_WORDS = 64

# Bucket relevance is the log-count ratio between the two classes, additively smoothed with
# _PRIOR_COUNT and raised to _RELEVANCE_POWER.
_PRIOR_COUNT = 40
_RELEVANCE_POWER = 4

_TRAINING_SLICE_BYTES = 1 << 18
_EPSILON = 1e-30


@dataclass(frozen=True)
class TrainingConfig:
    """Full-batch AdaGrad hyperparameters. Only the ``ngrams`` most relevant buckets get nonzero embeddings."""

    dimensions: int = 8
    ngrams: int = 20_000
    steps: int = 100
    embedding_rate: float = 600.0
    softmax_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: the selected n-gram buckets, their embeddings and the (clean, toxic) softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that each text is toxic, using all of its words.

        Null or empty texts and texts with no words are scored on the bias alone. Training keeps that score below 0.5.
        """
        # Mean pooling commutes with the linear layer, so executors only need two logits per bucket.
        logits = np.zeros((len(_CLASSES), 1 << _BUCKET_BITS), np.float32)
        logits[:, self.buckets] = self.weights.T @ self.embeddings.T
        logits_bc = spark.sparkContext.broadcast(logits)
        bias = self.bias

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                _softmax(
                    _BagOfWords.of(texts).mean(logits_bc.value).astype(np.float64)
                    + bias
                )[:, 1]
            )

        return make_text_udf(spark, predict_toxicity, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    For each class, whole texts are sampled in ID hash order, subject to ``rows_per_class`` and
    ``bytes_per_class``. Null IDs and labels are ignored, and null texts are treated as empty. An ID
    with conflicting labels is treated as toxic, and duplicate IDs keep their longest text. If either
    class has no examples, the model is left untrained and scores every text below 0.5.
    """
    spark = docs.sparkSession
    doc_labels = summarise(
        labels.filter(F.col("toxic").isin(*_CLASSES)),
        ["doc_id"],
        toxic="int(max(toxic))",
    )
    texts = docs.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        "coalesce(octet_length(text), 0) AS bytes",
    )
    sample_labels = []
    with work_tables(spark) as store:
        candidates = store(
            summarise(texts, ["doc_id"], bytes="max(bytes)").join(doc_labels, "doc_id")
        )
        for label in _CLASSES:
            remaining_bytes = bytes_per_class
            for row in (
                candidates.filter(F.col("toxic") == label)
                .orderBy(F.xxhash64("doc_id"))
                .take(rows_per_class)
            ):
                if row.bytes <= remaining_bytes:
                    remaining_bytes -= row.bytes
                    sample_labels.append((row.doc_id, label))
    sample_docs = texts.join(
        F.broadcast(literal_frame(spark, sample_labels, "doc_id bigint, toxic int")),
        "doc_id",
    )
    sample = (
        latest_per_key(sample_docs, ["doc_id"], ["bytes", "text"])
        .toArrow()
        .sort_by("doc_id")
    )
    release_memory()
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def train(
    texts: pa.Array, toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly train the n-gram embeddings and softmax layer by minimising class-balanced cross-entropy."""
    weights = np.random.default_rng(config.seed).standard_normal(
        (config.dimensions, len(_CLASSES))
    )
    bias = np.array([1.0, -1.0])
    class_sizes = np.bincount(toxic, minlength=len(_CLASSES))
    if not class_sizes.all():
        return ToxicityModel(
            np.empty(0, np.int64), np.empty((0, config.dimensions)), weights, bias
        )

    chunks = list(
        slice_by_weight(pc.binary_length(texts).to_numpy(), _TRAINING_SLICE_BYTES)
    )
    buckets, relevance = _select_relevant_buckets(
        ((_BagOfWords.of(texts[chunk]), toxic[chunk]) for chunk in chunks),
        config.ngrams,
    )
    bucket_to_row = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    batches = [
        (toxic[chunk], *_BagOfWords.of(texts[chunk]).entries(bucket_to_row))
        for chunk in chunks
    ]

    embeddings = np.zeros((len(buckets), config.dimensions))
    embedding_grad_sq = np.full(len(buckets), _EPSILON)
    softmax_grad_sq = np.full(2, _EPSILON)
    for _ in range(config.steps):
        projected = weights.T @ embeddings.T
        grad_projected = np.zeros_like(projected)
        grad_bias = np.zeros_like(bias)
        for labels, text_idx, ngram_idx, coeffs in batches:
            logits = [
                np.bincount(text_idx, column[ngram_idx] * coeffs, len(labels))
                for column in projected
            ]
            error = (
                _softmax(np.transpose(logits) + bias) - np.eye(len(_CLASSES))[labels]
            ) / class_sizes[labels, None]
            grad_projected += [
                np.bincount(ngram_idx, column[text_idx] * coeffs, len(buckets))
                for column in error.T
            ]
            grad_bias += error.sum(axis=0)
        grad_embeddings = grad_projected.T @ weights.T
        grad_weights = embeddings.T @ grad_projected.T
        embedding_grad_sq += np.square(grad_embeddings).sum(axis=1)
        softmax_grad_sq += np.square(grad_weights).sum(), np.square(grad_bias).sum()
        embeddings -= (config.embedding_rate * relevance / np.sqrt(embedding_grad_sq))[
            :, None
        ] * grad_embeddings
        weights -= config.softmax_rate / np.sqrt(softmax_grad_sq[0]) * grad_weights
        bias -= config.softmax_rate / np.sqrt(softmax_grad_sq[1]) * grad_bias
        bias[1] = min(bias[1], bias[0] - 1)
    return ToxicityModel(buckets, embeddings, weights, bias)


def _select_relevant_buckets(
    batches: Iterable[tuple[_BagOfWords, np.ndarray]], top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by absolute log-count ratio (Wang and Manning, 2012) and learning-rate scales up to 1.

    Insults make up only 1-2% of the words. With a uniform learning rate, the model would overfit
    to the other words in the training sample.
    """
    counts = np.zeros((len(_CLASSES), 1 << _BUCKET_BITS), np.float32)
    for bags, toxic in batches:
        # Deduplicate (text, word) pairs so that each word counts once per text.
        vocab_size = len(bags.words.vocabulary)
        pairs = np.sort(owners(bags.words.bounds) * vocab_size + bags.words.codes)
        text_idx, word_idx = np.divmod(pairs[find_run_offsets(pairs)[:-1]], vocab_size)
        for label, class_counts in enumerate(counts):
            doc_freq = np.bincount(
                word_idx, toxic[text_idx] == label, vocab_size
            ).astype(counts.dtype)
            np.add.at(
                class_counts,
                bags.buckets,
                np.repeat(doc_freq, np.diff(bags.bucket_bounds)),
            )
    counts /= (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + len(_CLASSES))
    abs_log_ratio = np.abs(
        np.log((counts[1] + _PRIOR_COUNT) / (counts[0] + _PRIOR_COUNT))
    )
    buckets = np.sort(np.argsort(-abs_log_ratio, kind="stable")[:top_k])
    return (
        buckets,
        (abs_log_ratio[buckets] / max(abs_log_ratio.max(), _EPSILON))
        ** _RELEVANCE_POWER,
    )


@dataclass(frozen=True)
class _BagOfWords:
    """Bag-of-words representation of a batch of texts, with the n-gram buckets of each distinct word."""

    words: Words
    buckets: np.ndarray
    bucket_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _BagOfWords:
        words = Words.split(texts)
        words = words.respelled(
            pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
        ).without_empty()
        return cls(
            words, *hash_character_ngrams(words.vocabulary, _NGRAM_SIZES, _BUCKET_BITS)
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool each row of per-bucket ``values`` over each word's n-grams, then over each text's words."""
        ngram_counts, word_counts = self._counts()
        by_word = (
            sum_lists(row[self.buckets], self.bucket_bounds) / ngram_counts
            for row in values
        )
        return np.stack(
            [
                sum_lists(row[self.words.codes], self.words.bounds) / word_counts
                for row in by_word
            ],
            axis=1,
        )

    def entries(
        self, bucket_to_row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``mean`` as a sparse COO matrix of (text index, embedding row, weight), skipping unmapped buckets."""
        rows = bucket_to_row[self.buckets]
        rows, offsets = rows[rows >= 0], offsets_after_drop(
            self.bucket_bounds, rows < 0
        )
        ngram_counts, word_counts = self._counts()
        text_idx = owners(self.words.bounds).astype(np.int32)
        codes = self.words.codes
        lengths = np.diff(offsets)[codes]
        weights = 1 / (ngram_counts[codes] * word_counts[text_idx]).astype(np.float32)
        return (
            np.repeat(text_idx, lengths),
            rows[concat_ranges(offsets[codes], lengths)],
            np.repeat(weights, lengths),
        )

    def _counts(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.maximum(np.diff(self.bucket_bounds), 1),
            np.diff(self.words.bounds) + _PADDING_WORDS,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
