"""Compute token IDs and spans using public vocabulary files, which must be readable by every executor."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from martloom.errors import ConfigurationError
from martloom.llm.arrays import offsets_from_lengths, concat_ranges
from martloom.llm.words import Words

# Capacity of each Python worker's word-to-token-ID cache, sized to stay under 100 MB.
MAX_CACHED_WORDS = 1 << 21
_IDS_PER_SLOT = 6

# Pre-tokenization pattern for byte-level BPE. The last character of a whitespace run is left for the
# next word. Whitespace is matched in chunks so that very long runs don't hit the regex engine's limits.
BYTE_BPE_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s"""

_WORDS_PER_CALL = 2048


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


@lru_cache(maxsize=2)
def id_encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Load a ``tokenizers`` file and return a function mapping texts to flat token IDs and per-text offsets."""
    tokenizer = _load_tokenizer(path)
    if _drops_white_space(tokenizer):
        return _WordCache(tokenizer).encode

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), offsets_from_lengths(
            [len(text_ids) for text_ids in ids]
        )

    return encode


@lru_cache(maxsize=2)
def span_encoder(path: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Load a ``tokenizers`` or ``.tiktoken`` file and return a function mapping a text to its token spans.

    Start and end offsets are measured in code points and are in ascending order. If a multi-byte
    character is split across tokens, each of their spans includes that character.
    """
    if path.endswith(".tiktoken"):
        return _make_byte_span_encoder(path)
    tokenizer = _load_tokenizer(path)
    tokenizer.encode_special_tokens = True

    def get_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.array(
            tokenizer.encode(text, add_special_tokens=False).offsets, np.int64
        ).reshape(-1, 2)
        return offsets[:, 0], offsets[:, 1]

    return get_spans


def _make_byte_span_encoder(
    path: str,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder that derives spans from token lengths, which works because byte-level BPE is lossless."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        Path(path).stem,
        pat_str=BYTE_BPE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    chars_started, starts_mid_char = np.zeros((2, encoding.n_vocab), np.int64)
    for token, rank in ranks.items():
        is_continuation = [byte & 0xC0 == 0x80 for byte in token]
        chars_started[rank], starts_mid_char[rank] = is_continuation.count(False), any(
            is_continuation[:1]
        )
    span_lengths = chars_started + starts_mid_char

    def get_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = encoding.encode_to_numpy(text, disallowed_special=())
        ends = chars_started.take(ids).cumsum()
        return ends - span_lengths.take(ids), ends

    return get_spans


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits on all ASCII whitespace and discards it during pre-tokenization."""
    if not tokenizer.pre_tokenizer:
        return False
    pieces = [
        piece
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            " a b\tc\nd\ve\ff\r1  . ! "
        )
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return pieces == list("abcdef1.!") and all(
        token.split() == [token] for token in added_tokens
    )


class _WordCache:
    """Direct-mapped cache of token IDs by word, for tokenizers that encode each word independently.

    A word's 128-bit hash determines its slot. On a slot collision, the existing entry is evicted.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _IDS_PER_SLOT * MAX_CACHED_WORDS:
            self._clear()
        words = Words.split(texts)
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, word_bytes)), np.int64
        ).reshape(-1, 2)
        slots = hashes[:, 0] % len(self._hashes)
        spans = self._spans[slots]
        is_miss = (self._hashes[slots] != hashes).any(axis=1)
        spans[is_miss] = self._add(
            words.vocabulary.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        )
        miss_slots, first_idx = np.unique(slots[is_miss], return_index=True)
        self._hashes[miss_slots], self._spans[miss_slots] = (
            hashes[is_miss][first_idx],
            spans[is_miss][first_idx],
        )
        starts, lengths = spans.T.take(words.codes, axis=1)
        return (
            self._ids[concat_ranges(starts, lengths)].astype(np.uint32),
            offsets_from_lengths(lengths)[words.bounds],
        )

    def _add(self, words: list[str]) -> np.ndarray:
        """Tokenize the words, append their IDs to the buffer and return each word's (start, length) in it."""
        ids, offsets = [self._ids], [[len(self._ids)]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoding.ids, self._id_type))
            offsets.append(offsets[-1][-1] + lengths.cumsum())
        self._ids, offsets = np.concatenate(ids), np.concatenate(offsets)
        return np.stack([offsets[:-1], np.diff(offsets)], axis=1)

    def _clear(self) -> None:
        self._hashes, self._spans = (
            np.zeros((MAX_CACHED_WORDS, 2), dtype) for dtype in (np.int64, np.int32)
        )
        self._ids = np.empty(0, self._id_type)
