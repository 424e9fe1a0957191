"""Count tokens per section or field from a single tokenization of the whole text.

Tokenizing sections separately gives counts that don't add up to what a model will see, because tokens
merge across section boundaries. Instead, each text is tokenized once, token character spans are
interval-joined with the sections, and a ``BoundaryPolicy`` attributes tokens that overlap several.
"""

from __future__ import annotations

from enum import Enum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    owners,
    concat_ranges,
    find_run_offsets,
    to_lists,
    to_structs,
)
from martloom.llm.tasks import make_text_udf
from martloom.llm.tokenizing import span_encoder

_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, stop: bigint>>"
_COUNTS_SCHEMA = """struct<n_tokens: bigint, n_crossing: bigint, n_outside: bigint,
    sections: array<struct<name: string, start: bigint, stop: bigint, tokens: double>>>"""

_SLICE_BYTES = 1 << 20


class BoundaryPolicy(Enum):
    """How to attribute a token that overlaps more than one section."""

    FIRST = "the section that starts first"
    LARGEST = "the section with most of its characters; among equals, the one that starts first"
    SHARED = "each section, in proportion to the characters that it has of the token"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    sections: Column | str | None = None,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST,
) -> DataFrame:
    """Count tokens per row and per section.

    Returns ``doc_id, n_tokens, n_crossing, n_outside`` and ``sections``, each with a ``tokens`` count.

    ``sections`` is an array of ``(name, start, stop)`` in code points, stop exclusive; sections may
    overlap or leave gaps. By default each line is a section, including its line break: first ``lead``,
    then ``body``. ``n_crossing`` counts tokens in several sections and ``n_outside`` those in none.
    Section counts plus ``n_outside`` sum to ``n_tokens``. Special tokens are treated as plain text.

    Null texts and null section arrays are treated as empty. A section that is null, missing a bound,
    reversed or out of range gets no tokens. Texts are tokenized whole, regardless of length.
    Each row is counted independently, regardless of its id. Other columns are ignored.
    """

    def count_batch(
        texts: pa.Array, batch_sections: pa.Array | None = None
    ) -> pa.Array:
        return _attribute_tokens(
            texts,
            _split_line_sections(texts) if batch_sections is None else batch_sections,
            tokenizer,
            policy,
        )

    sections_col = F.col(sections) if isinstance(sections, str) else sections
    inputs = (
        ["text"]
        if sections_col is None
        else ["text", sections_col.cast(_SECTIONS_SCHEMA)]
    )
    counts = make_text_udf(
        docs.sparkSession, count_batch, _COUNTS_SCHEMA, _SLICE_BYTES
    )(*inputs)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def concat_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Concatenate fields and return ``doc_id, text, sections``, one section per field. Nulls become empty strings."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        stop = start + F.length(value)
        sections.append(
            F.struct(
                F.lit(name).alias("name"), start.alias("start"), stop.alias("stop")
            )
        )
        start = stop + len(separator)
    return df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("sections"),
    )


def _split_line_sections(texts: pa.Array) -> pa.Array:
    content, text_offsets = from_binary(texts, np.uint8)
    byte_offsets = np.union1d(np.flatnonzero(content == ord("\n")) + 1, text_offsets)
    line_offsets = np.searchsorted(byte_offsets, text_offsets)
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(content & 0xC0 == 0x80), byte_offsets
    )
    text_start = np.repeat(char_offsets[line_offsets[:-1]], np.diff(line_offsets))
    start = char_offsets[:-1] - text_start
    stop = char_offsets[1:] - text_start
    return to_lists(
        to_structs(name=pc.if_else(start == 0, "lead", "body"), start=start, stop=stop),
        line_offsets,
    )


def _attribute_tokens(
    texts: pa.Array, sections: pa.Array, tokenizer: str, policy: BoundaryPolicy
) -> pa.Array:
    """Attribute tokens to sections, using batch-wide offsets so one sorted interval join covers all texts."""
    lengths = pc.utf8_length(texts).to_numpy()
    text_offsets = offsets_from_lengths(lengths)
    spans = list(map(span_encoder(tokenizer), texts.to_pylist()))
    token_offsets = offsets_from_lengths([len(starts) for starts, _ in spans])
    shift = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    token_start, token_stop = (
        np.concatenate(endpoints) + shift for endpoints in zip(*spans)
    )

    section_offsets = offsets_from_lengths(
        sections.value_lengths().fill_null(0).to_numpy()
    )
    name, raw_start, raw_stop = sections.flatten().flatten()
    text_idx = owners(section_offsets)
    start = (
        raw_start.fill_null(text_offsets[-1]).to_numpy().clip(0, lengths[text_idx])
        + text_offsets[text_idx]
    )
    stop = (
        raw_stop.fill_null(0).to_numpy().clip(0, lengths[text_idx])
        + text_offsets[text_idx]
    )

    first_token = np.searchsorted(token_stop, start, "right")
    n_overlapping = np.where(
        start < stop, np.searchsorted(token_start, stop) - first_token, 0
    )
    token_idx = concat_ranges(first_token, n_overlapping)
    section_idx = owners(offsets_from_lengths(n_overlapping))
    sections_per_token = np.bincount(token_idx, minlength=len(token_start))

    crossing = np.flatnonzero(sections_per_token[token_idx] > 1)
    token_idx = token_idx[crossing]
    section_idx = section_idx[crossing]
    overlap = np.minimum(token_stop[token_idx], stop[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    overcount = 1 - _compute_token_shares(
        token_idx, np.maximum(overlap, 1), start[section_idx], policy
    )
    counts = n_overlapping - np.bincount(section_idx, overcount, len(n_overlapping))

    def count_per_text(mask: np.ndarray) -> list[int]:
        return [
            np.count_nonzero(mask[begin:end])
            for begin, end in pairwise(token_offsets.tolist())
        ]

    return to_structs(
        n_tokens=np.diff(token_offsets),
        n_crossing=count_per_text(sections_per_token > 1),
        n_outside=count_per_text(sections_per_token == 0),
        sections=to_lists(
            to_structs(name=name, start=raw_start, stop=raw_stop, tokens=counts),
            section_offsets,
        ),
    )


def _compute_token_shares(
    token_idx: np.ndarray,
    overlap: np.ndarray,
    section_start: np.ndarray,
    policy: BoundaryPolicy,
) -> np.ndarray:
    """Return each section's share of each token that overlaps several sections. A token's shares sum to 1."""
    if policy is BoundaryPolicy.SHARED:
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    sort_keys = (
        (section_start, -overlap)
        if policy is BoundaryPolicy.LARGEST
        else (section_start,)
    )
    order = np.lexsort((*sort_keys, token_idx))
    shares = np.zeros(len(token_idx))
    shares[order[find_run_offsets(token_idx[order])[:-1]]] = 1
    return shares
