"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.frames import literal_frame
from tests.support.by_hand import components

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "123 ?!",
    "a\x00b",
    "É é é x y\x1fz",
    "名前 🌱",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """size row item copies words found node label target offset length bytes profile set_id text_hash
    sha1 payload usable scope counts toxic score count""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, letters: str = ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or removed."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, texts, ids=None) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    df = literal_frame(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )
    return with_conflicting_columns(df.repartition(3, "doc_id"))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(
        intersection_size, max(1, len(left) + len(right) - intersection_size)
    )


def summarize_components(ids, edges: list[tuple]) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the smallest ID in its connected component."""
    degree = dict.fromkeys(ids, 0)
    for edge in edges:
        for endpoint in edge:
            degree[endpoint] += 1
    return {
        node: (degree[node], min(component))
        for node, component in components(list(ids), edges).items()
    }


def jaccard_classes(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Compute ``doc_id, n_shingles, n_links, component_id`` by comparing all document pairs."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if _meets_jaccard_threshold(sets[a], sets[b], min_similarity)
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), *stats)
        for doc_id, stats in summarize_components(sets, edges).items()
    )


def _meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    min_size, max_size = sorted([len(left), len(right)])
    return (
        min_size * threshold.denominator >= max_size * threshold.numerator
        and jaccard(left, right) >= threshold
    )


def make_corpus_with_duplicates(seed: int = 1) -> list[str | None]:
    """Generate edge cases, exact duplicates, a near-duplicate cluster, edit chains and texts sharing a passage."""
    rng = random.Random(seed)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 20,
        original.upper(),
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(1, 8)) for _ in range(60)]
    texts += [f"{generate_text(rng, rng.randrange(40))} {passage}" for _ in range(300)]
    for length in (6, 12, 25, 60, 190, 200, 400):
        texts.append(generate_text(rng, length))
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], 1 + length // 80))
    rng.shuffle(texts)
    return texts
