"""Test each stage of the corpus pipeline on the sample corpus plus a few synthetic documents."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from martloom.operators.frames import materialise
from tests.llm.corpus import jaccard_classes, with_conflicting_columns, split_words
from tests.support.rows import as_dicts, read_rows


def test_each_stage_processes_previous_stage_output(spark, corpus):
    rows = read_rows(corpus, "documents")
    unreadable_texts = [None, "", "12 34 ?!", "これは日本語です"]
    rows += [
        {"doc_id": 5000 + n, "text": text} for n, text in enumerate(unreadable_texts)
    ]
    schema = pq.read_schema(f"{corpus}/documents.parquet")
    docs = with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, corpus))
        results.append(as_dicts(docs))
    readable, non_toxic, deduplicated = (
        {row["doc_id"]: row["text"] for row in result} for result in results[:3]
    )
    mixed, packed = results[3:]

    assert max(readable) < 5000 and len(readable) >= 0.99 * len(rows)
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_rows(corpus, "labels")
    )
    assert (
        confusion_matrix[1, False] > 9 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )
    assert (
        set(deduplicated)
        == {component_id for *_, component_id in jaccard_classes(non_toxic, 5, "0.8")}
        != set(non_toxic)
    )
    copies = Counter(row["doc_id"] for row in mixed)
    assert set(copies) < set(deduplicated) and 1 < max(copies.values()) <= 3
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in deduplicated.items()
    }
    assert (
        abs(
            sum(word_counts[doc_id] * n for doc_id, n in copies.items())
            / sum(word_counts.values())
            - 1
        )
        < 0.03
    )
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == copies


def test_empty_corpus_returns_no_sequences(spark, tmp_path, corpus):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
