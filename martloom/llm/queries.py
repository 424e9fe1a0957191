"""Queries that run the operators with production parameters on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.embedding_dedup import LatticeHash, find_near_duplicate_vectors
from martloom.llm.jaccard_join import jaccard_join
from martloom.llm.language import fit_language_model
from martloom.llm.licenses import scan_licenses
from martloom.llm.minhash import near_duplicates
from martloom.llm.mixing import cyclic_weights, plan_mix
from martloom.llm.packing import pack, tokenize_pieces
from martloom.llm.set_join import Similarity
from martloom.llm.token_counts import count_tokens
from martloom.llm.tokenizing import vocabulary_path
from martloom.llm.toxicity import fit_toxicity
from martloom.llm.warc import PAGE_HEADERS, archive_pages, read_warc
from martloom.storage import scratch_folder

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)

TOXICITY_THRESHOLD = 0.5

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized mix, with at most three copies."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest detection confidence."""
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, detections.label)), ',') AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors that have the same label and a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), LatticeHash(threshold=0.93)
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    components = jaccard_join(
        read_table(spark, folder, "documents"), Similarity(width=3, threshold=0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def minhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that share a MinHash band and have Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_table(spark, folder, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with their checksum."""
    pieces = tokenize_pieces(
        docs, vocabulary_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and spans. A third are held out from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    prediction = fit_language_model(docs.filter(~held_out)).identify(spark, "text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A fifth are held out from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    score = fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    ).score(spark, "text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, then read back and list the records. A corrupt payload fails the query."""
    archive_path = str(scratch_folder(spark))
    archive_pages(read_table(spark, folder, "pages"), archive_path)
    responses = read_warc(
        spark, archive_path, "record_type = 'response'", PAGE_HEADERS
    ).withColumn(
        "payload_length",
        F.expr("IF(intact, length(payload), raise_error('wrong digest in ' || file))"),
    )
    revisits = read_warc(
        spark, archive_path, "record_type = 'revisit'", PAGE_HEADERS, payloads=False
    )
    output_columns = [
        "bigint(page_id) AS page_id",
        "bigint(payload_length) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "bigint(refers_to_page) AS refers_to",
    ]
    return responses.selectExpr(*output_columns).unionByName(
        revisits.selectExpr(*output_columns)
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token counts: total, first line, remaining lines and per line."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), vocabulary_path(COUNTING_VOCABULARY)
    )
    section_sum_sql = "bigint(aggregate(sections, 0D, (sum, line) -> sum + IF(line.name = '{}', line.tokens, 0)))"
    return counts.selectExpr(
        "doc_id",
        "n_tokens",
        f"{section_sum_sql.format('lead')} AS lead_tokens",
        f"{section_sum_sql.format('body')} AS body_tokens",
        "n_crossing",
        "CAST(sections.tokens AS array<bigint>) AS line_tokens",
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
