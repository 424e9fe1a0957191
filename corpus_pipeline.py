"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``labels`` tables used to train the two classifiers. All stages but the last
return rows of ``docs`` unchanged. The first stage drops null texts and texts without letters.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.llm.jaccard_join import jaccard_join
from martloom.llm.language import fit_language_model
from martloom.llm.linking import keep_representatives
from martloom.llm.mixing import apply_mix, plan_mix
from martloom.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    packing_manifest,
    read_table,
)
from martloom.llm.set_join import Similarity
from martloom.llm.toxicity import fit_toxicity
from martloom.operators.frames import materialise, work_tables

# Low enough to accept a text that mixes up to three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose top language score is at least ``MIN_LANGUAGE_SCORE``."""
    model = fit_language_model(read_table(spark, sf_dir, "documents"))
    return docs.filter(model.identify(spark, "text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above ``TOXICITY_THRESHOLD``."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score(spark, "text") < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return keep_representatives(
        docs, jaccard_join(docs, Similarity(width=5, threshold=0.8), count_links=False)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results through shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with work_tables(spark) as write_work_table:
        for _, stage in cleaning_stages:
            docs = write_work_table(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
