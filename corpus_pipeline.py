"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels.parquet`` and ``benchmark.parquet``.
The four filter stages return the retained rows unchanged; the last stage returns the packed pieces.

Every stage treats null text as empty, never truncates text, drops rows with a null ``doc_id``, passes other columns
through regardless of name, and returns an empty result for empty input. Deduplication keeps the smallest id, and
identical rows appear only once from the second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.llm.corpus import write_scratch
from comptoir.llm.decontamination import drop_contaminated
from comptoir.llm.exact_dedup import drop_exact_duplicates
from comptoir.llm.jaccard_join import drop_near_duplicates
from comptoir.llm.queries import pack_for_training, read_table, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled examples in ``docs`` and drop the documents it flags."""
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents connected by a shingle Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name)
    return docs
