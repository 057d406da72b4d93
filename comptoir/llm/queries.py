"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, toxic) and ``benchmark.parquet``
(item_id, text). Vocabulary files are loaded from the ``TOKENIZER_DIR`` directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_sort, avg, col, crc32, sha2, size

from comptoir.llm import token_store
from comptoir.llm.context_tree import score_with_context_tree
from comptoir.llm.decontamination import detect_contamination, index_documents
from comptoir.llm.encoding import resolve_tokenizer_path
from comptoir.llm.exact_dedup import find_exact_duplicates
from comptoir.llm.jaccard_join import cluster_near_duplicates
from comptoir.llm.packing import pack_documents
from comptoir.llm.shards import build_training_shards
from comptoir.llm.token_counts import count_tokens
from comptoir.llm.toxicity import ToxicityModel, train_toxicity
from comptoir.llm.unigram import score_with_unigrams
from comptoir.storage.scratch import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Naive DuckDB SQL reference implementations of two queries, used by the tests to verify results.
EXACT_DUPLICATES_SQL = (
    Path(__file__).parent / "sql" / "exact_duplicates.sql"
).read_text("utf-8")
BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).parent / "sql" / "benchmark_contamination.sql"
).read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold, out of five."""
    return crc32(col("doc_id").cast("string")) % 5 == fold


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 512, 1024 and 2048 tokens, replacing each piece's token ids with a checksum."""
    pieces = pack_documents(
        documents, resolve_tokenizer_path(BYTE_VOCABULARY), end_id=END_ID
    )
    document_cols = [
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*document_cols, "sequence_id", "offset", "tier", "step_id")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model with fold 0 held out. Non-toxic labels are only used to estimate the class prior."""
    labels = labels.where(~in_fold(0))
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return train_toxicity(
        documents.where(~in_fold(0)), labels.where("toxic = 1"), prior
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity; ``held_out`` marks documents excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    return scores.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalised text."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of 1024."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        limit=1024,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and under a unigram baseline."""
    shards = build_training_shards(
        read_table(spark, data_dir, "documents"), ~in_fold(1)
    )
    baseline_scores = score_with_unigrams(shards).withColumnRenamed(
        "log10_probability", "base_score"
    )
    model_scores = score_with_context_tree(shards).withColumnRenamed(
        "log10_probability", "score"
    )
    joined = baseline_scores.join(model_scores, ["shard", "slot", "doc_id"])
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return joined.select(
        "doc_id",
        in_fold(1).alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and hash of the matching items."""
    index = index_documents(read_table(spark, data_dir, "documents"))
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through a grammar-compressed token store; return offsets, token counts and checksums."""
    path = f"{scratch_folder(spark, 'tokens')}/store"
    documents = read_table(spark, data_dir, "documents")
    token_store.write_token_store(
        documents, path, resolve_tokenizer_path(WORD_VOCABULARY), end_id=END_ID
    )
    decoded = token_store.read_documents(spark, path).selectExpr(
        "shard",
        "slot",
        "doc_id",
        "octet_length(token_ids) div 4 as n_tokens",
        "crc32(token_ids) as ids_crc32",
    )
    doc_offsets = token_store.read_document_index(spark, path).select(
        "shard", "slot", "start"
    )
    return decoded.join(doc_offsets, ["shard", "slot"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
