"""Exact deduplication that handles digest collisions and avoids skew even when a third of the corpus is one text.

Duplicates are aggregated in three stages, each keyed on the digest *and* the full normalized text:

1. within each task, before the shuffle;
2. within groups salted by source partition, which spreads a hot key over ``salts`` reducers;
3. globally, with at most ``salts`` input rows per text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from comptoir.llm.corpus import write_scratch, write_scratch_with_count, select_texts
from comptoir.operators.lookup import semi_join, anti_join, lookup

Digest = Callable[[Column], Column]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space; the pattern skips runs that are already a single space."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame, *, salts: int = 64, digest: Digest = sha256
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for each document; the smallest id per text is ``kept``.

    Texts are compared after :func:`collapse_whitespace`. Null equals empty, but neither equals a whitespace-only
    text. Each occurrence of a duplicate row counts toward ``group_size`` and appears in the output.
    """
    texts = _with_digest(documents, digest)
    groups = _aggregate_by_digest(texts, salts)
    collisions = groups.groupBy("digest").count().where("count > 1").select("digest")
    collisions, collision_count = write_scratch_with_count(
        collisions, "clashing-digests"
    )

    # The aggregation shows which digests map to exactly one text, so their documents can join on the digest alone.
    collision_free_groups = anti_join(groups, collisions, ["digest"], unique=True)
    members = lookup(texts.drop("text"), collision_free_groups, ["digest"], how="inner")
    if collision_count:
        colliding_texts = semi_join(texts, collisions, ["digest"], unique=True)
        text_groups = colliding_texts.groupBy("text").agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        members = members.unionByName(
            lookup(colliding_texts, text_groups, ["text"]).drop("text")
        )
    is_kept = col("doc_id") == col("keep_id")
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(documents: DataFrame, *, salts: int = 64) -> DataFrame:
    """Return exactly one unchanged row per distinct text: the one with the smallest id, even if it is duplicated."""
    keep_keys = _aggregate_by_digest(_with_digest(documents, sha256), salts).select(
        col("keep_id").alias("doc_id"), "digest"
    )
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    candidates = _with_digest(rows, sha256, "row").drop("text")
    retained_rows = semi_join(candidates, keep_keys, ["doc_id", "digest"], unique=True)
    dedup_window = Window.partitionBy("doc_id", "digest").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        retained_rows.withColumn("turn", row_number().over(dedup_window))
        .where("turn = 1")
        .select("row.*")
    )


def _with_digest(documents: DataFrame, digest: Digest, *extra_cols: str) -> DataFrame:
    texts = select_texts(documents, *extra_cols).withColumn(
        "text", collapse_whitespace(col("text"))
    )
    return texts.withColumn("digest", digest(col("text")))


def _aggregate_by_digest(texts: DataFrame, salts: int) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` per distinct text. The per-task stage is Spark's partial aggregation."""
    salted = texts.withColumn("salt", spark_partition_id() % salts)
    salted_groups = salted.groupBy("digest", "salt", "text").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = salted_groups.groupBy("digest", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return write_scratch(groups.drop("text"), "distinct-texts")
