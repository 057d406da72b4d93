"""Exact trigram similarity joins on normalized names.

A key consists of ASCII letters and digits (see ``normalize_name``). Its trigrams are its distinct
three-character substrings after padding with two leading spaces and one trailing space. Two keys are
scored by the Jaccard similarity of their trigram sets. Null and empty keys match nothing.

Each key's trigrams are sorted from rarest to most common and used to build *blocking keys*. A query
(``asker``) and a candidate (``offer``) are paired on every blocking key they share. At the rarest one, their
*suffixes* (``tail``), the trigrams from that position on, contain their entire overlap. The following
optimisations therefore never drop a match:

* Keys are deduplicated before comparison.
* Suffixes too short to reach the threshold are not indexed (prefix filter: Bayardo et al., WWW 2007).
* Keys that share a blocking key are salted into a grid of bounded-size blocks.
* Threshold searches block on trigram pairs, which are selective enough to keep blocks small. Suffix-length
  and bitmap filters then prune most candidate pairs, and the rest are each scored once in the JVM.
* Best-match searches without a threshold and graph edge searches allow little pruning. They block on single
  trigrams and score each block's suffixes as a matrix; a pair's score is its maximum across blocks. For
  best-match searches, only the shortest candidate is kept for each suffix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrays_overlap,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from comptoir.operators.block_scores import (
    MatchSelector,
    select_best_matches,
    select_spanning_matches,
    score_blocks,
)
from comptoir.operators.frames import evaluate_once, union_all
from comptoir.operators.lookup import lookup
from comptoir.storage.scratch import materialize, materialize_counted

KEYS_PER_BLOCK_SIDE = 2000

_MIN_KEYS_PER_TASK = 1000
_MAX_KEYS_PER_TASK = 100_000

# Keys with more trigrams than this are indexed by single trigrams.
_LONG_KEY_THRESHOLD = 40
_SAMPLING_FACTOR = 16

_ROLES = ("asker", "offer")
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")


def find_similar_pairs(
    keys: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Match two DataFrames on ``key`` and return every ``(key, other_key, score)`` at or above a positive threshold."""
    pairs = score_candidate_pairs(
        keys, candidates.select("key", col("key").alias("value")), threshold
    )
    return (
        pairs.where(col("score") >= threshold)
        .groupBy(*_ROLES)
        .max("score")
        .toDF("key", "other_key", "score")
    )


def score_candidate_pairs(
    keys: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(asker, offer, score)`` for each pair left after pruning, given candidates ``(key, value)``."""
    profiles, num_tasks = _build_trigram_profiles(_combine_sides(keys, candidates))
    # Salting only balances the load, so a sample of the keys is enough to estimate skew.
    sample = _index_by_trigram_pairs(
        profiles.where(F.hash("tail") % _SAMPLING_FACTOR == 0), threshold
    ).groupBy("heading")
    counts = sample.agg(
        *(
            (F.count(role) * _SAMPLING_FACTOR + 1).alias(f"{role}_count")
            for role in _ROLES
        )
    )
    skewed_keys = materialize(
        counts.where(greatest(*counts.columns[1:]) > KEYS_PER_BLOCK_SIDE),
        "crowded-headings",
    )

    indexed = lookup(
        _index_by_trigram_pairs(profiles, threshold), skewed_keys, ["heading"]
    ).fillna(1, counts.columns[1:])
    salted = indexed.withColumn("row", _explode_salt_buckets("asker")).withColumn(
        "column", _explode_salt_buckets("offer")
    )
    salted = salted.withColumn("block", xxhash64("heading", "row", "column"))
    query_side, candidate_side = (
        _select_side(salted, role).repartition(num_tasks, "block").alias(role[0])
        for role in _ROLES
    )

    # Each differing bit in the bitmaps implies a trigram present in only one of the two keys.
    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ o.{word})" for word in _BITMAP_COLUMNS
    )
    max_overlap = (
        f"least(a.reach, o.reach, (a.usable + o.usable - ({hamming_distance})) div 2)"
    )
    can_reach_threshold = (
        expr(f"{max_overlap} / (a.size + o.size - {max_overlap})") >= threshold
    )
    same_last_skipped = expr(
        "a.skipped != '' and right(a.skipped, 3) = right(o.skipped, 3)"
    )
    shares_rarer_blocking_key = same_last_skipped | arrays_overlap(
        _split_trigrams("a.skipped"), _split_trigrams("o.skipped")
    )
    overlap = size(
        array_intersect(_split_trigrams("a.tail"), _split_trigrams("o.tail"))
    )
    pairs = query_side.join(candidate_side, "block").where(
        can_reach_threshold & ~shares_rarer_blocking_key
    )
    # Without evaluate_once, a downstream score filter would be pushed into the join, ahead of the pruning filters.
    return pairs.select(
        *_ROLES,
        evaluate_once(overlap / (expr("a.size + o.size") - overlap)).alias("score"),
    )


def build_similarity_edges(
    names: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connected components of the similarity graph within each ``scope``.

    ``names`` has one row per scope and ``key``, identified by a unique ``value``; scopes use null-safe equality.
    Each block emits only a spanning forest, which avoids generating every pair in a cluster of near-duplicates.
    """
    suffixes, num_tasks = _build_trigram_suffixes(
        names.select(*scope, "key", *(col("value").alias(role) for role in _ROLES)),
        threshold,
    )
    blocks = _build_blocks(
        _select_side(suffixes, "asker"),
        _select_side(suffixes, "offer"),
        num_tasks,
        scope,
        least_keys=2,
    )
    edges = _score_block_pairs(blocks, select_spanning_matches, threshold).where(
        "asker != offer"
    )
    return edges.select(
        least(*_ROLES).alias("a"), greatest(*_ROLES).alias("b")
    ).distinct()


def find_most_similar(
    keys: DataFrame, candidates: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Return the ``score`` and ``value`` of the best match among candidates ``(key, value)`` for each distinct ``key``.

    Ties are broken by the smallest value, which must not be null. A key is omitted if it shares no trigram
    with any candidate or if its best score is below the threshold.
    """
    if threshold:
        matches = score_candidate_pairs(keys, candidates, threshold).where(
            col("score") >= threshold
        )
    else:
        suffixes, num_tasks = _build_trigram_suffixes(
            _combine_sides(keys, candidates), threshold
        )
        shortest = (
            _select_side(suffixes, "offer")
            .groupBy("tail")
            .agg(F.min(struct("size", "offer")).alias("shortest"))
        )
        blocks = _build_blocks(
            _select_side(suffixes, "asker"),
            shortest.select("tail", "shortest.*"),
            num_tasks,
        )
        matches = _score_block_pairs(
            blocks.withColumn("offers", sort_array("offers")),
            select_best_matches,
            threshold,
        )
    best_matches = matches.groupBy("asker").agg(
        F.min(struct((-col("score")).alias("loss"), "offer")).alias("best")
    )
    return best_matches.selectExpr(
        "asker as key", "-best.loss as score", "best.offer as value"
    )


def _combine_sides(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per key, with ``asker`` set for query keys and ``offer`` set for candidate keys."""
    sides = union_all(
        [
            keys.selectExpr("key", "true as asks"),
            candidates.selectExpr("key", "value as offer"),
        ]
    )
    return sides.groupBy("key").agg(
        when(F.max("asks"), col("key")).alias("asker"), F.min("offer").alias("offer")
    )


def _build_trigram_profiles(names: DataFrame) -> tuple[DataFrame, int]:
    """Return each key's trigram profile and the number of tasks to use.

    ``size`` counts the key's distinct trigrams. ``tail`` concatenates those that occur on both sides
    of the join, rarest first, and ``usable`` counts them.
    """
    names, count = materialize_counted(names, "names")
    num_tasks = _estimate_task_count(names, count)
    padded = concat(lit("  "), "key", lit(" "))
    starts = explode(when(col("key") != "", sequence(lit(1), length("key") + 1)))
    trigram = substring(padded, col("start"), 3)
    trigrams = (
        names.repartition(num_tasks, *names.columns)
        .withColumn("start", starts)
        .withColumn("trigram", trigram)
    )

    pair_counts = trigrams.groupBy("trigram").agg(
        (F.count("asker").cast("double") * F.count("offer")).alias("meetings")
    )
    sorted_trigrams = sort_array(collect_set(struct("meetings", "trigram")))
    usable_trigrams = array_join(
        F.filter(sorted_trigrams, lambda entry: entry["meetings"] > 0)["trigram"], ""
    )
    profiles = trigrams.join(_broadcast_trigram_table(pair_counts), "trigram").groupBy(
        *names.columns
    )
    profiles = materialize(
        profiles.agg(
            size(sorted_trigrams).alias("size"), usable_trigrams.alias("tail")
        ).drop("key"),
        "trigrams",
    )
    return (
        profiles.where("tail != ''").withColumn(
            "usable", expr("int(octet_length(tail) / 3)")
        ),
        num_tasks,
    )


def _index_by_trigram_pairs(profiles: DataFrame, threshold: float) -> DataFrame:
    """Emit a row per key, role and blocking key (``heading``) whose maximum overlap (``reach``) can meet the threshold.

    A blocking key combines the trigrams at ``first`` and ``second``; the other trigrams before ``second`` go in
    ``skipped``. Keys that can match on one trigram, or have too many pairs to enumerate, omit the first. In any match,
    one key must still be able to share ``2t / (1 + t)`` of its trigrams, so queries below that bound are assigned
    to a separate ``lane`` and joined only to candidates that meet it.
    """
    use_trigram_pairs = (
        f"{threshold}D > 1 / 3 and {_LONG_KEY_THRESHOLD} / size >= {threshold}D"
    )
    use_single_trigrams = f"{threshold}D <= 1 / 3 or size > {_LONG_KEY_THRESHOLD}"
    lane = f"if(reach / (2 * size - reach) >= {threshold}D, 0, 1)"
    bitmap = (
        f"aggregate(codes, 0L, (bits, c) -> bits ^ if(pmod(c div 64, 4) = {word_index}, shiftleft(1L, c), 0)) as {word}"
        for word_index, word in enumerate(_BITMAP_COLUMNS)
    )
    return (
        profiles.where(f"usable / size >= {threshold}D")
        .withColumn(
            "codes",
            evaluate_once(
                transform(_split_trigrams("tail"), lambda trigram: F.hash(trigram))
            ),
        )
        .selectExpr(
            *_ROLES,
            "size",
            "usable",
            "tail",
            f"inline(array(struct({', '.join(bitmap)})))",
        )
        .selectExpr("*", "explode(array(true, false)) as asks")
        .where("if(asks, asker is not null, offer is not null)")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(usable, int(usable - {threshold}D * size) + 3))) as second",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, if({use_trigram_pairs}, second - 1, 0))) as first",
        )
        .selectExpr("*", "usable - second + 1 + least(first, 1) as reach")
        .where(f"reach / size >= {threshold}D and (first > 0 or {use_single_trigrams})")
        .selectExpr(
            "*", f"explode(if(asks, array({lane}), sequence(0, 1 - {lane}))) as lane"
        )
        .selectExpr(
            "if(asks, asker, null) as asker",
            "if(asks, null, offer) as offer",
            *("size", "usable", "tail", "reach", *_BITMAP_COLUMNS),
            "xxhash64(lane, right(left(tail, 3 * first), 3), substr(tail, 3 * second - 2, 3)) as heading",
            "concat(left(tail, 3 * first - 3), substr(tail, 3 * first + 1, 3 * (second - first - 1))) as skipped",
        )
    )


def _split_trigrams(column_name: str) -> Column:
    return regexp_extract_all(column_name, lit("..."), 0)


def _build_trigram_suffixes(
    names: DataFrame, threshold: float
) -> tuple[DataFrame, int]:
    """Like :func:`_build_trigram_profiles`, but with one row per suffix (``tail``) that can reach the threshold."""
    profiles, num_tasks = _build_trigram_profiles(names)
    suffixes = profiles.withColumn("kept", explode(sequence(lit(1), "usable"))).where(
        expr("kept / size") >= threshold
    )
    return (
        suffixes.withColumn("tail", expr("right(tail, 3 * kept)")).drop("kept"),
        num_tasks,
    )


def _select_side(df: DataFrame, role: str) -> DataFrame:
    return df.where(isnotnull(role)).drop(*(other for other in _ROLES if other != role))


def _build_blocks(
    query_side: DataFrame,
    candidate_side: DataFrame,
    num_tasks: int,
    scope: Sequence[str] = (),
    least_keys: int = 1,
) -> DataFrame:
    """Collect bounded ``askers`` and ``offers`` arrays for each trigram with at least ``least_keys`` keys per side.

    A trigram's blocks form a grid: each query is replicated across one row, and each candidate across one column.
    """
    blocking_columns = [*scope, "trigram"]
    indexed = union_all([query_side, candidate_side]).withColumn(
        "trigram", substring("tail", 1, 3)
    )
    counts = indexed.groupBy(*blocking_columns).agg(
        *(F.count(role).alias(f"{role}_count") for role in _ROLES)
    )
    counts = counts.where(least("asker_count", "offer_count") >= least_keys)
    indexed = lookup(
        indexed,
        counts if scope else _broadcast_trigram_table(counts),
        blocking_columns,
        how="inner",
        null_safe=True,
    )

    partition_columns = [*blocking_columns, "row", "column"]
    salted = indexed.withColumn("row", _explode_salt_buckets("asker")).withColumn(
        "column", _explode_salt_buckets("offer")
    )
    side_aggregations = (
        collect_list(when(isnotnull(role), struct(role, "size", "tail"))).alias(
            f"{role}s"
        )
        for role in _ROLES
    )
    blocks = (
        salted.repartition(num_tasks, *partition_columns)
        .groupBy(*partition_columns)
        .agg(*side_aggregations)
    )
    return blocks.where("size(askers) > 0 and size(offers) > 0")


def _explode_salt_buckets(role: str) -> Column:
    """Explode to one hashed salt bucket for keys in this role, and to every bucket for keys in the other."""
    num_buckets = ceil(col(f"{role}_count") / KEYS_PER_BLOCK_SIDE)
    hashed_bucket = array(pmod(xxhash64(role), num_buckets))
    return explode(
        when(isnotnull(role), hashed_bucket).otherwise(
            sequence(lit(0), num_buckets - 1)
        )
    )


def _score_block_pairs(
    blocks: DataFrame, selector: MatchSelector, threshold: float
) -> DataFrame:
    """Return each block's ``(asker, offer, score)`` matches. The UDF takes only sizes and suffixes and returns indices."""

    @arrow_udf("array<struct<asker int, offer int, score double>>")
    def find_matches(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        return score_blocks(queries, candidates, selector, threshold)

    matches = find_matches(
        *(arrays_zip(f"{role}s.size", f"{role}s.tail") for role in _ROLES)
    )
    match_indices = blocks.select("askers", "offers", inline(matches))
    return match_indices.selectExpr(
        "askers[asker].asker as asker", "offers[offer].offer as offer", "score"
    )


def _broadcast_trigram_table(rows: DataFrame) -> DataFrame:
    """Broadcast a table with one row per trigram. Letters, digits and spaces limit it to 37 ** 3 rows."""
    return broadcast(rows)


def _estimate_task_count(names: DataFrame, count: int) -> int:
    """Derive the task count from the key count. Keys are small but CPU-heavy, so sizing by bytes would under-partition."""
    cores = names.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, count // _MIN_KEYS_PER_TASK),
        math.ceil(count / _MAX_KEYS_PER_TASK),
        2,
    )
