"""Chosen Path candidate generation (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join").

Each set is represented by a 128-token MinHash sketch. A bucket samples ``1 / threshold`` sketch positions on
average and, for each one, is partitioned by its members' tokens at that position. Two sets at the threshold
therefore share one child bucket on average, while less similar sets are quickly separated. Splitting stops
when a bucket is small enough for brute-force comparison, or too uniform to benefit from further splits.

Candidates are returned as clusters with one row per member, never as pairs.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from comptoir.llm.arrays import (
    RaggedArray,
    bounded_slices,
    find_runs,
    splitmix64,
    label_connected_components,
    spans,
)
from comptoir.llm.corpus import Batches, write_scratch, rebatch_by_group
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import lookup

SKETCH_SIZE = 128
# Check bucket sizes only every few levels, since each check requires a shuffle.
_LEVELS_PER_PASS = 3
_PASSES = 3
# Sketches count as similar down to this many standard errors below the threshold.
_MARGIN = 4.5


def compute_minhash_sketches(token_sets: RaggedArray) -> np.ndarray:
    """Sketch non-empty sets of hashed tokens, keeping 16 bits of the minimum under each of 128 permutations."""
    tokens = (token_sets.values >> 32).astype(np.uint32)
    permuted = np.empty_like(tokens)
    sketches = np.empty((len(token_sets), SKETCH_SIZE), np.uint16)
    for position, multiplier in enumerate(
        splitmix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
    ):
        sketches[:, position] = np.minimum.reduceat(
            np.multiply(tokens, multiplier, out=permuted), token_sets.offsets[:-1]
        )
    return sketches


def compute_parity_bits(sketches: np.ndarray) -> np.ndarray:
    """Pack the lowest bit of each of the first 64 MinHash values into one integer per sketch."""
    return np.packbits(sketches[:, :64] & 1, axis=1).view(np.int64).ravel()


def runs_for_recall(threshold: float, recall: float) -> int:
    """Return the number of independent runs needed to reach ``recall`` at the threshold, even at maximum depth."""
    if not (0.5 <= threshold <= 1 and 0 < recall <= 0.9999):
        raise ValueError(
            "the threshold must lie between 0.5 and 1, and the recall between 0 and 0.9999"
        )
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array([float(math.comb(SKETCH_SIZE, k)) for k in match_counts])
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    num_children, extra_child_prob = divmod(1 / threshold, 1)
    survival_prob = (match_counts >= _min_sketch_matches(threshold)).astype(float)
    for _ in range(_PASSES * _LEVELS_PER_PASS):
        child_miss_prob = 1 - survival_prob * match_counts / SKETCH_SIZE
        survival_prob = 1 - child_miss_prob**num_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return next(
        num_runs
        for num_runs in count(1)
        if match_pmf @ (1 - survival_prob) ** num_runs <= 1 - recall
    )


def find_candidate_clusters(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int
) -> DataFrame:
    """Cluster ``(node, sketch, parity)`` rows into distinct ``(anchor, node)`` rows; similar nodes share an anchor.

    Each pass processes all runs together. A large bucket that is uniform, or that remains after the
    last pass, is emitted as a single cluster, so the size and pass limits never drop a candidate.
    """
    sketches = sets.select("node", "sketch", "parity")
    nodes_to_split = sketches.withColumn(
        "paths",
        lit(list(range(runs_for_recall(threshold, recall)))).cast("array<long>"),
    )
    small_buckets, unsplit_buckets = [], []
    for passes_left in reversed(range(_PASSES)):
        assignments = _split_buckets(nodes_to_split, threshold)
        bucket_stats = assignments.groupBy("bucket").agg(
            F.count("*").alias("members"), F.min("node").alias("anchor")
        )
        candidates = write_scratch(
            lookup(
                assignments, bucket_stats.where("members > 1"), ["bucket"], how="inner"
            ),
            "buckets",
        )
        small_buckets.append(candidates.where(col("members") <= bucket_limit))
        large_buckets = candidates.where(col("members") > bucket_limit)
        if not passes_left or large_buckets.isEmpty():
            unsplit_buckets.append(large_buckets)
            break
        large_buckets = large_buckets.join(sketches, "node")
        uniformity_flags = large_buckets.groupBy("bucket").agg(
            (_mean_similarity() >= 0.75 * threshold).alias("uniform")
        )
        large_buckets = write_scratch(
            lookup(large_buckets, uniformity_flags, ["bucket"]), "large-buckets"
        )
        unsplit_buckets.append(large_buckets.where("uniform"))
        nodes_to_split = large_buckets.where("not uniform").withColumn(
            "paths", array("bucket")
        )

    small_clusters = _brute_force_clusters(
        union_all(small_buckets).join(sketches, "node"), threshold
    )
    return union_all(
        df.select("anchor", "node") for df in [small_clusters, *unsplit_buckets]
    ).distinct()


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each node to buckets a few levels below its ``paths``. Each path's hash seeds all its random choices."""

    def extend_paths(batches: Batches) -> Batches:
        for batch in batches:
            sketches = _to_sketch_matrix(batch["sketch"])
            row_indices = batch["paths"].value_parent_indices().to_numpy()
            paths = batch["paths"].flatten().to_numpy()
            for _ in range(_LEVELS_PER_PASS):
                path_hashes = splitmix64(paths)
                num_children = (1 / threshold + path_hashes / 2.0**64).astype(np.int64)
                seeds = splitmix64(
                    np.repeat(path_hashes, num_children)
                    + spans(0, num_children).astype(np.uint64)
                )
                row_indices = np.repeat(row_indices, num_children)
                paths = seeds ^ sketches[row_indices, seeds % SKETCH_SIZE]
            yield pa.record_batch(
                {
                    "bucket": paths.view(np.int64),
                    "node": batch["node"].take(row_indices),
                }
            )

    return members.select("node", "sketch", "paths").mapInArrow(
        extend_paths, "bucket long, node long"
    )


def _mean_similarity() -> Column:
    """Estimate a bucket's mean Jaccard similarity J; two sets agree on a parity bit with probability (1 + J) / 2."""
    squared_biases = (
        f"pow(2 * sum(getbit(parity, {bit})) / count(*) - 1, 2)" for bit in range(64)
    )
    return expr(
        f"aggregate(array({', '.join(squared_biases)}), 0D, (total, next) -> total + next) / 64"
    )


def _brute_force_clusters(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all sketch pairs within each small bucket and cluster those that may meet the similarity threshold."""
    min_matches = _min_sketch_matches(threshold)

    def cluster_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "bucket"):
            sketches = _to_sketch_matrix(batch["sketch"])
            row_indices = np.arange(len(batch))
            starts, sizes = find_runs(batch["bucket"].to_numpy())
            pair_counts = np.repeat(starts + sizes, sizes) - row_indices - 1
            anchors = row_indices
            for chunk in bounded_slices(pair_counts, 1 << 15):
                left = np.repeat(row_indices[chunk], pair_counts[chunk])
                right = spans(row_indices[chunk] + 1, pair_counts[chunk])
                is_similar = (sketches[left] == sketches[right]).sum(
                    axis=1, dtype=np.uint8
                ) >= min_matches
                anchors = label_connected_components(
                    len(row_indices),
                    anchors[left[is_similar]],
                    anchors[right[is_similar]],
                )[anchors]
            clustered_rows = np.flatnonzero(np.bincount(anchors)[anchors] > 1)
            nodes = batch["node"].to_numpy()
            yield pa.record_batch(
                {
                    "anchor": nodes[anchors[clustered_rows]],
                    "node": nodes[clustered_rows],
                }
            )

    partitioned_df = (
        members.select("bucket", "node", "sketch")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
    )
    return partitioned_df.mapInArrow(cluster_batches, "anchor long, node long")


def _min_sketch_matches(threshold: float) -> int:
    return (
        math.floor(
            SKETCH_SIZE * threshold
            - _MARGIN * math.sqrt(SKETCH_SIZE * threshold * (1 - threshold))
        )
        - 1
    )


def _to_sketch_matrix(column: pa.Array) -> np.ndarray:
    return RaggedArray.from_binary(column, np.uint16).values.reshape(-1, SKETCH_SIZE)
