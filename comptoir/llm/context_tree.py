"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, identified by the preceding bits, has a context
tree over the preceding bytes, in which every node averages its own Krichevsky-Trofimov estimate with the product
of its children's probabilities. These probabilities depend only on counts, not on text order, so the exact
posterior over all trees can be computed by aggregation:

1. each document shard emits its distinct n-grams (a byte plus its context) and their training counts;
2. the trees are partitioned below depth 2. A *branch* holds the n-grams of one three-byte context, and its
   weights are computed in a single task;
3. the *trunk* (depths 0 to 2) is computed from the branch roots and broadcast. It has at most 65,793 x 255 nodes;
4. the probability of each distinct n-gram is computed and joined back to the shards that contain it.

The model is not pruned and is never collected in full on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from comptoir.llm.arrays import RaggedArray, find_in_sorted, find_runs
from comptoir.llm.corpus import (
    Batches,
    broadcast,
    iter_single_rows,
    write_scratch,
    rebatch_by_group,
)
from comptoir.llm.shards import score_shards, build_score_table, unpack_shard
from comptoir.llm.words import WHITESPACE_TOKENIZER
from comptoir.operators.lookup import lookup

_TRUNK_DEPTH = 2
# This byte never occurs in UTF-8. It marks the end of a text and pads the context of its first bytes.
_END_SYMBOL = 0xFF
_GRAMS_PER_STEP = 1 << 20


def score_with_context_tree(shards: DataFrame, depth: int = 5) -> DataFrame:
    """Train on the output of :func:`~comptoir.llm.shards.build_training_shards` and score documents by code length.

    Returns ``shard``, ``slot``, ``doc_id``, ``n_symbols``, ``log10_probability`` and ``bits_per_byte``.
    The model uses ``depth`` bytes of context and is not updated during scoring. Text is normalized by lowercasing
    A-Z, joining words with single spaces and appending an end symbol; null or blank text becomes just the end
    symbol. With no training documents, every symbol costs eight bits.
    """
    if not _TRUNK_DEPTH < depth <= 5:
        raise ValueError(
            "the depth must be 3, 4 or 5, which bounds a branch at 256 ** (depth - 2) grams"
        )
    shard_ngrams = write_scratch(_count_ngrams(shards, depth), "shard-grams")
    ngrams = write_scratch(
        shard_ngrams.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
    )
    code_lengths = write_scratch(
        _compute_ngram_code_lengths(
            ngrams, depth, _compute_trunk_weights(ngrams, depth)
        ),
        "gram-costs",
    )

    def score_shard(shard: pa.Table, ngram_lookup: pa.Table) -> pa.Table:
        index = pd.Index(ngram_lookup["gram"].to_numpy())
        bits = ngram_lookup["bits"].to_numpy()
        results = []
        for batch in unpack_shard(shard):
            symbols = _to_symbols(batch["text"])
            total_bits = np.zeros(len(batch))
            for chunk in _iter_ngrams(symbols, depth):
                total_bits += chunk.holding(
                    bits[index.get_indexer(chunk.values)]
                ).sums()
            results.append(
                build_score_table(batch, n_symbols=symbols.lengths, bits=total_bits)
            )
        return pa.concat_tables(results)

    shard_code_lengths = lookup(
        shard_ngrams.select("shard", "gram"), code_lengths, ["gram"], how="inner"
    )
    scores = score_shards(
        shards, shard_code_lengths, score_shard, "n_symbols long, bits double"
    )
    metrics = {
        "log10_probability": -math.log10(2) * col("bits"),
        "bits_per_byte": expr("bits / n_symbols"),
    }
    return scores.withColumns(metrics).drop("bits")


@dataclass(frozen=True)
class _TreeLevel:
    """Nodes at one depth, sorted by key. A key packs the context (most recent byte highest), then a decision byte."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def summing(
        cls, keys: np.ndarray, counts: np.ndarray, log_below: np.ndarray | None
    ) -> tuple[_TreeLevel, np.ndarray]:
        """Sum zero/one counts and child log probabilities by key; return the level and each input's node index."""
        keys, node_indices = np.unique(keys, return_inverse=True)
        counts = np.stack(
            [
                np.bincount(node_indices, outcome_counts, len(keys))
                for outcome_counts in counts
            ]
        )
        log_kt = (
            _log_gamma(counts + 0.5).sum(axis=0)
            - _log_gamma(counts.sum(axis=0) + 1)
            - math.log(math.pi)
        )
        log_split = (
            log_kt
            if log_below is None
            else np.bincount(node_indices, log_below, len(keys))
        )
        log_sum = np.logaddexp(log_kt, log_split)
        return (
            cls(keys, counts, log_sum - math.log(2), np.exp(log_kt - log_sum)),
            node_indices,
        )

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        return _TreeLevel.summing(
            _parent_keys(self.keys), self.counts, self.log_weighted
        )

    def estimate(self, node_indices: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return the Krichevsky-Trofimov probability of each outcome at its node."""
        return (self.counts[outcomes, node_indices] + 0.5) / (
            self.counts[0, node_indices] + self.counts[1, node_indices] + 1
        )

    def mix(
        self, node_indices: np.ndarray, outcomes: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the posterior-weighted average of each node's estimate and the longer context's estimate."""
        return child_probs + self.own_share[node_indices] * (
            self.estimate(node_indices, outcomes) - child_probs
        )


def _count_ngrams(shards: DataFrame, depth: int) -> DataFrame:
    def count_shard_ngrams(shard: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for batch in unpack_shard(shard):
            is_training = batch["training"].to_numpy(zero_copy_only=False)
            for chunk in _iter_ngrams(_to_symbols(batch["text"]), depth):
                tagged_ngrams = np.sort(
                    chunk.values << 1 | np.repeat(is_training, chunk.lengths)
                )
                starts, run_lengths = find_runs(tagged_ngrams)
                ngrams = np.concatenate([ngrams, tagged_ngrams[starts] >> 1])
                counts = np.concatenate(
                    [counts, run_lengths * (tagged_ngrams[starts] & 1)]
                )
                order = np.argsort(ngrams, kind="stable")
                starts, _ = find_runs(ngrams[order])
                ngrams = ngrams[order[starts]]
                counts = np.add.reduceat(counts[order], starts)
        return pa.record_batch(
            {
                "shard": pa.repeat(shard["shard"][0], len(ngrams)),
                "gram": ngrams,
                "count": counts,
            }
        )

    return shards.mapInArrow(
        lambda batches: map(count_shard_ngrams, iter_single_rows(batches)),
        "shard long, gram long, count long",
    )


def _compute_trunk_weights(ngrams: DataFrame, depth: int) -> list[_TreeLevel]:
    """Return the weighted trunk levels, deepest first."""

    def compute_branch_roots(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "branch"):
            roots, *_ = _compute_branch_weights(batch, depth)
            zeros, ones = roots.counts
            yield pa.record_batch(
                {
                    "key": _parent_keys(roots.keys),
                    "zeros": zeros,
                    "ones": ones,
                    "log_below": roots.log_weighted,
                }
            )

    roots = _partition_by_branch(ngrams, depth).mapInArrow(
        compute_branch_roots, "key long, zeros double, ones double, log_below double"
    )
    keys, zeros, ones, log_below = map(
        np.asarray, roots.groupBy("key").sum("zeros", "ones", "log_below").toArrow()
    )
    trunk = [_TreeLevel.summing(keys, np.stack([zeros, ones]), log_below)[0]]
    for _ in range(_TRUNK_DEPTH):
        trunk.append(trunk[-1].parents()[0])
    return trunk


def _compute_ngram_code_lengths(
    ngrams: DataFrame, depth: int, trunk: list[_TreeLevel]
) -> DataFrame:
    """Return the code length of each n-gram's last byte, in bits."""
    broadcast_trunk = broadcast(ngrams.sparkSession, trunk)

    def compute_code_lengths(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "branch"):
            roots, node_indices, outcomes, probs = _compute_branch_weights(batch, depth)
            keys = roots.keys
            for level in broadcast_trunk.value:
                keys = _parent_keys(keys)
                probs = level.mix(
                    find_in_sorted(level.keys, keys)[1][node_indices], outcomes, probs
                )
            bits = -np.log2(probs).reshape(-1, 8).sum(axis=1)
            yield pa.record_batch(
                {"gram": batch["gram"], "bits": bits.astype(np.float32)}
            )

    return _partition_by_branch(ngrams, depth).mapInArrow(
        compute_code_lengths, "gram long, bits float"
    )


def _partition_by_branch(ngrams: DataFrame, depth: int) -> DataFrame:
    branch = shiftright("gram", 8 * (depth - _TRUNK_DEPTH - 1)) % 256 ** (
        _TRUNK_DEPTH + 1
    )
    return (
        ngrams.withColumn("branch", branch)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )


def _compute_branch_weights(
    batch: pa.RecordBatch, depth: int
) -> tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the weights for a batch of complete branches.

    Returns the branch roots and, for each n-gram's eight decisions, the root index, outcome and probability
    at that root.
    """
    ngrams = batch["gram"].to_numpy()[:, None]
    symbols = ngrams >> 8 * depth
    contexts = ngrams & (256**depth - 1)
    bits_left = np.arange(8, 0, -1)
    decisions = (256 | symbols) >> bits_left
    outcomes = (symbols >> (bits_left - 1) & 1).ravel()
    counts = np.repeat(batch["count"].to_numpy(), 8) * np.stack(
        [1 - outcomes, outcomes]
    )
    level, node_indices = _TreeLevel.summing(
        (contexts << 8 | decisions).ravel(), counts, None
    )
    probs = level.estimate(node_indices, outcomes)
    for _ in range(depth - _TRUNK_DEPTH - 1):
        level, parent_indices = level.parents()
        node_indices = parent_indices[node_indices]
        probs = level.mix(node_indices, outcomes, probs)
    return level, node_indices, outcomes, probs


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Return the parent keys by dropping the oldest context byte."""
    return keys >> 16 << 8 | keys & 0xFF


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, unique_values = pd.factorize(values.ravel())
    return np.array([math.lgamma(value) for value in unique_values])[codes].reshape(
        values.shape
    )


def _to_symbols(texts: pa.Array) -> RaggedArray:
    """Convert each text to model input bytes, normalizing case and whitespace and appending the end symbol."""
    normalized = WHITESPACE_TOKENIZER.fold(texts)
    in_word = normalized.values != ord(" ")
    after_word = np.concatenate([[False], in_word])
    after_word[normalized.offsets] = False
    collapsed = normalized.where(in_word | after_word[:-1])
    is_last = np.zeros(len(collapsed.values) + 1, bool)
    is_last[collapsed.offsets[1:] - 1] = True
    return collapsed.where(~is_last[:-1] | (collapsed.values != ord(" "))).ended_by(
        _END_SYMBOL
    )


def _iter_ngrams(symbols: RaggedArray, depth: int) -> Iterator[RaggedArray]:
    """Yield chunks of integer-encoded n-grams, with the symbol in the high byte and its context in the low bytes.

    Each chunk has one row per text, most of them empty.
    """
    padded = bytes([_END_SYMBOL] * depth) + symbols.values.tobytes() + bytes(8)
    windows = np.ndarray(len(symbols.values), "<i8", padded, strides=(1,))
    for start in range(0, len(windows), _GRAMS_PER_STEP):
        ngrams = windows[start : start + _GRAMS_PER_STEP] & (256 ** (depth + 1) - 1)
        for position in range(depth):
            pad_indices = (
                symbols.offsets[:-1][symbols.lengths > position] + position - start
            )
            ngrams[pad_indices[(pad_indices >= 0) & (pad_indices < len(ngrams))]] |= (
                256 ** (depth - position) - 1
            )
        yield RaggedArray(ngrams, np.clip(symbols.offsets - start, 0, len(ngrams)))
