"""Executor-side step of the similarity joins: score the size-bounded blocks built by Spark.

This module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of scores computed per slice, small enough to fit in the CPU cache.
_MAX_CELLS_PER_SLICE = 100_000


class _BlockKeys(NamedTuple):
    """One side of a block: each key's trigram count and tail length, and the concatenated trigrams of all tails."""

    sizes: np.ndarray
    lengths: np.ndarray
    trigrams: np.ndarray


ScoreSlices = Iterable[tuple[np.ndarray, np.ndarray]]
Matches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
MatchSelector = Callable[[ScoreSlices, float], Matches]


def score_blocks(
    queries: pa.Array, candidates: pa.Array, selector: MatchSelector, threshold: float
) -> pa.Array:
    """Return each block's selected ``(asker, offer, score)`` matches that meet the threshold.

    ``asker`` and ``offer`` are the query and candidate indices within the block. Both inputs are lists
    of ``(size, tail)``: a key's trigram count and a concatenated subset of its trigrams.
    """
    all_matches, offsets = [], [0]
    for left, right in zip(
        _unpack_blocks(queries), _unpack_blocks(candidates), strict=True
    ):
        matches = list(selector(_score_slices(left, right), threshold))
        all_matches += matches
        offsets.append(offsets[-1] + sum(len(rows) for rows, _, _ in matches))
    fields = [np.concatenate(chunks) for chunks in zip(*all_matches, strict=True)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["asker", "offer", "score"])
    )


def select_best_matches(slices: ScoreSlices, threshold: float) -> Matches:
    """Select each query's highest-scoring candidate if it meets the threshold. Ties go to the lowest index."""
    for query_indices, scores in slices:
        columns = scores.argmax(axis=1)
        best_scores = scores[np.arange(len(query_indices)), columns]
        is_match = best_scores >= threshold
        yield query_indices[is_match], columns[is_match], best_scores[is_match]


def select_spanning_matches(slices: ScoreSlices, threshold: float) -> Matches:
    """Select about one pair per key while preserving the connected components of the full set of matches.

    Each query keeps its first match, plus one for each candidate component not yet connected to that match.
    """
    labels = None
    for query_indices, scores in slices:
        is_match = scores >= threshold
        labels = (
            np.arange(is_match.shape[1], dtype=np.int32) if labels is None else labels
        )
        first_match = is_match.argmax(axis=1)
        rows = np.flatnonzero(is_match.any(axis=1))
        yield query_indices[rows], first_match[rows], scores[rows, first_match[rows]]
        for row in np.flatnonzero(
            (is_match & (labels != labels[first_match, None])).any(axis=1)
        ):
            while len(
                columns := np.flatnonzero(
                    is_match[row] & (labels != labels[first_match[row]])
                )[:1]
            ):
                labels[labels == labels[columns[0]]] = labels[first_match[row]]
                yield query_indices[[row]], columns, scores[row, columns]


def _unpack_blocks(blocks: pa.Array) -> Iterator[_BlockKeys]:
    sizes, tails = blocks.flatten().flatten()
    sizes = sizes.to_numpy()
    tails = tails.cast(pa.large_binary())
    offsets = (
        np.frombuffer(tails.buffers()[1], np.int64)[tails.offset :][: len(tails) + 1]
        // 3
    )
    trigram_bytes = np.frombuffer(tails.buffers()[2], np.uint8)[
        : 3 * offsets[-1]
    ].reshape(-1, 3)
    trigrams = trigram_bytes @ np.array([1 << 16, 1 << 8, 1], np.int32)
    lengths = np.diff(offsets)
    for start, stop in pairwise([0, *np.cumsum(blocks.value_lengths().to_numpy())]):
        yield _BlockKeys(
            sizes[start:stop],
            lengths[start:stop],
            trigrams[offsets[start] : offsets[stop]],
        )


def _score_slices(queries: _BlockKeys, candidates: _BlockKeys) -> ScoreSlices:
    """Yield a block's Jaccard score matrix in row slices, each with its query indices.

    ``incidence`` has one row per trigram marking the candidates that contain it, plus a final row of zeros
    for padding. Summing the rows of a query's trigrams gives its overlap with every candidate at once.
    """
    vocabulary = np.unique(candidates.trigrams)
    pad_id = len(vocabulary)
    num_candidates = len(candidates.sizes)
    incidence = np.zeros(
        (pad_id + 1, num_candidates), np.min_scalar_type(queries.lengths.max())
    )
    incidence[
        vocabulary.searchsorted(candidates.trigrams),
        np.arange(num_candidates).repeat(candidates.lengths),
    ] = 1
    token_ids = vocabulary.searchsorted(queries.trigrams)
    in_vocab = vocabulary.take(token_ids, mode="clip") == queries.trigrams
    token_ids = token_ids[in_vocab]
    lengths = np.add.reduceat(in_vocab, np.cumsum(queries.lengths) - queries.lengths)

    offsets = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths)
    rows_per_slice = max(_MAX_CELLS_PER_SLICE // num_candidates, 1)
    for start in range(0, len(longest_first), rows_per_slice):
        rows = longest_first[start : start + rows_per_slice]
        positions = np.arange(lengths[rows[0]])[:, None]
        padded = np.where(
            positions < lengths[rows],
            token_ids.take(offsets[rows] + positions, mode="clip"),
            pad_id,
        )
        overlap = incidence[padded[0]]
        for next_token_ids in padded[1:]:
            overlap += incidence[next_token_ids]
        yield rows, overlap / (queries.sizes[rows, None] + candidates.sizes - overlap)
