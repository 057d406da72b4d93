"""Hierarchical multi-length sequence packing, based on "Hierarchical Balance Packing" (Wang et al., 2025).

Documents are hash-partitioned by id into shards of bounded size, which mixes the sources and makes
task retries deterministic. Within a shard:

1. a document is split into full windows of the longest tier, and the remainder goes to the shortest tier that fits it;
2. from the longest tier down, each sequence starts with the tier's longest pending piece;
3. the remaining space is filled with the longest pieces that fit, which come from the shorter tiers;
4. sequences of a tier are sorted by attention cost and grouped into steps to balance the load across devices.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from comptoir.llm.arrays import RaggedArray
from comptoir.llm.corpus import (
    broadcast,
    repartition_round_robin,
    assign_shards,
    select_texts,
)
from comptoir.llm.encoding import Encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier long, step_id long, token_ids binary"
)


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``row`` in a shard."""

    row: int
    start: int
    length: int


class Window(NamedTuple):
    """One training sequence: its context length and the pieces packed into it."""

    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    devices: int = 8,
    close_gaps: bool = True,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning one row per document piece.

    Every token, including the ``end_id`` appended to each document, is in exactly one piece. ``start`` and
    ``length`` locate the piece in its document of ``doc_tokens`` tokens; ``sequence_id`` and ``offset`` locate it
    in a sequence of context length ``tier``. ``token_ids`` are little-endian unsigned 32-bit integers. Sequences
    that share a ``step_id`` have the same tier and a similar attention cost. Each step holds as many tokens as
    ``devices`` windows of the longest tier, except the last step of each tier in a shard.

    With ``close_gaps``, a gap too small for any whole piece is filled with a prefix of the shortest one, so only
    a shard's last sequence needs padding. Without it, a document that fits in a window is never split. A null
    or empty text encodes to just ``end_id``. Ties in length are broken by document id.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or devices < 1:
        raise ValueError("tiers and devices must be positive")
    encoder = broadcast(documents.sparkSession, Encoder(tokenizer_path))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = encoder.value.encode(shard["text"].combine_chunks()).ended_by(end_id)
        steps = group_into_balanced_steps(
            list(pack_windows(ids.lengths.tolist(), tiers, close_gaps)),
            devices * tiers[-1],
        )
        row, start, length, sequence, offset, tier, step = np.array(
            list(_iter_placements(steps)), np.int64
        ).T
        tokens = [
            ids.values[position : position + size]
            for position, size in zip(ids.offsets[row] + start, length)
        ]
        base_id = shard["shard"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": ids.lengths[row],
                "sequence_id": base_id + sequence,
                "offset": offset,
                "tier": tier,
                "step_id": base_id + step,
                "token_ids": RaggedArray.from_lengths(
                    np.concatenate(tokens), length
                ).to_arrow(),
            }
        )

    shards = repartition_round_robin(
        assign_shards(select_texts(documents), shard_bytes), "shard"
    )
    return shards.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per training sequence: ``token_ids`` padded to the tier, and its pieces' doc ids and lengths."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated, (col("tier") * 4).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id", "step_id", "tier")
        .agg(sorted_pieces)
        .withColumns(
            {
                "doc_ids": col("pieces.doc_id"),
                "lengths": col("pieces.length"),
                "token_ids": padded,
            }
        )
        .drop("pieces")
    )


def pack_windows(
    lengths: Sequence[int], tiers: Sequence[int], close_gaps: bool
) -> Iterator[Window]:
    """Pack documents of the given lengths into windows. ``tiers`` must be in ascending order."""
    max_tier, pending = tiers[-1], _PendingPieces()
    for row, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield Window(max_tier, [Piece(row, start, max_tier)])
        if remainder:
            pending.add(Piece(row, length - remainder, remainder))

    while first_piece := pending.take_longest(max_tier):
        window = Window(tiers[bisect_left(tiers, first_piece.length)], [first_piece])
        gap = window.tier - first_piece.length
        while next_piece := pending.take_longest(gap) or (
            close_gaps and pending.take_head(gap)
        ):
            window.pieces.append(next_piece)
            gap -= next_piece.length
        yield window


def group_into_balanced_steps(
    windows: list[Window], step_tokens: int
) -> Iterator[tuple[Window, ...]]:
    """Group windows of the same tier and similar attention cost into steps of about ``step_tokens`` tokens."""
    sorted_windows = sorted(
        windows, key=lambda window: (-window.tier, -window.attention_cost)
    )
    for tier, tier_windows in groupby(sorted_windows, lambda window: window.tier):
        yield from batched(tier_windows, step_tokens // tier)


def _iter_placements(steps: Iterator[tuple[Window, ...]]) -> Iterator[tuple[int, ...]]:
    step_windows = (
        (step, window) for step, windows in enumerate(steps) for window in windows
    )
    for sequence, (step, window) in enumerate(step_windows):
        offset = 0
        for piece in window.pieces:
            yield *piece, sequence, offset, window.tier, step
            offset += piece.length


class _PendingPieces:
    """Pieces not yet assigned to a window, bucketed by length."""

    def __init__(self) -> None:
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take_longest(self, capacity: int) -> Piece | None:
        upper_bound = bisect_right(self._lengths, capacity)
        return self._take(upper_bound - 1) if upper_bound else None

    def take_head(self, capacity: int) -> Piece | None:
        """Split off the first ``capacity`` tokens of the shortest piece, which must be longer than ``capacity``."""
        if not capacity or not self._lengths:
            return None
        row, start, length = self._take(0)
        self.add(Piece(row, start + capacity, length - capacity))
        return Piece(row, start, capacity)

    def _take(self, index: int) -> Piece:
        bucket = self._pieces[self._lengths[index]]
        if len(bucket) == 1:
            del self._lengths[index]
        return bucket.pop()
