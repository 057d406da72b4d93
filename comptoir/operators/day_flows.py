"""Executor-side step of the one-to-one assignment: compute the flow of offers from offer days to claim days.

Each day's offers are consumed in id order, so a group's state is one counter per day and the cost
is independent of its row count. This module is pickled by value, so executors need pyarrow but not
this package.
"""

from __future__ import annotations

import heapq
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rank offsets from an estimated cutoff at which to request ids: dense nearby, geometrically sparser further out.
_PROBE_DISTANCES = sorted({int(1.1**step) for step in range(300)})


class Flow(NamedTuple):
    """A rank range of one day's offers allocated to a claim day; ``contested`` if an id tie-break set the cutoff."""

    claim_day: int
    offer_day: int
    ranks: range
    contested: bool


def assign_groups(claim_days: pa.Array, offer_days: pa.Array) -> pa.Array:
    """Return the index of each claim's offer, or null if unmatched, for each complete group.

    Claims must be sorted by day and name, and offers by id.
    """
    return pa.array(
        list(map(_assign_group, claim_days.to_pylist(), offer_days.to_pylist())),
        pa.list_(pa.int32()),
    )


def plan_groups(claim_counts: pa.Array, known_ids: pa.Array) -> pa.Array:
    """Return the flows of each summarised group as ``(offer day, first rank, last rank, claim day)``.

    A summary holds ``[day, count]`` for the claims and ``[day, rank, id]`` for a subset of offers that includes
    each day's first and last. Other ids are interpolated. If a tie-break depends on an interpolated id, the
    ranks whose ids are needed are appended with a null claim day. The flows are exact once none are requested.
    """
    plans = map(_plan_group, claim_counts.to_pylist(), known_ids.to_pylist())
    fields = {
        "day": pa.int32(),
        "first_rank": pa.int64(),
        "last_rank": pa.int64(),
        "claim_day": pa.int32(),
    }
    return pa.array(list(plans), pa.list_(pa.struct(fields)))


def _assign_group(claim_days: list[int], offer_days: list[int]) -> list[int | None]:
    if len(claim_days) == 1 and len(offer_days) <= 1:
        return [0 if offer_days else None]
    queues = defaultdict(list)
    allocated = defaultdict(list)
    for position, day in enumerate(offer_days):
        queues[day].append(position)
    for flow in _generate_flows(
        Counter(claim_days), Counter(offer_days), lambda day, rank: queues[day][rank]
    ):
        gap = abs(flow.claim_day - flow.offer_day)
        allocated[flow.claim_day] += [
            (gap, queues[flow.offer_day][rank]) for rank in flow.ranks
        ]
    for offers in allocated.values():
        offers.sort(reverse=True)
    return [allocated[day].pop()[1] if allocated[day] else None for day in claim_days]


def _plan_group(
    claim_counts: list[list[int]], known_ids: list[list[int]]
) -> list[tuple]:
    ids = defaultdict(dict)
    for day, rank, offer_id in sorted(known_ids):
        ids[day][rank] = offer_id
    known_ranks = {day: list(ids_by_rank) for day, ids_by_rank in ids.items()}
    offer_counts = {day: ranks[-1] + 1 for day, ranks in known_ranks.items()}

    def interpolate_id(day: int, rank: int) -> int:
        if rank in ids[day]:
            return ids[day][rank]
        index = bisect_left(known_ranks[day], rank)
        lower, upper = known_ranks[day][index - 1 : index + 1]
        return ids[day][lower] + (ids[day][upper] - ids[day][lower]) * (
            rank - lower
        ) // (upper - lower)

    plan, requested_ranks = [], set()
    for claim_day, day, ranks, contested in _generate_flows(
        dict(claim_counts), offer_counts, interpolate_id
    ):
        plan.append((day, ranks.start, ranks.stop - 1, claim_day))
        if contested:
            probes = (
                rank
                for offset in _PROBE_DISTANCES
                for rank in (ranks.stop - offset, ranks.stop + offset - 1)
            )
            unknown_ranks = {
                rank
                for rank in probes
                if 0 <= rank < offer_counts[day] and rank not in ids[day]
            }
            if unknown_ranks & {ranks.stop - 1, ranks.stop}:
                requested_ranks |= {(day, rank) for rank in unknown_ranks}
    return plan + [(day, rank, rank, None) for day, rank in sorted(requested_ranks)]


def _generate_flows(
    demand: dict[int, int], supply: Mapping[int, int], get_id: Callable[[int, int], int]
) -> Iterator[Flow]:
    """Allocate offers to claim days in (gap, day) order, from the nearest offer days (at most one on each side)."""
    available = {day: range(count) for day, count in supply.items()}
    available_days = sorted(available)
    # Gaps only increase, so a stale heap entry can be updated lazily when it is popped.
    heap = [(0, day) for day in sorted(demand)]
    while heap and available_days:
        queued_gap, day = heapq.heappop(heap)
        index = bisect_left(available_days, day)
        gap = min(
            abs(offer_day - day)
            for offer_day in available_days[max(index - 1, 0) : index + 1]
        )
        if gap == queued_gap:
            sources = [
                offer_day
                for offer_day in sorted({day - gap, day + gap})
                if available.get(offer_day)
            ]
            contested = len(sources) == 2 and demand[day] < sum(
                len(available[offer_day]) for offer_day in sources
            )
            quotas = (
                _split_count_between_days(demand[day], sources, available, get_id)
                if contested
                else [demand[day]] * len(sources)
            )
            for offer_day, quota in zip(sources, quotas, strict=True):
                allocated, available[offer_day] = (
                    available[offer_day][:quota],
                    available[offer_day][quota:],
                )
                demand[day] -= len(allocated)
                if not available[offer_day]:
                    available_days.remove(offer_day)
                yield Flow(day, offer_day, allocated, contested)
        if demand[day]:
            heapq.heappush(heap, (gap, day))


def _split_count_between_days(
    count: int,
    days: list[int],
    available: Mapping[int, range],
    get_id: Callable[[int, int], int],
) -> list[int]:
    """Find by binary search how many of the ``count`` lowest available ids belong to each of the two days."""
    first, second = days

    def is_quota_sufficient(quota: int) -> bool:
        return get_id(first, available[first][quota]) > get_id(
            second, available[second][count - quota - 1]
        )

    min_quota = max(count - len(available[second]), 0)
    max_quota = min(count, len(available[first]))
    quota = bisect_left(range(max_quota), True, lo=min_quota, key=is_quota_sufficient)
    return [quota, count - quota]
