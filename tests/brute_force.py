"""Brute-force reference implementations of the matching operators."""

from collections import defaultdict


def trigram_similarity(left, right):
    def trigrams(key):
        return (
            {f"  {key} "[start : start + 3] for start in range(len(key) + 1)}
            if key
            else set()
        )

    intersection = trigrams(left) & trigrams(right)
    return (
        len(intersection) / len(trigrams(left) | trigrams(right))
        if intersection
        else 0.0
    )


def find_connected_components(edges):
    """Return the graph's connected components as sets of nodes."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def assign(records, candidates):
    """Map each record ``(key, day, name)`` to the id of a candidate ``(key, day, id)``, or to None if unmatched.

    Enumerates every pair with the same key and greedily matches one-to-one, closest days first.
    """
    candidates_by_key = defaultdict(list)
    for key, day, candidate_id in candidates:
        candidates_by_key[key].append((day, candidate_id))
    pairs = [
        (abs(record[1] - day), candidate_id, record)
        for record in records
        for day, candidate_id in candidates_by_key[record[0]]
    ]
    matches = dict.fromkeys(records)
    matched_ids = set()
    for _, candidate_id, record in sorted(pairs):
        if matches[record] is None and candidate_id not in matched_ids:
            matches[record] = candidate_id
            matched_ids.add(candidate_id)
    return matches
