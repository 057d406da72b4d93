"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard's token ids, replacing many pairs per pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from comptoir.llm.arrays import find_runs, drop_overlapping_matches

# A pair and its position are packed into one 64-bit sort key, which leaves 20 bits for each symbol.
_POSITION_BITS = 24
_SYMBOL_BITS = 20
MAX_IDS = 1 << _POSITION_BITS
_MAX_SYMBOLS = 1 << _SYMBOL_BITS


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the rules that expand it to token ids.

    Symbols from ``first_rule`` upward are rules. Each expands to ``left`` then ``right``, ``length`` ids in total.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace pairs that occur at least ``min_count`` times with new symbols until no replacements remain.

    Each pass replaces all frequent pairs at once. Where two overlap, the more frequent takes priority, as in
    sequential Re-Pair. Infrequent pairs whose symbols did not change are not recounted.
    """
    first_rule = int(ids.max(initial=0)) + 1
    if first_rule >= _MAX_SYMBOLS or len(ids) > MAX_IDS or min_count < 2:
        raise ValueError(
            f"a grammar takes at most {MAX_IDS} ids below {_MAX_SYMBOLS}, and counts from 2"
        )
    symbols = ids.astype(np.uint32)
    lengths = np.ones(first_rule, np.uint32)
    left_symbols = [symbols[:0]]
    right_symbols = [symbols[:0]]
    positions = np.arange(len(symbols) - 1)
    while len(positions):
        positions, pair_counts = _find_frequent_pairs(symbols, positions, min_count)
        replace_positions, use_counts = _select_replacements(
            len(symbols), positions, pair_counts, _MAX_SYMBOLS - len(lengths)
        )
        if not len(replace_positions):
            break
        last_occurrences = replace_positions[np.cumsum(use_counts) - 1]
        left_symbols.append(symbols[last_occurrences])
        right_symbols.append(symbols[last_occurrences + 1])
        symbols[replace_positions] = np.repeat(
            np.arange(len(lengths), len(lengths) + len(use_counts), dtype=np.uint32),
            use_counts,
        )
        lengths = np.concatenate(
            [lengths, lengths[left_symbols[-1]] + lengths[right_symbols[-1]]]
        )

        may_be_frequent = np.zeros(len(symbols), bool)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[replace_positions + 1] = False
        may_be_frequent[positions] = True
        may_be_frequent[:-2] |= ~keep_mask[2:]
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        positions = np.flatnonzero(may_be_frequent[keep_indices[:-1]])
    return Grammar(
        first_rule,
        np.concatenate(left_symbols),
        np.concatenate(right_symbols),
        lengths[first_rule:],
        symbols,
    )


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of frequent pairs, grouped by pair, and each pair's occurrence count."""
    keys = symbols[positions].astype(np.int64)
    keys <<= _SYMBOL_BITS
    keys |= symbols[1:][positions]
    keys <<= _POSITION_BITS
    keys |= positions
    keys.sort()
    _, pair_counts = find_runs(keys >> _POSITION_BITS)
    is_frequent = pair_counts >= min_count
    return (
        keys[np.repeat(is_frequent, pair_counts)] & (MAX_IDS - 1),
        pair_counts[is_frequent],
    )


def _select_replacements(
    sequence_length: int, positions: np.ndarray, pair_counts: np.ndarray, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to replace, grouped by pair, and the count per pair, for at most ``max_rules`` pairs."""
    # Break ties with a deterministic hash of the pair index, so every copy of a repeated passage is split the same way.
    tie_breaks = (
        np.arange(len(pair_counts), dtype=np.uint32) * np.uint32(2654435761) >> 24
    )
    priority = np.zeros(sequence_length + 1, np.uint32)
    priority[1:][positions] = np.repeat(
        pair_counts.astype(np.uint32) << 8 | tie_breaks, pair_counts
    )
    prev_priority = priority[:-2]
    curr_priority = priority[1:-1]
    next_priority = priority[2:]
    is_selected = (
        (curr_priority > 0)
        & (curr_priority >= prev_priority)
        & (curr_priority >= next_priority)
    )
    overlapping = np.flatnonzero(is_selected[:-1] & is_selected[1:])
    is_selected[drop_overlapping_matches(overlapping) + 1] = False

    selected_indices = np.flatnonzero(is_selected[positions])
    use_counts = np.diff(
        np.searchsorted(selected_indices, np.cumsum(pair_counts)), prepend=0
    )
    is_new_rule = use_counts >= 2
    is_new_rule &= np.cumsum(is_new_rule) <= max_rules
    return (
        positions[selected_indices[np.repeat(is_new_rule, use_counts)]],
        use_counts[is_new_rule],
    )


class Expander:
    """Random-access decoder that uses expansion lengths to expand only the rules overlapping a requested range."""

    def __init__(self, grammar: Grammar) -> None:
        self._grammar = grammar
        self._lengths = np.concatenate(
            [np.ones(grammar.first_rule, np.int32), grammar.length.astype(np.int32)]
        )
        self._ends = np.cumsum(self._lengths[grammar.sequence], dtype=np.int64)

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in the range ``[start, stop)``, which must lie within the shard."""
        grammar = self._grammar
        out = np.empty(stop - start, "<u4")
        first, last = np.searchsorted(self._ends, [start, stop - 1], "right")
        chunk_size = 1 << 16
        for chunk_start in range(first, last + 1 if len(out) else first, chunk_size):
            chunk = slice(chunk_start, min(chunk_start + chunk_size, last + 1))
            symbols = grammar.sequence[chunk].astype(np.int64)
            positions = self._ends[chunk] - self._lengths[symbols] - start
            crosses_boundary = positions[0] < 0 or self._ends[chunk][-1] > stop
            while len(symbols):
                if crosses_boundary:
                    overlaps_range = (positions < len(out)) & (
                        positions + self._lengths[symbols] > 0
                    )
                    symbols = symbols[overlaps_range]
                    positions = positions[overlaps_range]
                    out[positions[positions >= 0]] = symbols[positions >= 0]
                else:
                    # A rule symbol written here is overwritten by its left child in the next iteration.
                    out[positions] = symbols
                nonterminals = np.flatnonzero(symbols >= grammar.first_rule)
                rules = symbols[nonterminals] - grammar.first_rule
                positions = positions[nonterminals]
                left = grammar.left[rules].astype(np.int64)
                symbols = np.concatenate([left, grammar.right[rules]])
                positions = np.concatenate([positions, positions + self._lengths[left]])
        return out
