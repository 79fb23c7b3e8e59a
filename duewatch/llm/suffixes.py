"""Find maximal repeats in a symbol sequence using its suffix array and longest common prefix (LCP) array.

The suffix array is built by prefix doubling (Manber and Myers, 1993). A maximal repeat corresponds to an LCP interval
whose suffixes are not all preceded by the same symbol (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from typing import NamedTuple

import numpy as np


class Repeats(NamedTuple):
    """One start offset and length per distinct maximal repeat, and a mask of the symbols covered by any occurrence."""

    starts: np.ndarray
    lengths: np.ndarray
    covered: np.ndarray


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the ranks of the suffixes by their first 1, 2, 4, ... symbols.

    The last symbol must be a unique sentinel. Each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    positions = np.arange(size)
    keys = symbols
    ranks = [np.zeros(size, np.int32)]
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = order[positions] = order[positions[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=keys.min() - 1) != 0
        rank = ranks[-1].copy()
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size
            + rank[suffixes + (1 << (len(ranks) - 1))]
        )
        ranks.append(rank)
    return order, ranks[1:]


def lcp_array(order: np.ndarray, ranks: list[np.ndarray], shortest: int) -> np.ndarray:
    """Return the LCP length of sorted suffixes ``k - 1`` and ``k`` at each index ``k``, or 0 if below ``shortest``."""
    prefix_ranks = ranks[min(shortest.bit_length(), len(ranks)) - 1][order]
    positions = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1]) + 1
    previous = order[positions - 1]
    current = order[positions]
    match_lengths = np.zeros(len(positions), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        match_lengths += (
            rank[previous + match_lengths] == rank[current + match_lengths]
        ) * (1 << level)
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[positions] = match_lengths * (match_lengths >= shortest)
    return lcp


def _previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each entry in ``positions``, return the nearest preceding entry with a smaller LCP value."""
    result, stack = [], [(-1, 0)]
    for entry in zip(lcp[positions].tolist(), positions.tolist(), strict=True):
        while stack[-1][0] >= entry[0]:
            stack.pop()
        result.append(stack[-1][1])
        stack.append(entry)
    return np.array(result, np.int64)


def lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position with a nonzero LCP and the half-open interval of sorted suffixes sharing that prefix."""
    has_common_prefix = lcp > 0
    positions = np.flatnonzero(
        has_common_prefix
        | np.roll(has_common_prefix, 1)
        | np.roll(has_common_prefix, -1)
    )
    starts = _previous_smaller(positions, lcp)
    ends = _previous_smaller(positions[::-1], lcp)[::-1]
    in_interval = has_common_prefix[positions]
    return positions[in_interval], starts[in_interval], ends[in_interval]


def maximal_repeats(symbols: np.ndarray, shortest: int) -> Repeats:
    """Find repeats of at least ``shortest`` symbols that cannot be extended without losing an occurrence.

    Occurrences may overlap.
    """
    order, ranks = suffix_array(symbols)
    lcp = lcp_array(order, ranks, shortest)
    positions, interval_starts, interval_ends = lcp_intervals(lcp)
    left_symbols = symbols[order - 1]
    left_symbol_changes = np.cumsum(left_symbols != np.roll(left_symbols, 1))
    is_maximal = (
        left_symbol_changes[interval_ends - 1] > left_symbol_changes[interval_starts]
    )
    positions = positions[is_maximal]
    interval_starts = interval_starts[is_maximal]

    # Any other occurrence in an interval lies inside a longer repeat, so the two suffixes at each position suffice.
    max_ends = np.zeros(len(symbols), np.int64)
    for starts in (order[positions - 1], order[positions]):
        np.maximum.at(max_ends, starts, starts + lcp[positions])
    distinct_positions = positions[
        np.unique(interval_starts * len(symbols) + lcp[positions], return_index=True)[1]
    ]
    return Repeats(
        order[distinct_positions],
        lcp[distinct_positions],
        np.maximum.accumulate(max_ends) > np.arange(len(symbols)),
    )
