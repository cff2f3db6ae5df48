"""Per-shard suffix and longest common prefix (LCP) arrays, and merging of sorted runs across shards."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

from millrace.llm.batches import run_start_mask

# Two ranks and a position are packed into one 63-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1

# Symbols below the separator are the 256 byte values. Symbols above it are shard-local word ids.
SEPARATOR = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same first ``depth`` symbols form a group and share a rank. Each pass sorts a group by the rank
    of the suffix ``depth`` symbols ahead, which doubles the depth. Singleton groups are skipped in later passes.
    """
    size = len(symbols)
    depth = 2 * _POSITION_BITS // _symbol_bits(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols")
    sorted_suffixes = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    unsorted_indices = suffixes = np.arange(size)
    keys = _pack_prefixes(symbols, depth)[:size]
    while len(unsorted_indices):
        packed = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = packed & MAX_SYMBOLS
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(unsorted_indices * is_group_start) + 1
        sorted_suffixes[unsorted_indices], rank[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted_indices = unsorted_indices[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << _POSITION_BITS | rank.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return sorted_suffixes


def build_lcp_array(symbols: np.ndarray, sorted_suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``sorted_suffixes``, using Kasai's algorithm.

    In text order, each LCP is at least the previous LCP minus one, with equality if the suffix and its predecessor
    are preceded by the same symbol. Only the remaining (irreducible) suffixes are compared, in vectorized steps of
    up to 63 bits. A cumulative maximum then propagates their lengths to the rest.
    """
    bits = _symbol_bits(symbols)
    size, step = len(symbols), 63 // bits
    prefixes = _pack_prefixes(symbols, step)
    preceding = np.append(-1, symbols[:-1])[sorted_suffixes]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1])
    starts = sorted_suffixes[irreducible + 1]
    predecessors = sorted_suffixes[irreducible]
    symbol_thresholds = 1 << bits * np.arange(step)
    match_ends, offset = np.arange(size), 0
    while len(starts):
        difference = prefixes[starts + offset] ^ prefixes[predecessors + offset]
        offset += step
        match_ends[starts] = (
            starts + offset - np.searchsorted(symbol_thresholds, difference, "right")
        )
        matching = np.flatnonzero(difference == 0)
        starts = starts[matching]
        predecessors = predecessors[matching]
    return np.maximum.accumulate(match_ends)[sorted_suffixes] - sorted_suffixes


def find_duplicates_across_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs, each strictly sorted by ``key``, and return the records whose key appears in more than one run.

    Runs are merged pairwise, using binary search to find each record's insertion point.
    """
    queue = deque(runs)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        insertion_points = np.searchsorted(left["key"], right["key"])
        raw_dtype = f"V{left.itemsize}"
        queue.append(
            np.insert(
                left.view(raw_dtype), insertion_points, right.view(raw_dtype)
            ).view(left.dtype)
        )
    merged = queue.pop()
    is_group_start = run_start_mask(merged["key"])
    return merged[~(is_group_start & np.append(is_group_start[1:], True))]


def _symbol_bits(symbols: np.ndarray) -> int:
    """Return the bit width needed to encode any symbol or the end-of-text sentinel (9 for bytes)."""
    return (int(symbols.max(initial=SEPARATOR)) + 1).bit_length()


def _pack_prefixes(symbols: np.ndarray, prefix_length: int) -> np.ndarray:
    """Pack the first ``prefix_length`` symbols of each suffix, including the empty one, into an integer sort key."""
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    packed = np.zeros(len(symbols) + 1, np.int64)
    bits = _symbol_bits(symbols)
    for offset in range(prefix_length):
        packed <<= bits
        packed |= padded[offset : offset + len(packed)]
    return packed
