"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array, for a single shard.

Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009);
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). The input is an array
of small integers terminated by a unique 0 sentinel.
"""

from collections.abc import Callable

import numpy as np

# One vectorised batch takes about as long as processing this many suffixes sequentially.
_BATCH_COST = 100


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _is_s_type(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    induce = _make_induced_sorter(symbols, is_s_type)

    initial_order = induce(lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[initial_order[is_lms[initial_order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    all_unique = ranks.max() == len(lms_positions) - 1
    return induce(lms_positions[lms_order if all_unique else build_suffix_array(ranks)])


def build_permuted_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous suffix in the suffix array.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, in a vectorised loop.
    """
    previous_suffix = np.empty_like(suffix_array)
    previous_suffix[suffix_array] = np.roll(suffix_array, 1)
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    starts = np.flatnonzero(np.roll(symbols, 1) != symbols[previous_suffix - 1])
    previous_starts = previous_suffix[starts]
    length = 0
    while len(starts):
        is_match = symbols[starts + length] == symbols[previous_starts + length]
        match_ends[starts[~is_match]] += length
        starts = starts[is_match]
        previous_starts = previous_starts[is_match]
        length = length + 1
    return np.maximum.accumulate(match_ends) - positions


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes (smaller than the next). A run of equal symbols takes the type of its last position."""
    diffs = np.append(np.diff(symbols), 1)
    run_ends = np.flatnonzero(diffs)
    return np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _make_induced_sorter(
    symbols: np.ndarray, is_s_type: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that induces the order of all suffixes from the ordered leftmost S-type (LMS) suffixes."""
    counts = np.bincount(symbols)
    bucket_ends = np.cumsum(counts)
    symbols = symbols.astype(np.min_scalar_type(len(counts)))
    # The symbol preceding each suffix if it is L-type (or S-type, respectively), else 0. Suffix 0 also marks an empty slot.
    l_predecessors = np.roll(symbols * ~is_s_type, 1)
    s_predecessors = np.roll(symbols * is_s_type, 1)
    induce_pass = (
        _induce_batched
        if _max_batch_count(symbols) * _BATCH_COST < len(symbols)
        else _induce_sequential
    )

    def induce(lms_positions: np.ndarray) -> np.ndarray:
        order = np.zeros(len(symbols), np.int64)
        _append_to_buckets(
            order[::-1],
            len(symbols) - bucket_ends,
            lms_positions[::-1],
            symbols[lms_positions[::-1]],
        )
        induce_pass(order, bucket_ends - counts, l_predecessors)
        induce_pass(order[::-1], len(symbols) - bucket_ends, s_predecessors)
        return order

    return induce


def _induce_sequential(order: np.ndarray, free: np.ndarray, before: np.ndarray) -> None:
    """Scan `order`, writing each suffix's predecessor to the next `free` slot of the bucket given by `before`."""
    slots = memoryview(order)
    heads = (free - 1).tolist()
    buckets = memoryview(before)
    for suffix in slots:
        if bucket := buckets[suffix]:
            heads[bucket] = slot = heads[bucket] + 1
            slots[slot] = suffix - 1


def _induce_batched(order: np.ndarray, free: np.ndarray, before: np.ndarray) -> None:
    """Vectorised `_induce_sequential`: process all suffixes up to the next slot to be filled as one batch."""
    insert_counts = np.bincount(before, minlength=len(free))
    insert_counts[0] = 0
    fill_limits, cursor = free + insert_counts, 0
    for bucket in sorted(np.flatnonzero(insert_counts), key=free.item):
        while free[bucket] < fill_limits[bucket]:
            batch = order[cursor : free[bucket]]
            cursor = free[bucket]
            buckets = before[batch]
            inducing_indices = np.flatnonzero(buckets > 0)
            _append_to_buckets(
                order, free, batch[inducing_indices] - 1, buckets[inducing_indices]
            )


def _append_to_buckets(
    order: np.ndarray, free: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write `suffixes` to the next `free` slots of their `buckets`, preserving their relative order."""
    counts = np.bincount(buckets, minlength=len(free))
    free += counts
    slots = np.repeat(free - np.cumsum(counts), counts) + np.arange(len(suffixes))
    order[slots] = suffixes[np.argsort(buckets, kind="stable")]


def _max_batch_count(symbols: np.ndarray) -> int:
    """Return an upper bound on the batch count: each bucket needs at most its symbol's longest run length."""
    run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    longest_runs = np.zeros(int(symbols.max()) + 1, np.int64)
    np.maximum.at(longest_runs, symbols[run_ends], np.diff(run_ends, prepend=-1))
    return longest_runs.sum()


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted `order`. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = np.diff(lengths, prepend=0) != 0
    same_length = np.flatnonzero(~is_new)
    substring_ids = np.repeat(same_length, lengths[same_length])
    offsets = np.arange(len(substring_ids)) - np.repeat(
        np.cumsum(lengths[same_length]) - lengths[same_length], lengths[same_length]
    )
    is_new[
        substring_ids[
            symbols[starts[substring_ids] + offsets]
            != symbols[starts[substring_ids - 1] + offsets]
        ]
    ] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks
