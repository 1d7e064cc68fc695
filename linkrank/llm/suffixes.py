"""Suffix array construction for one shard of text."""

import numpy as np

from linkrank.llm.batches import is_run_start


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative symbols and the rank of the suffix at each position.

    Uses prefix doubling, where each round sorts only the suffixes that are still tied. If ``depth`` is
    set, only that many symbols are compared, and suffixes with equal prefixes share a rank: the index
    of the first of them in the suffix array.
    """
    size = len(symbols)
    depth = depth or size
    bits_per_symbol = int(symbols.max(initial=0) + 1).bit_length()
    prefix_length = min(63 // bits_per_symbol, depth)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.full(size + 1, -1)
    rows = suffixes = np.arange(size)
    while True:
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if prefix_length >= depth or not len(tied):
            return suffix_array, rank[:size]
        rows = rows[tied]
        suffixes = suffixes[tied]
        step = min(prefix_length, depth - prefix_length)
        keys = rank[suffixes] * (size + 1) + rank.take(suffixes + step, mode="clip")
        prefix_length += step
