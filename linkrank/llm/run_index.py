"""A run-length BWT index (r-index) for finding repeated substrings in one shard of text.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space", 2020.
"""

from collections.abc import Iterator

import numpy as np

from linkrank.llm.batches import lengths_to_offsets, is_run_start
from linkrank.llm.suffixes import build_suffix_array

# Sentinel symbols that terminate the text and each string in it. Byte values are offset by FIRST_BYTE.
TERMINATOR, SEPARATOR, FIRST_BYTE = 0, 1, 2


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT) of strings, sampled at run boundaries.

    The suffix array is discarded after construction. The index stores one bit per row to mark run
    starts and three integers per run, so more repetitive input gives a smaller index.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, max_match_length: int):
        text = np.insert(data.astype(np.uint16) + FIRST_BYTE, offsets[1:], SEPARATOR)
        text[-1] = TERMINATOR
        suffix_array, rank = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_start_mask = is_run_start(bwt)
        run_starts = np.flatnonzero(run_start_mask)
        run_lengths = np.diff(run_starts, append=len(text))
        first_samples = suffix_array[run_starts]
        last_samples = suffix_array[run_starts + run_lengths - 1]

        self.runs = len(run_starts)
        self._bits = np.packbits(
            np.pad(run_start_mask, (0, -len(run_start_mask) % 64)), bitorder="little"
        ).view("<i8")
        self._run_before = (
            lengths_to_offsets(np.bitwise_count(self._bits.view(np.uint64))) - 1
        )

        # LF mapping keeps each run contiguous and places it right after the previous run in symbol order.
        by_symbol = np.argsort(bwt[run_starts], kind="stable")
        self._shift, self._above = np.empty((2, self.runs), np.int64)
        self._shift[by_symbol] = (
            lengths_to_offsets(run_lengths[by_symbol])[:-1] - run_starts[by_symbol]
        )
        self._above[by_symbol] = (np.roll(last_samples[by_symbol], 1) - 1) % len(text)
        self._match = _common_prefix_lengths(
            text, first_samples - 1, self._above, max_match_length
        )

        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self._sizes = np.diff(offsets)[longest_first]
        self._ends = offsets[1:][longest_first] + longest_first
        self._end_rows = rank[self._ends]
        self._above_ends = suffix_array[self._end_rows - 1]

    def matching_statistics(
        self,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all strings backwards through the index in lockstep, one symbol per step.

        Each step yields the step number and, for every active string: its text position, its BWT row, the
        position of the previous row's suffix, and their longest common prefix (LCP) length. Within a run
        the LCP grows by one; it is looked up from the samples only at run starts. Positions include one
        separator after each string, and lengths are exact up to ``max_match_length``.
        """
        position = self._ends
        row = self._end_rows
        predecessor = self._above_ends
        lcp = np.zeros(len(row), np.int64)
        steps = np.arange(1, self._sizes[0] + 1)
        for step, num_active in zip(
            steps.tolist(), np.searchsorted(-self._sizes, -steps, "right").tolist()
        ):
            row = row[:num_active]
            word_index = row >> 6
            prefix_bits = self._bits[word_index] << (~row & 63)
            run = self._run_before[word_index] + np.bitwise_count(
                prefix_bits.view(np.uint64)
            )
            starts_run = prefix_bits < 0
            predecessor = np.where(
                starts_run, self._above[run], predecessor[:num_active] - 1
            )
            lcp = np.where(starts_run, self._match[run], lcp[:num_active] + 1)
            position = position[:num_active] - 1
            row = row + self._shift[run]
            yield step, position, row, predecessor, lcp


def mark_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a per-byte mask of the positions where a window of ``window_size`` bytes first occurs.

    Identical windows occupy consecutive index rows that share a prefix of at least ``window_size``. All
    but the earliest window in such a block are duplicates. Windows never cross string boundaries.
    """
    is_first = np.zeros(len(data) + len(offsets) - 1, bool)
    matches = [np.empty((3, 0), np.int64)]
    for step, position, row, predecessor, lcp in RunLengthIndex(
        data, offsets, window_size
    ).matching_statistics():
        if step >= window_size:
            is_first[position] = True
            matches.append(
                np.compress(lcp >= window_size, [row, position, predecessor], axis=1)
            )
    matches = np.concatenate(matches, axis=1)
    row, position, predecessor = matches.take(np.argsort(matches[0]), axis=1)
    block_starts = np.flatnonzero(is_run_start(row - np.arange(len(row))))
    is_first[position] = is_first[predecessor] = False
    is_first[
        np.minimum(
            np.minimum.reduceat(position, block_starts), predecessor[block_starts]
        )
    ] = True
    return np.delete(is_first, offsets[1:] + np.arange(len(offsets) - 1))


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix length of each pair of distinct suffixes, capped at ``max_length``."""
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for length in range(1, max_length + 1):
        matching = np.flatnonzero(text[left] == text[right])
        active_pairs = active_pairs[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lcp[active_pairs] = length
    return lcp
