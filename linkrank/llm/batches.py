"""Array helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Text that a task works on at a time. One longer text is still taken whole.
SLICE_BYTES = 1 << 20
# What a row counts for besides its text, which bounds the rows in a slice of empty texts.
ROW_BYTES = 256

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes."""
    count = max(0, len(hashes) - width + 1)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the number of the piece that holds each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of each run of equal values."""
    return pairwise([*np.flatnonzero(is_run_start(values)).tolist(), len(values)])


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and stop of runs of items that, but for their last one, stay within ``limit``."""
    return runs(lengths_to_offsets(sizes)[:-1] // limit)


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of one column, none of them empty."""
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES, limit
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by a key, in batches that never split the rows of one key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group)])
            pending = []
        pending.append(batch.slice(last_group))
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, end to end, and their offsets. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all strings as numbers, and how many each string has."""
    wide = flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, in order. A word is a run without ASCII white space."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a value given per entry of the vocabulary."""
        return np.bincount(self.owners, values[self.ids], len(self.counts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    pieces, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    encoded = pieces.dictionary_encode()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    owners = lengths_to_segment_ids(np.diff(offsets))[is_word]
    ids = encoded.indices.to_numpy()[is_word].astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, ids, owners, np.bincount(owners, minlength=len(texts))
    )


def in_repeated_window(words: TokenizedTexts, width: int) -> np.ndarray:
    """Whether each word lies in a run of ``width`` words that its text holds more than once."""
    windows = window_hashes(
        mix64(words.owners * len(words.vocabulary) + words.ids), width
    )
    starts = np.flatnonzero(words.owners[: len(windows)] == words.owners[width - 1 :])
    _, kinds, counts = np.unique(
        windows[starts], return_inverse=True, return_counts=True
    )
    repeated = starts[counts[kinds] > 1]
    covered = np.zeros(len(words.ids), bool)
    for shift in range(width):
        covered[repeated + shift] = True
    return covered
