"""Utilities for passing named NumPy arrays between tasks, and NumPy versions of the ``draws`` functions."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[str, np.ndarray]

HASH_SEED = np.int64(42)
PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# "head" is the top 16 bits of a double: the sign, the exponent and the leading mantissa bits.
FLOAT64_PARTS_DTYPE = np.dtype([("tail", "V6"), ("head", "<u2")])


class Compressed(dict):
    """Marker type for arrays that ``serialize_arrays`` should compress."""


def serialize_arrays(arrays: Arrays) -> pa.Array:
    """Serialize arrays of arbitrary lengths into a single-row binary column using Arrow IPC."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if isinstance(arrays, Compressed) else None,
        use_threads=False,
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    data = sink.getvalue()
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.array([0, data.size], np.int32)), data]
    )


def unpack(cell: pa.BinaryScalar) -> Arrays:
    """Deserialize a ``serialize_arrays`` value into read-only arrays. Return an empty dict for null."""
    if not cell.is_valid:
        return {}
    batch = pa.ipc.open_stream(
        cell.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def compress_if_sparse(arrays: Arrays) -> Arrays:
    """Mark the arrays as ``Compressed`` if over a third of their values are zeros."""
    nonzero_count, total_count = (
        sum(map(count_fn, arrays.values())) for count_fn in (np.count_nonzero, len)
    )
    return Compressed(arrays) if 3 * nonzero_count < 2 * total_count else arrays


def encode_float_rows(matrix: np.ndarray) -> Arrays:
    """Losslessly encode rows of doubles in a format that compresses well.

    Duplicate rows are stored as references to their first occurrence. The top 16 bits of the values in
    a row tend to be similar, so they are delta-encoded and stored separately from the high-entropy low bits.
    """
    bits = np.ascontiguousarray(matrix, "<f8").view(np.uint64)
    row_hashes = bits @ (hash_keys(np.arange(bits.shape[1])).view(np.uint64) | 1)
    _, first_indices, group_ids = np.unique(
        row_hashes, return_index=True, return_inverse=True
    )
    reference_indices = first_indices[group_ids]
    is_stored = reference_indices == np.arange(len(bits))
    is_stored[~is_stored] = (
        bits[~is_stored] != bits[reference_indices[~is_stored]]
    ).any(axis=1)
    parts = bits[is_stored].view(FLOAT64_PARTS_DTYPE)
    deltas = np.diff(parts["head"], prepend=np.uint16(0)).T.ravel() + 128
    return {
        "fresh": np.packbits(is_stored),
        "twins": narrow((np.cumsum(is_stored) - 1)[reference_indices[~is_stored]]),
        "high": (deltas >> 8).astype(np.uint8),
        "low": deltas.astype(np.uint8),
        "tails": parts["tail"].flatten().view(np.uint8),
    }


def decode_float_rows(arrays: Arrays, width: int) -> np.ndarray:
    """Decode the output of ``encode_float_rows`` into rows of ``width`` doubles."""
    deltas = (arrays["high"].astype(np.uint16) << 8 | arrays["low"]) - 128
    parts = np.empty((len(deltas) // width, width), FLOAT64_PARTS_DTYPE)
    parts["head"] = np.cumsum(deltas.reshape(width, -1), axis=0, dtype=np.uint16).T
    parts["tail"] = arrays["tails"].view("V6").reshape(-1, width)
    is_stored = np.unpackbits(
        arrays["fresh"], count=len(parts) + len(arrays["twins"])
    ).view(bool)
    row_indices = np.cumsum(is_stored) - 1
    row_indices[~is_stored] = arrays["twins"]
    return parts.view("<f8").take(row_indices, axis=0)


def narrow(array: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that holds them."""
    return array.astype(np.min_scalar_type(-1 - int(array.max(initial=0))), copy=False)


def take(arrays: Arrays, index: np.ndarray | slice) -> Arrays:
    return {name: array[index] for name, array in arrays.items()}


def concatenate(parts: Iterable[Arrays]) -> Arrays:
    parts = list(parts)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def split(arrays: Arrays, keys: np.ndarray) -> Iterator[tuple[int, Arrays]]:
    """Partition the arrays by small non-negative integer keys, yielding ``(key, arrays)`` pairs."""
    order = np.argsort(narrow(keys), kind="stable")
    counts = np.bincount(keys)
    end_offsets = np.cumsum(counts)
    for key in np.flatnonzero(counts):
        yield int(key), take(
            arrays, order[end_offsets[key] - counts[key] : end_offsets[key]]
        )


def hash_keys(keys: np.ndarray, previous_hash: np.ndarray = HASH_SEED) -> np.ndarray:
    """Compute xxHash64 of 32-bit or 64-bit keys, matching ``draws.token``. Chain keys via ``previous_hash``."""
    seed = previous_hash.view(np.uint64)
    if keys.itemsize == 8:
        mixed = _rotate_left(keys.view(np.uint64) * PRIMES[1], 31) * PRIMES[0]
        bits = (
            _rotate_left(np.add(seed, PRIMES[4] + np.uint64(8)) ^ mixed, 27) * PRIMES[0]
            + PRIMES[3]
        )
    else:
        mixed = keys.view(np.uint32).astype(np.uint64) * PRIMES[0]
        bits = (
            _rotate_left(np.add(seed, PRIMES[4] + np.uint64(4)) ^ mixed, 23) * PRIMES[1]
            + PRIMES[2]
        )
    for shift, prime in ((33, PRIMES[1]), (29, PRIMES[2])):
        bits ^= bits >> shift
        bits *= prime
    bits ^= bits >> 32
    return bits.view(np.int64)


def uniform_from_hashes(hashes: np.ndarray) -> np.ndarray:
    """Convert key hashes to uniform values in [0, 1), matching ``draws.uniform``."""
    return (hashes.view(np.uint64) >> 11).view(np.int64) * 2.0**-53


def _rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
    return (bits << shift) | (bits >> (64 - shift))
