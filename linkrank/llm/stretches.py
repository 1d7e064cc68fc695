"""Executor-side Arrow functions for substring deduplication.

A *window* is ``min_length`` consecutive bytes, identified by its start offset. Its *anchor* (minimizer)
is the minimum hash over a set of its shorter substrings, so equal windows have equal anchors, and
adjacent windows usually share one. A *segment* is the text covered by consecutive windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from linkrank.llm.batches import (
    GOLDEN_GAMMA,
    Batches,
    to_binary_array,
    iter_chunk_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    is_run_start,
    slice_batches,
    rebatch_by_key,
)
from linkrank.llm.run_index import mark_first_occurrences

ORIGIN_SCHEMA = "owner long, version int, start int"
ANCHOR_SCHEMA = f"{ORIGIN_SCHEMA}, windows int, anchor long, sightings int"
SEGMENT_SCHEMA = f"{ORIGIN_SCHEMA}, home long, body binary"
RANGE_SCHEMA = f"{ORIGIN_SCHEMA}, stop int"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"

# Target bytes per hash batch and per index (groups are never split across indexes). Both are
# small so that the arrays stay in the CPU cache.
HASH_BATCH_BYTES = 1 << 16
INDEX_BYTES = 1 << 18
# Maximum windows per segment, which bounds the number of steps needed to stream a shard.
STRETCH_WINDOWS = 512


def list_anchors(
    batches: Batches, min_length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor; ``sightings`` counts the anchor's occurrences."""
    for batch in slice_batches(batches, "body", HASH_BATCH_BYTES):
        rows, starts, window_counts, anchors, occurrences = _find_anchor_runs(
            *flatten_bytes(batch["body"]), min_length, choices
        )
        run_columns = {
            "windows": window_counts.astype(np.int32),
            "anchor": anchors,
            "sightings": occurrences.astype(np.int32),
        }
        yield pa.record_batch(_get_origins(batch, rows, starts) | run_columns)


def cut_suspects(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    """Extract segments for the candidate duplicates in ``suspects``, merging adjacent ones with the same ``home`` key."""
    for batch in slice_batches(batches, "body"):
        candidates, offsets = flatten_lists(batch["suspects"])
        rows = lengths_to_segment_ids(np.diff(offsets))
        starts, window_counts, group_keys = (
            candidates.field(name).to_numpy() for name in ("start", "windows", "home")
        )
        run_starts = np.flatnonzero(
            is_run_start(rows)
            | is_run_start(group_keys)
            | is_run_start(starts - lengths_to_offsets(window_counts)[:-1])
        )
        run_lengths = np.add.reduceat(window_counts, run_starts, dtype=np.int64)
        segment_counts = -(-run_lengths // STRETCH_WINDOWS)
        segment_offsets = (
            expand_ranges(np.zeros_like(segment_counts), segment_counts)
            * STRETCH_WINDOWS
        )
        run_starts = np.repeat(run_starts, segment_counts)
        window_counts = np.minimum(
            np.repeat(run_lengths, segment_counts) - segment_offsets, STRETCH_WINDOWS
        )
        yield _build_segment_batch(
            batch,
            rows[run_starts],
            starts[run_starts] + segment_offsets,
            window_counts + min_length - 1,
            group_keys[run_starts],
        )


def cut_finer(
    batches: Batches, min_length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split segments using anchors with fewer ``choices``, which cover more bytes and so are more selective."""
    for batch in slice_batches(batches, "body", HASH_BATCH_BYTES):
        rows, starts, window_counts, anchors, _ = _find_anchor_runs(
            *flatten_bytes(batch["body"]), min_length, choices
        )
        yield _build_segment_batch(
            batch, rows, starts, window_counts + min_length - 1, anchors
        )


def find_originals(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    """Emit the ranges of first-occurrence windows. Segments must be grouped by ``home`` and in corpus order."""
    for batch in rebatch_by_key(batches, "home"):
        group_offsets = np.append(
            np.flatnonzero(is_run_start(batch["home"].to_numpy())), len(batch)
        )
        for first, last in iter_chunk_bounds(
            np.diff(flatten_bytes(batch["body"])[1][group_offsets]), INDEX_BYTES
        ):
            shard = batch.slice(
                group_offsets[first], group_offsets[last] - group_offsets[first]
            )
            data, offsets = flatten_bytes(shard["body"])
            is_first_occurrence = mark_first_occurrences(data, offsets, min_length)
            starts, stops = (
                np.flatnonzero(np.diff(is_first_occurrence, prepend=False))
                .reshape(-1, 2)
                .T
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            origins = _get_origins(shard, rows, starts - offsets[rows])
            yield pa.record_batch(
                origins | {"stop": (origins["start"] + stops - starts).astype(np.int32)}
            )


def cut_repeats(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    """Remove duplicate windows from each text: those in ``suspects`` but not in ``originals``."""
    for batch in slice_batches(batches, "body"):
        data, offsets = flatten_bytes(batch["body"])
        candidates, candidate_offsets = flatten_lists(batch["suspects"])
        originals, original_offsets = flatten_lists(batch["originals"])
        candidate_starts = candidates.field("start").to_numpy() + np.repeat(
            offsets[:-1], np.diff(candidate_offsets)
        )
        original_bounds = originals.to_numpy() + np.repeat(
            offsets[:-1], np.diff(original_offsets)
        )
        # The original ranges lie within the candidate ranges, so a boundary that occurs twice cancels out.
        bounds = np.concatenate(
            [
                candidate_starts,
                candidate_starts + candidates.field("windows").to_numpy(),
                original_bounds,
            ]
        )
        bounds, counts = np.unique(bounds, return_counts=True)
        starts, stops = (bounds[counts % 2 == 1].reshape(-1, 2) + [0, min_length - 1]).T
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = is_run_start(rows) | (starts > np.roll(stops, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]

        removed_bytes = np.bincount(rows, stops - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removed_bytes,
                "spans": to_list_array(
                    spans, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
                ),
                "kept": to_binary_array(
                    np.delete(data, expand_ranges(starts, stops - starts)),
                    offsets - lengths_to_offsets(removed_bytes),
                ),
            }
        )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, window count, anchor and anchor occurrence count of each run sharing an anchor."""
    hashes = _hash_substrings(data, min_length - choices + 1)
    # Pack the position into the low 32 bits so that ties for the minimum go to the leftmost hash.
    minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    is_boundary = is_run_start(minimizers)
    is_boundary[offsets[offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, rows = starts[starts < ends[rows]], rows[starts < ends[rows]]
    anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)

    run_starts = np.flatnonzero(is_run_start(rows) | is_run_start(anchors))
    occurrences = np.diff(run_starts, append=len(starts))
    rows = rows[run_starts]
    starts = starts[run_starts]
    window_counts = np.minimum(np.diff(starts, append=len(data)), ends[rows] - starts)
    return rows, starts - offsets[rows], window_counts, anchors[run_starts], occurrences


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position. ``length`` must be at least 8."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    chunk_hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashes = chunk_hashes[length - 8 :].copy()
    for shift in range(0, length - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes += chunk_hashes[shift : shift + count]
    return hashes


def _get_origins(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Map offsets within the given rows to their locations in the corpus."""
    owner, version, start = (
        batch[name].to_numpy()[rows] for name in ("owner", "version", "start")
    )
    return {
        "owner": owner,
        "version": version,
        "start": (start + starts).astype(np.int32),
    }


def _build_segment_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    group_keys: np.ndarray,
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["body"])
    bodies = to_binary_array(
        data[expand_ranges(offsets[rows] + starts, sizes)], lengths_to_offsets(sizes)
    )
    return pa.record_batch(
        _get_origins(batch, rows, starts) | {"home": group_keys, "body": bodies}
    )
