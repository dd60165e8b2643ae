"""Content-defined anchors (minimizers) for finding duplicate substrings without shuffling every position.

The anchor of a text window is the minimum hash over its `reach` fixed-length substrings (k-grams).
Identical windows have the same anchor, and adjacent windows usually do too.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import chunk_slices, concat_text_bytes, spread

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 2**15
_CHUNK_BYTES = 2**20


def anchored_segments(
    batches: Iterable[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split texts (`id`, `data`, `copied`) into segments of at most `reach` consecutive windows sharing an `anchor`.

    `start` and `end` give the byte range of a segment's windows. A segment is `recurring` if it may contain a
    duplicate even though no other segment has the same anchor.
    """
    for batch in batches:
        for rows in chunk_slices(batch["data"], _CHUNK_BYTES):
            data, offsets = concat_text_bytes(batch["data"][rows])
            if len(data) <= length:
                continue
            change_positions, anchors, repeat_positions = _compute_minimizers(
                np.frombuffer(data, np.uint8), length, reach
            )
            text_indices, starts, stops = _split_segments(
                change_positions, offsets, length, reach
            )
            has_repeat = np.searchsorted(repeat_positions, starts) < np.searchsorted(
                repeat_positions, stops - 1
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][rows].take(text_indices),
                    "anchor": anchors[
                        np.searchsorted(change_positions, starts, side="right") - 1
                    ].view(np.int64),
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "end": (stops - 1 + length - offsets[text_indices]).astype(
                        np.int32
                    ),
                    "recurring": has_repeat
                    | batch["copied"][rows].to_numpy(zero_copy_only=False)[
                        text_indices
                    ],
                }
            )


def _compute_minimizers(
    data: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, the new anchors, and the positions where one repeats."""
    gram_length = length - reach + 1
    powers, inverse_powers = (
        np.cumprod(np.full(_WINDOWS_PER_CHUNK + length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    chunk_results = []
    # Chunks fit in the CPU cache and overlap by one window, so no anchor change is missed at a boundary.
    for chunk_start in range(0, len(data) - length, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[gram_length:] - prefix_sums[:-gram_length]
        ) * inverse_powers[: len(prefix_sums) - gram_length]
        minima, width = hashes, 1
        while width < reach:
            step = min(width, reach - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changed = np.concatenate(([chunk_start == 0], minima[1:] != minima[:-1]))
        anchor_repeats = (hashes[: len(minima) - 1] == minima[:-1]) & ~changed[1:]
        chunk_results.append(
            (
                chunk_start + np.flatnonzero(changed),
                minima[changed],
                chunk_start + np.flatnonzero(anchor_repeats),
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*chunk_results))


def _split_segments(
    change_positions: np.ndarray, offsets: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the text index and [start, stop) window range of each segment that lies within a single text."""
    window_stops = np.maximum(offsets[1:] - length, offsets[:-1])
    boundaries = np.sort(np.concatenate((change_positions, offsets, window_stops)))
    starts, stops = boundaries[:-1], boundaries[1:]
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    run_indices, index_in_run = spread(
        (stops - starts + reach - 1) // reach * (starts < window_stops[text_indices])
    )
    starts = starts[run_indices] + reach * index_in_run
    return (
        text_indices[run_indices],
        starts,
        np.minimum(starts + reach, stops[run_indices]),
    )
