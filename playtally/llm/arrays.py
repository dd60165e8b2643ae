"""NumPy helpers for working on the raw bytes of Arrow text columns inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about `chunk_bytes` bytes, to bound memory use. Texts are never split."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    starts = find_run_starts(ends // chunk_bytes)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, newline-terminated texts and their start offsets followed by the total length."""
    newline = pa.scalar(b"\n", pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    lines = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), newline, separator, null_handling="replace"
    )
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def build_byte_table(byte_values: bytes) -> bytes:
    """Build a lookup table for `byte_mask` that matches the given bytes."""
    return bytes(value in byte_values for value in range(256))


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that match a table from `build_byte_table`."""
    return np.frombuffer(data.translate(table), np.bool_)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), np.bool_)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and its offset within that segment."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(lengths)[segment_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
