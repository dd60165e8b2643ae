"""Compute sets of word n-grams (shingles) as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import (
    build_byte_table,
    chunk_slices,
    byte_mask,
    concat_text_bytes,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
    spread,
    find_true_runs,
)

_WHITE_SPACE = build_byte_table(b" \t\n\v\f\r")
_CHUNK_BYTES = 2**19


def hash_shingles(
    texts: pa.Array, words: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, distinct shingle count per text, and shingle hashes for each chunk of `texts`.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than `words` words
    produces one shingle; null and blank texts produce none. Each text's hashes are sorted in ascending order.
    """
    for row_slice in chunk_slices(texts, _CHUNK_BYTES):
        data, offsets = concat_text_bytes(texts[row_slice])
        starts, ends = find_true_runs(~byte_mask(data, _WHITE_SPACE))
        word_counts = np.diff(np.searchsorted(starts, offsets))
        yield row_slice, *_hash_distinct_shingles(
            _hash_words(data.lower(), starts, ends), word_counts, words
        )


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each mixed with its distance from the word's end."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    word_idx, block_idx = spread((ends - starts + 7) // 8)
    byte_offsets = starts[word_idx] + 8 * block_idx
    remaining = ends[word_idx] - byte_offsets
    blocks = uint64_view[byte_offsets] << (8 * np.maximum(8 - remaining, 0)).view(
        np.uint64
    )
    return np.add.reduceat(
        splitmix64(blocks ^ splitmix64(remaining)), np.flatnonzero(block_idx == 0)
    )


def _hash_distinct_shingles(
    hashes: np.ndarray, word_counts: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    # Zero-pad each text so that windows never cross into the next one and a short text still fills one window.
    padded = np.zeros(len(hashes) + words * len(word_counts), np.uint64)
    padded[
        np.arange(len(hashes))
        + words * np.repeat(np.arange(len(word_counts)), word_counts)
    ] = hashes
    window_hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for position, multiplier in enumerate(splitmix64(np.arange(words)) | 1):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier

    window_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    text_idx, position = spread(window_counts)
    shingles = window_hashes[
        lengths_to_offsets(word_counts + words)[text_idx] + position
    ].view(np.int64)
    for start, end in pairwise(lengths_to_offsets(window_counts).tolist()):
        shingles[start:end].sort()
    distinct = find_run_starts(text_idx, shingles)
    return (
        np.bincount(text_idx[distinct], minlength=len(word_counts)),
        shingles[distinct],
    )
