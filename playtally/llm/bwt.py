"""Find long repeated substrings in a block of passages using the Burrows-Wheeler transform (BWT)."""

from collections.abc import Sequence

import numpy as np

from playtally.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    spread,
    find_true_runs,
)

# Byte values are offset to reserve two sentinel symbols, so each symbol needs nine bits.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


class SuffixArrayBlock:
    """Suffix and LCP arrays over a block of passages, for finding repeats of any length up to `limit`."""

    def __init__(self, passages: Sequence[bytes], limit: int) -> None:
        self._sizes = np.array([len(passage) + 1 for passage in passages])
        self._offsets = lengths_to_offsets(self._sizes)
        symbols = (
            np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.uint16)
            + _FIRST_BYTE
        )
        symbols[self._offsets[1:] - 1] = _SEPARATOR
        symbols[-1] = _END
        self._suffixes = build_suffix_array(symbols)
        self._common = build_lcp_array(symbols[self._suffixes - 1], limit)

    def repeated_ranges(
        self,
        is_duplicated: np.ndarray,
        length: int,
        owner_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index, start and end of the byte ranges covered by repeated `length`-byte substrings.

        `is_duplicated` flags passages that represent several identical ones. The ranges within a passage are in
        ascending order and may overlap. If `owner_ids` is given, a substring counts as repeated only if it occurs
        under different owners, which is assumed to be true of passages flagged in `is_duplicated`.
        """
        sizes = self._sizes
        offsets = self._offsets
        suffixes = self._suffixes
        matches_prev = self._common >= length
        is_repeated = np.repeat(is_duplicated, sizes)
        if owner_ids is None:
            is_repeated[suffixes[matches_prev[:-1] | matches_prev[1:]]] = True
        else:
            group_starts = np.flatnonzero(~matches_prev[:-1])
            suffix_owners = np.repeat(owner_ids, sizes)[suffixes]
            is_cross_owner = is_repeated[suffixes]
            is_cross_owner[1:] |= matches_prev[1:-1] & (
                suffix_owners[1:] != suffix_owners[:-1]
            )
            is_shared = np.logical_or.reduceat(is_cross_owner, group_starts)
            is_repeated[suffixes] = np.repeat(
                is_shared, np.diff(group_starts, append=len(suffixes))
            )
        is_repeated &= np.arange(len(suffixes)) + length < np.repeat(offsets[1:], sizes)

        starts, stops = find_true_runs(is_repeated)
        passage_idx = np.searchsorted(offsets, starts, side="right") - 1
        return (
            passage_idx,
            starts - offsets[passage_idx],
            stops - 1 + length - offsets[passage_idx],
        )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes.

    `symbols` must end with a zero and contain no other zeros.
    """
    padded = np.concatenate((symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype)))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + len(symbols)]

    ranks = np.empty(len(symbols), np.int32)
    tied = rows = np.arange(len(symbols))
    order, depth = np.argsort(keys), _SYMBOLS_PER_KEY
    while len(tied):
        tied, keys = tied[order], keys[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[tied] = group_starts
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied, rows = tied[unresolved], rows[unresolved]
        keys = group_starts[unresolved] << 32 | ranks[tied + depth]
        # Only tied suffixes are reordered from here on, and the stable sort is fast on nearly sorted keys.
        order = np.argsort(keys, kind="stable")
        depth = 2 * depth
    return _invert_permutation(ranks)


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from the BWT, capped at `limit` and with 0 at both ends.

    Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
    Burrows-Wheeler transform" (2013), stopping after `limit` levels. The suffixes that share a prefix form an
    interval. Level d extends every queued interval backwards by each symbol that precedes it. The extended
    interval is queued only if it ends at an unvisited boundary, whose LCP is then set to d. Boundaries that are
    never visited have an LCP of at least `limit`.
    """
    lf_mapping = _invert_permutation(np.argsort(bwt, kind="stable"))
    run_offsets = np.append(find_run_starts(bwt), len(bwt))
    row_to_run = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    run_symbols = bwt[run_offsets[:-1]]

    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    lows, highs = np.array([0]), np.array([len(bwt)])
    for depth in range(limit):
        if not len(lows):
            break
        # Within an interval, a symbol's first and last runs determine the bounds of the extended interval.
        first_runs = row_to_run[lows]
        intervals, positions = spread(row_to_run[highs - 1] - first_runs + 1)
        runs = first_runs[intervals] + positions
        symbol_order = np.argsort(run_symbols[runs], kind="stable")
        intervals = intervals[symbol_order]
        runs = runs[symbol_order]
        first_idx = find_run_starts(run_symbols[runs], intervals)
        last_idx = np.append(first_idx[1:], len(runs)) - 1

        highs = (
            lf_mapping[
                np.minimum(run_offsets[runs[last_idx] + 1], highs[intervals[last_idx]])
                - 1
            ]
            + 1
        )
        unvisited = np.flatnonzero(lcp[highs] == limit)
        highs = highs[unvisited]
        first_idx = first_idx[unvisited]
        lows = lf_mapping[
            np.maximum(run_offsets[runs[first_idx]], lows[intervals[first_idx]])
        ]
        lcp[highs] = depth
    return lcp


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
