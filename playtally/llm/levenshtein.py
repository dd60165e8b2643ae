"""Fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with the lexicon's trie.

After d letters of a term, an automaton that allows k edits must be within k positions of its word's d-th letter.
Its states are stored as a bitmask over that band, so words and terms can have any length.

Automata start at the root, where any letter may be an edit, so no branch could be pruned. However, one half of a term
contains at most half of the edits. Terms are therefore traversed from both ends, each time with a lower edit limit in
the first half. See Mihov and Schulz, "Fast approximate search in large dictionaries" (2004).
"""

from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, spread

MAX_EDITS = 2
NO_MATCH = MAX_EDITS + 1
# Minimum term lengths for allowing one and two edits. Shorter terms would produce too many false positives.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
# Number of (word, node) pairs advanced per batch.
_PAIRS_PER_BATCH = 2**13


def forgiven_edits(term: str) -> int:
    """Return the maximum edit distance at which a word still matches `term`."""
    return sum(len(term) >= length for length in _EDIT_LENGTH_THRESHOLDS)


class FuzzyLexicon:
    """A lexicon stored as one trie per edit limit and traversal direction."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._tries = []
        for max_edits, group in groupby(
            sorted(set(terms) - {""}, key=len), forgiven_edits
        ):
            group_terms = list(group)
            self._tries += [
                _Trie(group_terms, max_edits, direction)
                for direction in (1, -1)[: max_edits + 1]
            ]

    def distances(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's edit distance to the nearest term within that term's edit limit, or `NO_MATCH`.

        An edit is a deletion, insertion, substitution or adjacent transposition, anywhere in the word. The automata
        of all words traverse a trie together, and each prunes a branch as soon as it has no active state there.
        """
        # Pad the buffer, since a band may extend past its word. No state is accepted there.
        padding = "\0" * 2 * MAX_EDITS
        code_points = np.frombuffer(
            "".join((padding, *words, padding)).encode("utf-32-le"), np.uint32
        )
        offsets = len(padding) + lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        min_distances = np.full(len(words), NO_MATCH)
        for trie in self._tries:
            trie.intersect(code_points, offsets, min_distances)
        return min_distances


class _Trie:
    """A trie in breadth-first order. Each node stores its edit limit and the min and max term length in its subtree."""

    def __init__(self, terms: list[str], max_edits: int, direction: int) -> None:
        self._edits = max_edits
        self._direction = direction
        nodes = [(-1, 0, min(map(len, terms)), max(map(len, terms)), 0)]
        paths, depth = [
            (0, term) for term in sorted(term[::direction] for term in terms)
        ], 0
        while paths:
            next_paths = []
            for (parent, letter), group in groupby(
                paths, lambda path: (path[0], path[1][depth])
            ):
                subtree_terms = [term for _, term in group]
                min_length = min(map(len, subtree_terms))
                max_length = max(map(len, subtree_terms))
                next_paths += [
                    (len(nodes), term)
                    for term in subtree_terms
                    if len(term) > depth + 1
                ]
                nodes.append(
                    (
                        parent,
                        ord(letter),
                        min_length,
                        max_length,
                        self._allowance(depth + 1, min_length),
                    )
                )
            paths, depth = next_paths, depth + 1
        parents, self._letter, self._shortest, self._longest, self._allowed = np.array(
            nodes, np.int32
        ).T.copy()
        self._first_child = np.searchsorted(parents, np.arange(len(nodes) + 1))

    def _allowance(self, depth: int, length: int) -> int:
        """Return the edit limit at `depth`.

        The second half starts one letter late, because a transposition across the midpoint counts towards the first.
        """
        if self._direction == 1:
            return self._edits // 2 if depth <= length // 2 else self._edits
        return (self._edits - 1) // 2 if depth < length - length // 2 else self._edits

    def intersect(
        self, code_points: np.ndarray, offsets: np.ndarray, min_distances: np.ndarray
    ) -> None:
        """Update `min_distances` in place with any smaller distances that the words' automata accept.

        Bit j of `states[e]` is set if the current path is within e edits of the word's first `depth + j - k` letters.
        """
        k, lengths = self._edits, np.diff(offsets)
        start_offsets = offsets[:-1] if self._direction == 1 else offsets[1:] - 1
        words = np.flatnonzero(self._may_hold(0, lengths))
        initial_states = np.tile(
            np.array([[2 ** (edits + 1) - 1 << k] for edits in range(k + 1)], np.uint8),
            len(words),
        )
        stack = _split_into_batches(
            0,
            words,
            np.zeros_like(words),
            initial_states,
            np.zeros_like(initial_states),
        )
        while stack:
            depth, words, nodes, states, swaps = stack.pop()
            child_counts = self._first_child[nodes + 1] - self._first_child[nodes]
            nodes = (
                np.repeat(self._first_child[nodes], child_counts)
                + spread(child_counts)[1]
            )
            node_letters = self._letter[nodes]
            match_mask = np.zeros(len(nodes), np.uint8)
            for bit in range(2 * k + 1):
                word_letters = code_points[
                    start_offsets[words] + self._direction * (depth + bit - k)
                ].view(np.int32)
                match_mask |= (
                    np.repeat(word_letters, child_counts) == node_letters
                ).view(np.uint8) << bit
            states, swaps = _advance_states(
                np.repeat(states, child_counts, 1),
                np.repeat(swaps, child_counts, 1),
                match_mask,
            )

            active = np.flatnonzero(
                np.where(
                    self._allowed[nodes] == k, states[k], states[self._allowance(0, 2)]
                )
            )
            words = np.repeat(words, child_counts)
            active = active[self._may_hold(nodes[active], lengths[words[active]])]
            words = words[active]
            nodes = nodes[active]
            states = states[:, active]
            swaps = swaps[:, active]

            terminal = np.flatnonzero(
                (self._shortest[nodes] == depth + 1) & (lengths[words] <= depth + 1 + k)
            )
            accepting = (
                states[:, terminal] >> (lengths[words[terminal]] - depth - 1 + k) & 1
            )
            np.minimum.at(
                min_distances,
                words[terminal],
                np.where(accepting[k], accepting.argmax(axis=0), NO_MATCH),
            )
            stack += _split_into_batches(depth + 1, words, nodes, states, swaps)

    def _may_hold(self, nodes: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        return (self._shortest[nodes] - self._edits <= lengths) & (
            lengths <= self._longest[nodes] + self._edits
        )


def _split_into_batches(depth: int, *columns: np.ndarray) -> list[tuple]:
    starts = range(0, len(columns[0]), _PAIRS_PER_BATCH)
    return [
        (depth, *(column[..., start : start + _PAIRS_PER_BATCH] for column in columns))
        for start in starts
    ]


def _advance_states(
    states: np.ndarray, swaps: np.ndarray, match_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one letter of a term. `match_mask` marks where each word contains that letter.

    A set bit in `swaps[e]` marks a pending transposition: the path's last letter matched one position early, so the
    word's skipped letter must come next.
    """
    next_states = states & match_mask
    for edits in range(1, len(states)):
        deletion = states[edits - 1] >> 1
        substitution = states[edits - 1]
        insertion = next_states[edits - 1] << 1
        next_states[edits] |= (
            deletion | substitution | insertion | swaps[edits - 1] & match_mask << 1
        )
    return next_states, states & match_mask >> 1
