"""An Aho-Corasick automaton over integer symbols, stored in flat arrays at 16 bytes per state.

See Aho and Corasick, "Efficient string matching: an aid to bibliographic search" (1975).
"""

import numpy as np

# Sentinel for any symbol not in a pattern. It resets the automaton to the root, so it also separates texts.
UNKNOWN = -1
_LANE_LENGTH = 128


class AhoCorasickAutomaton:
    """A trie of the patterns `symbols[start : start + length]`, with failure and output links.

    States are numbered breadth-first from the root, 0. Each is stored as its incoming edge, with the parent state and
    symbol packed into one integer. The edge keys are sorted, so transitions are looked up by binary search.

    Attributes:
        finals: The final state of each pattern. Identical patterns share a final state.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        max_states = int(lengths.sum()) + 1
        self._edges = np.zeros(max_states, np.int64)
        self._failure = np.zeros(max_states, np.int32)
        self._output = np.zeros(max_states, np.int32)
        self._from_root = np.zeros(symbols.max(initial=0) + 2, np.int32)
        self._level_ends = [1]
        self.finals = np.zeros(len(starts), np.int32)
        for depth in range(lengths.max(initial=0)):
            active_patterns = np.flatnonzero(lengths > depth)
            edges = _edge_key(
                self.finals[active_patterns], symbols[starts[active_patterns] + depth]
            )
            self.finals[active_patterns] = self._add_level(
                edges, is_last=lengths[active_patterns] == depth + 1
            )

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions of all matches and the final state of the longest match at each.

        The input is split into lanes that are scanned in lockstep. A state depends on at most as many symbols as
        the longest pattern has, so each lane overlaps the previous one by that length.
        """
        overlap = len(self._level_ends) - 1
        num_lanes = -(-len(symbols) // _LANE_LENGTH)
        padded = np.full(overlap + num_lanes * _LANE_LENGTH, UNKNOWN, np.int32)
        padded[overlap : overlap + len(symbols)] = symbols
        states = np.zeros(num_lanes, np.int32)
        state_history = np.empty((overlap + _LANE_LENGTH, num_lanes), np.int32)
        for step in range(overlap + _LANE_LENGTH):
            state_history[step] = states = self._advance(
                states, padded[step::_LANE_LENGTH][:num_lanes]
            )
        output_states = self._output[state_history[overlap:].T.ravel()]
        positions = np.flatnonzero(output_states)
        return positions, output_states[positions]

    def length_of(self, final_states: np.ndarray) -> np.ndarray:
        """Return the length of the pattern that ends in each state."""
        return np.searchsorted(self._level_ends, final_states, side="right")

    def next_shorter(self, final_states: np.ndarray) -> np.ndarray:
        """Return the final state of the longest pattern that is a proper suffix of each given one, or 0 if none is."""
        return self._output[self._failure[final_states]]

    def _add_level(self, edges: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Create a state for each distinct edge, and return the target state of every input edge."""
        unique_edges, inverse = np.unique(edges, return_inverse=True)
        states = self._level_ends[-1] + np.arange(len(unique_edges))
        parents = unique_edges >> 32
        symbols = unique_edges & 0xFFFFFFFF
        self._edges[states] = unique_edges
        self._failure[states] = self._advance(self._failure[parents], symbols)
        self._from_root[symbols[parents == 0]] = states[parents == 0]
        self._output[states] = self._output[self._failure[states]]
        self._output[states[inverse[is_last]]] = states[inverse[is_last]]
        self._level_ends.append(self._level_ends[-1] + len(unique_edges))
        return states[inverse]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        edges = self._edges[: self._level_ends[-1]]
        next_states = self._from_root[symbols]
        pending = np.flatnonzero((states > 0) & (symbols != UNKNOWN))
        states = states[pending]
        while len(pending):
            lookup_keys = _edge_key(states, symbols[pending])
            targets = np.searchsorted(edges, lookup_keys, side="right") - 1
            has_edge = edges[targets] == lookup_keys
            next_states[pending[has_edge]] = targets[has_edge]
            states = np.where(has_edge, 0, self._failure[states])
            pending = pending[states > 0]
            states = states[states > 0]
        return next_states


def _edge_key(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | symbols
