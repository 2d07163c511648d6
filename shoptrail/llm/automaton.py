"""An Aho-Corasick automaton over word ids, stored in a few flat arrays.

Using words as symbols and arrays instead of node objects takes about 20 bytes per pattern word, so one automaton
can hold the overlapping n-grams of many benchmarks.
"""

import numpy as np

ROOT = 0

# Reserved symbol that occurs in no pattern. It transitions every state to the root.
SEPARATOR = 0

_SYMBOLS_PER_LANE = 128


class AhoCorasickAutomaton:
    """Multi-pattern matcher for the patterns `symbols[start : start + length]`. Symbols are positive integers.

    States are numbered in breadth-first order, so the edges are sorted and edge `i` leads to state `i + 1`. For each
    state, `depths` holds its prefix length, `fallbacks` its failure link (longest proper suffix), and `matches` its
    longest suffix that is a complete pattern, or the root. `pattern_states` holds each pattern's terminal state.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.pattern_states = np.full(len(starts), ROOT, np.int64)
        levels: list[np.ndarray] = []
        for depth in range(lengths.max(initial=0)):
            active_patterns = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.pattern_states[active_patterns] << 32
                | symbols[starts[active_patterns] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.pattern_states[active_patterns] = (
                1 + sum(map(len, levels)) + edge_indices
            )
            levels.append(edges)
        self.edges = np.concatenate([*levels, [np.iinfo(np.int64).max]])
        self.depths = np.repeat(
            np.arange(len(levels) + 1, dtype=np.int32), [1, *map(len, levels)]
        )
        self.fallbacks, self.matches = np.full((2, len(self.depths)), ROOT, np.int32)
        self.matches[self.pattern_states] = self.pattern_states
        for edges in levels[1:]:
            states = self.edges.searchsorted(edges[0]) + 1 + np.arange(len(edges))
            self.fallbacks[states] = self._step(
                self.fallbacks[edges >> 32], edges & 0xFFFFFFFF
            )
            non_terminal = states[self.matches[states] == ROOT]
            self.matches[non_terminal] = self.matches[self.fallbacks[non_terminal]]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links until an edge matches or the root has none."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(symbols != SEPARATOR)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            edge_indices = self.edges.searchsorted(edge_keys)
            has_edge = self.edges[edge_indices] == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position where a pattern ends, and the terminal state of the longest match ending there.

        A state depends on at most as many symbols as the longest pattern has. The input is therefore split into
        lanes that overlap by that length, and each vectorized step advances all lanes at once.
        """
        overlap = int(self.depths[-1])
        num_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        padded = np.pad(
            symbols,
            (overlap, num_lanes * _SYMBOLS_PER_LANE - len(symbols)),
            constant_values=SEPARATOR,
        )
        states = np.full(num_lanes, ROOT, np.int32)
        step_matches = []
        for step in range(overlap + _SYMBOLS_PER_LANE):
            states = self._step(
                states, padded[step::_SYMBOLS_PER_LANE][:num_lanes].copy()
            )
            step_matches.append(self.matches[states])
        longest_matches = np.stack(step_matches[overlap:]).T.ravel()
        end_positions = np.flatnonzero(longest_matches != ROOT)
        return end_positions, longest_matches[end_positions]

    def shorter_matches(self, states: np.ndarray) -> np.ndarray:
        """Return each state's output link: the longest pattern that is a proper suffix of it, or the root."""
        return self.matches[self.fallbacks[states]]
