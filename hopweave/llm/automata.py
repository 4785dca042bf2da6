"""Deterministic finite automata with vectorised transitions over many inputs."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

_SYMBOL_BITS = 21
_NO_SYMBOL = (1 << _SYMBOL_BITS) - 1


class Transitions(NamedTuple):
    """A sparse transition table compressed by row displacement (Tarjan and Yao, 1979).

    A state's id is its row offset, so a transition takes one array lookup regardless of alphabet size.
    """

    slots: np.ndarray

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the states with a transition on their symbol, and the next states (valid where true)."""
        entries = self.slots.take(states + symbols)
        return entries & _NO_SYMBOL == symbols, entries >> _SYMBOL_BITS

    def run(
        self, state: int, symbols: np.ndarray, fallback_states: np.ndarray
    ) -> tuple[int, int]:
        """Return one input's final state and transition count. On a miss, move to `fallback_states[symbol]`."""
        slots = self.slots.data
        state = int(state)
        transition_count = 0
        for symbol, fallback in zip(
            symbols.tolist(), fallback_states.take(symbols).tolist(), strict=True
        ):
            entry = slots[state + symbol]
            if entry & _NO_SYMBOL == symbol:
                state = entry >> _SYMBOL_BITS
                transition_count = transition_count + 1
            else:
                state = fallback
        return state, transition_count


def pack_transitions(
    edges: Sequence[Mapping[int, int]], alphabet_size: int
) -> tuple[Transitions, np.ndarray]:
    """Pack `edges[state][symbol]` and return the table with each state's new id. State 0 keeps its id."""
    state_ids, offset, occupied = [], 0, 0
    for row in edges:
        row_mask = sum(1 << symbol for symbol in row)
        while occupied & row_mask:
            offset, occupied = offset + 1, occupied >> 1
        state_ids.append(offset)
        offset = offset + 1
        occupied = (occupied | row_mask) >> 1
    slots = np.full(offset + alphabet_size, _NO_SYMBOL, np.int64)
    for state_id, row in zip(state_ids, edges, strict=True):
        for symbol, target in row.items():
            slots[state_id + symbol] = state_ids[target] << _SYMBOL_BITS | symbol
    return Transitions(slots), np.array(state_ids)


def suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Return the edges of the minimal suffix automaton, whose paths from state 0 are the substrings of `symbols`.

    It is built in linear time and has at most two states and three edges per symbol (Blumer et al., 1985).
    """
    edges: list[dict[int, int]] = [{}]
    max_lengths, suffix_links, last = [0], [-1], 0

    def add_state(row: dict[int, int], length: int, suffix_link: int) -> int:
        edges.append(row)
        max_lengths.append(length)
        suffix_links.append(suffix_link)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, max_lengths[last] + 1, 0)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(edges[target]), max_lengths[state] + 1, suffix_links[target]
        )
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_links[state]
    return edges
