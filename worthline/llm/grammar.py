"""Probabilistic automata learned from examples by merging prefix-tree states (ALERGIA; Carrasco and Oncina 1994)."""

import math
from collections import Counter
from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

_END_SYMBOL = ""


class Automaton(NamedTuple):
    """Per-state map from each symbol, including the end symbol, to (next state, log probability). Starts in state 0."""

    steps: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, symbols: str) -> float:
        """Return the natural log of the probability of generating exactly this string."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, log_probability = self.steps[state][symbol]
            total += log_probability
        return total + self.steps[state][_END_SYMBOL][1]


class _State:
    """Prefix-tree node holding next-symbol counts (including the end symbol) and child states.

    Children are built lazily, so a long example does not allocate a state for every symbol.
    """

    def __init__(self, examples: list[tuple[str, int]], depth: int = 0):
        self.counts: Counter[str] = Counter()
        self._depth, self._following = depth, {}
        for symbols, count in examples:
            symbol = symbols[depth : depth + 1]
            self.counts[symbol] += count
            if symbol != _END_SYMBOL:
                self._following.setdefault(symbol, []).append((symbols, count))

    @cached_property
    def children(self) -> dict[str, "_State"]:
        return {
            symbol: _State(examples, self._depth + 1)
            for symbol, examples in self._following.items()
        }


def infer_automaton(
    examples: Mapping[str, int], alphabet: str, significance: float = 0.01
) -> Automaton:
    """Learn an automaton from strings and their frequencies using red-blue state merging.

    Prefix-tree states are visited most frequent first. Each is merged into the first red (finalized) state whose
    suffix distribution matches its own within the Hoeffding bound, or else promoted to red. Every string over the
    alphabet has non-zero probability, and with no examples all symbols are equally likely.
    """
    red_states = {_State(sorted(examples.items())): 0}
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (src, symbol)
        for src in red_states
        for symbol, dst in src.children.items()
        if dst not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        blue_state = parent.children[symbol]
        merge_target = next(
            (
                state
                for state in red_states
                if _are_compatible(state, blue_state, tolerance)
            ),
            None,
        )
        if merge_target is None:
            red_states[blue_state] = len(red_states)
        else:
            parent.children[symbol] = merge_target
            _merge_subtree(merge_target, blue_state)
    return Automaton(
        [
            _smoothed_transitions(state, red_states, [*alphabet, _END_SYMBOL])
            for state in red_states
        ]
    )


def _are_compatible(red_state: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(red_state, subtree)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = tolerance * (n_left**-0.5 + n_right**-0.5)
        if any(
            abs(left.counts[s] / n_left - right.counts[s] / n_right) > bound
            for s in {*left.counts, *right.counts}
        ):
            return False
        if n_right > tolerance**2:
            stack += [
                (left.children[s], child)
                for s, child in right.children.items()
                if s in left.children
            ]
    return True


def _merge_subtree(red_state: _State, subtree: _State) -> None:
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
        source.children.clear()


def _smoothed_transitions(
    state: _State, state_ids: dict[_State, int], symbols: list[str]
) -> dict[str, tuple[int, float]]:
    """Return a state's transitions, smoothed with one pseudocount split across all symbols. Unseen symbols self-loop."""
    total = state.counts.total() + 1
    pseudocount = 1 / len(symbols)
    return {
        symbol: (
            state_ids[state.children.get(symbol, state)],
            math.log((state.counts[symbol] + pseudocount) / total),
        )
        for symbol in symbols
    }
