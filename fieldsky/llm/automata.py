"""Probabilistic automata inferred from example strings by state merging (ALERGIA, Carrasco and Oncina 1994).

Edges are labelled with character classes, which keeps the prefix tree of random tokens dense enough for
statistical tests. States also count individual characters, to distinguish a fixed prefix from a random body.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

_END_SYMBOL = ""
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_PSEUDO_COUNT = 0.5


def _get_char_class(symbol: str) -> str:
    """Return the characters in a symbol's class. Punctuation and the end symbol form singleton classes."""
    return _CLASS_BY_CHAR.get(symbol, symbol)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton. ``states[s][char]`` is ``(log_prob, next_state)``; the empty string ends a token."""

    states: Sequence[dict[str, tuple[float, int]]]

    def log_likelihood(self, token: str) -> float:
        """Return the log probability of generating the token, or ``-inf`` if the automaton cannot generate it."""
        state, total = 0, 0.0
        for symbol in (*token, _END_SYMBOL):
            if symbol not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    symbols: Counter = field(default_factory=Counter)
    classes: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)

    @property
    def visits(self) -> int:
        return self.classes.total()


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, _END_SYMBOL):
            state.symbols[symbol] += 1
            state.classes[_get_char_class(symbol)] += 1
            if symbol != _END_SYMBOL:
                state = state.children.setdefault(_get_char_class(symbol), _State())
    return root


def _state_distance(left: _State, right: _State) -> float:
    """Return the largest difference in the relative frequency of any symbol or class between two states."""
    n_left, n_right = left.visits, right.visits
    pairs = ((left.symbols, right.symbols), (left.classes, right.classes))
    return max(
        abs(a[key] / n_left - b[key] / n_right)
        for a, b in pairs
        for key in a.keys() | b.keys()
    )


def _are_states_compatible(
    target: _State, subtree: _State, significance: float
) -> bool:
    """Check that the two states, and all their corresponding successors, agree within the Hoeffding bound."""
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        bound = math.sqrt(math.log(2 / significance) / 2) * (
            left.visits**-0.5 + right.visits**-0.5
        )
        if bound < 1 and _state_distance(left, right) > bound:
            return False
        stack += [
            (left.children[label], child)
            for label, child in right.children.items()
            if label in left.children
        ]
    return True


def _merge_states(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        dest, source = stack.pop()
        dest.symbols.update(source.symbols)
        dest.classes.update(source.classes)
        for label, child in source.children.items():
            if dest.children.setdefault(label, child) is not child:
                stack.append((dest.children[label], child))


def _compute_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    """Compute a state's transitions, smoothed so that every character of an observed class can occur."""
    transitions = {}
    for char_class, count in state.classes.items():
        class_log_prob = math.log(count / state.visits)
        if char_class == _END_SYMBOL:
            transitions[_END_SYMBOL] = (class_log_prob, 0)
        for symbol in char_class:
            prob_in_class = (state.symbols[symbol] + _PSEUDO_COUNT) / (
                count + _PSEUDO_COUNT * len(char_class)
            )
            transitions[symbol] = (
                class_log_prob + math.log(prob_in_class),
                states.index(state.children[char_class]),
            )
    return transitions


def infer_automaton(examples: Sequence[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton by merging states in the prefix tree of the examples.

    Each step merges the most visited frontier state into the nearest compatible state, or promotes it if none exists.
    """
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (parent, label, child)
        for parent in states
        for label, child in parent.children.items()
        if child not in states
    ]:
        parent, label, child = max(frontier, key=lambda edge: edge[2].visits)
        by_distance = sorted(states, key=lambda state: _state_distance(state, child))
        target = next(
            (
                state
                for state in by_distance
                if _are_states_compatible(state, child, significance)
            ),
            None,
        )
        if target is None:
            states.append(child)
        else:
            parent.children[label] = target
            _merge_states(target, child)
    return Automaton([_compute_transitions(state, states) for state in states])
