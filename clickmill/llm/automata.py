"""Probabilistic automata over ASCII strings, inferred from examples by state merging.

The method is ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a
State Merging Method", 1994). Transitions are labelled with character classes, so random strings of
the same format follow the same paths. Each state also counts individual characters, which lets the
automaton learn fixed prefixes.
"""

import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from math import log, sqrt

import numpy as np

END, SYMBOLS = 0, 128

# Characters that formats use interchangeably. Any other character is a class of its own.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_SYMBOL_TO_CLASS = [
    next(
        (ord(members[0]) for members in _CHAR_CLASSES if chr(symbol) in members), symbol
    )
    for symbol in range(SYMBOLS)
]
# Smoothing pseudocounts, spread over all symbols of a state and over the members of a class.
_STATE_PRIOR, _CLASS_PRIOR = 0.1, 2.0


@dataclass(frozen=True)
class Automaton:
    """Emission log-probabilities and successor states, indexed by state and symbol."""

    log_chances: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, value: bytes) -> float:
        state, total = 0, 0.0
        for symbol in value:
            total += self.log_chances[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_chances[state][END]


def build_bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build an automaton whose state is the previous symbol, from ``END``-padded bigram counts.

    Sparse counts are smoothed towards the character class counts to avoid memorising any string.
    """
    same_class = np.equal.outer(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)
    class_counts = (same_class @ counts @ same_class + _STATE_PRIOR) / same_class.sum(
        axis=0
    )
    smoothed = counts + SYMBOLS * class_counts / class_counts.sum(axis=1, keepdims=True)
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return Automaton(log_probs.tolist(), [list(range(SYMBOLS))] * SYMBOLS)


@dataclass(eq=False, slots=True)
class _State:
    symbols: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)

    def class_counts(self) -> Counter:
        counts = Counter()
        for symbol, count in self.symbols.items():
            counts[_SYMBOL_TO_CLASS[symbol]] += count
        return counts


def infer_automaton(examples: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Build the prefix tree of ``examples`` and merge each state into the first compatible one."""
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.symbols[symbol] += 1
            state = state.children.setdefault(_SYMBOL_TO_CLASS[symbol], _State())
        state.symbols[END] += 1

    state_ids = {root: 0}
    tolerance = sqrt(log(2 / significance) / 2)
    while frontier := [
        (parent, label, child)
        for parent in state_ids
        for label, child in parent.children.items()
        if child not in state_ids
    ]:
        parent, label, state = max(frontier, key=lambda edge: edge[2].symbols.total())
        merge_target = next(
            (
                other
                for other in state_ids
                if _are_states_compatible(other, state, tolerance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.children[label] = merge_target
            _fold(merge_target, state)
    return _build_smoothed_automaton(state_ids)


def _are_states_compatible(
    merge_target: _State, state: _State, tolerance: float
) -> bool:
    """Check that two states and their corresponding successors agree within the Hoeffding bound."""
    pending = [(merge_target, state)]
    while pending:
        first, second = pending.pop()
        counts = first.class_counts()
        other_counts = second.class_counts()
        total = counts.total()
        other_total = other_counts.total()
        bound = tolerance * (total**-0.5 + other_total**-0.5)
        for label in counts | other_counts:
            if abs(counts[label] / total - other_counts[label] / other_total) > bound:
                return False
        common_labels = first.children.keys() & second.children.keys()
        pending += [
            (first.children[label], second.children[label]) for label in common_labels
        ]
    return True


def _fold(merge_target: _State, state: _State) -> None:
    """Merge the subtree rooted at ``state`` into the automaton, starting at ``merge_target``."""
    pending = [(merge_target, state)]
    while pending:
        target, source = pending.pop()
        target.symbols.update(source.symbols)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                pending.append((target.children[label], child))


def _build_smoothed_automaton(state_ids: dict[_State, int]) -> Automaton:
    """Build an automaton from smoothed counts. Unseen transitions become self-loops."""
    classes = np.array(_SYMBOL_TO_CLASS)
    class_sizes = np.bincount(classes)[classes]
    log_probs = []
    successors = []
    for state in state_ids:
        counts = np.array([state.symbols[symbol] for symbol in range(SYMBOLS)])
        class_counts = np.bincount(classes, counts)[classes]
        within_class_probs = (counts + _CLASS_PRIOR / class_sizes) / (
            class_counts + _CLASS_PRIOR
        )
        smoothed = class_counts * within_class_probs + _STATE_PRIOR / SYMBOLS
        log_probs.append(np.log(smoothed / smoothed.sum()).tolist())
        successors.append(
            [state_ids[state.children.get(label, state)] for label in _SYMBOL_TO_CLASS]
        )
    return Automaton(log_probs, successors)
