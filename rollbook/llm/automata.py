"""Probabilistic automata for credential formats, inferred from examples.

Implements ALERGIA, from Carrasco and Oncina, "Learning stochastic regular grammars by means of a
state merging method" (1994). The examples form a prefix tree over character classes, and two states
are merged unless a Hoeffding test shows that their suffix distributions differ. Each state also
tracks per-character counts, so fixed prefixes can still be recognized.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np

# Character classes used in credentials. Hexadecimal letters have their own classes.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "+/",
    "_",
    "-",
    ".",
)
ALPHABET = "".join(CHAR_CLASSES)
END = len(ALPHABET)

# Maps each byte to its index in the alphabet, or to END if it is not in the alphabet.
BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) % (END + 1) for byte in range(256))

_MAX_VECTORIZED_STEPS = 256
_CLASS_SIZES = np.array([*map(len, CHAR_CLASSES), 1])
_SYMBOL_TO_CLASS = np.repeat(np.arange(len(_CLASS_SIZES)), _CLASS_SIZES)


@dataclass(frozen=True)
class Automaton:
    """Log probability and transition tables, indexed by state and symbol.

    State 0 is the initial state. The last state is a sink for unseen character classes.
    """

    log_probability: np.ndarray
    next_state: np.ndarray

    def log_likelihood(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each range of symbols, scored as a complete string."""
        order = np.argsort(starts - ends)
        sorted_starts = starts[order]
        lengths = (ends - starts)[order]
        states = np.zeros(len(order), np.int64)
        scores = np.zeros(len(order))
        *active_counts, num_long = np.searchsorted(
            -lengths, -np.arange(_MAX_VECTORIZED_STEPS + 1)
        ).tolist()
        for step, count in enumerate(filter(None, active_counts)):
            flat_indices = (
                states[:count] * (END + 1) + symbols[sorted_starts[:count] + step]
            )
            scores[:count] += self.log_probability.take(flat_indices)
            states[:count] = self.next_state.take(flat_indices)

        # For the few very long strings, a plain loop is faster than vectorized steps.
        transitions = self.next_state.tolist() if num_long else []
        for i in range(num_long):
            suffix = symbols[
                sorted_starts[i] + _MAX_VECTORIZED_STEPS : sorted_starts[i] + lengths[i]
            ]
            path = accumulate(
                suffix.tobytes(),
                lambda state, symbol: transitions[state][symbol],
                initial=states[i],
            )
            *prev_states, states[i] = path
            scores[i] += self.log_probability[prev_states, suffix].sum()
        return (scores + self.log_probability[states, END])[np.argsort(order)]


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(default_factory=lambda: np.zeros(END + 1, np.int32))
    children: dict[int, _State] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Fit an automaton to strings over ``ALPHABET``. Lower ``significance`` merges more states."""
    states = [_build_prefix_tree(examples)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, char_class, child)
        for parent in states
        for char_class, child in sorted(parent.children.items())
        if child not in states
    ]:
        parent, char_class, child = max(frontier, key=lambda edge: edge[2].counts.sum())
        merge_target = next(
            (state for state in states if _is_compatible(state, child, tolerance)), None
        )
        if merge_target is None:
            states.append(child)
        else:
            parent.children[char_class] = merge_target
            _merge_subtree(merge_target, child)
    return _build_automaton(states)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.encode().translate(BYTE_TO_SYMBOL):
            state.counts[symbol] += 1
            char_class = int(_SYMBOL_TO_CLASS[symbol])
            if char_class not in state.children:
                state.children[char_class] = _State()
            state = state.children[char_class]
        state.counts[END] += 1
    return root


def _is_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    """Check if two states and their corresponding descendants pass the Hoeffding test.

    They are compatible if no symbol or character class frequency differs significantly.
    """
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        left_visits = left.counts.sum()
        right_visits = right.counts.sum()
        if right_visits <= tolerance**2:
            continue
        freq_diff = left.counts / left_visits - right.counts / right_visits
        max_diff = max(
            np.abs(freq_diff).max(),
            np.abs(np.bincount(_SYMBOL_TO_CLASS, freq_diff)).max(),
        )
        if max_diff > tolerance * (left_visits**-0.5 + right_visits**-0.5):
            return False
        shared_classes = left.children.keys() & right.children.keys()
        stack += [
            (left.children[char_class], right.children[char_class])
            for char_class in shared_classes
        ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    """Merge a subtree into ``state``, adding counts on matching paths and attaching new branches."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts += source.counts
        for char_class, child in source.children.items():
            if target.children.setdefault(char_class, child) is not child:
                stack.append((target.children[char_class], child))


def _build_automaton(states: list[_State]) -> Automaton:
    """Convert counts to probabilities, with Witten-Bell smoothing towards overall class frequencies."""
    counts = np.array([*(state.counts for state in states), np.zeros(END + 1)])
    class_counts = np.bincount(_SYMBOL_TO_CLASS, counts.sum(axis=0)) + 1 / len(
        _CLASS_SIZES
    )
    backoff_probs = (class_counts / class_counts.sum() / _CLASS_SIZES)[_SYMBOL_TO_CLASS]
    smoothed = (
        counts
        + np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1) * backoff_probs
    )

    next_state = np.full((len(counts), len(_CLASS_SIZES)), len(states))
    for state_index, state in enumerate(states):
        for char_class, child in state.children.items():
            next_state[state_index, char_class] = states.index(child)
    log_probability = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return Automaton(log_probability, next_state.take(_SYMBOL_TO_CLASS, axis=1))
