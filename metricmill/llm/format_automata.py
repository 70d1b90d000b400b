"""Probabilistic automata for credential formats, learned with ALERGIA (Carrasco and Oncina, 1994).

The automata operate on *shapes*: tokens with each character replaced by its character class. A
shape captures the format of a secret without revealing its value.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Character classes. In a shape, each class is represented by its first member.
CLASSES = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(CLASSES)

_TO_SHAPE = str.maketrans(
    ALPHABET, "".join(members[0] * len(members) for members in CLASSES)
)
_CLASS_PROBABILITY = {members[0]: len(members) / len(ALPHABET) for members in CLASSES}
_END = ""
# Symbols for free text: the shape symbols, plus a space for any non-token character.
_SYMBOLS = " " + "".join(_CLASS_PROBABILITY)
_SYMBOL_NUMBERS = bytes(
    max(0, _SYMBOLS.find(chr(b).translate(_TO_SHAPE))) for b in range(256)
)


def shape_of(token: str) -> str:
    return token.translate(_TO_SHAPE)


def count_transitions(text: str) -> dict[str, int]:
    """Count symbol-to-symbol transitions in the shapes of a text's tokens."""
    symbol_ids = np.frombuffer(
        f" {text} ".encode().translate(_SYMBOL_NUMBERS), np.uint8
    )
    counts = np.bincount(
        symbol_ids[:-1] * len(_SYMBOLS) + symbol_ids[1:], minlength=len(_SYMBOLS) ** 2
    )
    return dict(
        zip((a + b for a in _SYMBOLS for b in _SYMBOLS), counts.tolist(), strict=True)
    )


class BackgroundModel:
    """Markov chain over ordinary token shapes, fit on summed :func:`count_transitions` output."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        self.steps = {}
        for a in _SYMBOLS:
            smoothed = {b: counts.get(a + b, 0) + 1 for b in _SYMBOLS}
            self.steps |= {
                (a, b): math.log2(n / sum(smoothed.values()))
                for b, n in smoothed.items()
            }

    def log_likelihood(self, shape: str) -> float:
        return sum(self.steps[transition] for transition in pairwise(f" {shape} "))


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions from symbol to (next state, log2 probability). Starts in state 0."""

    moves: Sequence[dict[str, tuple[int, float]]]
    lengths: Mapping[tuple, range]

    def has_examples_like(self, shape: str) -> bool:
        """Return whether the length is in range for examples with the same digit and case mix."""
        return len(shape) in self.lengths.get(_char_class_flags(shape), ())

    def log_likelihood(self, shape: str) -> float:
        """Return the log2 probability of generating exactly this shape."""
        state, total = 0, 0.0
        for symbol in (*shape, _END):
            if symbol not in self.moves[state]:
                return -math.inf
            state, log_prob = self.moves[state][symbol]
            total += log_prob
        return total

    def evidence(self, shape: str) -> float:
        """Return the log-likelihood ratio, in bits, of this format versus random characters."""
        random_log_prob = sum(math.log2(_CLASS_PROBABILITY[symbol]) for symbol in shape)
        # A random token with mean length n has exactly length n with probability about 1 / (e * n).
        return (
            self.log_likelihood(shape)
            - random_log_prob
            + math.log2(math.e * len(shape))
        )


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(shapes: Sequence[str], alpha: float = 0.05) -> Automaton:
    """Build a prefix tree from the shapes and merge statistically compatible states.

    The most frequent frontier state is tested against the red (finalized) states using Hoeffding's
    bound at significance level ``alpha``. It is merged into the closest compatible red state, or
    promoted to red if there is none.
    """
    red_states = [_build_prefix_tree(shapes)]
    hoeffding_factor = math.sqrt(math.log(2 / alpha) / 2)
    while frontier := list(_frontier(red_states)):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.successors[symbol]
        # Never merge into the start state, so later symbols cannot dilute a fixed prefix.
        if compatible := [
            red
            for red in red_states[1:]
            if _are_compatible(red, state, hoeffding_factor)
        ]:
            parent.successors[symbol] = min(
                compatible, key=lambda red: _max_frequency_difference(red, state)
            )
            _merge_states(parent.successors[symbol], state)
        else:
            red_states.append(state)

    def build_transitions(state: _State) -> dict[str, tuple[int, float]]:
        return {
            symbol: (
                red_states.index(state.successors.get(symbol, state)),
                math.log2(count / state.counts.total()),
            )
            for symbol, count in state.counts.items()
        }

    lengths: dict[tuple, range] = {}
    for shape in sorted(shapes, key=len):
        min_length = lengths.get(_char_class_flags(shape), [len(shape)])[0]
        lengths[_char_class_flags(shape)] = range(min_length, len(shape) + 1)
    return Automaton([build_transitions(state) for state in red_states], lengths)


def _char_class_flags(shape: str) -> tuple[bool, bool, bool]:
    return "0" in shape, "a" in shape or "g" in shape, "A" in shape or "G" in shape


def _build_prefix_tree(shapes: Sequence[str]) -> _State:
    root = _State()
    for shape in sorted(shapes):
        state = root
        for symbol in shape:
            state.counts[symbol] += 1
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.counts[_END] += 1
    return root


def _frontier(red_states: list[_State]) -> Iterator[tuple[_State, str]]:
    red_set = set(red_states)
    for state in red_states:
        yield from (
            (state, s) for s, child in state.successors.items() if child not in red_set
        )


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest difference in relative frequency of any symbol, including ``_END``."""
    n, m = left.counts.total(), right.counts.total()
    return max(
        abs(left.counts[s] / n - right.counts[s] / m)
        for s in {*left.counts, *right.counts}
    )


def _are_compatible(
    red_state: _State, candidate: _State, hoeffding_factor: float
) -> bool:
    stack = [(red_state, candidate)]
    while stack:
        left, right = stack.pop()
        tolerance = hoeffding_factor * (
            left.counts.total() ** -0.5 + right.counts.total() ** -0.5
        )
        if tolerance >= 1:
            continue
        if _max_frequency_difference(left, right) > tolerance:
            return False
        common_symbols = left.successors.keys() & right.successors.keys()
        stack += [
            (left.successors[symbol], right.successors[symbol])
            for symbol in common_symbols
        ]
    return True


def _merge_states(red_state: _State, candidate: _State) -> None:
    stack = [(red_state, candidate)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], child))
            else:
                target.successors[symbol] = child
