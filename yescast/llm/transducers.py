"""The toxicity grammar: five weighted finite-state transducers over word classes, composed into one.

Each emits one output symbol per input symbol. ``TARGETING`` upweights insults aimed at a person, ``INSULTS`` and
``THREATS`` emit HIT for each match, and ``NEGATION`` and ``REPORTED_SPEECH`` downweight the hits in their
scope. Weights multiply along the cascade, and a clause's score is the sum of its hit weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

import numpy as np

SYMBOLS = OTHER, INSULT, VIOLENCE, TARGET, INTENT, NEGATOR, REPORTING, HIT = range(8)

# Maximum gap of unrelated words that any rule tracks, so longer runs can be truncated to this length.
MAX_GAP = 3

TransitionFunction = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: three tables indexed by (state, input symbol), with start state 0."""

    next_states: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, start: Hashable, transition: TransitionFunction) -> Transducer:
        """Build a transducer by tabulating the arcs (next state, output, weight) of every reachable state."""
        states, arcs = [start], []
        for state in states:
            for symbol in SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                arcs.append((states.index(next_state), output, float(weight)))
        return cls(
            *(
                np.reshape(column, (-1, len(SYMBOLS)))
                for column in zip(*arcs, strict=True)
            )
        )

    def arc(self, state, symbol) -> tuple:
        return (
            self.next_states[state, symbol],
            self.outputs[state, symbol],
            self.weights[state, symbol],
        )

    def compose(self, second: Transducer) -> Transducer:
        """Return a transducer equivalent to applying ``second`` to this transducer's output."""

        def transition(states: tuple, symbol: int) -> tuple:
            first_state, first_output, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = second.arc(states[1], first_output)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of((0, 0), transition)

    def hit_weights(self, symbols: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
        """Return each symbol's arc weight if the arc emits HIT, otherwise 0. Vectorised across clauses."""
        weights = np.zeros(len(symbols))
        states = np.zeros(len(symbols), int)
        for indices in steps:
            states, outputs, arc_weights = self.arc(
                states[: len(indices)], symbols[indices]
            )
            weights[indices] = arc_weights * (outputs == HIT)
        return weights


def build_scope_transducer(
    trigger: int, affected: int, factor: float, n_words: float
) -> Transducer:
    """Build a transducer that weights ``affected`` symbols by ``factor`` within ``n_words`` after a ``trigger``."""

    def transition(words_left: float, symbol: int) -> tuple:
        weight = factor if symbol == affected and words_left else 1
        return (
            n_words if symbol == trigger else max(0, words_left - (symbol != affected)),
            symbol,
            weight,
        )

    return Transducer.of(0, transition)


def _insult_transition(after_insult: bool, symbol: int) -> tuple:
    """Emit HIT for every insult, with a higher weight if it directly follows another insult."""
    return (
        (True, HIT, 1.5 if after_insult else 1)
        if symbol == INSULT
        else (False, symbol, 1)
    )


def _threat_transition(state: tuple[int, int], symbol: int) -> tuple:
    """Emit HIT when the object of a violent verb is a person, with a higher weight after a stated intent."""
    intent_words_left, verb_weight = state
    if symbol == TARGET and verb_weight:
        return (0, 0), HIT, verb_weight
    if symbol == VIOLENCE:
        return (0, 3 if intent_words_left else 1), symbol, 1
    return (
        (MAX_GAP if symbol == INTENT else max(0, intent_words_left - 1), 0),
        symbol,
        1,
    )


TARGETING = build_scope_transducer(TARGET, INSULT, 4, MAX_GAP)
INSULTS = Transducer.of(False, _insult_transition)
THREATS = Transducer.of((0, 0), _threat_transition)
NEGATION = build_scope_transducer(NEGATOR, HIT, 0.02, MAX_GAP)
REPORTED_SPEECH = build_scope_transducer(REPORTING, HIT, 0.05, np.inf)

GRAMMAR = reduce(
    Transducer.compose, (TARGETING, INSULTS, THREATS, NEGATION, REPORTED_SPEECH)
)
