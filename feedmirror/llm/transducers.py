"""Weighted finite-state transducers with one input and one output symbol per arc.

An arc's weight is a set of named features. A path's weight is the union of its arc weights, and becomes numeric only
when the features are assigned values. The same transducer can therefore be used both to fit those values and to score.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Features = frozenset[str]


class Arc(NamedTuple):
    output: str
    target: Hashable
    features: Features = frozenset()


@dataclass(frozen=True)
class Transducer:
    """A transducer with states numbered from start state 0. `arcs[state][symbol]` holds the transitions on a symbol."""

    alphabet: str
    arcs: Sequence[dict[str, tuple[Arc, ...]]]
    finals: frozenset[int]

    @classmethod
    def build(
        cls,
        alphabet: str,
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build the transition table for all states reachable from `start` via `get_arcs`."""
        states, state_ids, arcs = [start], {start: 0}, []

        def renumber_target(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        for state in states:
            arcs.append(
                {
                    symbol: tuple(map(renumber_target, get_arcs(state, symbol)))
                    for symbol in alphabet
                }
            )
        return cls(
            alphabet,
            arcs,
            frozenset(state_ids[state] for state in states if is_final(state)),
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose with `other`, feeding it this transducer's output and combining their weights."""

        def get_arcs(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.features | second.features,
                    )

        return self.build(
            self.alphabet,
            (0, 0),
            get_arcs,
            lambda pair: pair[0] in self.finals and pair[1] in other.finals,
        )

    def path_weights(self, symbols: str) -> frozenset[Features]:
        """Return the distinct weights of all accepting paths, in time linear in the input length."""
        paths = {(0, frozenset())}
        for symbol in symbols:
            paths = {
                (arc.target, weight | arc.features)
                for state, weight in paths
                for arc in self.arcs[state][symbol]
            }
        return frozenset(weight for state, weight in paths if state in self.finals)
