"""Absorption probabilities of Markov chains, from transition counts aggregated in Spark."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

# Sentinels for the initial state and the two absorbing states. Real states are strings, so they can't collide.
_ORIGIN, _ARRIVED, _LOST = range(3)

_StateWeights = dict[Hashable, float]


def solve_markov_chains(
    transition_counts: DataFrame,
    keys: Sequence[str],
    goal: str,
    start: str | None = None,
) -> DataFrame:
    """Compute the probability of eventually reaching the `goal` state from every state of every chain.

    `transition_counts` has one row per chain (`keys`), `state` and `next_state`, with the count in `moves`.
    A null `next_state` is a drop-off. The result has one row per chain and state with outgoing transitions:

    - `moves`: the total number of transitions out of the state;
    - `success`: the probability of reaching the goal from the state;
    - `via`: the probability of reaching the goal from `start` through the state, or 0 without a start.

    States are labels such as channels or stages, so a chain's size doesn't depend on the number of
    leads. Each chain is solved exactly within a single task by sparse state elimination, which
    stores only the transitions that exist.
    """

    def solve_chain(chain: pd.DataFrame) -> pd.DataFrame:
        totals = chain.groupby("state")["moves"].sum().to_dict()
        transitions: dict[Hashable, _StateWeights] = {
            state: defaultdict(float) for state in (*totals, _ORIGIN)
        }
        transitions[_ORIGIN][start if start in totals else _LOST] = 1.0
        for state, target, count in chain.sort_values("next_state")[
            ["state", "next_state", "moves"]
        ].to_numpy():
            if state == goal or target not in totals:
                target = _ARRIVED if goal in (state, target) else _LOST
            transitions[state][target] += count / totals[state]
        rows = [
            (chain["_chain"].iloc[0], state, totals[state], *probs)
            for state, *probs in _back_substitute(transitions)
        ]
        return pd.DataFrame(
            rows, columns=["_chain", "state", "moves", "success", "via"]
        )

    chains = transition_counts.select(
        struct(*keys, lit(0).alias("_all")).alias("_chain"),
        "state",
        "next_state",
        "moves",
    )
    schema = f"{chains.select('_chain').schema.toDDL()}, state string, moves bigint, success double, via double"
    solved = chains.groupBy("_chain").applyInPandas(solve_chain, schema)
    return solved.select(
        *(f"_chain.{key}" for key in keys), "state", "moves", "success", "via"
    )


def _back_substitute(
    transitions: dict[Hashable, _StateWeights],
) -> Iterator[tuple[str, float, float]]:
    """Back-substitute in reverse elimination order, yielding each state with its `success` and `via`.

    A state's hitting probability is its expected visits from the origin divided by those from itself.
    The latter need only the expected visits in the reverse direction of each transition (Takahashi's equations).
    """
    success = {_ARRIVED: 1.0, _LOST: 0.0}
    origin_visits = {_ORIGIN: 1.0}
    pair_visits = {}
    for state, exit_prob, sources, targets in reversed(
        list(_eliminate_states(transitions))
    ):
        success[state] = sum(prob * success[target] for target, prob in targets.items())
        origin_visits[state] = sum(
            weight * origin_visits[source] for source, weight in sources.items()
        )
        for target in targets:
            pair_visits[target, state] = sum(
                pair_visits.get((target, source), 0) * weight
                for source, weight in sources.items()
            )
        for source in (*sources, state):
            pair_visits[state, source] = sum(
                pair_visits.get((target, source), 0) * prob
                for target, prob in targets.items()
            )
        pair_visits[state, state] += 1 / exit_prob
        yield state, min(success[state], 1.0), min(
            origin_visits[state] / pair_visits[state, state] * success[state], 1.0
        )


def _eliminate_states(
    transitions: dict[Hashable, _StateWeights],
) -> Iterator[tuple[str, float, _StateWeights, _StateWeights]]:
    """Eliminate states one at a time, picking the lowest product of in- and out-degree to limit fill-in.

    Yield each state with its exit probability (excluding self-loops), its expected visits per visit to
    each remaining source, and the probability of each remaining target conditional on exiting.
    """
    predecessors: dict[Hashable, dict] = defaultdict(dict)
    for source, targets in transitions.items():
        targets.pop(source, None)
        for target in targets:
            predecessors[target][source] = None

    def elimination_cost(state: str) -> tuple[int, str]:
        return len(predecessors[state]) * len(transitions[state]), state

    queue = sorted(elimination_cost(state) for state in transitions if state != _ORIGIN)
    while queue:
        _, state = entry = heapq.heappop(queue)
        if state not in transitions or entry != elimination_cost(state):
            continue
        # A state with only a self-loop never reaches the goal, so treat it as a drop-off.
        exits = transitions.pop(state) or {_LOST: 1.0}
        exit_prob = sum(exits.values())
        targets = {target: prob / exit_prob for target, prob in exits.items()}
        sources = {
            source: transitions[source].pop(state) / exit_prob
            for source in predecessors.pop(state)
        }
        for target, prob in exits.items():
            predecessors[target].pop(state, None)
            for source, weight in sources.items():
                if source != target:
                    transitions[source][target] += weight * prob
                    predecessors[target][source] = None
        for neighbour in (*sources, *targets):
            if isinstance(neighbour, str):
                heapq.heappush(queue, elimination_cost(neighbour))
        yield state, exit_prob, sources, targets
