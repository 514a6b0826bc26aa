"""Probabilistic automaton inference from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat
from operator import add

_END = ""


@dataclass(eq=False)
class _State:
    """An automaton state with its symbol counts (including the end marker) and outgoing transitions."""

    counts: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)
    visits: int = 0


@dataclass(frozen=True)
class Automaton:
    """A transition table of (cost in bits, next state) per symbol, plus each state's cost for unknown symbols.

    State 0 is the start state. Unknown symbols lead to the last state, a sink in which all symbols cost the same.
    """

    moves: list[dict[str, tuple[float, int]]]
    unknown: list[float]

    def bits(self, text: str, limit: float = math.inf) -> float:
        """Return the negative log2 probability of ``text``. May return infinity if it exceeds ``limit``."""
        total, state, remaining = 0.0, 0, len(text)
        for symbol in (*text, _END):
            transition = self.moves[state].get(symbol)
            if not transition:
                # The sink state is absorbing, so the remaining cost depends only on the remaining length.
                total = total + self.unknown[state]
                sink_cost = self.unknown[-1]
                return (
                    math.inf
                    if total + remaining * sink_cost > limit
                    else reduce(add, repeat(sink_cost, remaining), total)
                )
            cost, state = transition
            total += cost
            remaining -= 1
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, _END):
            state.counts[symbol] += 1
            state.visits += 1
            if symbol != _END:
                state = state.following.get(symbol) or state.following.setdefault(
                    symbol, _State()
                )
    return root


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Check that two states, and every pair reached by a common suffix, agree within the Hoeffding bound."""
    stack = [(target, candidate)]
    scale = math.sqrt(math.log(2 / significance) / 2)
    while stack:
        left, right = stack.pop()
        bound = scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[s] / left.visits - right.counts[s] / right.visits) > bound
            for s in symbols
        ):
            return False
        stack += [
            (left.following[s], state)
            for s, state in right.following.items()
            if s in left.following
        ]
    return True


def _merge_states(target: _State, source: _State) -> None:
    """Merge the counts and transitions of the ``source`` subtree into ``target`` and its successors, in place."""
    stack = [(target, source)]
    while stack:
        dst, src = stack.pop()
        dst.counts.update(src.counts)
        dst.visits += src.visits
        for symbol, state in src.following.items():
            if dst.following.setdefault(symbol, state) is not state:
                stack.append((dst.following[symbol], state))


def infer_automaton(
    examples: Iterable[str], n_symbols: int, significance: float = 0.05
) -> Automaton:
    """Infer an automaton by merging statistically compatible states of the examples' prefix tree.

    A fixed prefix remains a chain of states, while a random body becomes a loop over its alphabet. Each state
    is smoothed with one pseudocount spread over ``n_symbols`` symbols and the end marker, so every string has
    non-zero probability. With no examples, the automaton models uniformly random strings.
    """
    state_ids = {_build_prefix_tree(examples): 0}
    while frontier := [
        (src, symbol, dst)
        for src in state_ids
        for symbol, dst in src.following.items()
        if dst not in state_ids
    ]:
        parent, symbol, candidate = max(frontier, key=lambda edge: edge[2].visits)
        # Try the parent first: a low-count branch is compatible with any state and likely continues the same pattern.
        targets = sorted(
            state_ids, key=lambda state: (state is not parent, -state.visits)
        )
        merge_target = next(
            (
                state
                for state in targets
                if _are_compatible(state, candidate, significance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[candidate] = len(state_ids)
        else:
            parent.following[symbol] = merge_target
            _merge_states(merge_target, candidate)

    def smoothed_cost(state: _State, count: int) -> float:
        return -math.log2((count + 1 / (n_symbols + 1)) / (state.visits + 1))

    states = [*state_ids, _State()]
    transitions = [
        {
            symbol: (
                smoothed_cost(src, count),
                state_ids.get(src.following.get(symbol), -1),
            )
            for symbol, count in src.counts.items()
        }
        for src in states
    ]
    return Automaton(transitions, [smoothed_cost(state, 0) for state in states])
