"""Minimum-cost paths through a small state machine, with ties broken by the lexicographically smaller trail.

A trail is the sequence of symbols emitted along a path. Copying it at every step would take quadratic time and memory,
so trails are persistent linked lists that share prefixes. Two trails are compared by finding their longest common
prefix with binary lifting.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class Trail:
    """A persistent sequence of small integers. ``ancestors[level]`` is the prefix ``2 ** level`` symbols shorter."""

    __slots__ = ("symbol", "length", "hash", "ancestors")

    def __init__(self, parent: "Trail | None" = None, symbol: int = 0) -> None:
        self.symbol = symbol
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + symbol + 1) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __lt__(self, other: "Trail") -> bool:
        """Compare lexicographically in logarithmic time.

        Hashes can collide, so a common prefix is confirmed by node identity, with a full comparison as the fallback.
        """
        length = min(self.length, other.length)
        left = self._prefix(length)
        right = other._prefix(length)
        if left is right:
            return self.length < other.length
        if left.hash != right.hash:
            for level in reversed(range(len(left.ancestors))):
                if (
                    level < len(left.ancestors)
                    and left.ancestors[level].hash != right.ancestors[level].hash
                ):
                    left = left.ancestors[level]
                    right = right.ancestors[level]
            if left.ancestors[0] is right.ancestors[0]:
                return left.symbol < right.symbol
        return self.symbols() < other.symbols()

    def symbols(self) -> list[int]:
        reversed_symbols, node = [], self
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def _prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


class Transition(NamedTuple):
    source: str
    target: str
    cost: int
    symbols: Sequence[int]


def find_min_cost_paths(
    start: str, steps: Iterable[Iterable[Transition]]
) -> dict[str, tuple[int, Trail]]:
    """Return the minimum cost and its trail for each state reachable from ``start`` with one transition per step.

    Among equal-cost paths to a state, no trail may be a proper prefix of another.
    """
    best_paths = {start: (0, Trail())}
    for transitions in steps:
        next_paths = {}
        for source, target, cost, symbols in transitions:
            if source not in best_paths:
                continue
            total_cost = best_paths[source][0] + cost
            current_best = next_paths.get(target)
            if current_best is None or total_cost <= current_best[0]:
                candidate = total_cost, reduce(Trail, symbols, best_paths[source][1])
                next_paths[target] = (
                    candidate if current_best is None else min(current_best, candidate)
                )
        best_paths = next_paths
    return best_paths
