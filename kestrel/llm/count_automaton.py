"""Acyclic automata that map phrases to counts.

A phrase is a sequence of labels, and each arc holds how many of the counted
phrases pass through it.  So the count of a phrase, and of everything that
begins with it, is read off its last arc.  Parts of the automaton with equal
continuations and counts are stored once.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Phrase = tuple[bytes, ...]


class CountAutomaton:
    """``nodes[i]`` lists the arcs of node ``i`` in order of their labels: (label, count, next node)."""

    def __init__(self, nodes: list[tuple[tuple[bytes, int, int], ...]]):
        self.nodes = nodes

    @classmethod
    def build(cls, phrases: Iterable[tuple[Phrase, int]]) -> CountAutomaton:
        """From phrases in sorted order with their counts.

        Only the path of the latest phrase is open to change.  Nodes that a new
        phrase leaves behind are final, and are looked up among the earlier ones.
        """
        nodes: list[tuple[tuple[bytes, int, int], ...]] = []
        known: dict[tuple[tuple[bytes, int, int], ...], int] = {}
        path: list[list] = []  # label and count of each arc on the open path
        arcs: list[list[tuple[bytes, int, int]]] = [[]]  # finished arcs of the nodes on it

        def finish(depth: int) -> None:
            while len(path) > depth:
                node = tuple(arcs.pop())
                number = known.setdefault(node, len(nodes))
                if number == len(nodes):
                    nodes.append(node)
                label, count = path.pop()
                arcs[-1].append((label, count, number))

        for phrase, count in phrases:
            shared = 0
            while shared < min(len(path), len(phrase)) and path[shared][0] == phrase[shared]:
                shared += 1
            finish(shared)
            for label in phrase[shared:]:
                path.append([label, 0])
                arcs.append([])
            for step in path:
                step[1] += count
        finish(0)
        return cls([*nodes, tuple(arcs[0])])

    def counts(self) -> Iterator[tuple[Phrase, int]]:
        """Every phrase that something begins with, in sorted order, with its count."""
        waiting = [((), arc) for arc in reversed(self.nodes[-1])]
        while waiting:
            before, (label, count, node) = waiting.pop()
            phrase = (*before, label)
            yield phrase, count
            waiting.extend((phrase, arc) for arc in reversed(self.nodes[node]))

    def to_bytes(self) -> bytes:
        return pickle.dumps(self.nodes, protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        return cls(pickle.loads(data))


def union_counts(automata: Iterable[CountAutomaton]) -> Iterator[tuple[Phrase, int]]:
    """The counts of several automata added up, in sorted order."""
    merged = heapq.merge(*(a.counts() for a in automata), key=itemgetter(0))
    for phrase, same in groupby(merged, key=itemgetter(0)):
        yield phrase, sum(count for _, count in same)
