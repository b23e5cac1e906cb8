"""Set similarity within a group of documents by a tree of signatures.

A leaf holds one set's size and a bitmap of its hashed members; a node holds the OR
of its children's bitmaps and the range of their sizes. Two nodes are compared only
if some pair below them could overlap enough: members whose bit is missing on the
other side cannot be shared. Pairs that pass down to the leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

_BITS = 4096
_CHILDREN = 8


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Members that two ascending arrays without repeats share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


@dataclass
class _Node:
    bits: int
    fewest_bits: int
    smallest: int
    largest: int
    item: int
    children: list[_Node] = field(default_factory=list)
    united: bool = False  # all items below are known to be connected


def _leaf(item: int, members: np.ndarray) -> _Node:
    marks = np.zeros(_BITS, bool)
    marks[members & np.uint64(_BITS - 1)] = True
    bits = int.from_bytes(np.packbits(marks).tobytes(), "big")
    return _Node(bits, bits.bit_count(), len(members), len(members), item, united=True)


def _parent(children: list[_Node]) -> _Node:
    bits = 0
    for c in children:
        bits |= c.bits
    return _Node(
        bits, min(c.fewest_bits for c in children), min(c.smallest for c in children), max(c.largest for c in children),
        children[0].item, children,
    )


class SignatureJoin:
    """Connects the sets that link when ``percent`` of their union is shared.

    Pairs that are already connected through others are not compared again, so a
    group of near copies takes about as many comparisons as it has members.
    """

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.above = list(range(len(sets)))
        level = [_leaf(i, sets[i]) for i in sorted(range(len(sets)), key=lambda i: len(sets[i]))]
        while len(level) > 1:
            level = [_parent(level[i : i + _CHILDREN]) for i in range(0, len(level), _CHILDREN)]
        self.root = level[0] if level else None

    def links(self) -> Iterator[tuple[int, int]]:
        """Linked pairs that connect all sets connected by any links."""
        if self.root:
            yield from self._within(self.root)

    def _top(self, item: int) -> int:
        while self.above[item] != item:
            self.above[item] = item = self.above[self.above[item]]
        return item

    def _united(self, node: _Node) -> bool:
        if not node.united:
            top = self._top(node.item)
            node.united = all(self._united(c) and self._top(c.item) == top for c in node.children)
        return node.united

    def _may_link(self, a: _Node, b: _Node) -> bool:
        shared = (a.bits & b.bits).bit_count()
        most = min(
            a.largest, b.largest, a.largest - max(0, a.fewest_bits - shared), b.largest - max(0, b.fewest_bits - shared)
        )
        return (100 + self.percent) * most >= self.percent * (a.smallest + b.smallest)

    def _within(self, node: _Node) -> Iterator[tuple[int, int]]:
        for child in node.children:
            yield from self._within(child)
        for i, a in enumerate(node.children):
            for b in node.children[:i]:
                yield from self._between(a, b)

    def _between(self, a: _Node, b: _Node) -> Iterator[tuple[int, int]]:
        if self._united(a) and self._united(b) and self._top(a.item) == self._top(b.item) or not self._may_link(a, b):
            return
        if a.children or b.children:
            for x in a.children or [a]:
                for y in b.children or [b]:
                    yield from self._between(x, y)
            return
        one, other = self.sets[a.item], self.sets[b.item]
        shared = overlap(one, other)
        if 100 * shared >= self.percent * (len(one) + len(other) - shared):
            self.above[self._top(a.item)] = self._top(b.item)
            yield a.item, b.item
