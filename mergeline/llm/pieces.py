"""Remembered results for the space-separated pieces of texts.

Byte-level byte-pair encodings never join characters across a single space that
stands between two visible characters: the space opens the next word. A text can
therefore be cut at such spaces, and what was once worked out for a piece (its
token count) can be reused wherever the piece returns.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Longer pieces are worked out each time, so that memory stays bounded.
LONGEST_REMEMBERED = 64


class _UnevenSpaces(Exception):
    """A piece was cut beside other white space."""


class PieceMemo(dict):
    """Maps a piece to ``measure(" " + piece)``, worked out on first use.

    When ``limit`` pieces are held, all are forgotten and gathered anew.
    """

    def __init__(self, measure: Callable[[str], Any], limit: int = 1_000_000):
        super().__init__()
        self.measure = measure
        self.limit = limit

    def __missing__(self, piece: str) -> Any:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _UnevenSpaces
        value = self.measure(" " + piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value

    def of_text(self, text: str) -> list:
        """The values of a text's pieces, in order."""
        if not text:
            return []
        first, *rest = text.split(" ")
        try:
            found = list(map(self.__getitem__, rest))
        except _UnevenSpaces:
            first, *rest = _SINGLE_SPACE.split(text)
            last = [self.measure(" " + rest.pop())] if rest else []
            found = [*map(self.__getitem__, rest), *last]
        return [self.measure(first), *found] if first else found
