"""Token counts of texts under a byte-level byte-pair encoding, without tokens.

A word of n symbols that undergoes m merges has n - m tokens, so it is enough to
replay the merges: a heap yields the adjacent pair of lowest rank, a linked list
joins its two symbols, and the pairs that this creates enter the heap. No token
is looked up and no identifier made. Long words cost n log n steps.
"""

from __future__ import annotations

import functools
import heapq
import json

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mergeline.llm.byte_level import WORD_PATTERN, byte_level_merges, byte_symbols
from mergeline.llm.pieces import LONGEST_REMEMBERED, PieceMemo

_WORDS = regex.compile(WORD_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
#: Bits for the second symbol of a pair, and for a place beside a rank.
_PAIR, _PLACE = 24, 40
_PLACES = (1 << _PLACE) - 1
#: Stands where a symbol was merged into the one before it, and after the last.
_NONE = -1


class MergeCounter:
    """Counts tokens from the merge ranks in a tokenizer's JSON description."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        numbers = {symbol: b for b, symbol in enumerate(byte_symbols())}
        self.ranks: dict[int, int] = {}  # by both symbols' numbers
        self.joined: list[int] = []  # by rank, the number of the symbol made
        for rank, (left, right) in enumerate(byte_level_merges(parsed)):
            self.ranks[numbers[left] << _PAIR | numbers[right]] = rank
            self.joined.append(numbers.setdefault(left + right, len(numbers)))
        added = [t["content"] for t in parsed["added_tokens"]]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pieces = PieceMemo(self.count_plain)
        self.words: dict[str, int] = {}

    def count(self, text: str) -> int:
        return sum(self.pieces.of_text(text))

    def count_plain(self, text: str) -> int:
        """Tokens of a text in which each added token's string counts once."""
        parts = self.added.split(text) if self.added else [text]
        total = len(parts) - 1
        for word in (w for p in parts for w in _WORDS.findall(p)):
            if (n := self.words.get(word)) is None:
                n = self.count_word(word)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(self.words) >= self.pieces.limit:
                        self.words.clear()
                    self.words[word] = n
            total += n
        return total

    def count_word(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges it undergoes."""
        symbols = list(word.encode("utf-8", "replace"))
        n, rank_of, joined = len(symbols), self.ranks.get, self.joined
        heap, left = [], symbols[0]
        for i, right in enumerate(symbols[1:]):
            if (rank := rank_of(left << _PAIR | right)) is not None:
                heap.append(rank << _PLACE | i)
            left = right
        if not heap:
            return n
        heapq.heapify(heap)
        symbols.append(_NONE)
        before, after = list(range(-1, n + 1)), list(range(1, n + 2))
        merges = 0
        while heap:
            lowest = heapq.heappop(heap)
            rank, i = lowest >> _PLACE, lowest & _PLACES
            j = after[i]
            if symbols[i] == _NONE or rank_of(symbols[i] << _PAIR | symbols[j]) != rank:
                continue  # one of the two has been merged since
            symbols[i] = new = joined[rank]
            symbols[j] = _NONE
            merges += 1
            after[i] = k = after[j]
            before[k] = i
            if k < n and (r := rank_of(new << _PAIR | symbols[k])) is not None:
                heapq.heappush(heap, r << _PLACE | i)
            if (h := before[i]) >= 0 and (r := rank_of(symbols[h] << _PAIR | new)) is not None:
                heapq.heappush(heap, r << _PLACE | h)
        return n - merges


@functools.lru_cache(maxsize=1)
def merge_counter(description: str) -> MergeCounter:
    """One counter for all tasks of a worker process."""
    return MergeCounter(description)


def count_tokens(docs: DataFrame, tokenizer_file: str, *, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row, repeated and null ids
    included. A null text counts as empty: no bytes, no tokens. The strings of
    added tokens inside a text count as those tokens. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = f.read()
    counts = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    schema = StructType([docs.select(F.col(id_col).alias("id")).schema[0], *counts])

    def count(batches):
        counter = merge_counter(description)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = [counter.count(t) for t in texts.to_pylist()]
            n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(count, schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
