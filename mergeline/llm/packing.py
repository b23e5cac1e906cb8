"""Packing token streams into training sequences by dynamic programming.

Documents stay in the order in which Spark reads them. Each partition's tokens
form a stream that is cut into windows of at most ``window`` tokens. A cut costs
nothing after a document, little after a sentence and more inside a long
sentence; a window costs its padding plus a small fixed amount. Windows that hold
a power of two tokens need no padding. The cheapest cuts follow from one pass
over the possible cut places: the best start of a padded window is the front of a
monotone queue, and starts of exact halves, quarters and eighths are looked up.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mergeline.llm.token_ids import ID_TYPE, closing_ids, id_encoder

PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


@dataclass(frozen=True)
class CutCosts:
    """What cuts and windows cost, in tokens of padding."""

    sentence: int = 6
    inside: int = 20
    window: int = 12
    #: Sentences may also be cut every so many tokens.
    longest_uncut: int = 64


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, costs: CutCosts) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places where the stream may be cut, 0 and its end included,
    with the cost of each."""
    sentence = np.flatnonzero(closes[ids]) + 1
    known = np.unique(np.concatenate([[0, len(ids)], doc_ends, sentence]))
    gaps = np.diff(known)
    more = (gaps - 1) // costs.longest_uncut
    base = np.repeat(known[:-1], more)
    nth = np.arange(len(base)) - np.repeat(np.cumsum(more) - more, more) + 1
    places = np.unique(np.concatenate([known, base + nth * costs.longest_uncut]))
    price = np.full(len(places), costs.inside)
    price[np.searchsorted(places, sentence)] = costs.sentence
    price[np.searchsorted(places, np.concatenate([[0, len(ids)], doc_ends]).astype(int))] = 0
    return places, price


def cheapest_windows(places: np.ndarray, price: np.ndarray, window: int, costs: CutCosts) -> list[int]:
    """The places of the cheapest chain of cuts from the first place to the last."""
    where = places.tolist()
    exact = []  # for each exact size, the number of the place that far back, or -1
    for size in (window // 2, window // 4, window // 8):
        back = places - size
        at = np.searchsorted(places, back)
        exact.append(np.where((back >= 0) & (places[np.minimum(at, len(places) - 1)] == back), at, -1).tolist())
    halves, quarters, eighths = exact
    best, came, key = [0] * len(where), [0] * len(where), [0] * len(where)
    key[0] = where[0]
    queue = deque([0])  # starts in reach, by falling place and rising cost + place
    for j, cut in enumerate(price.tolist()):
        if j == 0:
            continue
        here = where[j]
        while here - where[queue[0]] > window:
            queue.popleft()
        i = queue[0]
        least = key[i] + window - here
        for k in (halves[j], quarters[j], eighths[j]):
            if k >= 0 and best[k] < least:
                least, i = best[k], k
        best[j] = least = least + cut + costs.window
        came[j] = i
        key[j] = value = least + here
        while queue and key[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    chain = [len(where) - 1]
    while chain[-1]:
        chain.append(came[chain[-1]])
    return [where[j] for j in reversed(chain)]


def exact_parts(start: int, end: int) -> list[int]:
    """Cuts that split a rest into parts of a power of two tokens, largest first."""
    cuts = []
    while start < end:
        start += 1 << (end - start).bit_length() - 1
        cuts.append(start)
    return cuts


class StreamPacker:
    """Packs one stream of documents; holds about ``horizon`` tokens at a time."""

    def __init__(self, window: int, closes: np.ndarray, costs: CutCosts, horizon: int):
        self.window, self.closes, self.costs, self.horizon = window, closes, costs, horizon
        self.waiting: list[tuple[object, int, np.ndarray]] = []  # id, tokens already packed, all tokens
        self.held = 0
        self.sequence = 0

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc, 0, ids))
        self.held += len(ids)
        while self.held >= self.horizon:
            yield from self._pack(last=False)

    def finish(self) -> Iterator[tuple]:
        while self.held:
            yield from self._pack(last=self.held <= self.horizon)

    def _pack(self, last: bool) -> Iterator[tuple]:
        stream = np.concatenate([ids[done : done + self.horizon] for _, done, ids in self.waiting])[: self.horizon]
        ends = np.cumsum([len(ids) - done for _, done, ids in self.waiting])
        places, price = cut_places(stream, ends[ends <= len(stream)], self.closes, self.costs)
        cuts = cheapest_windows(places, price, self.window, self.costs)
        if last:  # the end of a stream is seldom a full window
            size = cuts[-1] - cuts[-2]
            if size & (size - 1):
                cuts[-1:] = exact_parts(cuts[-2], cuts[-1])
        else:  # later documents may suit the last windows better
            cuts = cuts[: max(2, len(cuts) - 4)]
        yield from self._pieces(stream, cuts)

    def _pieces(self, stream: np.ndarray, cuts: list[int]) -> Iterator[tuple]:
        packed, at, rest = memoryview(stream).cast("B"), 0, iter(self.waiting)
        doc, done, ids = next(rest)
        for begin, end in zip(cuts, cuts[1:]):
            while at < end:
                size = min(len(ids) - done, end - at)
                crc = zlib.crc32(packed[at * ID_TYPE.itemsize : (at + size) * ID_TYPE.itemsize])
                yield doc, done, size, crc, len(ids), self.sequence, at - begin
                at, done = at + size, done + size
                if done == len(ids):
                    doc, done, ids = next(rest, (None, 0, stream[:0]))
            self.sequence += 1
        self.held -= at
        self.waiting = [(doc, done, ids), *rest] if len(ids) else []


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, window: int = 2048, end_id: int = 1, costs: CutCosts = CutCosts(),
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Where every token of every document lies in the training sequences.

    A document is the ids of its text followed by ``end_id``; a null or empty text
    is ``end_id`` alone. One row per piece: ``id_col``, ``start`` and ``length`` in
    the document, ``ids_crc32`` of the piece's little-endian 32-bit ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Sequences never
    span partitions, so packing needs no shuffle and a lost task repeats alone.
    Repeated rows are packed each time they occur. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = f.read()
    closes = closing_ids(description)
    fields = [StructField(c, LongType()) for c in PIECE_COLUMNS]
    schema = StructType([docs.select(F.col(id_col).alias("id")).schema[0], *fields])
    arrow_ids = pa.int64()

    def pack(batches):
        encoder = id_encoder(description)
        packer = StreamPacker(window, closes, costs, horizon=128 * window)
        first = TaskContext.get().partitionId() << 40
        end = np.array([end_id], ID_TYPE).tobytes()
        id_type = None

        def rows(pieces):
            columns = list(zip(*pieces)) or [()] * 7
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, arrow_ids) for c in columns[1:])]
            arrays[5] = pc.add(arrays[5], first)
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, ID_TYPE)
                found.extend(packer.add(doc, ids))
            yield rows(found)
        if id_type is not None:
            yield rows(packer.finish())

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_col)
