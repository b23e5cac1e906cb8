"""Token sequences written in the order in which training will read them.

A keyed Feistel network permutes the sequence numbers: it is a bijection on a
power of four, and walking its cycle until a number falls below the total makes it
one on the sequences themselves. Every sequence so gets a slot without a sort on
random keys or a table of positions. Ranges of slots become shard files in which
each sequence takes the same number of bytes, so a reader that knows how many
sequences it has seen continues with one seek.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.llm.files import storage_of, whole_file
from mergeline.llm.token_ids import ID_TYPE, id_encoder
from mergeline.session import write_and_reread

_ROUNDS = 6
#: Tokens compress best over whole pages.
_DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}
LAYOUT = "layout.json"


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit number for each value under the key."""
    x = values * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``: a bijection chosen by ``key``."""
    half = np.uint64(max(1, math.ceil((total - 1).bit_length() / 2)))
    mask = np.uint64((1 << int(half)) - 1)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for r in range(_ROUNDS):
            left, right = right, left ^ (_mix(right, key * _ROUNDS + r) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def _sequences(docs: DataFrame, description: str, window: int, end_id: int, stored: np.dtype) -> DataFrame:
    """Each partition's documents, one after the other, cut every ``window`` tokens."""

    def cut(batches):
        encoder, end = id_encoder(description), np.array([end_id], ID_TYPE).tobytes()
        part = TaskContext.get().partitionId()
        held, owners, nth = bytearray(), [], 0  # owners: document id and where its tokens end

        def row(size: int) -> dict:
            nonlocal nth, owners
            tokens = np.frombuffer(bytes(held[: size * ID_TYPE.itemsize]), ID_TYPE).astype(stored)
            del held[: size * ID_TYPE.itemsize]
            inside = next((i for i, (_, to) in enumerate(owners) if to >= size), len(owners) - 1)
            ids = [doc for doc, _ in owners[: inside + 1]]
            owners = [(doc, to - size) for doc, to in owners[inside:] if to > size]
            nth += 1
            return {"part": part, "nth": nth - 1, "n_tokens": size, "doc_ids": ids, "tokens": tokens.tobytes()}

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held += encoder.encode(text.as_py() or "") + end
                owners.append((doc, len(held) // ID_TYPE.itemsize))
                while len(held) >= window * ID_TYPE.itemsize:
                    rows.append(row(window))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow)
        if held:
            yield pa.RecordBatch.from_pylist([row(len(held) // ID_TYPE.itemsize)], arrow)

    id_type = docs.select(F.col("doc_id").cast("bigint")).schema[0].dataType.simpleString()
    arrow = pa.schema([("part", pa.int64()), ("nth", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.binary())])
    schema = f"part bigint, nth bigint, n_tokens bigint, doc_ids array<{id_type}>, tokens binary"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, schema)


def write_training_order(
    docs: DataFrame, tokenizer_file: str, folder: str, *, key: int, window: int = 2048, end_id: int = 1, shard_sequences: int = 16384
) -> DataFrame:
    """Write all documents (``doc_id``, ``text``) as shuffled fixed-size sequences.

    Documents are closed by ``end_id`` and follow each other; null and empty texts
    are ``end_id`` alone, null ids stay null, repeated rows repeat. Only the last
    sequence of a partition can be shorter; it is filled up with ``end_id``.

    Returns one row per sequence: ``slot`` (0 to the total less one), ``shard``,
    ``byte_offset`` in that file, ``n_tokens``, ``doc_ids`` in order and
    ``ids_crc32`` of the sequence as stored. An empty table gives no rows and no
    shards. The same table, key and partitions give the same files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = f.read()
    largest = max(json.loads(description)["model"]["vocab"].values())
    stored = np.dtype("<u2") if largest < 1 << 16 else ID_TYPE
    stride = window * stored.itemsize
    cut = write_and_reread(_sequences(docs, description, window, end_id, stored), "sequences", **_DENSE)
    # One row per partition of the input.
    sizes = sorted(tuple(r) for r in cut.groupBy("part").count().collect())
    starts = dict(zip((p for p, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist()))
    total = sum(n for _, n in sizes)
    shards = max(1, math.ceil(total / shard_sequences))

    def place(batches):
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            numbers = batch.column("nth").to_numpy() + np.array([starts[p] for p in batch.column("part").to_pylist()])
            slots = permuted(numbers, total, key)
            packed = [codec.compress(t.as_buffer(), asbytes=True) for t in batch.column("tokens")]
            columns = [pa.array(slots), pa.array(slots // shard_sequences), batch.column("n_tokens"), batch.column("doc_ids"), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "n_tokens", "doc_ids", "tokens"])

    def write(batches):
        # Rows come by slot, and a shard lies wholly in one task.
        rows, codec = (r for b in batches for r in b.to_pylist()), pa.Codec("zstd")
        row = next(rows, None)
        while row:
            shard, told = row["shard"], []
            with whole_file(folder, shard_name(shard)) as out:
                while row and row["shard"] == shard:
                    tokens = codec.decompress(row.pop("tokens"), row["n_tokens"] * stored.itemsize, asbytes=True)
                    tokens += np.full(window - row["n_tokens"], end_id, stored).tobytes()
                    out.write(tokens)
                    told.append(row | {"byte_offset": len(told) * stride, "ids_crc32": zlib.crc32(tokens)})
                    row = next(rows, None)
            yield pa.RecordBatch.from_pylist(told, arrow)

    arrow = pa.schema([("slot", pa.int64()), ("shard", pa.int64()), ("byte_offset", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ids_crc32", pa.int64())])
    placed = cut.mapInArrow(place, "slot bigint, shard bigint, n_tokens bigint, doc_ids array<bigint>, tokens binary")
    # One task for each range of slots.
    ranged = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    schema = "slot bigint, shard bigint, byte_offset bigint, n_tokens bigint, doc_ids array<bigint>, ids_crc32 bigint"
    written = write_and_reread(ranged.mapInArrow(write, schema), "slots")
    with whole_file(folder, LAYOUT) as out:
        out.write(json.dumps({"total": total, "window": window, "shard_sequences": shard_sequences, "type": stored.str}).encode())
    return written


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def read_training_order(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """The sequences from slot ``start`` on, read one after the other."""
    storage, path = storage_of(folder)
    with storage.open_input_stream(f"{path}/{LAYOUT}") as f:
        layout = json.loads(f.read())
    per_shard, stored = layout["shard_sequences"], np.dtype(layout["type"])
    stride = layout["window"] * stored.itemsize
    while start < layout["total"]:
        with storage.open_input_file(f"{path}/{shard_name(start // per_shard)}") as f:
            f.seek(start % per_shard * stride)
            while data := f.read(stride):
                yield np.frombuffer(data, stored)
                start += 1
