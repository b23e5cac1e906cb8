"""Near-duplicate embeddings by cross-polytope hashing.

A fast Hadamard rotation with random signs turns a vector at random; its hash is the
axis, with its direction, that it then points along most. Two such hashes name a
bucket, and each vector also enters the buckets with the second-best axis of either.
Vectors that share a bucket are compared by their exact cosine, in blocks of a
matrix product. A pair is counted in the first bucket that it shares, so no pairs
have to be listed or made distinct; what leaves a bucket is one row per vector.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.operators.components import component_labels
from mergeline.session import write_and_reread

#: Best and second-best axis of the two hashes: one bucket for each pair of ranks.
_PROBES = ((0, 0), (1, 0), (0, 1))


@dataclass(frozen=True)
class CosineMatch:
    """Vectors link from a cosine of ``least`` on. With 12 tables, fewer than 1 in
    5,000 pairs at 0.9 in 64 dimensions share no bucket, and closer ones far fewer."""

    least: float = 0.9
    tables: int = 12
    #: Vectors of a bucket that meet in one task at a time.
    block: int = 2048


@functools.lru_cache(maxsize=4)
def _signs(tables: int, width: int) -> np.ndarray:
    return np.random.default_rng(2).choice([-1.0, 1.0], (tables, 2, 3, width))


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    n, width = x.shape
    for flip in signs:
        x, half = x * flip, 1
        while half < width:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            half *= 2
    return x


def bucket_keys(x: np.ndarray, tables: int) -> np.ndarray:
    """The buckets of each vector: one row of 32-bit keys per table."""
    size = x.shape[1]
    width = max(2, 1 << (size - 1).bit_length())
    padded = np.pad(x, ((0, 0), (0, width - size)))
    keys = np.empty((len(x), tables, len(_PROBES)), np.int32)
    for t, signs in enumerate(_signs(tables, width)):
        axes = []
        for rotation in signs:
            turned = _rotate(padded, rotation)
            best = np.argsort(-np.abs(turned), 1, kind="stable")[:, :2]
            axes.append(2 * best + (np.take_along_axis(turned, best, 1) < 0))
        for p, (a, b) in enumerate(_PROBES):
            keys[:, t, p] = (axes[0][:, a] * 2 * width + axes[1][:, b]).astype(np.int32)
    return keys


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _with_keys(vectors: DataFrame, how: CosineMatch) -> DataFrame:
    def add(batches):
        for batch in batches:
            lengths = batch.column(2).value_lengths()
            for size in lengths.unique().to_pylist():
                some = batch.filter(pc.equal(lengths, size))
                keys = bucket_keys(_matrix(some.column(2)).astype(float), how.tables).reshape(len(some), -1)
                listed = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, listed], ["id", "copies", "vector", "keys"])

    stored = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "copies", "vector").mapInArrow(add, f"id bigint, copies bigint, vector {stored}, keys array<int>")


def _buckets(how: CosineMatch) -> Column:
    """One number for every bucket of a vector, unique over tables and lengths."""
    table = lambda i: F.size("vector") * how.tables + F.floor(i / len(_PROBES))
    return F.transform("keys", lambda key, i: F.shiftleft(table(i).cast("bigint"), 32) + key)


def _table_and_key(bucket: int, tables: int) -> tuple[int, int]:
    key = (bucket + (1 << 31)) % (1 << 32) - (1 << 31)
    return (bucket - key >> 32) % tables, key


def _first_shared(keys: np.ndarray, table: int, key: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``key`` in ``table`` is the first bucket that the vectors ``a`` and ``b`` share."""
    shared = lambda t: keys[a, t][:, :, None] == keys[b, t][:, None, :]
    first = np.where(shared(table), keys[a, table][:, :, None], np.iinfo(np.int32).max).min((1, 2)) == key
    for t in range(table):
        first &= ~shared(t).any((1, 2))
    return first


def links_within(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, keys: np.ndarray, side: np.ndarray, bucket: int, least: float) -> tuple:
    """Links among the vectors of a bucket: ids, links to others' copies, and the
    smallest id that each is connected with here. ``side`` tells the two blocks of a
    large bucket that meet here apart; 0 stands for a block that meets itself."""
    vectors = vectors.astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = np.triu(unit @ unit.T >= least, 1)
    near &= (side == 0) | (side[:, None] != side)
    a, b = np.nonzero(near)
    if not len(a):
        return ids[:0], copies[:0], ids[:0]
    counted = _first_shared(keys, *_table_and_key(bucket, keys.shape[1]), a, b)
    links = np.bincount(a[counted], copies[b[counted]], len(ids)) + np.bincount(b[counted], copies[a[counted]], len(ids))
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
    some = (links > 0) | (label != ids)
    return ids[some], links[some].astype(np.int64), label[some]


def _bucket_links(keyed: DataFrame, how: CosineMatch) -> DataFrame:
    """``id``, ``links`` and ``label`` of the vectors with links, for each bucket."""
    entries = keyed.select("id", "copies", "vector", "keys", F.explode(_buckets(how)).alias("bucket"))
    large = keyed.select(F.explode(_buckets(how)).alias("bucket")).groupBy("bucket").count().filter(F.col("count") > how.block)
    large = write_and_reread(large.select("bucket", F.ceil(F.col("count") / how.block).cast("int").alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks)
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda b: F.struct(F.least(own, b).alias("low"), F.greatest(own, b).alias("high"), F.when(own == b, 0).when(own < b, 1).otherwise(2).alias("side")),
    )
    met = entries.join(large, "bucket", "left").withColumn("meeting", F.explode(meetings)).select(
        "id", "copies", "vector", "keys", "bucket", F.col("meeting.side").alias("side"),
        F.xxhash64("bucket", "meeting.low", "meeting.high").alias("task"),
    )

    def compare(batches):
        def linked(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(parts).combine_chunks()
            if len(rows) > 1:
                of = {name: rows.column(name).combine_chunks() for name in rows.column_names}
                keys = _matrix(of["keys"]).reshape(len(rows), how.tables, -1)
                found = links_within(
                    of["id"].to_numpy(), of["copies"].to_numpy(), _matrix(of["vector"]), keys,
                    of["side"].to_numpy(), of["bucket"][0].as_py(), how.least,
                )
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "links", "label"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            for start, end in zip(starts, starts[1:]):
                if held and end > start and held[0].column("task")[0].as_py() != tasks[start]:
                    yield from linked(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from linked(held)

    return met.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "id bigint, links bigint, label bigint")


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_embeddings(embeddings: DataFrame, how: CosineMatch = CosineMatch(), *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links of every vector and the group that it belongs to.

    Returns ``id_col`` (as a 64-bit integer), ``n_links`` (other vectors linked
    directly, equal ones included), ``component_id`` (the smallest id reachable) and
    ``kept`` (it is its own). One row per input row. Vectors that are null, zero or
    hold null or non-finite numbers link with nothing, nor do vectors of different
    length. Rows that repeat an id with the same vector count as separate vectors; a
    null id takes part only through equal vectors with an id. Other columns are ignored.
    """
    vector = F.col("vector")
    # Single-precision vectors travel as they are; their cosines are worked out in double.
    kind = "array<float>" if embeddings.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    rows = embeddings.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    digest = F.when(_usable(vector), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    usable = rows.withColumn("digest", digest).filter("digest is not null")
    classes = usable.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = write_and_reread(classes, "vector-classes")
    keyed = write_and_reread(_with_keys(classes.filter("id is not null"), how), "vector-buckets")
    found = write_and_reread(_bucket_links(keyed, how), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.filter("id != label"), "id", "label").withColumnRenamed("node", "id")
    linked = classes.join(links, "id", "left").join(labels, "id", "left").filter("copies > 1 or links > 0 or label is not null")
    linked = write_and_reread(
        linked.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("label", "id").alias("component")),
        "vector-components",
    )
    return rows.select("id", digest.alias("digest")).join(linked, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))
