"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one class from the start. Classes that agree
in a band of minimum hashes become candidates, and candidates that hang together
form a cluster, which one task joins exactly with a signature tree. A cluster too
large for a task is dealt out in blocks of similar set sizes; two blocks meet in a task
only if their sizes allow a link.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.llm.signature_tree import SignatureJoin
from mergeline.llm.words import ascii_lower, bound, words
from mergeline.operators.components import component_labels
from mergeline.session import write_and_reread


@dataclass(frozen=True)
class ShingleMatch:
    """Documents link when ``percent`` of all their ``width``-word shingles are
    shared. With 25 bands of 6 hashes, a pair at 85 % escapes all bands with a
    probability below 1 in 100,000, and a closer one with far less."""

    width: int = 4
    percent: int = 85
    bands: int = 25
    band_hashes: int = 6
    #: Shingles that a task holds at a time.
    block_shingles: int = 4_000_000


def shingles(text: Column, width: int) -> Column:
    """Distinct hashes of each ``width`` words in lower case; of all words if there
    are fewer; none without words."""

    def hashed(w: Column) -> Column:
        several = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))
        return F.when(F.size(w) >= width, F.array_distinct(several)).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    return bound(words(ascii_lower(text)), hashed)


@functools.lru_cache(maxsize=1)
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(6).integers(0, 1 << 63, n, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def band_keys(members: np.ndarray, how: ShingleMatch) -> np.ndarray:
    """One key per band of minimum hashes."""
    factors = _factors(how.bands * how.band_hashes)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(members), 2048):
        least = np.minimum(least, (members[start : start + 2048] * factors).min(1))
    keys = np.arange(how.bands, dtype=np.uint64)
    for column in least.reshape(how.bands, how.band_hashes).T:
        keys = (keys ^ column ^ column >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of a list column as unsigned 64-bit numbers."""
    values, ends = column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return (values[start:end] for start, end in zip([0, *ends[:-1]], ends))


def _sketched(docs: DataFrame, how: ShingleMatch) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set and its ``bands``."""

    def sketch(batches):
        for batch in batches:
            sizes, digests, bands = [], [], []
            for members in _lists(batch.column(1)):
                sizes.append(len(members))
                digests.append(hashlib.blake2b(np.sort(members).tobytes(), digest_size=16).digest() if len(members) else None)
                bands.append(band_keys(members, how) if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands"],
            )

    return docs.select("id", shingles(F.col("text"), how.width)).mapInArrow(sketch, "id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _clusters(classes: DataFrame, how: ShingleMatch) -> DataFrame:
    """``id`` of every class with a candidate, its ``cluster`` and ``n_shingles``."""
    keyed = classes.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = keyed.join(shared, "band").filter(F.col("id") != F.col("first")).select("id", "first")
    clusters = component_labels(candidates, "id", "first").select(F.col("node").alias("id"), F.col("label").alias("cluster"))
    return write_and_reread(clusters.join(classes.select("id", "n_shingles"), "id"), "clusters")


def meetings(clusters: DataFrame, how: ShingleMatch) -> DataFrame:
    """``id``, ``cluster`` and ``meetings``: the pairs of blocks (``low``, ``high``) that
    a class takes part in.

    A cluster that fits a task is one block. A larger one is layered by set size, so
    that linked sets lie in the same layer or in neighbouring ones, and each layer is
    dealt out in as many blocks as it needs.
    """
    # Slightly thicker than the largest ratio of linked sizes, to be safe from rounding.
    thickness = 1.0001 * math.log(100 / how.percent)
    layers = clusters.groupBy("cluster", F.floor(F.log("n_shingles") / thickness).cast("int").alias("layer")).agg(F.sum("n_shingles").alias("held"))
    # At most one entry for each layer, of which even sets of a billion shingles have few.
    sizes = layers.groupBy("cluster").agg(
        F.sum("held").alias("held"),
        F.map_from_entries(F.collect_list(F.struct("layer", F.ceil(F.col("held") / how.block_shingles).cast("int")))).alias("blocks"),
    )
    whole = F.col("held") <= how.block_shingles
    sizes = sizes.select("cluster", F.when(~whole, F.col("blocks")).otherwise(F.create_map(F.lit(0), F.lit(1))).alias("blocks"), whole.alias("whole"))
    layer = F.when(F.col("whole"), 0).otherwise(F.floor(F.log("n_shingles") / thickness)).cast("int")
    block = lambda of, part: F.struct(of.alias("layer"), part.cast("int").alias("part"))
    parts = lambda of: F.coalesce(F.try_element_at("blocks", of), F.lit(0))
    near = F.flatten(F.transform(
        F.array(*[F.col("layer") + step for step in (-1, 0, 1)]),
        lambda of: F.when(parts(of) > 0, F.transform(F.sequence(F.lit(0), parts(of) - 1), lambda part: block(of, part))).otherwise(F.array().cast("array<struct<layer:int,part:int>>")),
    ))
    dealt = clusters.join(sizes, "cluster").withColumn("layer", layer)
    dealt = dealt.withColumn("own", block(F.col("layer"), F.pmod(F.xxhash64("id"), parts(F.col("layer"))))).withColumn("near", near)
    # Members of one block meet wherever it meets another.
    others = F.filter("near", lambda other: other != F.col("own"))
    met = F.when(F.size(others) > 0, others).otherwise(F.array("own"))
    pair = lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    return dealt.select("id", "cluster", F.transform(met, pair).alias("meetings"))


def _links(docs: DataFrame, clusters: DataFrame, how: ShingleMatch) -> DataFrame:
    """Linked pairs of classes, enough to connect all that are connected."""
    met = (
        # Texts are dealt out by id at any size; only the slim side is held in memory.
        docs.join(meetings(clusters, how).hint("shuffle_hash"), "id").select("id", "cluster", "meetings", shingles(F.col("text"), how.width).alias("shingles"))
        .select("id", "cluster", F.explode("meetings").alias("meeting"), "shingles")
        .select("id", F.xxhash64("cluster", "meeting").alias("task"), "shingles")
    )

    def join(batches):
        def linked(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [(ids[a], ids[b]) for a, b in SignatureJoin(sets, how.percent).links()]
            left, right = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left", "right"])

        task, ids, sets = None, [], []
        for batch in batches:
            for doc, of, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _lists(batch.column(2))):
                if of != task:
                    if ids:
                        yield linked(ids, sets)
                    task, ids, sets = of, [], []
                ids.append(doc)
                sets.append(np.sort(members))
        if ids:
            yield linked(ids, sets)

    return met.repartition("task").sortWithinPartitions("task").mapInArrow(join, "left bigint, right bigint")


def join_near_duplicates(docs: DataFrame, how: ShingleMatch = ShingleMatch(), *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links.

    Returns ``id_col`` (as a 64-bit integer), ``n_shingles`` and ``component_id``,
    the smallest id that is reachable over links. One row per input row. Null and
    empty texts have no shingles and stand alone. Rows that repeat an id
    connect the groups of all their texts; a null id belongs to its text's group, or to none. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = write_and_reread(_sketched(docs, how), "shingle-sketches")
    classes = sketched.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")
    )
    classes = write_and_reread(classes, "shingle-classes")
    links = _links(docs, _clusters(classes.filter("id is not null"), how), how)
    labels = component_labels(links, "left", "right").withColumnRenamed("node", "id")
    # Classes of one document without links keep their own id and are not looked up.
    moved = classes.join(labels, "id", "left").filter("copies > 1 or label is not null")
    moved = write_and_reread(moved.select("digest", F.coalesce("label", "id").alias("component")), "shingle-components")
    return sketched.join(moved, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
