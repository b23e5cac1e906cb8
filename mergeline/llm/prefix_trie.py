"""The trie of conversation prefixes: what conversations have in common from the start.

Every turn becomes a number of fixed width, so a conversation is a run of bytes, its
path, and conversations that start alike have paths that start alike. Equal paths are
one row from the start, however many conversations take them.

The trie is built from containers. A container holds the rest of all paths that go
through one node, its head; at first all paths lie under the root. Where too many go on
with the same turn, the container bursts: that turn, with all turns that these paths
still share, becomes a head with a container of its own. What is left under a head is
dealt out by its next turn, sorted, and swept once into nodes. The few heads are
swept last, with the sums of what lies under them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mergeline.llm.words import word_count
from mergeline.session import write_and_reread

#: Bytes of a turn in a path: a digest of role and text, then the number of words.
TURN = 20
_COUNT = 4
#: Conversations with equal paths are gathered by ranges of this many ids.
ID_RANGE = 10_000
#: Turns by which one burst can lengthen a head.
LOOK_AHEAD = 64
_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _turn_number(role: Column, text: Column) -> Column:
    """Equal for equal turns, as hexadecimal digits."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(digest, F.lpad(F.hex(word_count(text)), 2 * _COUNT, "0"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``path``, ``convs`` (how many take it), ``least`` (the smallest of them) and ``ends``."""
    rows = turns.select(
        F.col("conv_id").cast("bigint"),
        F.struct(F.col("turn").isNotNull(), "turn", _turn_number(F.col("role"), F.col("text")).alias("number")).alias("entry"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["entry"].dataType).alias("entry")))
    rows = rows.filter(F.col("conv_id").isNotNull())
    ordered = F.array_sort(F.collect_list("entry"))
    whole = rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda e: e["number"]), "")).alias("path"))
    ids = whole.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    ids = ids.select("path", "range", F.size("ids").alias("n"), F.col("ids")[0].alias("least"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, ranges in groupby(_rows(batches), itemgetter("path")):
            first = next(ranges)
            convs, ends = first["n"], hashlib.sha256(first["ids"].encode())
            for more in ranges:
                convs += more["n"]
                ends.update(b"," + more["ids"].encode())
            yield {"path": path, "convs": convs, "least": first["least"], "ends": ends.hexdigest()}

    return _map_rows(ids.repartition("path").sortWithinPartitions("path", "range"), join_copies, "path binary, convs bigint, least bigint, ends string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """``function`` from batches to rows, run over every partition in order."""
    arrow = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    shape = pa.schema([(name, arrow[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in function(batches):
            held.append(row)
            if len(held) == 5000:
                yield pa.RecordBatch.from_pylist(held, shape)
                held = []
        yield pa.RecordBatch.from_pylist(held, shape)

    return df.mapInArrow(mapped, schema)


def _shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n, most = 0, min(len(one), len(other))
    while n < most and one[n : n + TURN] == other[n : n + TURN]:
        n += TURN
    return n // TURN


@F.pandas_udf(LongType())
def _shared(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([_shared_turns(a, b) for a, b in zip(one, other)], dtype="int64")


def _after(start: Column, turns: int) -> Column:
    """That many turns of the path from depth ``start`` on."""
    return F.substring(F.col("path"), (start * TURN + 1).cast("int"), F.lit(turns * TURN))


def _burst(paths: DataFrame, most_paths: int) -> tuple[DataFrame, DataFrame]:
    """The paths with the head they lie under, and all heads.

    A path has ``head`` (a digest), ``at`` (the head's depth) and ``head_least`` (the
    head's smallest conversation). Heads have ``head`` and ``path``.
    """
    root = paths.sparkSession.createDataFrame([(b"", b"")], "head binary, path binary")
    least = paths.agg(F.min("least")).first()[0]
    rest = paths.select("*", F.lit(b"").alias("head"), F.lit(0).cast("bigint").alias("at"), F.lit(least).cast("bigint").alias("head_least"))
    columns, settled, heads = rest.columns, [], [root]
    while True:
        rest = rest.withColumn("turn", _after(F.col("at"), 1))
        full = rest.filter(F.length("turn") > 0).groupBy("head", "turn").agg(F.count(F.lit(1)).alias("paths"), F.min("least").alias("new_least"))
        # At most one for every `most_paths` paths, so it may be sent to every task.
        full = write_and_reread(full.filter(F.col("paths") > most_paths).drop("paths"), "full-containers")
        if full.isEmpty():
            return reduce(DataFrame.unionByName, settled, rest.select(columns)), reduce(DataFrame.unionByName, heads)
        ahead = _after(F.col("at") + 1, LOOK_AHEAD)
        spans = rest.join(F.broadcast(full), ["head", "turn"]).groupBy("head", "turn", "at", "new_least").agg(
            F.min(ahead).alias("first"), F.max(ahead).alias("last"), F.min(F.substring(F.col("path"), F.lit(1), ((F.col("at") + 1) * TURN).cast("int"))).alias("start")
        )
        spans = spans.withColumn("more", _shared("first", "last"))
        start = F.concat("start", F.substring(F.col("first"), F.lit(1), (F.col("more") * TURN).cast("int")))
        new = spans.select("head", "turn", "new_least", (F.col("at") + 1 + F.col("more")).alias("new_at"), start.alias("new_path"))
        new = write_and_reread(new.withColumn("new_head", F.unhex(F.md5("new_path"))), "heads")
        heads.append(new.select(F.col("new_head").alias("head"), F.col("new_path").alias("path")))
        dealt = rest.join(F.broadcast(new.drop("new_path")), ["head", "turn"], "left")
        moved = [F.coalesce(f"new_{c}", c).alias(c) for c in ("head", "at")] + [F.coalesce("new_least", "head_least").alias("head_least")]
        dealt = write_and_reread(dealt.select("path", "convs", "least", "ends", *moved, F.col("new_head").isNotNull().alias("moved")), "containers")
        settled.append(dealt.filter("not moved").select(columns))
        rest = dealt.filter("moved").select(columns)


class _Node:
    """A node whose subtree is being read."""

    __slots__ = ("words", "convs", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, words: int):
        self.words, self.convs, self.least, self.children, self.leaves, self.saved = words, 0, None, 0, 0, 0
        self.ends, self.waiting = None, []

    def add(self, convs: int, least: int, children: int, leaves: int, saved: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Nodes below the heads of paths that come sorted by ``at`` and ``path``.

    Only the nodes on the current path are held, with their finished children, which
    wait for their parent's smallest conversation.
    """
    nodes: list[_Node] = []
    at, path, head, above = 0, b"", None, None

    def close(depth: int) -> Iterator[dict]:
        """Finish the nodes deeper than ``depth``."""
        while nodes and at + len(nodes) > depth:
            node, own = nodes.pop(), at + len(nodes) + 1
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            for child in node.waiting:
                yield child | {"parent_conv_id": node.least}
            told = {
                "conv_id": node.least, "depth": own, "n_convs": node.convs, "n_children": node.children, "n_leaves": node.leaves,
                "saved_tokens": node.saved, "ends_sha256": node.ends or _NO_ENDS,
            }
            if nodes:
                nodes[-1].add(node.convs, node.least, 1, node.leaves, node.saved)
                nodes[-1].waiting.append(told)
            else:
                yield told | {"parent_conv_id": above, "head": head}

    for row in _rows(batches):
        shared = _shared_turns(path, row["path"])
        yield from close(shared if row["at"] == at and shared >= at else at)
        at, path, head, above = row["at"], row["path"], row["head"], row["head_least"]
        for depth in range(at + len(nodes) + 1, len(path) // TURN + 1):
            nodes.append(_Node(int.from_bytes(path[depth * TURN - _COUNT : depth * TURN]) if depth else 0))
        nodes[-1].add(row["convs"], row["least"], row["children"], row["leaves"], row["saved"])
        nodes[-1].ends = row["ends"]
    yield from close(at)


def prefix_trie(turns: DataFrame, *, conversations: DataFrame | None = None, most_paths: int = 50_000) -> DataFrame:
    """Every distinct start of conversations and how much it is shared.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation is its turns
    by ``turn``, null first; equal numbers come in a fixed order. Null roles and texts
    are empty; rows without ``conv_id`` belong to no conversation. ``conversations`` may
    name further ones, without turns. Other columns are ignored.

    One row per node, the root (depth 0) included: ``conv_id`` (the smallest conversation
    that starts so), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (ends of the trie below or at the node), ``saved_tokens``
    (words that need not be processed again if every shared start is processed once) and
    ``ends_sha256`` (of the ids of conversations that end here, in order, joined by
    commas). No conversations, no rows.

    Containers with more than ``most_paths`` distinct paths through one turn burst. The
    turn numbers of one conversation are held together, its texts never are.
    """
    paths = write_and_reread(_paths(turns, conversations), "paths")
    dealt, heads = _burst(paths, most_paths)
    none = [F.lit(0).cast("bigint").alias(c) for c in ("children", "leaves", "saved")]
    dealt = dealt.select("*", *none, _after(F.col("at"), 1).alias("turn"))
    below = dealt.filter(F.length("turn") > 0).repartition("head", "turn").sortWithinPartitions("at", "path")
    nodes = write_and_reread(_map_rows(below, _sweep, _NODE + ", head binary"), "trie-nodes")

    parts = nodes.filter(F.col("head").isNotNull()).select(
        "head", F.col("n_convs").alias("convs"), F.col("conv_id").alias("least"), F.lit(1).cast("bigint").alias("children"),
        F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ends"),
    )
    parts = parts.unionByName(dealt.filter(F.length("turn") == 0).select(parts.columns))
    sums = parts.groupBy("head").agg(*[F.sum(c).alias(c) for c in ("convs", "children", "leaves", "saved")], F.min("least").alias("least"), F.max("ends").alias("ends"))
    # Heads are as few as containers that burst; the root's depth is one below theirs.
    tops = heads.join(sums, "head").select("*", F.lit(-1).cast("bigint").alias("at"), F.lit(None).cast("bigint").alias("head_least"))
    upper = _map_rows(tops.coalesce(1).sortWithinPartitions("path"), _sweep, _NODE + ", head binary")
    return nodes.unionByName(upper).drop("head")
