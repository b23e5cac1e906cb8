"""Connected components of a graph given as a table of edges.

Alternating large-star and small-star steps: every step re-hangs neighbours on
the smallest node in sight, until each component is one star around its
smallest node. The number of steps grows with the logarithm of the longest
path. Each step is written to the shared work folder and read back, so a lost
executor costs one step and the planner sees the real size of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.session import write_and_reread


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = both.groupBy("node").agg(F.min("other").alias("_least"))
    return (
        both.filter(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "_least").alias("low"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("_least"))
    moved = (
        edges.join(smallest, "high")
        .filter(F.col("low") != F.col("_least"))
        .select(F.col("low").alias("high"), F.col("_least").alias("low"))
    )
    return smallest.select("high", F.col("_least").alias("low")).unionByName(moved).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, label)``: the smallest node of each node's component.

    ``edges`` links column ``left`` with column ``right`` in either direction;
    repeated edges are harmless, edges with a null end are ignored. A node
    whose only edge leads to itself is its own component. Nodes without an
    edge do not appear.
    """
    a, b = F.col(left), F.col(right)
    known = edges.filter(a.isNotNull() & b.isNotNull())
    pairs = known.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    pairs = write_and_reread(pairs, "edges")
    alone = pairs.filter(F.col("high") == F.col("low")).select("low")
    stars = pairs.filter(F.col("high") != F.col("low"))
    before, now = None, _fingerprint(stars)
    while now != before and now[0]:
        stars = write_and_reread(_hang_larger(stars), "edges")
        stars = write_and_reread(_hang_smaller(stars), "edges")
        before, now = now, _fingerprint(stars)
    labels = stars.select(F.col("high").alias("node"), F.col("low").alias("label"))
    centres = stars.select("low").unionByName(alone).distinct()
    centres = centres.join(stars.select(F.col("high").alias("low")), "low", "left_anti")
    return labels.unionByName(centres.select(F.col("low").alias("node"), F.col("low").alias("label")))
