"""Graph jobs over retirement edges.

Every retired id has one edge. Chains are followed by pointer doubling: each round
every id that is still on its way jumps to its pointer's pointer, so a chain of length
L takes log2(L) rounds, and ids whose chain is one edge long take none. A round that
brings no id to an end shows that all those left run in cycles. Rounds are written to
the shared work folder and read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.text import blank_to_null, strip_spaces
from mergeline.operators.components import component_labels
from mergeline.operators.identity import retirement_rows
from mergeline.session import write_and_reread


def follow_id_chains(edges: DataFrame) -> DataFrame:
    """Walk every retired id's chain of successors to its end.

    ``edges`` has one ``(retired_id, successor_id)`` per retired id. Output,
    one row per retired id: ``final_id`` (first id on the walk without an
    edge), ``hops`` (edges taken, at least 1) and ``endless`` (the walk never
    ends; then ``final_id`` and ``hops`` are null).
    """
    onward = edges.select(F.col("retired_id").alias("ptr"), F.lit(False).alias("ended"))
    steps = edges.select(F.col("retired_id").alias("node"), F.col("successor_id").alias("ptr"), F.lit(1).cast("bigint").alias("hops"))
    steps = write_and_reread(steps.join(onward, "ptr", "left").fillna(True, "ended").select("node", "ptr", "hops", "ended"), "chains")
    arrived, moving = [steps.filter("ended")], steps.filter("not ended")
    while not moving.isEmpty():
        ahead = reduce(DataFrame.unionByName, arrived, moving)
        ahead = ahead.select(F.col("node").alias("ptr"), F.col("ptr").alias("next"), F.col("hops").alias("more"), "ended")
        moved = moving.drop("ended").join(ahead, "ptr")
        moved = write_and_reread(moved.select("node", F.col("next").alias("ptr"), (F.col("hops") + F.col("more")).alias("hops"), "ended"), "chains")
        if moved.filter("ended").isEmpty():
            # Of the ids that still have an end ahead, the nearest would have reached it.
            break
        arrived.append(moved.filter("ended"))
        moving = moved.filter("not ended")
    walks = reduce(DataFrame.unionByName, arrived, moving)
    return walks.select(
        F.col("node").alias("retired_id"), F.when(F.col("ended"), F.col("ptr")).alias("final_id"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"), (~F.col("ended")).alias("endless"),
    )


def chain_end_edges(chains: DataFrame) -> DataFrame:
    """Edges from each retired id straight to the end of its chain; ids whose
    chain is endless get no edge and so keep their own id."""
    return chains.filter(~F.col("endless")).select("retired_id", F.col("final_id").alias("successor_id"))


def registry_graph(raw_identifiers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every stripped id of the registry) and edges (every retirement row
    with both ids, conflicting ones included)."""
    ids = raw_identifiers.select(
        blank_to_null(strip_spaces("record_id")).alias("a"),
        blank_to_null(strip_spaces("successor_id")).alias("b"),
    )
    nodes = (
        ids.select(F.explode(F.array("a", "b")).alias("node"))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    rows = retirement_rows(raw_identifiers).filter(
        F.col("retired_id").isNotNull() & F.col("successor_id").isNotNull()
    )
    edges = rows.select(F.col("retired_id").alias("u"), F.col("successor_id").alias("v"))
    return nodes, edges


def id_clusters(raw_identifiers: DataFrame) -> DataFrame:
    """Every registry id with its component's smallest id and size."""
    nodes, edges = registry_graph(raw_identifiers)
    labels = nodes.join(component_labels(edges, "u", "v"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("record_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def retirement_cycles(edges: DataFrame) -> DataFrame:
    """Every id that lies on a retirement cycle: ``(cycle_id, record_id,
    cycle_length)``, ``cycle_id`` being the smallest id of its cycle.

    Only endless chains are looked at. As their ids jump on, fewer and fewer ids are
    reached; once a round reaches as many as the one before, those are the cycles.
    """
    endless = follow_id_chains(edges).filter("endless").select("retired_id")
    steps = edges.join(endless, "retired_id", "left_semi").select(F.col("retired_id").alias("node"), F.col("successor_id").alias("ptr"))
    jumps = steps = write_and_reread(steps, "endless-chains")
    before, reached = None, steps.select("ptr").distinct().count()
    while reached != before:
        ahead = jumps.select(F.col("node").alias("ptr"), F.col("ptr").alias("next"))
        jumps = write_and_reread(jumps.join(ahead, "ptr").select("node", F.col("next").alias("ptr")), "endless-chains")
        before, reached = reached, jumps.select("ptr").distinct().count()
    rings = steps.join(jumps.select(F.col("ptr").alias("node")), "node", "left_semi")
    members = write_and_reread(component_labels(rings, "node", "ptr"), "cycles")
    lengths = members.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_length"))
    return members.join(lengths, "label").select(F.col("label").alias("cycle_id"), F.col("node").alias("record_id"), "cycle_length")
