"""Chain following and id clusters against plain-Python walks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mergeline.operators import chains, identity
from mergeline.sources.tables import IDENTIFIERS, read_table


def walk(edges: dict[str, str]) -> dict[str, tuple]:
    out = {}
    for start in edges:
        seen, cur, hops = {start}, edges[start], 1
        while cur in edges:
            if cur in seen:
                out[start] = (None, None, True)
                break
            seen.add(cur)
            cur, hops = edges[cur], hops + 1
        else:
            out[start] = (cur, hops, False)
    return out


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_follow_id_chains_made_up_edges(spark):
    # Made-up edges: a chain, a 2-cycle, a 3-cycle, a self-edge, a path into a cycle, a star.
    edges = {
        "a": "b", "b": "c", "c": "d",
        "p": "q", "q": "p",
        "x": "y", "y": "z", "z": "x",
        "s": "s",
        "t": "x",
        "k1": "hub", "k2": "hub", "k3": "hub",
    }
    df = spark.createDataFrame(list(edges.items()), "retired_id string, successor_id string")
    got = {r.retired_id: (r.final_id, r.hops, r.endless) for r in chains.follow_id_chains(df).collect()}
    assert got == walk(edges)


def shuffled_path(n: int) -> list[str]:
    ids = [f"{i:09d}" for i in range(n)]
    random.Random(n).shuffle(ids)
    return ids


def test_a_long_shuffled_chain_and_cycle(spark):
    # Made-up ids, so that neighbours on the chain or cycle are no neighbours in order.
    chain, ring = shuffled_path(5000), [f"r{x}" for x in shuffled_path(5000)]
    edges = list(zip(chain, chain[1:])) + list(zip(ring, ring[1:] + ring[:1]))
    df = spark.createDataFrame(edges, "retired_id string, successor_id string")
    got = {r.retired_id: (r.final_id, r.hops, r.endless) for r in chains.follow_id_chains(df).collect()}
    expected = {x: (chain[-1], len(chain) - 1 - i, False) for i, x in enumerate(chain[:-1])}
    assert got == expected | {x: (None, None, True) for x in ring}
    on_cycle = {tuple(r) for r in chains.retirement_cycles(df).collect()}
    assert on_cycle == {(min(ring), x, len(ring)) for x in ring}


def test_follow_id_chains_on_registry(spark, sf001):
    crosswalk = identity.retired_crosswalk(read_table(spark, sf001, IDENTIFIERS))
    edges = {r.retired_id: r.successor_id for r in crosswalk.collect()}
    got = {r.retired_id: (r.final_id, r.hops, r.endless) for r in chains.follow_id_chains(crosswalk).collect()}
    assert got == walk(edges)


def test_id_clusters_on_registry(spark, odd_dir):
    raw = read_table(spark, odd_dir, IDENTIFIERS)
    nodes, _ = chains.registry_graph(raw)
    node_list = [r.node for r in nodes.collect()]
    rows = identity.retirement_rows(raw).filter(F.col("retired_id").isNotNull() & F.col("successor_id").isNotNull())
    pairs = [(r.retired_id, r.successor_id) for r in rows.collect()]
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in chains.id_clusters(raw).collect()}
    assert got == components(node_list, pairs)


def test_id_clusters_long_path(spark):
    # A made-up registry whose retirement edges form one long path of shuffled ids.
    path = shuffled_path(5000)
    rows = [(a, "DEPRECIE", b, "2020-01-01") for a, b in zip(path, path[1:])]
    raw = spark.createDataFrame(rows, "record_id string, status string, successor_id string, modified_on string")
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in chains.id_clusters(raw).collect()}
    assert got == {x: ("000000000", 5000) for x in path}


def cycles(edges: dict[str, str]) -> set[tuple]:
    out = set()
    for start in edges:
        cur, hops, seen = edges[start], 1, [start]
        while cur in edges and cur != start and cur not in seen:
            seen.append(cur)
            cur, hops = edges[cur], hops + 1
        if cur == start:
            out.add((min(seen), start, hops))
    return out


def test_retirement_cycles_made_up_edges(spark):
    # Made-up edges: a chain, cycles of length 1, 2, 3 and 5, tails into cycles.
    edges = {"a": "b", "b": "c", "s": "s", "p": "q", "q": "p", "x": "y", "y": "z", "z": "x", "t": "x", "u": "t",
             "c1": "c2", "c2": "c3", "c3": "c4", "c4": "c5", "c5": "c1", "k": "c3"}
    df = spark.createDataFrame(list(edges.items()), "retired_id string, successor_id string")
    got = {(r.cycle_id, r.record_id, r.cycle_length) for r in chains.retirement_cycles(df).collect()}
    assert got == cycles(edges)


def test_retirement_cycles_on_registry(spark, odd_dir):
    crosswalk = identity.retired_crosswalk(read_table(spark, odd_dir, IDENTIFIERS))
    edges = {r.retired_id: r.successor_id for r in crosswalk.collect()}
    got = {(r.cycle_id, r.record_id, r.cycle_length) for r in chains.retirement_cycles(crosswalk).collect()}
    assert got == cycles(edges)
