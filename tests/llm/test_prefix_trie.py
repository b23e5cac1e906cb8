"""Tries of conversation prefixes against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from mergeline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def nodes_by_hand(conversations: dict[int, list[tuple]]) -> Counter:
    """Every node from the lists of (role, text) of all conversations."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    saved, leaves = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * words
            leaves[node[:d]] += not children[node]
    rows = Counter()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows[min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def made_conversations() -> dict[int, list[tuple]]:
    """Few different turns, so that starts are shared; copies, long and empty turns."""
    pick = random.Random(5)
    turns = [("user", "a b c"), ("assistant", "a b c"), ("user", ""), ("", "user"), ("user", " one\ntwo "), ("system", "x" * 5000)]
    found = {i * 7919 % 50_021: [pick.choice(turns[: 2 + i % 5]) for _ in range(pick.randrange(1, 7))] for i in range(1, 250)}
    common = [turns[5]] * 70
    found |= {60_000 + i: [*common, turns[i % 3], turns[i % 2]][: 71 + i % 2] for i in range(30)}
    found |= {100_000 + 9_000 * i: [turns[0], turns[4]] for i in range(40)}
    found[-5] = [turns[1]] * 400
    return found


@pytest.mark.parametrize("most_paths", [6, 50_000])
def test_every_prefix_is_a_node(spark, most_paths):
    made = made_conversations()
    rows = [(c, None if k == 0 else k, role or None, text or None) for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    random.Random(6).shuffle(rows)
    rows.append((None, 1, "user", "no conversation"))
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'extra' as path", "1 as head", "2 as depth")
    silent = spark.createDataFrame([(3,), (70_001,), (-5,)], "conv_id long")
    expected = nodes_by_hand({3: [], 70_001: []} | made)
    assert Counter(map(tuple, prefix_trie(turns, conversations=silent, most_paths=most_paths).collect())) == expected


def test_repeated_turns_come_in_a_fixed_order(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = prefix_trie(spark.createDataFrame([], SCHEMA), conversations=spark.createDataFrame([(4,)], "conv_id long"))
    assert Counter(map(tuple, alone.collect())) == nodes_by_hand({4: []})
