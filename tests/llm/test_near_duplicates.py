"""Near-duplicate texts and vectors against comparing every pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from made_documents import WORDS, empty_table, odd_documents, odd_table, prose

from mergeline.llm.embedding_neighbors import CosineMatch, near_embeddings
from mergeline.llm.shingle_join import ShingleMatch, join_near_duplicates, meetings
from mergeline.llm.signature_tree import SignatureJoin


class Groups(dict):
    def top(self, x):
        while self[x] != x:
            x = self[x]
        return x

    def join(self, a, b):
        a, b = sorted((self.top(a), self.top(b)))
        self[b] = a


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_groups(rows, width, percent):
    sets = [(doc, shingle_set(text, width)) for doc, text in rows]
    groups = Groups({doc: doc for doc, _ in sets})
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and 100 * len(x & y) >= percent * len(x | y):
                groups.join(a, b)
    return Counter((doc, len(x), groups.top(doc)) for doc, x in sets)


def edited_copies() -> list[tuple]:
    pick, rows = random.Random(3), []
    for k in range(240):
        words = prose(k % 24, (3, 5, 12, 60, 150)[k % 5]).split(" ")
        for _ in range(pick.choice([0, 0, 0, 0, 1, 3])):
            words[pick.randrange(len(words))] = pick.choice(WORDS)
        rows.append((k, (" ".join(words), "\n".join(words).upper())[k % 2]))
    return rows


def test_groups_of_edited_copies(spark):
    rows = edited_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = expected_groups(rows, 4, 85)
    assert len({group for _, _, group in expected}) < 200
    assert Counter(map(tuple, join_near_duplicates(docs).collect())) == expected
    # Clusters dealt out in blocks give the same groups.
    blocks = ShingleMatch(block_shingles=500)
    assert Counter(map(tuple, join_near_duplicates(docs, blocks).collect())) == expected


def test_only_blocks_of_similar_sizes_meet(spark):
    """A family of half-similar texts from 20 to 20,000 shingles, far too large for a task."""
    sizes = [int(20 * 1.0077**i) for i in range(900)]
    family = spark.createDataFrame([(i, 7, n) for i, n in enumerate(sizes)], "id long, cluster long, n_shingles long")
    how = ShingleMatch(block_shingles=150_000)
    tasks, blocks = {}, set()
    for row in meetings(family, how).collect():
        assert len(set(row.meetings)) == len(row.meetings)
        for low, high in row.meetings:
            tasks.setdefault((low, high), set()).add(row.id)
            blocks |= {low, high}
    met = {(a, b) for members in tasks.values() for a in members for b in members}
    assert all((a, b) in met for a, x in enumerate(sizes) for b, y in enumerate(sizes) if 85 * max(x, y) <= 100 * min(x, y))
    assert len(tasks) < len(blocks) * (len(blocks) - 1) / 8
    assert all(sum(sizes[i] for i in members) < 4 * how.block_shingles for members in tasks.values())
    assert {len(r.meetings) for r in meetings(family, ShingleMatch(block_shingles=10**9)).collect()} == {1}


def test_groups_of_odd_documents(spark):
    rows = [(doc, text) for doc, text, _ in odd_documents() if doc is not None]
    got = Counter(map(tuple, join_near_duplicates(odd_table(spark).filter("doc_id is not null")).collect()))
    assert got == expected_groups(rows, 4, 85)
    assert join_near_duplicates(odd_table(spark)).count() == len(odd_documents())
    assert join_near_duplicates(empty_table(spark)).count() == 0


def test_a_group_of_near_copies_takes_few_comparisons(monkeypatch):
    import mergeline.llm.signature_tree as tree

    rng, calls = np.random.default_rng(1), []
    base = rng.integers(0, 1 << 62, 300, np.uint64)
    sets = [np.unique(np.append(np.delete(base, rng.integers(300)), rng.integers(0, 1 << 62, 1, np.uint64))) for _ in range(2000)]
    exact = tree.overlap
    monkeypatch.setattr(tree, "overlap", lambda a, b: calls.append(1) or exact(a, b))
    assert len(list(SignatureJoin(sets, 85).links())) == 1999
    assert len(calls) < 3 * len(sets)


def vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(80, 64))
    rows = [(k, (centres[k % 80] + rng.normal(size=64) * rng.choice([0, 0.1, 0.3, 0.36, 0.5])).tolist()) for k in range(500)]
    strange = [None, [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [], [1.0, 2.0]]
    return rows + [(1000 + i, v) for i, v in enumerate(strange)] + [(1100, [2 * x for x in rows[0][1]]), (1101, rows[0][1])]


def test_links_of_vectors(spark):
    rows = vectors()
    usable = [(i, np.array(v)) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    links, groups = Counter(), Groups({i: i for i, _ in rows})
    for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.9, 1))):
        for x in (a, b):
            links[usable[x][0]] += 1
        groups.join(usable[a][0], usable[b][0])
    expected = {(i, links[i], groups.top(i), groups.top(i) == i) for i, _ in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'extra' as id", "1 as links")
    assert set(map(tuple, near_embeddings(table).collect())) == expected
    assert set(map(tuple, near_embeddings(table, CosineMatch(block=3)).collect())) == expected
    assert near_embeddings(table.limit(0)).count() == 0
