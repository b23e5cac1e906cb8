"""Links between persons and what is known of them over time. All persons are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import compare
from mergeline.operators.expiry import expiry_notices
from mergeline.operators.match_weights import COMPARED, learn_match_shares, match_weights, pair_patterns
from mergeline.operators.misspellings import misspelt_persons

PERSON = "master_id string, birth_name string, given_names array<string>, birth_date date, gender string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def slip(pick: random.Random, text: str) -> str:
    """``text`` with one character inserted, left out or replaced."""
    i, kind = pick.randrange(len(text)), pick.randrange(3)
    return text[:i] + (pick.choice("AÉ-") if kind < 2 else "") + text[i + (kind > 0) :]


def test_misspelt_persons_equal_comparing_all(spark):
    pick = random.Random(1)
    persons = []
    for i in range(60):
        name = pick.choice(["LI", "ÉTÉ", "MARTIN", "DE LA TOUR-" * pick.choice([1, 9])]) + pick.choice("ABC")
        spelling = [name, pick.choice(["Al", "Marie", "Jean-Noël"]), str(dt.date(1950, 1, 1) + dt.timedelta(pick.randrange(20_000)))]
        for _ in range(4):
            other = list(spelling)
            for _ in range(pick.randrange(4)):
                k = pick.randrange(3)
                day = str(dt.date.fromisoformat(other[2]) + dt.timedelta(pick.choice([1, 10, 365])))
                other[k] = day if k == 2 else slip(pick, other[k])
            persons.append(other)
    persons += [persons[0]] * 3
    rows = [(str(1000 + i), n, [g, "Second"], dt.date.fromisoformat(d), "male") for i, (n, g, d) in enumerate(persons)]
    rows += [("1", None, ["Al"], None, None), ("2", "LIA", [], dt.date(1950, 1, 1), "male"), ("3", "LIA", None, dt.date(1950, 1, 1), "male")]
    expected = Counter()
    for (i, a), (j, b) in combinations(enumerate(persons), 2):
        edits = sum(map(distance, a, b))
        if 0 < edits <= 2:
            expected[str(1000 + i), str(1000 + j), edits] += 1
    assert len(expected) > 100
    assert Counter(map(tuple, misspelt_persons(spark.createDataFrame(rows, PERSON)).collect())) == expected


def test_misspelling_index_is_never_broadcast(spark, capsys):
    """However small the persons look, their index may not fit into memory."""
    persons = spark.createDataFrame([("1", "DOE", ["Al"], dt.date(1950, 1, 1), "male")], PERSON)
    misspelt_persons(persons).explain()
    assert "SortMergeJoin [key#" in capsys.readouterr().out


STAY = "master_id string, line string, postal_code string, city string, start_date date, end_date date"


def made_persons(slips: float) -> list[tuple]:
    """3,000 persons, every fifth registered twice, each value changed in that share of copies."""
    pick = random.Random(3)
    draw = lambda: [f"N{int(400 * pick.random() ** 2)}", f"G{pick.randrange(200)}", dt.date(1930, 1, 1) + dt.timedelta(pick.randrange(30_000)), pick.choice(["male", "female"])]
    rows = []
    for i in range(3000):
        own = draw()
        rows.append(own)
        if i % 5 == 0:
            rows.append([new if pick.random() < slips else old for old, new in zip(own, draw())])
    return [(str(i), n, [g] if pick.random() > 0.05 else None, d, s if pick.random() > 0.1 else "unknown") for i, (n, g, d, s) in enumerate(rows)]


def test_patterns_equal_counting_all_pairs(spark):
    rows = made_persons(0.3)[:300]
    values = [(n, g and g[0], d, None if s == "unknown" else s) for _, n, g, d, s in rows]
    expected = Counter()
    for a, b in combinations(values, 2):
        known = sum(1 << i for i in range(4) if a[i] is not None and b[i] is not None)
        expected[known, sum(1 << i for i in range(4) if known >> i & 1 and a[i] == b[i])] += 1
    table = spark.createDataFrame(rows, PERSON).select("master_id", "birth_name", F.get("given_names", 0).alias("first_given_name"), "birth_date", F.nullif("gender", F.lit("unknown")).alias("gender"))
    assert {k: n for k, n in pair_patterns(table).items() if n} == dict(expected)


def test_weights_recover_the_share_of_slips(spark):
    weights = {r.column_name: r for r in match_weights(spark.createDataFrame(made_persons(0.2), PERSON)).collect()}
    assert list(weights) == list(COMPARED)
    for column, w in weights.items():
        # A changed value is drawn anew and may turn out the same.
        assert w.match_share == pytest.approx(0.8 + 0.2 * w.random_share, abs=0.05), column
        assert w.agree_weight > 0 > w.differ_weight


def test_weights_of_no_persons(spark):
    for r in match_weights(spark.createDataFrame([], PERSON)).collect():
        assert 0 < r.match_share < 1 and r.random_share is None and r.agree_weight is None
    assert all(0 < share < 1 for share in learn_match_shares({(15, 15): 1.0}))
