"""Top-1 and row numbering, including the split path for hot groups."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from mergeline.operators import history
from mergeline.operators.ranking import asc_nulls_last, first_per_group, number_rows
from mergeline.plans import catalog
from mergeline.plans.registry import Registry
from mergeline.sources.tables import Feeds


def skewed(spark):
    # One made-up key holds most rows, with runs of identical rows and nulls.
    return spark.range(0, 5000).select(
        F.when(F.col("id") < 3500, F.lit("hot")).otherwise((F.col("id") % 41).cast("string")).alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 53).alias("v"),
        (F.col("id") % 3).alias("w"),
    )


def test_split_numbering_equals_window(spark):
    df = skewed(spark)
    order = [F.col("v").desc_nulls_last(), F.col("w").asc()]
    split = number_rows(df, ["g"], order, hot_group_rows=100, partitions=6)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert Counter(map(tuple, split.select("g", "v", "w", "rank").collect())) == Counter(
        map(tuple, plain.select("g", "v", "w", "rank").collect())
    )


def test_split_numbering_with_long_copy_runs(spark, monkeypatch):
    from mergeline.operators import ranking

    monkeypatch.setattr(ranking, "COPY_CHUNK_ROWS", 7)
    df = skewed(spark).select("g", (F.col("w") * 0).alias("v"), "w")
    order = [F.col("w").asc()]
    split = number_rows(df, ["g"], order, hot_group_rows=100, partitions=4)
    ranks = {}
    for r in split.collect():
        ranks.setdefault(r.g, []).append((r.w, r.rank))
    for g, pairs in ranks.items():
        assert sorted(rank for _, rank in pairs) == list(range(1, len(pairs) + 1))
        by_rank = [w for w, _ in sorted(pairs, key=lambda p: p[1])]
        assert by_rank == sorted(by_rank)


def test_first_per_group_equals_brute_force(spark):
    df = skewed(spark)
    got = {r.g: (r.v, r.w) for r in first_per_group(df, ["g"], [*asc_nulls_last("v"), F.col("w")], ["v", "w"]).collect()}
    expected = {}
    for r in df.collect():
        key = (r.v is None, r.v if r.v is not None else 0, r.w)
        if r.g not in expected or key < expected[r.g][0]:
            expected[r.g] = (key, (r.v, r.w))
    assert got == {g: v for g, (_, v) in expected.items()}


def test_label_current_split_path_matches_window(spark, sf001):
    kept = catalog.registry(spark, sf001).addresses_kept
    cols = ["master_id", "record_id", "line", "postal_code", "city", "country", "start_date", "end_date", "rank", "use"]
    split = history.label_current(kept, hot_group_rows=20).select(*cols)
    plain = history.label_current(kept, hot_group_rows=None).select(*cols)
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))


def test_nest_kept_matches_label_then_nest(spark, sf001):
    reg = catalog.registry(spark, sf001)
    kept = reg.person_addresses_kept
    direct = history.nest_kept(kept)
    via_rank = history.nest_labelled(history.label_current(kept))
    a = {r.master_id: r.addresses for r in direct.collect()}
    b = {r.master_id: r.addresses for r in via_rank.collect()}
    assert a == b


def test_consent_history_of_hot_masters(spark):
    # Made-up answers: one person has most of them, some repeated and some without a date.
    draw = random.Random(3)
    rows = [
        ("hot" if i % 3 else f"p{i % 20}", f"r{i % 4}", "O", draw.random() < 0.5, draw.choice([None, "2020-01-01", "2021-05-05", "2022-02-02"]), i % 50)
        for i in range(600)
    ]
    answers = spark.createDataFrame(rows, "master_id string, record_id string, answer string, opted_out boolean, collected_on string, received_at int")
    hot = spark.createDataFrame([("hot",)], "master_id string")
    split = history.consent_history(answers, hot_masters=hot)
    usual = history.consent_history(answers)
    assert Counter(split.collect()) == Counter(usual.collect())
    in_force = {r.master_id: r.position for r in split.filter("in_force").collect()}
    assert in_force == Counter(r[0] for r in rows)


def test_an_id_with_half_a_million_rows_is_spread(spark):
    """One task would need over a gigabyte of memory for the rows of a larger placeholder id."""
    rows = spark.range(600_000).select(F.when(F.col("id") < 550_000, " 999999999").otherwise(F.col("id").cast("string")).alias("record_id"))
    registry = Registry(Feeds(rows, rows, rows, rows))
    assert [r.record_id for r in registry._hot_ids_of("addresses").collect()] == ["999999999"]
