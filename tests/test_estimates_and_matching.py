"""Sketch accuracy, sampling, candidate pairs and match-score quality."""

from __future__ import annotations

import itertools
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mergeline.functions.text import blank_to_null, strip_spaces
from mergeline.operators import matching, sketches
from mergeline.plans import catalog
from mergeline.sources.tables import ADDRESSES, REVIEWS, read_feeds, read_table


def test_approx_distinct_ids_within_five_percent(spark, sf001):
    feeds = read_feeds(spark, sf001)
    got = {r.source: r.approx_ids for r in sketches.approx_distinct_ids(feeds).collect()}
    for source, df in (("patients", feeds.patients), ("identifiers", feeds.identifiers),
                       ("addresses", feeds.addresses), ("optouts", feeds.optouts)):
        exact = df.select(blank_to_null(strip_spaces("record_id")).alias("i")).filter("i is not null").distinct().count()
        assert abs(got[source] - exact) <= 0.05 * exact


def test_address_count_quantiles_rank_error(spark, sf001):
    resolved = catalog.registry(spark, sf001).addresses_resolved
    counts = sorted(r.n for r in resolved.filter("master_id is not null").groupBy("master_id").agg(F.count("*").alias("n")).collect())
    got = {r.q: r.value for r in catalog.address_count_quantiles(spark, sf001).collect()}
    assert got[1.0] == counts[-1]
    n = len(counts)
    for q in (0.5, 0.9, 0.99, 0.999):
        v = got[q]
        below = sum(1 for c in counts if c < v) / n
        at_most = sum(1 for c in counts if c <= v) / n
        assert below - 0.01 <= q <= at_most + 0.01


def test_hot_ids_are_exact(spark, sf001):
    raw = read_table(spark, sf001, ADDRESSES)
    ids = [r.i for r in raw.select(strip_spaces("record_id").alias("i")).filter("i is not null").collect()]
    counts = {}
    for i in ids:
        counts[i] = counts.get(i, 0) + 1
    expected = {i: float(c) for i, c in counts.items() if c >= 0.01 * len(ids)}
    got = {r.record_id: r.approx_rows for r in sketches.hot_ids(raw).collect()}
    assert got == expected and "999999999" in got


def test_sample_is_deterministic_and_sized(spark, sf001):
    docs = catalog.fhir_patient_json(spark, sf001)
    n = docs.count()
    f = 0.1
    a = {r.master_id for r in sketches.sample_documents(docs, f, 5).collect()}
    b = {r.master_id for r in sketches.sample_documents(docs.repartition(3), f, 5).collect()}
    assert a == b
    assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    c = {r.master_id for r in sketches.sample_documents(docs, f, 6).collect()}
    assert a != c


def test_duplicate_candidates_brute_force(spark, odd_dir):
    persons = catalog.merge_records(spark, odd_dir)
    blocks = {}
    for r in persons.collect():
        first = r.given_names[0] if r.given_names else None
        if r.birth_name is not None and r.birth_date is not None and first is not None:
            blocks.setdefault((r.birth_name, r.birth_date, first), []).append(r.master_id)
    expected = {tuple(sorted(p)) for ids in blocks.values() for p in itertools.combinations(ids, 2)}
    got = {(r.left_id, r.right_id) for r in matching.duplicate_candidates(persons).collect()}
    assert got == expected


def test_blocks_of_any_size_follow_one_rule(spark):
    # Made-up persons: a block of 10,000, one of three, and two that stand alone.
    rows = [(f"{i:09d}", "DOE", "2000-01-01", ["Jo"]) for i in range(10_000)]
    rows += [(f"50000000{i}", "ROE", "1990-05-05", ["Al"]) for i in range(3)]
    rows += [("900000001", "POE", "1980-01-01", ["Ed"]), ("900000002", "POE", None, ["Ed"])]
    persons = spark.createDataFrame(rows, "master_id string, birth_name string, birth_date string, given_names array<string>")
    got = {tuple(r) for r in matching.duplicate_groups(persons).collect()}
    assert got == {(r[0], "000000000", 10_000) for r in rows[:10_000]} | {(r[0], "500000000", 3) for r in rows[10_000:10_003]}
    few = persons.filter("master_id < '000000060' or master_id >= '500000000'")
    pairs = {tuple(r) for r in matching.duplicate_candidates(few).collect()}
    blocks = ([r[0] for r in rows[:60]], [r[0] for r in rows[10_000:10_003]])
    assert pairs == {p for ids in blocks for p in itertools.combinations(ids, 2)}


def test_match_scores_rank_held_out_reviews(spark, sf001):
    scores = catalog.match_scores(spark, sf001)
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert scores.groupBy("left_id", "right_id").count().filter("count > 1").count() == 0
    reviews = matching.reviewed_pairs(read_table(spark, sf001, REVIEWS))
    held = reviews.filter(matching.is_holdout("review_id")).join(scores, ["left_id", "right_id"])
    assert held.count() == reviews.filter(matching.is_holdout("review_id")).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.95


def test_match_scores_need_no_model_in_tasks(spark, sf0001, capsys):
    """Scores are plain arithmetic on the features, so no fitted model is sent to tasks."""
    catalog.match_scores(spark, sf0001).explain()
    assert "UDF" not in capsys.readouterr().out


def test_match_scores_compare_every_pair_once(spark, sf0001):
    """What is scored is read from the written features, not compared again."""
    files = catalog.match_scores(spark, sf0001).inputFiles()
    assert files and all("/pair-features-" in f for f in files)
