"""Quality rules, the quality classifier and source mixing."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from made_documents import empty_table, odd_documents, odd_table, prose

from mergeline.llm.additive_quality import Boosting, fit, score_quality, word_weights
from mergeline.llm.host_rules import MEASURES, apply_quality_rules, prior_strength
from mergeline.llm.source_mix import MixPlan, mix_sources


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


REPETITIVE = ["a b c a b c", "a a a a", "x y\nx y\n\nx y\n", "# a|b <c>", "a b c d a b c", "one two three"]


def test_measures_match_a_plain_count(spark):
    rows = odd_documents() + [(200 + i, t, "host0") for i, t in enumerate(REPETITIVE)]
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert Counter((r.doc_id, *[r[m] for m in MEASURES]) for r in judged.collect()) == Counter((doc, *measured(t)) for doc, t, _ in rows)
    for r in judged.collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and not r.host_rejected)


def test_a_host_full_of_failures_is_rejected_with_its_good_documents(spark):
    good, bad = prose(1, 80), "buy now " * 60
    rows = [(i, prose(i, 80), f"good{i % 20}") for i in range(400)]
    rows += [(1000 + i, bad if i % 10 else good, "junk") for i in range(60)] + [(2000, bad, "small"), (2001, good, "small")]
    rows += [(3000 + i, bad, None) for i in range(5)] + [(3010, good, None)]
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in judged.filter("kept").collect()}
    assert kept == {*range(400), 2001, 3010}


def test_the_prior_of_made_hosts_is_recovered():
    """Two documents for each host, whose failure rates come from a known beta distribution."""
    rng = np.random.default_rng(4)
    for strength in (1.0, 5.0, 20.0):
        rates = rng.beta(0.2 * strength, 0.8 * strength, 400_000)
        failed = rng.binomial(2, rates) / 2
        mean = failed.mean()
        assert abs(prior_strength(mean * (1 - mean), ((failed - mean) ** 2).mean(), 0.5) / strength - 1) < 0.1
    assert prior_strength(0.16, 0.08, 0.5) is None and prior_strength(0.16, 0.16, 1.0) is None
    assert prior_strength(0.16, 0.16, 0.5) == 0


def test_rules_carry_whole_rows_and_bear_empty_tables(spark):
    docs = odd_table(spark)
    back = apply_quality_rules(docs, whole=True).select("document.*")
    assert back.columns == docs.columns
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))
    assert apply_quality_rules(empty_table(spark)).count() == 0


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit(x[:3000], y[:3000], Boosting(rounds=60))
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert (fit(x, np.ones(4000)).score(x) > 0.9).all()


def test_quality_scores_on_held_out_documents(spark):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()), "s") for i in range(600)]
    docs = spark.createDataFrame(rows + odd_documents()[30:], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(700, None)], "doc_id long, quality int")
    scored = score_quality(docs, labels).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    new = [r for r in scored if r.held_out and (r.doc_id or 600) < 100]
    assert new and all(r.predicted == (r.doc_id % 3 > 0) for r in new)
    # Labels of held-out documents change nothing.
    from mergeline.llm.additive_quality import held_out

    fewer = labels.filter(~held_out("doc_id"))
    assert {(r.doc_id, r.score) for r in score_quality(docs, fewer).collect()} == {(r.doc_id, r.score) for r in scored}


def test_quality_is_learnt_from_wording(spark):
    """Texts of one shape; good ones use a few words that bad ones never do, and the reverse."""
    telling = {1: ["theorem", "harvest", "violin"], 0: ["jackpot", "casino", "bonus"]}
    quality = {i: i // 3 % 2 for i in range(900)}
    texts = {i: " ".join(w[:5] + "." if k % 9 == 8 else w for k, w in enumerate((prose(i, 40).lower().replace(".", "") + " " + telling[quality[i]][i % 3]).split())) for i in range(900)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame(list(quality.items()), "doc_id long, quality int")
    new = [r for r in score_quality(docs, labels).collect() if r.held_out]
    assert len(new) > 200
    assert sum(r.predicted == quality[r.doc_id] for r in new) > 0.95 * len(new)


def test_word_weights_match_their_definition():
    weights = word_weights(np.array([0, 30, 0, 3]), np.array([0, 0, 10, 1]), 30, 10)
    assert weights[0] == pytest.approx(0) and weights[3] == pytest.approx(0)
    assert weights[1] == pytest.approx(np.log((31.5 / 30) / (0.5 / 10))) and weights[2] < -2
    assert not word_weights(np.ones(4), np.zeros(4), 5, 0).any()


def test_quality_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(odd_table(spark), none).collect()} == {0.5}
    assert score_quality(empty_table(spark), none).count() == 0


def shared_targets(sizes: dict, plan: MixPlan) -> dict:
    """Share by weight, cut what is too much, and share that again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: plan.weights[i % len(plan.weights)] for i, s in enumerate(names)}
    left, full = plan.share * sum(sizes.values()), {}
    while True:
        total = sum(w for s, w in weights.items() if s not in full)
        targets = {s: left * weights[s] / total for s in names if s not in full}
        above = {s: plan.max_copies * sizes[s] for s, t in targets.items() if t > plan.max_copies * sizes[s]}
        if not above:
            return targets | full
        full |= above
        left -= sum(above.values())


@pytest.mark.parametrize("plan", [MixPlan(), MixPlan(weights=(1.0, 9.0), share=0.4, seed=3)])
def test_sources_meet_their_targets(spark, plan):
    rows = [(i, prose(i, 20 + i % 90), (None, "a", "b", "B", "é")[min(i % 9, 4)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in mix_sources(docs, plan).collect()}
    sizes, taken = Counter(), Counter()
    for doc, text, source in rows:
        r = mixed[doc]
        assert r.size == len(text.split()) and r.taken == r.copies * r.size <= plan.max_copies * r.size
        sizes[source] += r.size
        taken[source] += r.taken
    targets = shared_targets(sizes, plan)
    for doc, _, source in rows:
        assert mixed[doc].source_size == sizes[source]
        assert mixed[doc].target == pytest.approx(targets[source])
    assert all(taken[s] == pytest.approx(targets[s], rel=0.02) for s in targets)
    assert {r.doc_id: r for r in mix_sources(docs.repartition(7), plan).collect()} == mixed


def test_mixing_odd_rows(spark):
    docs = odd_table(spark)
    mixed = mix_sources(docs, whole=True)
    assert sorted(map(str, mixed.select("document.*").collect())) == sorted(map(str, docs.collect()))
    assert mix_sources(empty_table(spark)).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, "", "b")], "doc_id long, text string, source string")
    assert [r.taken for r in mix_sources(blank).collect()] == [0, 0]
