"""Quality rules for documents and for the hosts that they come from.

Each document is measured once. Failures are then counted by host and rule, and
each host's failure rate is drawn towards the corpus by a beta prior fitted to all
hosts: a host with few documents is judged mostly by the corpus, a host with many
by its own record. Documents of a host that stands out are dropped with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.llm.words import WHITE_SPACE, WORD, bound, words
from mergeline.session import write_and_reread

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class HostRules:
    """A document fails with fewer words or more repetition than this; a host is
    rejected when its failure rate for a rule exceeds both bounds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_dup_lines_percent: int = 30
    max_host_rate: float = 0.5
    max_times_corpus_rate: float = 2.0


def repeated_words(all_words: Column) -> Column:
    """Words inside a 3-word window that the text holds at least twice."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - 3),
        lambda i: F.xxhash64(all_words[i], all_words[i + 1], all_words[i + 2]),
    )

    def places(ordered: Column) -> Column:
        same = lambda entry, k: F.get(ordered, k)["of"] == entry["of"]
        found = F.transform(
            ordered,
            lambda e, k: F.when(F.coalesce(same(e, k - 1), F.lit(False)) | F.coalesce(same(e, k + 1), F.lit(False)), e["at"]),
        )
        return F.sort_array(F.filter(found, lambda at: at.isNotNull()))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda here, k: F.least(F.lit(3), F.coalesce(here - F.get(at, k - 1), F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(of: Column) -> Column:
        numbered = F.transform(of, lambda w, i: F.struct(w.alias("of"), i.alias("at")))
        some = bound(bound(F.sort_array(numbered), places), covered)
        return F.when(F.size(F.array_distinct(of)) < F.size(of), some).otherwise(0)

    return F.when(F.size(all_words) > 3, bound(windows, count)).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of :data:`MEASURES` over the whole text; zeros for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return bound(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
            bound(lines, F.size).alias("n_lines"),
        ),
    )


def prior_strength(chance: float, spread: float, hosts_per_document: float) -> float | None:
    """How many documents the corpus counts for when a host's rate is estimated.

    ``chance`` is the variance of one document's failure and ``spread`` that of the rates
    of hosts, weighted by their documents. None if hosts differ by no more than chance.
    """
    # What samples of the hosts' sizes would differ by anyway is taken off.
    beyond = spread - chance * hosts_per_document
    if beyond <= 0 or hosts_per_document >= 1:
        return None
    between = beyond / (1 - hosts_per_document)
    return max(chance / between - 1, 0.0)


def rejected_hosts(measured: DataFrame, rules: HostRules) -> DataFrame:
    """``host`` of every host whose shrunk failure rate is too high for a rule."""
    m = F.col("measures")
    failures = {
        "few_words": m["n_words"] < rules.min_words,
        "repetition": 100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"],
        "symbols": m["n_symbols"] > rules.max_symbols_per_word * m["n_words"],
        "dup_lines": 100 * m["n_dup_lines"] > rules.max_dup_lines_percent * m["n_lines"],
    }
    hosts = measured.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(failed).alias(rule) for rule, failed in failures.items()]
    )
    hosts = write_and_reread(hosts, "hosts")
    n, prior = F.col("n"), {}
    overall = hosts.agg(F.sum(n).alias("n"), F.count(n).alias("hosts"), *[F.sum(r).alias(r) for r in failures]).first()
    if not overall["n"]:
        return hosts.select("host")
    means = {rule: overall[rule] / overall["n"] for rule in failures}
    spread = hosts.agg(*[(F.sum(n * F.pow(F.col(r) / n - means[r], 2)) / F.sum(n)).alias(r) for r in failures]).first()
    for rule, mean in means.items():
        chance = mean * (1 - mean)
        strength = prior_strength(chance, spread[rule], overall["hosts"] / overall["n"])
        prior[rule] = float(overall["n"]) if strength is None else strength
    too_high = [
        (F.col(rule) + prior[rule] * mean) / (n + prior[rule]) > max(rules.max_host_rate, rules.max_times_corpus_rate * mean)
        for rule, mean in means.items()
    ]
    return hosts.filter(F.greatest(*too_high)).select("host")


def apply_quality_rules(
    docs: DataFrame, rules: HostRules = HostRules(), *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", whole: bool = False
) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``id_col``, :data:`MEASURES`, ``base_failed`` (too few words or too much
    repetition), ``host_rejected`` and ``kept``, and with ``whole`` the input row as
    the struct ``document``. One row per input row. A null or empty text has no
    words and fails; a null host is never rejected. Other columns are ignored.
    """
    carried = [F.struct("*").alias("document")] if whole else []
    measured = write_and_reread(
        docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("measures"), *carried),
        "measures",
    )
    rejected = write_and_reread(rejected_hosts(measured, rules), "rejected-hosts").select("host", F.lit(True).alias("host_rejected"))
    judged = measured.join(rejected, "host", "left")
    base_failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    return (
        judged.select(
            F.col("id").alias(id_col), *[F.col("measures")[m].alias(m) for m in MEASURES],
            F.coalesce("host_rejected", F.lit(False)).alias("host_rejected"), *(["document"] if whole else []),
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )
