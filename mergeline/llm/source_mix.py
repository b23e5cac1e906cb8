"""Mixing sources to target shares of words.

Each source gets a target; as many whole copies of all its documents as fit are
certain, and the rest is drawn by Pareto order sampling: every document has an
inclusion probability, a random number's odds are divided by the odds of that
probability, and the documents with the smallest ratios are taken until the
source's words are used up. The probabilities lean towards shorter documents, so
that a given number of words spreads over more of them, and add up to the target.
The random number is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeline.llm.words import word_count
from mergeline.session import write_and_reread

#: Steps in which ranks are first summed up; only one step is then ranked singly.
_STEPS = 4096
#: Words at which a document's preference is half that of a very short one.
_HALF_PREFERENCE = 500


@dataclass(frozen=True)
class MixPlan:
    """``weights`` repeat over the sources by name; ``share`` is the size of the mix
    against all documents; no source exceeds ``max_copies`` times its size."""

    weights: Sequence[float] = (3.0, 1.0, 2.0)
    share: float = 1.5
    max_copies: int = 2
    seed: int = 0


def source_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    What a source cannot take is shared again by weight. Sources reach their limit
    in the order of limit over weight, so one pass in that order settles all. The
    table has one row per source, whatever the number of documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in plan.weights]), 1 + (F.row_number().over(by_name) - 1) % len(plan.weights))
    limits = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(plan.max_copies))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = plan.share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    full = limits.withColumn("full", F.col("most") * weight_left <= F.col("weight") * left)
    spare = plan.share * F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * spare / open_weight))
    return full.select("source", "source_size", "mean_preference", target.alias("target"))


def _preference(size: Column) -> Column:
    return _HALF_PREFERENCE / (_HALF_PREFERENCE + size)


def _rank(seed: int) -> Column:
    """The Pareto ratio of a document as a number from 0 to 1; smaller goes first."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 11)
    u = (bits + 0.5) / float(1 << 53)
    p = F.col("chance") * (1 + (1 - F.col("chance")) * (_preference(F.col("size")) - F.col("mean_preference")))
    ratio = u / (1 - u) * (1 - p) / p
    return F.when(F.col("chance") > 0, ratio / (1 + ratio)).otherwise(1.0)


def _same_source(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def draw(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """The draw for ``docs`` (``id``, ``source``, ``size``), one row per source:
    ``whole`` certain copies, and one more for documents whose rank is at most
    ``last_rank`` or equal to ``closing_rank``."""
    sources = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        (F.sum(F.col("size") * _preference(F.col("size"))) / F.greatest(F.sum("size"), F.lit(1))).alias("mean_preference"),
    )
    aims = source_targets(sources, plan)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    aims = aims.withColumn("whole", whole).withColumn("rest", rest)
    aims = aims.withColumn("chance", F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(0.0))
    aims = write_and_reread(aims.withColumnRenamed("source", "of"), "targets")

    ranked = docs.join(aims, _same_source("source", "of")).filter("chance > 0 and size > 0").withColumn("rank", _rank(plan.seed))
    ranked = write_and_reread(ranked.select("of", "rank", "size", "rest", F.floor(F.col("rank") * _STEPS).alias("step")), "ranks")
    steps = ranked.groupBy("of", "step").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    before = Window.partitionBy("of").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("taken", F.coalesce(F.sum("size").over(before), F.lit(0)))
    partly = steps.filter("taken <= rest and taken + size > rest").select(F.col("of").alias("in"), F.col("step").alias("at"), "taken")
    partly = write_and_reread(partly, "steps")
    inside = ranked.join(partly, _same_source("of", "in") & (F.col("step") == F.col("at"))).groupBy("of", "rank").agg(
        F.sum("size").alias("size"), F.first("rest").alias("rest"), F.first("taken").alias("taken"), F.first("at").alias("at")
    )
    upto = Window.partitionBy("of").orderBy("rank")
    inside = inside.withColumn("upto", F.col("taken") + F.sum("size").over(upto))
    fits = F.col("upto") <= F.col("rest")
    cuts = inside.groupBy("of").agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("at") / _STEPS - 1e-12).alias("last_rank"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("taken"))).alias("gap"),
    )
    cuts = write_and_reread(cuts.withColumnRenamed("of", "in"), "cuts")
    # One more document, the one whose size closes the remaining gap best.
    closing = (
        ranked.join(cuts, _same_source("of", "in")).filter("rank > last_rank and abs(size - gap) < gap")
        .groupBy("of").agg(F.min_by("rank", F.struct(F.abs(F.col("size") - F.col("gap")), "rank")).alias("closing_rank"))
        .withColumnRenamed("of", "by")
    )
    drawn = aims.join(cuts, _same_source("of", "in"), "left").join(closing, _same_source("of", "by"), "left")
    return write_and_reread(
        drawn.select("of", "source_size", "target", "whole", "chance", "mean_preference", "last_rank", "closing_rank"), "draw"
    )


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan(), *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", whole: bool = False) -> DataFrame:
    """How often the mix takes every document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (of the source,
    in words), ``copies`` and ``taken`` (words, repeats counted), and with ``whole``
    the input row as the struct ``document``. One row per input row. Null sources
    form one source, last in order; null and empty texts have no words. Rows that
    agree in id and size are taken alike. Other columns are ignored.
    """
    named = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        *([F.struct("*").alias("document")] if whole else []),
    )
    sized = write_and_reread(named, "sizes")
    drawn = draw(sized.select("id", "source", "size"), plan)
    more = (F.col("rank") <= F.col("last_rank")) | (F.col("rank") == F.col("closing_rank"))
    copies = F.col("whole") + F.when((F.col("chance") > 0) & F.coalesce(more, F.lit(False)), 1).otherwise(0)
    return sized.join(drawn, _same_source("source", "of")).withColumn("rank", _rank(plan.seed)).withColumn("copies", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        *(["document"] if whole else []),
    )
