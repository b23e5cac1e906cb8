"""Cheap estimates for sizing and review: distinct ids, skew, hot keys, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.text import blank_to_null, strip_spaces
from mergeline.sources.tables import Feeds

# Quantiles reported for the per-person address count.
ADDRESS_COUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_ids(feeds: Feeds, rsd: float = 0.01) -> DataFrame:
    """Per source, a HyperLogLog++ estimate of distinct cleansed ids.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    estimates well within 5% of the exact count.
    """
    parts = []
    for source, df in (
        ("patients", feeds.patients),
        ("identifiers", feeds.identifiers),
        ("addresses", feeds.addresses),
        ("optouts", feeds.optouts),
    ):
        ids = blank_to_null(strip_spaces("record_id"))
        parts.append(
            df.agg(F.approx_count_distinct(ids, rsd).cast("double").alias("approx_ids"))
            .select(F.lit(source).alias("source"), "approx_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def address_count_quantiles(resolved_counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the number of address rows per master.

    ``resolved_counts`` has ``master_id`` and ``n_rows`` for each id, so that no
    address row is joined. ``percentile_approx`` has rank error 1/accuracy; the 1.0
    row is the exact maximum.
    """
    per_master = (
        resolved_counts.filter(F.col("master_id").isNotNull())
        .groupBy("master_id")
        .agg(F.sum("n_rows").alias("n"))
    )
    qs = F.array(*[F.lit(q) for q in ADDRESS_COUNT_QUANTILES])
    summary = per_master.agg(
        F.percentile_approx("n", qs, accuracy).alias("_v"),
        F.max("n").alias("_max"),
    )
    rows = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("_v")[i].cast("double").alias("value")) for i, q in enumerate(ADDRESS_COUNT_QUANTILES)],
        F.struct(F.lit(1.0).alias("q"), F.col("_max").cast("double").alias("value")),
    )
    return summary.select(F.inline(rows))


def hot_ids(raw_addresses: DataFrame, phi: float = 0.01) -> DataFrame:
    """Ids holding at least ``phi`` of all address rows with an id.

    Counts are exact (a combined ``groupBy``), which is within any error
    bound; the total comes from a scalar subquery, not a join.
    """
    ids = raw_addresses.select(strip_spaces("record_id").alias("record_id")).filter(F.col("record_id").isNotNull())
    total = ids.select(F.count(F.lit(1))).scalar()
    counts = ids.groupBy("record_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(phi) * total).select(
        "record_id", F.col("_n").cast("double").alias("approx_rows")
    )


def sample_documents(docs: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each document independently with probability ``fraction``.

    The draw is a hash of the document id and the seed, so it does not depend
    on partitioning or row order: the same seed and input give the same
    sample on any cluster.
    """
    unit = F.pmod(F.xxhash64(F.col("master_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return docs.filter(unit < F.lit(fraction))
