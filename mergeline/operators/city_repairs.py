"""Cities that an address lacks or misspells, learnt from others with the same postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.text import fold_accents

MAX_EDITS = 2


def city_repairs(addresses: DataFrame) -> DataFrame:
    """The usual city for every postcode whose city is missing or almost the usual one.

    ``addresses`` has ``record_id``, ``postal_code`` and ``city``, cleansed. Each id has one
    vote for each city it gives for a postcode; the usual city has more than half of all
    ``votes``. Cities are compared in capitals without accents. A city that is usual for any
    postcode is taken to be meant and left alone. ``n_rows`` counts the addresses to repair.
    """
    rows = addresses.filter(F.col("postal_code").isNotNull()).select("record_id", "postal_code", F.upper(fold_accents("city")).alias("city"))
    # Repeated rows are one row from here on.
    voters = rows.groupBy("postal_code", "city", "record_id").agg(F.count(F.lit(1)).alias("n_rows"))
    vote = F.count_if(F.col("record_id").isNotNull() & F.col("city").isNotNull())
    cities = voters.groupBy("postal_code", "city").agg(vote.alias("votes"), F.sum("n_rows").alias("n_rows"))
    # Only one city can have more than half, so the largest number of votes decides.
    totals = cities.groupBy("postal_code").agg(F.sum("votes").alias("all_votes"), F.max_by(F.struct("city", "votes"), "votes").alias("top"))
    usual = totals.filter(2 * F.col("top.votes") > F.col("all_votes")).select(
        "postal_code", F.col("top.city").alias("usual_city"), F.col("top.votes").alias("votes"), "all_votes"
    )
    found = cities.drop("votes").join(usual, "postal_code")
    apart = F.levenshtein("city", "usual_city", MAX_EDITS)
    doubtful = found.filter(F.col("city").isNull() | apart.between(1, MAX_EDITS))
    meant = usual.select(F.col("usual_city").alias("city")).distinct()
    return doubtful.join(meant, "city", "left_anti").select("postal_code", "city", "usual_city", "votes", "all_votes", "n_rows")
