"""A pseudonymised table for research in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.operators.quality import FIVE_DIGIT_POSTCODE_COUNTRIES

TRAITS = ("birth_decade", "gender", "area")
_BLOCK = 64


def pseudonym(c: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text under a secret of at most 64 bytes, as hex digits."""
    if not 0 < len(secret) <= _BLOCK:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ mask for b in secret.ljust(_BLOCK, b"\0"))) for mask in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.col(c).cast("binary")), 256))
    return F.sha2(F.concat(outer, first), 256)


def _sharing(people: DataFrame) -> DataFrame:
    """``people`` with the number of rows that ``share`` all traits; nulls are equal."""
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("share"))
    same = None
    for t in TRAITS:
        groups = groups.withColumnRenamed(t, f"_{t}")
        equal = F.col(t).eqNullSafe(F.col(f"_{t}"))
        same = equal if same is None else same & equal
    return people.join(groups, same).drop(*[f"_{t}" for t in TRAITS])


def research_extract(persons: DataFrame, exclusions: DataFrame, homes: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Persons who do not object, by decade of birth, gender and area.

    Where fewer than ``k`` persons share all three, the area is withheld; persons who
    still share them with fewer than ``k`` are left out.
    """
    postcode = F.col("postal_code")
    in_country = F.coalesce(F.col("country").isin(*FIVE_DIGIT_POSTCODE_COUNTRIES), F.lit(True))
    areas = homes.select("master_id", F.when(postcode.rlike(r"^[0-9]{5}\z") & in_country, F.substring(postcode, 1, 2)).alias("area"))
    people = persons.join(exclusions.select("master_id"), "master_id", "left_anti").join(areas, "master_id", "left").select(
        "master_id", (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade"), "gender", "area"
    )
    coarser = _sharing(people).withColumn("area", F.when(F.col("share") >= k, F.col("area"))).drop("share")
    return _sharing(coarser).filter(F.col("share") >= k).select(pseudonym("master_id", secret).alias("pseudonym"), *TRAITS)
