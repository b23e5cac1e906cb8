"""A lookup table from what is known about a patient to the patients it fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.dates import iso_date
from mergeline.functions.text import fold_accents


def search_form(text: Column) -> Column:
    """Text as it is searched for: no accents, no capitals, single spaces."""
    return F.trim(F.regexp_replace(F.lower(fold_accents(text)), r"(?U)\s+", " "))


def _named(parameter: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(parameter).alias("parameter"), v.alias("value")))


def search_entries(persons: DataFrame) -> DataFrame:
    """``parameter``, ``value`` and ``master_id``, once for whatever finds a person.

    ``persons`` are merged persons with ``addresses``. Every id, name and address that a
    person has had is included; nulls and empty values are not.
    """
    plain = {"identifier": F.col("known_ids"), "birthdate": F.array(iso_date("birth_date")), "gender": F.array("gender")}
    folded = {
        "family": F.array("birth_name", "usual_name"), "given": F.col("given_names"),
        "address-city": F.col("addresses.city"), "address-postalcode": F.col("addresses.postalCode"),
    }
    values = plain | {name: F.transform(texts, search_form) for name, texts in folded.items()}
    entries = [_named(name, of) for name, of in values.items()]
    # A person is one row, so its repeated values are all in one array.
    found = F.array_distinct(F.concat(*[F.coalesce(e, F.array().cast("array<struct<parameter:string,value:string>>")) for e in entries]))
    return persons.select(F.explode(found).alias("entry"), "master_id").select("entry.*", "master_id").filter("value != ''")


def write_search_index(entries: DataFrame, path: str) -> None:
    """Write entries so that a lookup by parameter and value reads few row groups.

    The table is sorted across its files; values that many persons share, such as a
    gender, spread over several.
    """
    order = ["parameter", "value", "master_id"]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
