"""Persons registered twice with a slip of the pen in a name or birth date.

No column has to be equal, so persons are found through an index of what two spellings
that are at most two edits apart must share. The edits fall into one of three cases:

* One name is equal and the birth dates differ in one digit at most.
* The birth dates are equal and the birth names are at most one edit apart.
* Both names are equal and the birth dates are two edits apart.

Texts that are one or two edits apart are equal once as many characters are left out
of each, so what is left of them is indexed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_SPELLING = ("birth_name", "first_given", "birth_day")


def _without(text: Column, i: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))


def without_one(text: Column) -> Column:
    """What is left of ``text`` without any one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: _without(text, i))


def without_two(text: Column) -> Column:
    """What is left of ``text``, of two characters or more, without any two of them."""
    # The second character to go comes after the first, whose place it has then taken.
    last = F.length(text) - 1
    return F.flatten(F.transform(F.sequence(F.lit(1), last), lambda i: F.transform(F.sequence(i, last), lambda j: _without(_without(text, i), j))))


def index_keys() -> Column:
    """Hashes of which persons at most two edits apart have one in common."""
    name, given, day = F.col("birth_name"), F.col("first_given"), F.translate("birth_day", "-", "")
    keys = [
        F.transform(without_one(day), lambda d: F.xxhash64(F.lit("birth name"), name, d)),
        F.transform(without_one(day), lambda d: F.xxhash64(F.lit("given name"), given, d)),
        F.transform(F.concat(F.array(name), without_one(name)), lambda n: F.xxhash64(F.lit("birth date"), day, n)),
        F.transform(without_two(day), lambda d: F.xxhash64(F.lit("names"), name, given, d)),
    ]
    return F.array_distinct(F.concat(*keys))


def letters(text: Column) -> Column:
    """The characters that ``text`` has, as a set of 64 bits. An edit changes two at most."""
    bits = F.transform(F.split(text, ""), lambda c: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(c), F.lit(64)).cast("int")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda seen, bit: seen.bitwiseOR(bit))


def misspelt_persons(persons: DataFrame) -> DataFrame:
    """``left_id``, ``right_id`` and ``edits`` of persons whose birth name, first given
    name and birth date together are one or two edits apart.

    An edit inserts, deletes or replaces a character. Persons who lack one of the three
    are left out. Equal spellings are compared once, however many persons share them.
    """
    spelt = persons.select(
        "master_id", "birth_name", F.get("given_names", 0).alias("first_given"), F.date_format("birth_date", "yyyy-MM-dd").alias("birth_day")
    ).dropna()
    spellings = spelt.groupBy(*_SPELLING).agg(F.min("master_id").alias("spelling"))
    index = spellings.select("spelling", letters(F.concat("birth_name", "first_given")).alias("letters"), F.explode(index_keys()).alias("key"))
    side = lambda df, name: df.select(*[F.col(c).alias(c if c == "key" else f"{name}_{c}") for c in df.columns])
    # The index has dozens of rows for every person, which the planner does not foresee: it must not be broadcast.
    met = side(index, "left").hint("merge").join(side(index, "right"), "key").filter("left_spelling < right_spelling")
    met = met.filter(F.bit_count(F.col("left_letters").bitwiseXOR(F.col("right_letters"))) <= 2 * MAX_EDITS)
    met = met.select("left_spelling", "right_spelling").distinct()

    compared = met.join(side(spellings, "left"), "left_spelling").join(side(spellings, "right"), "right_spelling")
    # A distance beyond the threshold comes back as -1.
    apart = [F.levenshtein(f"left_{c}", f"right_{c}", MAX_EDITS) for c in _SPELLING]
    near = compared.withColumn("edits", sum((F.when(d < 0, MAX_EDITS + 1).otherwise(d) for d in apart), F.lit(0)).cast("bigint"))
    near = near.filter(F.col("edits") <= MAX_EDITS).select("left_spelling", "right_spelling", "edits")

    members = spelt.join(spellings, list(_SPELLING)).select("spelling", "master_id")
    pairs = near.join(side(members, "left"), "left_spelling").join(side(members, "right"), "right_spelling")
    a, b = F.col("left_master_id"), F.col("right_master_id")
    return pairs.select(F.least(a, b).alias("left_id"), F.greatest(a, b).alias("right_id"), "edits")
