"""Identity consolidation: retired ids, surviving ids and merged persons.

A retired id points at the id it was merged into (its successor). Every table
is re-keyed by a ``master_id``: the successor when the row's id is retired,
else the id itself. Persons are then the masters that still have patient rows
of their own.

Joins here are equi-joins on string ids with no hints. The crosswalk grows
with the population, so it is never forced into a broadcast: adaptive query
execution broadcasts it only when its measured size is below the broadcast
threshold, and splits skewed partitions of the larger side otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.functions.codes import STATUS_RETIRED, UNKNOWN_GENDER
from mergeline.functions.dates import DATE_FORMATS, parse_mixed_dates
from mergeline.operators.cleanse import CLEAN_PATIENT_COLUMNS, status_rows
from mergeline.operators.ranking import (
    asc_nulls_last,
    deal_out,
    desc_date_nulls_last,
    first_per_group,
    sort_struct,
)

# Identity fields of a person, in the order that picks the survivor among
# several different records of one surviving id (ascending, nulls last).
IDENTITY_COLUMNS = (
    "birth_name", "usual_name", "given_names", "birth_date", "gender", "death_date", "valid_until",
)

# Tasks over which the rows of a hot id are spread.
HOT_ID_PARTS = 64


def retirement_rows(raw_identifiers: DataFrame, formats: Sequence[str] = DATE_FORMATS, *, keep: Sequence[str] = ()) -> DataFrame:
    """Every retirement row, ids stripped (empty as null), date parsed.

    Columns: ``retired_id``, ``successor_id``, ``modified_on`` (date) and ``keep``.
    """
    rows = status_rows(raw_identifiers, keep=keep)
    return rows.filter(F.col("status_norm") == F.lit(STATUS_RETIRED)).select(
        F.col("record_id").alias("retired_id"),
        "successor_id",
        parse_mixed_dates("modified_on", formats).alias("modified_on"),
        *keep,
    )


def edge_order() -> list[Column]:
    """Which of several retirements of one id counts: latest change, then the
    smallest successor."""
    return [*desc_date_nulls_last("modified_on"), *asc_nulls_last("successor_id")]


def retired_crosswalk(raw_identifiers: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """One ``(retired_id, successor_id)`` edge per retired id.

    Retirements without a usable id on either side are skipped. Self-edges and
    edges to unknown ids are kept.
    """
    usable = retirement_rows(raw_identifiers, formats).filter(
        F.col("retired_id").isNotNull() & F.col("successor_id").isNotNull()
    )
    return first_per_group(usable, ["retired_id"], edge_order(), ["successor_id"])


def resolve_master_id(
    df: DataFrame,
    edges: DataFrame,
    id_col: str = "record_id",
    master_col: str = "master_id",
    hot_ids: DataFrame | None = None,
    tasks: int | None = None,
    spans: bool = False,
) -> DataFrame:
    """Add ``master_col``: the successor of the row's id if it is retired, else
    the id itself. One hop only. Row count is unchanged because ``edges`` has
    one row per retired id.

    ``hot_ids`` (a small ``record_id`` table, such as a placeholder id holding
    a large share of rows) spreads the rows of those ids over many tasks: each row
    gets one of :data:`HOT_ID_PARTS` salts, and the few edges of hot ids are
    repeated for every salt. ``tasks``, when given, is the number of tasks that the
    rows are dealt out to.

    With ``spans``, rows and edges hold from version ``since`` until before version
    ``until``. A row is then given once for every master that it has had, each with
    the span in which it had it.
    """
    lookup = edges.select(F.col("retired_id").alias("_retired"), F.col("successor_id").alias("_successor"),
                          *([F.col("since").alias("_since"), F.col("until").alias("_until")] if spans else []))
    same = F.col(id_col) == F.col("_retired")
    if spans:
        same &= (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until"))
    if hot_ids is not None:
        hot = F.broadcast(hot_ids.select(F.col("record_id").alias("_hot")))
        salt = F.when(F.col("_hot").isNotNull(), F.monotonically_increasing_id() % HOT_ID_PARTS).otherwise(0)
        df = df.join(hot, F.col(id_col) == F.col("_hot"), "left").withColumn("_salt", salt).drop("_hot")
        salts = F.sequence(F.lit(0), F.when(F.col("_hot").isNotNull(), HOT_ID_PARTS - 1).otherwise(0))
        lookup = lookup.join(hot, F.col("_retired") == F.col("_hot"), "left").select(
            *lookup.columns, F.explode(salts.cast("array<bigint>")).alias("_part")
        )
        same &= F.col("_salt") == F.col("_part")
    df = deal_out(df, tasks, id_col, *([] if hot_ids is None else ["_salt"]))
    resolved = df.join(lookup, same, "left").withColumn(master_col, F.coalesce(F.col("_successor"), F.col(id_col)))
    if spans:
        resolved = resolved.withColumn("since", F.greatest("since", "_since")).withColumn("until", F.least("until", "_until"))
    return resolved.drop("_retired", "_successor", "_since", "_until", "_salt", "_part")


def regroup_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges that lead to the ``group_id`` of a person's group instead of to the
    person, and from every other member to it. ``groups`` maps ``master_id``."""
    moved = groups.filter(F.col("master_id") != F.col("group_id"))
    renamed = moved.select(F.col("master_id").alias("successor_id"), "group_id")
    kept = edges.join(moved.select(F.col("master_id").alias("retired_id")), "retired_id", "left_anti")
    kept = kept.join(renamed, "successor_id", "left").select("retired_id", F.coalesce("group_id", "successor_id").alias("successor_id"))
    return kept.unionByName(moved.select(F.col("master_id").alias("retired_id"), F.col("group_id").alias("successor_id")))


def surviving_rows(resolved_patients: DataFrame) -> DataFrame:
    """Patient rows whose own id is the surviving id of their person."""
    return resolved_patients.filter(
        F.col("record_id").isNotNull() & (F.col("record_id") == F.col("master_id"))
    )


def master_first(ids: Column, master: Column) -> Column:
    """Distinct ids with the master first, then the rest in ascending order."""
    ordered = F.array_sort(F.array_distinct(ids))
    return F.concat(F.filter(ordered, lambda x: x == master), F.filter(ordered, lambda x: x != master))


def collect_known_ids(resolved_patients: DataFrame) -> DataFrame:
    """Per non-null master, every distinct patient id that resolves to it."""
    return (
        resolved_patients.filter(F.col("master_id").isNotNull())
        .groupBy("master_id")
        .agg(F.collect_set("record_id").alias("_ids"))
        .select("master_id", master_first(F.col("_ids"), F.col("master_id")).alias("known_ids"))
    )


def survivor_order() -> list[Column]:
    parts: list[Column] = []
    for c in IDENTITY_COLUMNS:
        parts.extend(asc_nulls_last(c))
    return parts


def merge_records(resolved_patients: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per person (and ``within``): the surviving record's identity plus every id it
    absorbed.

    A single aggregation by master gives both the known ids and the survivor
    (the first surviving row in identity order), so the merge costs one
    shuffle, pre-aggregated map-side. Masters without a row of their own have
    no survivor and are not persons.
    """
    is_survivor = F.col("record_id").isNotNull() & (F.col("record_id") == F.col("master_id"))
    merged = (
        resolved_patients.filter(F.col("master_id").isNotNull())
        .groupBy("master_id", *within)
        .agg(
            F.collect_set("record_id").alias("_ids"),
            F.min(F.when(is_survivor, sort_struct(survivor_order()))).alias("_best"),
        )
        .filter(F.col("_best").isNotNull())
    )
    return merged.select(
        "master_id",
        *within,
        # The order holds every identity column behind its null flag, so rows carry them once.
        *[F.col("_best").getField(f"_k{2 * i + 1}").alias(c) for i, c in enumerate(IDENTITY_COLUMNS)],
        master_first(F.col("_ids"), F.col("master_id")).alias("known_ids"),
    )


def resolved_clean_patients(clean: DataFrame, edges: DataFrame) -> DataFrame:
    """Cleansed patients with their master id, id columns first."""
    resolved = resolve_master_id(clean, edges)
    return resolved.select("record_id", "master_id", *[c for c in CLEAN_PATIENT_COLUMNS if c != "record_id"])


def suspect_merges(merged: DataFrame, clean: DataFrame) -> DataFrame:
    """Absorbed ids whose own records contradict the published identity.

    A column differs when the published value is known and the id's records hold
    known values, none of them equal to it; an unknown gender counts as not known.
    """
    compared = ("birth_name", "birth_date", "gender")

    def known(c: str) -> Column:
        return F.when(F.col(c) != F.lit(UNKNOWN_GENDER), F.col(c)) if c == "gender" else F.col(c)

    absorbed = merged.select("master_id", F.explode("known_ids").alias("record_id"), *[known(c).alias(f"_{c}") for c in compared])
    absorbed = absorbed.filter(F.col("record_id") != F.col("master_id"))
    own = clean.select("record_id", *[known(c).alias(c) for c in compared])
    per_id = absorbed.join(own, "record_id").groupBy("master_id", "record_id").agg(
        *[F.coalesce(F.max(F.col(c) == F.col(f"_{c}")) == F.lit(False), F.lit(False)).alias(f"{c}_differs") for c in compared]
    )
    return per_id.filter(" or ".join(f"{c}_differs" for c in compared))


def known_id_index(merged: DataFrame) -> DataFrame:
    """Every id a person has had, mapped to the person's master id."""
    return merged.select("master_id", F.explode("known_ids").alias("record_id")).select(
        "record_id",
        "master_id",
        F.when(F.col("record_id") == F.col("master_id"), F.lit("usual")).otherwise(F.lit("old")).alias("use"),
    )


def distinct_patients(merged: DataFrame) -> DataFrame:
    """Master id, birth name and the known ids joined with commas."""
    return merged.select("master_id", "birth_name", F.array_join("known_ids", ",").alias("known_ids"))


def duplicate_active_records(survivors: DataFrame) -> DataFrame:
    """Surviving ids carrying two or more different cleansed records."""
    return (
        survivors.groupBy("master_id")
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .filter(F.col("n_variants") >= 2)
    )


def crosswalk_conflicts(raw_identifiers: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Retired ids listed more than once, how many distinct successors they
    name, and the successor the crosswalk keeps (null if none)."""
    rows = retirement_rows(raw_identifiers, formats).filter(F.col("retired_id").isNotNull())
    candidate = F.when(F.col("successor_id").isNotNull(), sort_struct(edge_order(), F.col("successor_id")))
    return (
        rows.groupBy("retired_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("successor_id").alias("n_successors"),
            F.min(candidate).alias("_best"),
        )
        .filter(F.col("n_rows") >= 2)
        .select("retired_id", "n_rows", "n_successors", F.col("_best._row").alias("kept"))
    )


def retired_without_successor(
    raw_identifiers: DataFrame,
    clean: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Retired ids with no usable successor, and whether a cleansed patient row
    still carries the id (it then publishes as its own person)."""
    rows = retirement_rows(raw_identifiers, formats).filter(F.col("retired_id").isNotNull())
    orphans = (
        rows.groupBy("retired_id")
        .agg(F.count("successor_id").alias("_with_successor"))
        .filter(F.col("_with_successor") == 0)
        .select("retired_id")
    )
    patient_ids = clean.select(F.col("record_id").alias("retired_id"), F.lit(True).alias("_present")).distinct()
    return orphans.join(patient_ids, "retired_id", "left").select(
        "retired_id", F.coalesce(F.col("_present"), F.lit(False)).alias("has_patient_row")
    )
