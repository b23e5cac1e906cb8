"""Address history and opt-out answers per person.

Addresses: duplicate open periods of one place are merged, then each person's
remaining rows are ordered newest first; the first is the ``home`` address.
Opt-outs: the most recently collected answer of a person counts.

"First of a group" rules are aggregations (:func:`first_per_group`), never a
window, so a placeholder id holding a large share of rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeline.functions.dates import iso_date
from mergeline.functions.text import blank_to_null, fold_accents
from mergeline.operators.ranking import (
    HOT_GROUP_ROWS,
    asc_nulls_last,
    deal_out,
    desc_date_nulls_last,
    first_per_group,
    number_rows,
    open_period_first,
    repeat_rows,
    sort_struct,
    true_false_null,
)

PLACE = ("master_id", "line", "city", "postal_code")
ADDRESS_ROW = ("master_id", "record_id", "line", "postal_code", "city", "country", "start_date", "end_date")
_TIE_BREAK = ("line", "city", "postal_code", "country", "record_id")


def address_order_parts() -> list[Column]:
    """Newest start first (null last), open rows first, latest end first, then
    line, city, postcode, country, id ascending; nulls last throughout."""
    parts = [*desc_date_nulls_last("start_date"), *open_period_first("end_date"), *desc_date_nulls_last("end_date")]
    for c in _TIE_BREAK:
        parts.extend(asc_nulls_last(c))
    return parts


def address_sort_exprs() -> list[Column]:
    """The same order as :func:`address_order_parts`, as sort expressions."""
    return [
        F.col("start_date").desc_nulls_last(),
        F.col("end_date").isNotNull().asc(),
        F.col("end_date").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in _TIE_BREAK],
    ]


def _open_order_parts() -> list[Column]:
    parts = [*desc_date_nulls_last("start_date")]
    for c in _TIE_BREAK:
        parts.extend(asc_nulls_last(c))
    return parts


_VALUES = tuple(c for c in ADDRESS_ROW if c not in PLACE)


def _counted(resolved_addresses: DataFrame, tasks: int | None, within: Sequence[str] = ()) -> DataFrame:
    """Distinct rows with a master, how often each came (``copies``) and whether its
    period is open (``is_open``).

    Both numbers come out of the aggregation, so a later filter on them stays above
    its exchange and every use of this table shares one scan.
    """
    known = deal_out(resolved_addresses.filter(F.col("master_id").isNotNull()), tasks, *PLACE)
    return known.groupBy(*ADDRESS_ROW, *within).agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("end_date").isNull()).alias("is_open")
    )


def _closed_and_first(counted: DataFrame, firsts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Every closed row as often as it came, and each place's first row if open."""
    closed = repeat_rows(counted.filter(~F.col("is_open")).select(*ADDRESS_ROW, *within, "copies"), "copies")
    return closed.unionByName(firsts.filter("is_open").select(*ADDRESS_ROW, *within))


def dedup_open_periods(resolved_addresses: DataFrame, *, tasks: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Keep every closed row, and an open row only if it is the first row of
    its place (master, line, city, postcode; nulls equal).

    Closed rows still count when ranking a place, so an open row behind a
    later-starting closed row is dropped. ``tasks``, when given, is the number of tasks
    that the places are dealt out to. ``within`` names further columns by which places
    are told apart, such as the state of the registry that a row belongs to.
    """
    counted = _counted(resolved_addresses, tasks, within)
    firsts = first_per_group(counted, [*PLACE, *within], address_order_parts(), [*_VALUES, "copies", "is_open"])
    return _closed_and_first(counted, firsts, within)


def open_period_merge(resolved_addresses: DataFrame, *, tasks: int | None = None) -> DataFrame:
    """Keep every closed row and, per place, only the first open row, ranking
    open rows only. ``tasks`` is as in :func:`dedup_open_periods`."""
    counted = _counted(resolved_addresses, tasks)
    order = [~F.col("is_open"), *_open_order_parts()]
    firsts = first_per_group(counted, list(PLACE), order, [*_VALUES, "copies", "is_open"])
    return _closed_and_first(counted, firsts)


def label_current(
    kept: DataFrame,
    *,
    hot_group_rows: int | None = HOT_GROUP_ROWS,
    hot_masters: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Rank each person's kept addresses from 1, newest first; rank 1 is
    ``home``, the rest ``old``. ``hot_masters``, when known, are the masters
    whose ranking is split over many tasks; the others take ``tasks`` tasks."""
    ranked = number_rows(
        kept.select(*ADDRESS_ROW), ["master_id"], address_sort_exprs(), "rank",
        hot_group_rows=hot_group_rows, hot_keys=hot_masters, tasks=tasks,
    )
    return ranked.withColumn(
        "use", F.when(F.col("rank") == 1, F.lit("home")).otherwise(F.lit("old"))
    )


def current_address(kept: DataFrame) -> DataFrame:
    """The home (rank 1) row of every master, found by aggregation."""
    home = first_per_group(kept, ["master_id"], address_order_parts(), [c for c in ADDRESS_ROW if c != "master_id"])
    return home.select(
        "master_id", "line", "postal_code", "city", "country", "start_date", "end_date",
        F.col("end_date").isNull().alias("is_open"),
    )


def fhir_address(use: Column, line: Column, city: Column, postal_code: Column, country: Column,
                 start: Column, end: Column) -> Column:
    """A document address entry: use, one-element line, city, postcode,
    country and the period as ``yyyy-MM-dd`` text."""
    return F.struct(
        use.alias("use"),
        F.array(line).alias("line"),
        city.alias("city"),
        postal_code.alias("postalCode"),
        country.alias("country"),
        F.struct(iso_date(start).alias("start"), iso_date(end).alias("end")).alias("period"),
    )


def address_entry(row_use: Column | None = None) -> Column:
    return fhir_address(
        row_use if row_use is not None else F.col("use"),
        F.col("line"), F.col("city"), F.col("postal_code"), F.col("country"),
        F.col("start_date"), F.col("end_date"),
    )


def nest_labelled(labelled: DataFrame) -> DataFrame:
    """Per master, its labelled address entries in rank order."""
    return (
        labelled.groupBy("master_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("_rank"), address_entry().alias("_entry")))).alias("_a"))
        .select("master_id", F.transform("_a", lambda x: x["_entry"]).alias("addresses"))
    )


def nest_kept(kept: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per master (and ``within``), its address entries in rank order, labelled home then old.

    Equivalent to ranking with :func:`label_current` and nesting, but done in
    the one aggregation that builds the array: entries are collected with
    their sort key, sorted inside the array, and labelled by position. No
    window, and no second shuffle.
    """
    # The order holds the dates and the tie-breaking columns, so entries carry them once.
    nested = kept.groupBy("master_id", *within).agg(F.array_sort(F.collect_list(sort_struct(address_order_parts()))).alias("_a"))
    places = {c: f"_k{2 * i + 6}" for i, c in enumerate(_TIE_BREAK)}

    def to_entry(x: Column, i: Column) -> Column:
        use = F.when(i == 0, F.lit("home")).otherwise(F.lit("old"))
        start, end = (F.date_from_unix_date(-x[k]) for k in ("_k1", "_k4"))
        return fhir_address(use, *[x[places[c]] for c in ("line", "city", "postal_code", "country")], start, end)

    return nested.select("master_id", *within, F.transform("_a", to_entry).alias("addresses"))


def latest_per_key(resolved_optouts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per master (and ``within``), the answer collected last (null dates last); on one day
    true before false before null. A null latest answer still wins."""
    rows = resolved_optouts.filter(F.col("master_id").isNotNull())
    order = [*desc_date_nulls_last("collected_on"), *true_false_null("opted_out")]
    return first_per_group(rows, ["master_id", *within], order, ["opted_out", "collected_on"])


# Street words that are written short, as whole words at the start of a line or
# after a house number.
_STREET_WORDS = (("BD|BLD", "BOULEVARD"), ("AV", "AVENUE"), ("R", "RUE"))


def plain_spelling(c: str) -> Column:
    """Upper-case letters and digits without accents, other runs as one space."""
    return blank_to_null(F.trim(F.regexp_replace(F.upper(fold_accents(c)), r"[^\p{L}\p{Nd}]+", " ")))


def plain_street(c: str) -> Column:
    """:func:`plain_spelling` of a street line with its street word in full."""
    line = plain_spelling(c)
    for short, full in _STREET_WORDS:
        line = F.regexp_replace(line, rf"(^|(?:^| )\p{{Nd}}[^ ]* )(?:{short})(?= |$)", f"$1{full}")
    return line


def residence_history(addresses: DataFrame) -> DataFrame:
    """Where each person lived and when: one row per uninterrupted stay at a place.

    ``addresses`` has ``master_id``, ``line``, ``postal_code``, ``city``,
    ``start_date`` and ``end_date``. Periods that share a day or follow on the next
    day are one stay; an open period keeps it open. Rows that start at no known date
    or after their end are left out. ``n_rows`` counts the rows of a stay.
    """
    usable = addresses.filter(F.col("start_date").isNotNull() & F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(True)))
    # Equal periods are one row from here on, however often they were sent.
    periods = usable.groupBy(*PLACE, "start_date", "end_date").agg(F.count(F.lit(1)).alias("n_rows"))
    last = F.coalesce("end_date", F.lit("9999-12-30").cast("date"))
    ordered = Window.partitionBy(*PLACE).orderBy("start_date", last)
    reached = F.max(last).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start_date") > F.date_add(reached, 1), F.lit(True)).cast("int")
    stays = periods.withColumn("_new", new).withColumn("_stay", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return stays.groupBy(*PLACE, "_stay").agg(
        F.min("start_date").alias("start_date"),
        F.when(F.count("end_date") == F.count(F.lit(1)), F.max("end_date")).alias("end_date"),
        F.sum("n_rows").alias("n_rows"),
    ).select("master_id", "line", "postal_code", "city", "start_date", "end_date", "n_rows")


def consent_history(resolved_answers: DataFrame, *, hot_masters: DataFrame | None = None) -> DataFrame:
    """Every answer of a person in collection order, marking the one that counts.

    ``resolved_answers`` has one row per answer: ``master_id``, ``record_id``,
    ``answer`` (as given), ``opted_out``, ``collected_on`` and ``received_at``.
    ``position`` runs from 1 by collection date, then meaning, then load time; nulls
    come first. The last position is ``in_force``.

    ``hot_masters`` names the few masters with too many answers for one task; theirs
    are numbered by many tasks.
    """
    columns = ("record_id", "answer", "opted_out", "collected_on", "received_at")
    answers = resolved_answers.filter(F.col("master_id").isNotNull()).select("master_id", *columns)
    order = [F.col(c).asc_nulls_first() for c in ("collected_on", "opted_out", "received_at", "record_id", "answer")]
    told = lambda numbered: numbered.select("master_id", "position", *columns, (F.col("position") == F.col("_last")).alias("in_force"))
    hot = None if hot_masters is None else F.broadcast(hot_masters.select("master_id"))
    usual = answers if hot is None else answers.join(hot, "master_id", "left_anti")
    # The count uses the rows as they were dealt out and sorted for numbering.
    usual = number_rows(usual, ["master_id"], order, "position", hot_group_rows=None)
    usual = told(usual.withColumn("_last", F.count(F.lit(1)).over(Window.partitionBy("master_id"))))
    if hot is None:
        return usual
    many = answers.join(hot, "master_id", "left_semi")
    numbered = number_rows(many, ["master_id"], order, "position", hot_keys=hot_masters)
    return usual.unionByName(told(numbered.join(F.broadcast(many.groupBy("master_id").agg(F.count(F.lit(1)).alias("_last"))), "master_id")))


def attach_addresses(persons: DataFrame, nested: DataFrame) -> DataFrame:
    """Every person with its address array, null when it has none."""
    return persons.select("master_id").join(nested, "master_id", "left").select("master_id", "addresses")


def attach_optout(persons: DataFrame, latest: DataFrame) -> DataFrame:
    """Every person with the latest opt-out flag, null when none."""
    return persons.select("master_id").join(latest.select("master_id", "opted_out"), "master_id", "left")


def address_timeline(kept: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` labelled rows by master id, then rank.

    Only the masters met in the first ``n`` rows in master order can appear,
    so they are found with a top-n (partial top-n per task, then a merge),
    and only their rows are ranked: the report costs a scan, not a ranking
    of every person's history.
    """
    first_masters = kept.select("master_id").orderBy(F.col("master_id").asc_nulls_last()).limit(n).distinct()
    few = kept.join(F.broadcast(first_masters), "master_id", "left_semi")
    return (
        label_current(few, hot_group_rows=None)
        .select("master_id", "city", "use", "start_date", "end_date", "rank")
        .orderBy(F.col("master_id").asc_nulls_last(), F.col("rank").asc())
        .limit(n)
    )


def research_exclusions(merged: DataFrame, latest: DataFrame) -> DataFrame:
    """Persons whose latest answer objects to research use."""
    objecting = latest.filter(F.col("opted_out") == F.lit(True)).select("master_id", "collected_on")
    return merged.select("master_id", "known_ids").join(objecting, "master_id", "inner")
