"""Every version of every person's document over several load cutoffs, in one pass.

Version ``n`` of the registry is built from the rows landed by the ``n``-th cutoff.
Each feed row is cleansed and dealt out once, with the span of versions in which it
belongs to a person: from ``since`` until before ``until``. What a person's rows make
up is worked out only for the versions at which one of them comes or goes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeline.operators import chains, cleanse, history, identity
from mergeline.operators.fhir import patient_json
from mergeline.operators.ranking import deal_out, first_per_group, tasks_for
from mergeline.plans.registry import Registry, RegistrySettings, keep_rows_of
from mergeline.sources.tables import Feeds

SPAN = ("since", "until")


def between_changes(rows: DataFrame, key: str) -> DataFrame:
    """Every row once for each stretch of versions in which its ``key`` has the same
    rows; ``since`` and ``until`` become those of the stretch."""
    group = Window.partitionBy(key)
    changes = F.array_union(F.collect_set("since").over(group), F.collect_set("until").over(group))
    marked = rows.withColumn("_changes", F.array_sort(changes))
    own = F.filter("_changes", lambda v: (v >= F.col("since")) & (v < F.col("until")))
    cut = marked.withColumn("since", F.explode(own))
    return cut.withColumn("until", F.array_min(F.filter("_changes", lambda v: v > F.col("since")))).drop("_changes")


def edge_spans(registry: Registry, end: int) -> DataFrame:
    """The master that every retired id leads to in each span of versions before
    ``end``. While an id has no edge, it leads to itself."""
    settings = registry.settings
    rows = identity.retirement_rows(registry.feeds.identifiers, settings.date_formats, keep=SPAN)
    rows = rows.filter(F.col("retired_id").isNotNull() & F.col("successor_id").isNotNull())
    edges = first_per_group(between_changes(rows, "retired_id"), ["retired_id", *SPAN], identity.edge_order(), ["successor_id"])
    if settings.follow_chains:
        ends = []
        for version in range(1, end):
            hops = edges.filter((F.col("since") <= version) & (F.col("until") > version)).select("retired_id", "successor_id")
            at = chains.chain_end_edges(chains.follow_id_chains(hops))
            ends.append(at.select("retired_id", F.lit(version).alias("since"), F.lit(version + 1).alias("until"), "successor_id"))
        edges = reduce(DataFrame.unionByName, ends)
    ordered = Window.partitionBy("retired_id").orderBy("since")
    itself = lambda since, until: F.struct(F.col("retired_id").alias("successor_id"), since.alias("since"), until.alias("until"))
    spans = F.array(
        itself(F.coalesce(F.lag("until").over(ordered), F.lit(1)), F.col("since")),
        F.struct("successor_id", *SPAN),
        itself(F.col("until"), F.when(F.lead("since").over(ordered).isNull(), F.lit(end)).otherwise(F.col("until"))),
    )
    spans = edges.select("retired_id", spans.alias("_spans")).select("retired_id", F.explode("_spans").alias("_span"))
    return spans.select("retired_id", "_span.*").filter("since < until")


def _states(rows: DataFrame, name: str) -> DataFrame:
    """Per master, its states in an array ``name``, each with its span."""
    state = F.struct(*[c for c in rows.columns if c != "master_id"])
    return rows.groupBy("master_id").agg(F.collect_list(state).alias(name))


def _at(states: str, version: Column) -> Column:
    """The state in force at ``version``, or null."""
    return F.get(F.filter(states, lambda s: (s["since"] <= version) & (s["until"] > version)), F.lit(0))


def document_versions(feeds: Feeds, cutoffs: Sequence[datetime | str], settings: RegistrySettings) -> DataFrame:
    """``(master_id, version, patient_fhir)`` for every version, counted from 1, at which
    a person's document is new, different or gone (null).

    ``cutoffs`` are ascending. The documents in force at a cutoff are those of the
    registry over the rows landed by then.
    """
    end = len(cutoffs) + 1
    since = reduce(Column.__add__, [(F.col("received_at") > F.lit(c).cast("timestamp_ntz")).cast("int") for c in cutoffs], F.lit(1))
    landed = feeds.received_until(cutoffs[-1]).as_dict().values()
    registry = Registry(Feeds(*(df.withColumn("since", since).withColumn("until", F.lit(end)) for df in landed)), settings)
    feeds, formats = registry.feeds, settings.date_formats
    edges = edge_spans(registry, end)
    # Persons and their rows are dealt out alike, so that documents are put together where both lie.
    # A person's rows are repeated for every change, so a task gets half as many as usual.
    tasks = tasks_for(feeds.patients.sparkSession, 2 * registry._count_ids("addresses")[0])

    def resolve(rows: DataFrame, source: str) -> DataFrame:
        return identity.resolve_master_id(rows, edges, hot_ids=registry._hot_ids_of(source), tasks=registry._tasks_of(source), spans=True)

    def hot_masters(source: str) -> DataFrame | None:
        hot = registry._hot_ids_of(source)
        if hot is None:
            return None
        hot = hot.withColumn("since", F.lit(1)).withColumn("until", F.lit(end))
        return identity.resolve_master_id(hot, edges, spans=True).select("master_id").distinct()

    patients = resolve(cleanse.cleanse_patient_rows(feeds.patients, formats, keep=SPAN), "patients")
    patients = patients.filter(F.col("master_id").isNotNull())
    ids = identity.surviving_rows(patients).select("master_id").distinct()
    persons = identity.merge_records(between_changes(deal_out(patients, tasks, "master_id"), "master_id"), within=SPAN)

    addresses = resolve(cleanse.clean_addresses(feeds.addresses, formats, settings.street_rules, keep=SPAN), "addresses")
    addresses = keep_rows_of(addresses, ids, hot_keys=hot_masters("addresses"), tasks=tasks)
    kept = history.dedup_open_periods(between_changes(addresses, "master_id"), within=SPAN)

    answers = resolve(cleanse.clean_optouts(feeds.optouts, formats, keep=SPAN), "optouts")
    answers = keep_rows_of(answers, ids, hot_keys=hot_masters("optouts"), tasks=tasks)
    latest = history.latest_per_key(between_changes(answers, "master_id"), within=SPAN)

    parts = {"_persons": persons, "_addresses": history.nest_kept(kept, within=SPAN), "_answers": latest}
    states = reduce(lambda a, b: a.join(b, "master_id", "left"), [_states(rows, name) for name, rows in parts.items()])
    changes = F.array_distinct(F.flatten(F.array(*[
        F.coalesce(F.concat(F.transform(name, lambda s: s["since"]), F.transform(name, lambda s: s["until"])), F.array().cast("array<int>"))
        for name in parts
    ])))
    versions = states.withColumn("version", F.explode(F.filter(changes, lambda v: v < end)))
    person = _at("_persons", F.col("version"))
    in_force = versions.select("master_id", "version", person.alias("_person"), _at("_addresses", F.col("version"))["addresses"].alias("addresses"),
                               _at("_answers", F.col("version"))["opted_out"].alias("opted_out"))
    columns = [F.col("_person")[c].alias(c) for c in (*identity.IDENTITY_COLUMNS, "known_ids")]
    told = patient_json(
        in_force.select("master_id", "version", F.col("_person").isNotNull().alias("_here"), *columns, "addresses", "opted_out"),
        as_of=settings.as_of, system=settings.identifier_system, url=settings.optout_url, keep=("version", "_here"),
    )
    document = told.select("master_id", "version", F.when(F.col("_here"), F.col("patient_fhir")).alias("patient_fhir"))
    before = F.lag("patient_fhir").over(Window.partitionBy("master_id").orderBy("version"))
    return document.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("patient_fhir"))).drop("_before")
