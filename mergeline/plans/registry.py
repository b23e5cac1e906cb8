"""The patient registry: four raw feeds to one FHIR Patient document per person.

:class:`Registry` declares every stage lazily as a DataFrame; nothing runs
until a stage is read or the documents are published. Stages are shared, so
a query that needs several of them gets one plan in which Spark reuses the
common exchanges (for instance the crosswalk, joined to three feeds).

Plan shape of :attr:`Registry.documents`::

    patients   scan > cleanse > re-key > group by master (merge)
    addresses  scan > cleanse > re-key > keep persons' rows > first per place
               > group by master (sorted array, labelled by position)
    opt-outs   scan > cleanse > re-key > first per master
    documents  persons left-join addresses left-join opt-out > to_json

Every per-master step is an aggregation, so the three inputs of the final
joins arrive hash-partitioned by ``master_id`` and join without re-shuffling.
Re-keying spreads the rows of hot ids (see :meth:`Registry._hot_ids_of`) over
many tasks, and placeholder masters are dropped before the shuffle by person.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mergeline.functions.dates import DATE_FORMATS, parse_mixed_dates
from mergeline.functions.text import STREET_ABBREVIATIONS, StreetRule, blank_to_null, strip_spaces
from mergeline.operators import chains, cleanse, history, identity, known_addresses, matching, quality
from mergeline.operators.fhir import DEFAULT_IDENTIFIER_SYSTEM, DEFAULT_OPTOUT_URL, patient_json
from mergeline.operators.ranking import HOT_GROUP_ROWS, deal_out, tasks_for
from mergeline.session import write_and_reread
from mergeline.sources.csv_extracts import read_csv_extract
from mergeline.sources.ndjson import publish_lines
from mergeline.sources.tables import ADDRESSES, FEED_SCHEMAS, IDENTIFIERS, OPTOUTS, PATIENTS, Feeds


@dataclass(frozen=True)
class RegistrySettings:
    """Parameters of a registry run.

    ``as_of`` is the day against which record expiry is checked (default:
    the day of the run). ``follow_chains`` resolves retired ids to the end of
    their chain instead of one hop. ``hot_group_rows`` is the group size above
    which a key is treated as hot and split or pre-filtered.
    """

    as_of: date | str | None = None
    identifier_system: str = DEFAULT_IDENTIFIER_SYSTEM
    optout_url: str = DEFAULT_OPTOUT_URL
    date_formats: tuple[str, ...] = DATE_FORMATS
    street_rules: tuple[StreetRule, ...] = STREET_ABBREVIATIONS
    follow_chains: bool = False
    hot_group_rows: int | None = HOT_GROUP_ROWS


def keep_rows_of(rows: DataFrame, persons: DataFrame, key: str = "master_id",
                 hot_keys: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """The rows whose ``key`` is a person, skew-safe.

    A placeholder id can hold a large share of child rows without being a
    person. Shuffling those rows for the semi-join would land them all in one
    task, so the ``hot_keys`` that are not persons are first dropped map-side
    with a broadcast anti-join. ``hot_keys`` must be small (see
    :meth:`Registry.hot_address_masters`). ``tasks``, when given, is the number of tasks
    that the rows are dealt out to by ``key``.
    """
    people = persons.select(key)
    if hot_keys is not None:
        hot_people = people.join(F.broadcast(hot_keys), key, "left_semi")
        strangers = hot_keys.join(F.broadcast(hot_people), key, "left_anti")
        rows = rows.join(F.broadcast(strangers), key, "left_anti")
    # The join deals out the rows as it finds the persons dealt out, unless these are so
    # few that every task gets them all.
    return deal_out(rows.join(deal_out(people, tasks, key), key, "left_semi"), tasks, key)


def require_valid_documents(lines: DataFrame) -> None:
    """Raise an error if a document, given as a JSON ``value``, breaks a rule."""
    docs = lines.select(F.get_json_object("value", "$.id").alias("master_id"), F.col("value").alias("patient_fhir"))
    broken = quality.document_invariants(docs).groupBy("rule").agg(F.count(F.lit(1)).alias("n"), F.min("master_id").alias("first")).collect()
    if broken:
        told = ", ".join(f"{r['rule']}: {r['n']} documents, such as {r['first']}" for r in sorted(broken))
        raise ValueError(f"documents were not published because they break rules ({told})")


class Registry:
    """All stages of one registry run over ``feeds``."""

    def __init__(self, feeds: Feeds, settings: RegistrySettings | None = None):
        self.feeds = feeds
        self.settings = settings or RegistrySettings()

    def with_reviews(self, reviews: DataFrame) -> Registry:
        """The registry in which persons whom reviewers confirmed to be the same are
        one person, under the smallest of their ids."""
        groups = matching.confirmed_groups(reviews, identity.known_id_index(self.persons))
        merged = Registry(self.feeds, self.settings)
        merged.edges = write_and_reread(identity.regroup_edges(self.edges, groups), "reviewed-edges")
        return merged

    # Identity -----------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        """One-hop edges ``(retired_id, successor_id)``."""
        return identity.retired_crosswalk(self.feeds.identifiers, self.settings.date_formats)

    @cached_property
    def chains(self) -> DataFrame:
        return chains.follow_id_chains(self.crosswalk)

    @cached_property
    def edges(self) -> DataFrame:
        """The edges used to re-key rows: one hop, or chain ends."""
        if self.settings.follow_chains:
            return chains.chain_end_edges(self.chains)
        return self.crosswalk

    @cached_property
    def patients_clean(self) -> DataFrame:
        return cleanse.clean_patients(self.feeds.patients, self.settings.date_formats)

    @cached_property
    def _id_counts(self) -> dict[str, tuple[int, DataFrame | None]]:
        return {}

    def _count_ids(self, source: str) -> tuple[int, DataFrame | None]:
        """How many rows one feed has (``patients``, ``addresses`` or ``optouts``),
        and the ids holding more than ``hot_group_rows`` of them, or None.

        One job over the id column only, combined map-side, run the first
        time the feed is resolved; at most rows / hot_group_rows entries, so
        safe to broadcast.
        """
        threshold = self.settings.hot_group_rows
        if threshold is None:
            return 0, None
        if source not in self._id_counts:
            feed = {"patients": self.feeds.patients, "addresses": self.feeds.addresses,
                    "optouts": self.feeds.optouts}[source]
            sizes = feed.groupBy(blank_to_null(strip_spaces("record_id")).alias("record_id")).agg(F.count(F.lit(1)).alias("_n"))
            # A null id is not collected.
            rows, hot = sizes.agg(F.sum("_n"), F.collect_list(F.when(F.col("_n") > threshold, F.col("record_id")))).first()
            table = feed.sparkSession.createDataFrame([(i,) for i in hot], "record_id string") if hot else None
            self._id_counts[source] = rows or 0, table
        return self._id_counts[source]

    def _hot_ids_of(self, source: str) -> DataFrame | None:
        return self._count_ids(source)[1]

    def _tasks_of(self, source: str) -> int | None:
        """The tasks that the rows of a feed are dealt out to if it is large."""
        return tasks_for(self.feeds.patients.sparkSession, self._count_ids(source)[0])

    def _resolve_patients(self, rows: DataFrame) -> DataFrame:
        resolved = identity.resolve_master_id(rows, self.edges, hot_ids=self._hot_ids_of("patients"), tasks=self._tasks_of("patients"))
        return resolved.select("record_id", "master_id", *[c for c in cleanse.CLEAN_PATIENT_COLUMNS if c != "record_id"])

    @cached_property
    def patients_resolved(self) -> DataFrame:
        """Distinct cleansed patient records with their master id."""
        return self._resolve_patients(self.patients_clean)

    @cached_property
    def patient_rows_resolved(self) -> DataFrame:
        """Every cleansed patient row (repeats kept) with its master id; the
        merge takes a minimum and a set, so it needs no distinct first."""
        return self._resolve_patients(cleanse.cleanse_patient_rows(self.feeds.patients, self.settings.date_formats))

    @cached_property
    def survivors(self) -> DataFrame:
        return identity.surviving_rows(self.patients_resolved)

    @cached_property
    def persons(self) -> DataFrame:
        """Merged persons: survivor identity plus ``known_ids``."""
        # Dealt out like the address rows, so that documents are put together where both lie.
        tasks = self._tasks_of("addresses") if self._hot_ids_of("patients") is None else None
        return identity.merge_records(deal_out(self.patient_rows_resolved, tasks, "master_id"))

    @cached_property
    def person_ids(self) -> DataFrame:
        """The master ids of persons: masters with a surviving row of their
        own. A plain distinct, lighter than the merge when only the keys are
        needed (to keep the child rows of persons)."""
        return identity.surviving_rows(self.patient_rows_resolved).select("master_id").distinct()

    # Addresses ----------------------------------------------------------
    @cached_property
    def addresses_clean(self) -> DataFrame:
        s = self.settings
        return cleanse.clean_addresses(self.feeds.addresses, s.date_formats, s.street_rules)

    @cached_property
    def addresses_resolved(self) -> DataFrame:
        resolved = identity.resolve_master_id(
            self.addresses_clean, self.edges, hot_ids=self._hot_ids_of("addresses"), tasks=self._tasks_of("addresses")
        )
        return resolved.select("record_id", "master_id", *[c for c in cleanse.CLEAN_ADDRESS_COLUMNS if c != "record_id"])

    @cached_property
    def addresses_kept(self) -> DataFrame:
        """Address rows after merging duplicate open periods, all masters."""
        return history.dedup_open_periods(self.addresses_resolved, tasks=self._tasks_of("addresses"))

    @cached_property
    def open_periods_merged(self) -> DataFrame:
        """Address rows with one open row per place, ranking open rows only."""
        return history.open_period_merge(self.addresses_resolved, tasks=self._tasks_of("addresses"))

    @cached_property
    def addresses_labelled(self) -> DataFrame:
        return history.label_current(
            self.addresses_kept, hot_group_rows=None, hot_masters=self.hot_address_masters, tasks=self._tasks_of("addresses")
        )

    @cached_property
    def hot_address_masters(self) -> DataFrame | None:
        """Masters of the hot address ids (see :attr:`hot_ids`), or None."""
        hot = self._hot_ids_of("addresses")
        if hot is None:
            return None
        return identity.resolve_master_id(hot, self.edges).select("master_id").distinct()

    @cached_property
    def person_addresses_kept(self) -> DataFrame:
        """Kept address rows of persons only; other masters never reach the
        per-person steps."""
        rows = keep_rows_of(
            self.addresses_resolved, self.person_ids, hot_keys=self.hot_address_masters, tasks=self._tasks_of("addresses")
        )
        return history.dedup_open_periods(rows)

    @cached_property
    def person_addresses(self) -> DataFrame:
        """``(master_id, addresses)`` for persons with at least one address."""
        return history.nest_kept(self.person_addresses_kept)

    @cached_property
    def residences(self) -> DataFrame:
        """Every stay of every person, spelling variants of a place joined."""
        raw, formats = self.feeds.addresses, self.settings.date_formats
        rows = raw.select(
            blank_to_null(strip_spaces("record_id")).alias("record_id"), history.plain_street("line").alias("line"),
            blank_to_null(strip_spaces("postal_code")).alias("postal_code"), history.plain_spelling("city").alias("city"),
            parse_mixed_dates("start_date", formats).alias("start_date"), parse_mixed_dates("end_date", formats).alias("end_date"),
        )
        tasks = self._tasks_of("addresses")
        resolved = identity.resolve_master_id(rows, self.edges, hot_ids=self._hot_ids_of("addresses"), tasks=tasks)
        return history.residence_history(keep_rows_of(resolved, self.person_ids, hot_keys=self.hot_address_masters, tasks=tasks))

    # Opt-outs -----------------------------------------------------------
    @cached_property
    def optouts_clean(self) -> DataFrame:
        return cleanse.clean_optouts(self.feeds.optouts, self.settings.date_formats)

    @cached_property
    def optouts_resolved(self) -> DataFrame:
        return identity.resolve_master_id(self.optouts_clean, self.edges, hot_ids=self._hot_ids_of("optouts"))

    @cached_property
    def latest_optouts(self) -> DataFrame:
        return history.latest_per_key(self.optouts_resolved)

    @cached_property
    def consent_history(self) -> DataFrame:
        """Every opt-out answer of every master, in collection order."""
        raw = self.feeds.optouts
        answers = cleanse.clean_optouts(raw, self.settings.date_formats, keep=("answer", "received_at"))
        hot = self._hot_ids_of("optouts")
        resolved = identity.resolve_master_id(answers, self.edges, hot_ids=hot)
        masters = None if hot is None else identity.resolve_master_id(hot, self.edges).select("master_id").distinct()
        return history.consent_history(resolved, hot_masters=masters)

    @cached_property
    def answer_addresses(self) -> DataFrame:
        """For every opt-out answer, the address believed when it arrived and the one
        now known to have been right."""
        s, hot = self.settings, self._hot_ids_of("optouts")
        answers = cleanse.clean_optouts(self.feeds.optouts, s.date_formats, keep=("received_at",))
        answers = identity.resolve_master_id(answers, self.edges, hot_ids=hot)
        told = cleanse.address_cleansing(s.date_formats, s.street_rules)
        rows = self.feeds.addresses.select(*[value.alias(name) for name, value in told.items()], "received_at")
        rows = identity.resolve_master_id(rows, self.edges, hot_ids=self._hot_ids_of("addresses"))
        asked = answers.filter(F.col("master_id").isNotNull()).select("master_id").distinct()
        rows = keep_rows_of(rows, asked, hot_keys=self.hot_address_masters)
        return known_addresses.addresses_as_known(answers, rows)

    @cached_property
    def dated_events(self) -> dict[str, DataFrame]:
        """By source, the rows that date something in the life of a person:
        ``record_id`` as delivered, ``master_id``, ``column_name`` and ``value``."""
        found = {}
        for source, feed, column in (("addresses", self.feeds.addresses, "start_date"), ("optouts", self.feeds.optouts, "collected_on")):
            rows = feed.select(
                F.col("record_id").alias("_raw"), blank_to_null(strip_spaces("record_id")).alias("record_id"),
                F.lit(column).alias("column_name"), parse_mixed_dates(column, self.settings.date_formats).alias("value"),
            )
            hot = self._hot_ids_of(source)
            masters = None if hot is None else identity.resolve_master_id(hot, self.edges).select("master_id").distinct()
            resolved = identity.resolve_master_id(rows.filter(F.col("value").isNotNull()), self.edges, hot_ids=hot)
            kept = keep_rows_of(resolved, self.person_ids, hot_keys=masters)
            found[source] = kept.select(F.col("_raw").alias("record_id"), "master_id", "column_name", "value")
        return found

    # Documents ----------------------------------------------------------
    @cached_property
    def persons_with_children(self) -> DataFrame:
        """Persons with their address array and latest opt-out flag."""
        return (
            self.persons.join(self.person_addresses, "master_id", "left")
            .join(self.latest_optouts.select("master_id", "opted_out"), "master_id", "left")
        )

    @cached_property
    def documents(self) -> DataFrame:
        """``(master_id, patient_fhir)``, one document per person."""
        s = self.settings
        return patient_json(
            self.persons_with_children, as_of=s.as_of, system=s.identifier_system, url=s.optout_url
        )

    def publish(self, output: str, *, num_files: int | None = None, compression: str | None = None) -> int:
        """Write the documents as NDJSON at ``output``, replacing it
        atomically. Returns the number of documents, observed during the
        write itself rather than by a second pass.

        The written documents are checked first; if one breaks a rule, an error
        names the rules and the earlier output stays."""
        observed = Observation("published")
        docs = self.documents.observe(observed, F.count(F.lit(1)).alias("documents"))
        publish_lines(docs, output, "patient_fhir", num_files=num_files, check=require_valid_documents, compression=compression)
        return int(observed.get["documents"])

    def stage_counts(self, documents: int | None = None) -> DataFrame:
        """``(stage, n_rows)`` for the raw feeds and the main stages.

        With ``documents`` (as returned by :meth:`publish`), the merged and
        document counts are taken from it: there is one document per merged
        person, so the registry is not rebuilt just to count it.
        """
        stages = [
            ("patients_raw", self.feeds.patients),
            ("identifiers_raw", self.feeds.identifiers),
            ("addresses_raw", self.feeds.addresses),
            ("optouts_raw", self.feeds.optouts),
            ("patients_clean", self.patients_clean),
        ]
        if documents is None:
            stages += [("patients_merged", self.persons), ("documents", self.documents)]
        parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in stages]
        if documents is not None:
            spark = self.feeds.patients.sparkSession
            parts.append(spark.createDataFrame(
                [("patients_merged", documents), ("documents", documents)], "stage string, n_rows bigint"
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


@dataclass(frozen=True)
class ExtractPaths:
    """Locations of the four comma-separated extracts of one registry run."""

    patients: str
    identifiers: str
    addresses: str
    optouts: str


def read_extracts(spark: SparkSession, paths: ExtractPaths, *, multi_line: bool = True) -> Feeds:
    """The four extracts read with their declared all-string schemas."""
    return Feeds(
        read_csv_extract(spark, paths.patients, FEED_SCHEMAS[PATIENTS], multi_line=multi_line),
        read_csv_extract(spark, paths.identifiers, FEED_SCHEMAS[IDENTIFIERS], multi_line=multi_line),
        read_csv_extract(spark, paths.addresses, FEED_SCHEMAS[ADDRESSES], multi_line=multi_line),
        read_csv_extract(spark, paths.optouts, FEED_SCHEMAS[OPTOUTS], multi_line=multi_line),
    )


def run_registry(
    spark: SparkSession,
    paths: ExtractPaths,
    output: str,
    settings: RegistrySettings | None = None,
    compression: str | None = None,
) -> list[tuple[str, int]]:
    """The registry job: read the extracts, cleanse, resolve and merge,
    build histories, publish one document per person at ``output``.

    The previous content of ``output`` is replaced atomically; a run stopped
    part-way leaves it untouched, and running again publishes a complete
    set. ``compression`` names a codec for the published files. Returns the stage
    counts ``[(stage, n_rows), ...]``.
    """
    registry = Registry(read_extracts(spark, paths), settings)
    documents = registry.publish(output, compression=compression)
    return [(r["stage"], r["n_rows"]) for r in registry.stage_counts(documents).collect()]
