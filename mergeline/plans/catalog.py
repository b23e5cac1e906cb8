"""Named reports over a folder of landed tables.

Every function here takes ``(spark, base_dir)``, reads the landed Parquet
tables under ``base_dir`` and returns a DataFrame without running it (except
where a report must materialise state, such as the iterative graph jobs or a
publish). They are the jobs a data team schedules; each is a thin composition
of the operators in :mod:`mergeline.operators`.

Reports pin the registry parameters below so that their results do not change
with the day they run: record validity is judged on ``REPORT_AS_OF``, and the
documents carry the identifier system and extension URL given here.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.operators import arrivals, chains, city_repairs as cities, cleanse, expiry, history, identity, match_weights as weights
from mergeline.operators import households as places, matching, misspellings, quality, research, search_index, sketches
from mergeline.operators.fhir import fhir_extension, fhir_identifiers, fhir_names, valid_documents
from mergeline.plans import incremental
from mergeline.plans.registry import Registry, RegistrySettings
from mergeline.session import fresh_work_path, write_and_reread
from mergeline.streaming import jobs
from mergeline.sources.ndjson import publish_lines, read_lines
from mergeline.sources.tables import ADDRESSES, IDENTIFIERS, OPTOUTS, PATIENTS, REVIEWS, SOURCE_LABELS, read_feeds, read_table

REPORT_AS_OF = date(2025, 1, 1)
REPORT_IDENTIFIER_SYSTEM = "urn:test:patient-id"
REPORT_OPTOUT_URL = "urn:test:research-optout"
# Keeps the pseudonyms of this report stable; releases need a secret of their own.
REPORT_SECRET = b"report"
REPORT_SETTINGS = RegistrySettings(
    as_of=REPORT_AS_OF,
    identifier_system=REPORT_IDENTIFIER_SYSTEM,
    optout_url=REPORT_OPTOUT_URL,
)


def registry(spark: SparkSession, base_dir: str, settings: RegistrySettings = REPORT_SETTINGS) -> Registry:
    return Registry(read_feeds(spark, base_dir), settings)


# Column-level cleansing over whole feeds -------------------------------------
def trim_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.trim_address_columns(read_table(spark, base_dir, ADDRESSES))


def upper_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.upper_names(read_table(spark, base_dir, PATIENTS))


def title_case(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.title_case_places(read_table(spark, base_dir, ADDRESSES))


def title_case_array(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.title_case_given_names(read_table(spark, base_dir, PATIENTS))


def decode_json_array(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.decode_given_names(read_table(spark, base_dir, PATIENTS))


def parse_mixed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.parse_patient_dates(read_table(spark, base_dir, PATIENTS))


def recode_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.recode_patient_gender(read_table(spark, base_dir, PATIENTS))


def fold_accents(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.fold_status_accents(read_table(spark, base_dir, IDENTIFIERS))


def expand_street(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.expand_street_lines(read_table(spark, base_dir, ADDRESSES))


def recode_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.recode_answers(read_table(spark, base_dir, OPTOUTS))


def validity_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.validity_flags(read_table(spark, base_dir, PATIENTS), REPORT_AS_OF)


def iso_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.iso_address_dates(read_table(spark, base_dir, ADDRESSES))


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.project_patients(read_table(spark, base_dir, PATIENTS))


def clean_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.clean_patients(read_table(spark, base_dir, PATIENTS))


def clean_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.clean_addresses(read_table(spark, base_dir, ADDRESSES))


def clean_optouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.clean_optouts(read_table(spark, base_dir, OPTOUTS))


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanse.dedup_rows(cleanse.clean_optouts(read_table(spark, base_dir, OPTOUTS)))


# Identity ---------------------------------------------------------------
def retired_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.retired_crosswalk(read_table(spark, base_dir, IDENTIFIERS))


def resolve_master_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).addresses_resolved


def surviving_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).survivors


def collect_known_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.collect_known_ids(registry(spark, base_dir).patient_rows_resolved)


def merge_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).persons


def distinct_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.distinct_patients(registry(spark, base_dir).persons)


def known_id_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.known_id_index(registry(spark, base_dir).persons)


def follow_id_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).chains


def chain_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.retirement_cycles(identity.retired_crosswalk(read_table(spark, base_dir, IDENTIFIERS)))


def id_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.id_clusters(read_table(spark, base_dir, IDENTIFIERS))


def crosswalk_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.crosswalk_conflicts(read_table(spark, base_dir, IDENTIFIERS))


def retired_without_successor(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return identity.retired_without_successor(reg.feeds.identifiers, reg.patients_clean)


def duplicate_active_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.duplicate_active_records(registry(spark, base_dir).survivors)


def suspect_merges(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return identity.suspect_merges(reg.persons, reg.patients_clean)


def inactive_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    persons = registry(spark, base_dir).persons
    return persons.filter(F.col("valid_until") < F.lit(REPORT_AS_OF)).select("master_id", "valid_until")


# Address and opt-out history ------------------------------------------------
def dedup_open_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).addresses_kept


def open_period_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).open_periods_merged


def label_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).addresses_labelled


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).latest_optouts


def consent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).consent_history


def nest_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).person_addresses


def attach_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return history.attach_addresses(reg.persons, reg.person_addresses)


def attach_optout(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return history.attach_optout(reg.persons, reg.latest_optouts)


def address_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.address_timeline(registry(spark, base_dir).addresses_kept, 20)


def current_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.current_address(registry(spark, base_dir).person_addresses_kept)


def residence_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).residences


def households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons who lived at one place at one time."""
    stays = write_and_reread(registry(spark, base_dir).residences, "stays")
    return places.households(stays)


def address_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).answer_addresses


def research_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    exclusions = history.research_exclusions(reg.persons, reg.latest_optouts)
    homes = history.current_address(reg.person_addresses_kept)
    return research.research_extract(reg.persons, exclusions, homes, REPORT_SECRET)


def research_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return history.research_exclusions(reg.persons, reg.latest_optouts)


# Documents ----------------------------------------------------------------
def fhir_identifiers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    persons = registry(spark, base_dir).persons
    return persons.select(
        "master_id",
        fhir_identifiers(F.col("known_ids"), F.col("master_id"), REPORT_IDENTIFIER_SYSTEM).alias("identifier"),
    )


def fhir_names_report(spark: SparkSession, base_dir: str) -> DataFrame:
    persons = registry(spark, base_dir).persons
    return persons.select(
        "master_id", fhir_names(F.col("birth_name"), F.col("usual_name"), F.col("given_names")).alias("name")
    )


def fhir_extension_report(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    flags = history.attach_optout(reg.persons, reg.latest_optouts)
    return flags.select("master_id", fhir_extension(F.col("opted_out"), REPORT_OPTOUT_URL).alias("extension"))


def fhir_address_report(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = registry(spark, base_dir).addresses_labelled
    return labelled.select("master_id", "rank", history.address_entry().alias("address"))


def fhir_patient_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).documents


def multi_hop_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = RegistrySettings(
        as_of=REPORT_AS_OF,
        identifier_system=REPORT_IDENTIFIER_SYSTEM,
        optout_url=REPORT_OPTOUT_URL,
        follow_chains=True,
    )
    return registry(spark, base_dir, settings).documents


def reviewed_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """One published document per human, confirmed duplicates merged; read back."""
    output = fresh_work_path(spark, "reviewed-registry")
    registry(spark, base_dir).with_reviews(read_table(spark, base_dir, REVIEWS)).publish(output)
    return read_lines(spark, output).select(F.get_json_object("value", "$.id").alias("master_id"), F.col("value").alias("patient_fhir"))


def valid_fhir_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that an API can load, one per line under ``loadable``; the others with
    their reason under ``rejected``. Returns both."""
    folder = fresh_work_path(spark, "fhir-export")
    judged = write_and_reread(valid_documents(registry(spark, base_dir).documents), "judged-documents")
    publish_lines(judged.filter("outcome != 'rejected'"), f"{folder}/loadable")
    judged.filter("outcome = 'rejected'").write.json(f"{folder}/rejected")
    return judged


def patient_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search index as written for lookups, read back."""
    path = fresh_work_path(spark, "search-index")
    search_index.write_search_index(search_index.search_entries(registry(spark, base_dir).persons_with_children), path)
    return spark.read.parquet(path)


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry(spark, base_dir).stage_counts()


def registry_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.registry_totals(registry(spark, base_dir).documents)


def document_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.document_invariants(registry(spark, base_dir).documents)


# Quality ----------------------------------------------------------------
def registry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantined rows, written to a table of their own."""
    return write_and_reread(quality.registry_quarantine(read_feeds(spark, base_dir)), "quarantine")


def implausible_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return quality.implausible_dates(reg.feeds, reg.dated_events, reg.persons)


def anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.anomaly_counts(spark, quality.registry_quarantine(read_feeds(spark, base_dir)))


def unparsed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unparsed_dates(read_feeds(spark, base_dir))


def address_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.address_variants(read_table(spark, base_dir, ADDRESSES))


def city_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cities.city_repairs(cleanse.clean_addresses(read_table(spark, base_dir, ADDRESSES)))


def landing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which one of the four feeds failed to land as usual."""
    landed = [read_table(spark, base_dir, t).select(F.lit(label).alias("source"), "received_at") for t, label in SOURCE_LABELS.items()]
    return arrivals.landing_gaps(reduce(DataFrame.unionByName, landed))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrivals(read_table(spark, base_dir, OPTOUTS), 30)


def lost_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    cleansed = {"patients": reg.patients_clean, "addresses": reg.addresses_clean, "optouts": reg.optouts_clean}
    return quality.lost_rows(reg.feeds, cleansed, reg.person_ids, reg.crosswalk)


# Sketches -----------------------------------------------------------------
def approx_distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_ids(read_feeds(spark, base_dir))


def address_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return sketches.address_count_quantiles(identity.resolve_master_id(quality.rows_per_id(reg.addresses_clean), reg.crosswalk))


def hot_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.hot_ids(read_table(spark, base_dir, ADDRESSES), 0.01)


def sample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.sample_documents(registry(spark, base_dir).documents, 0.01, 0)


# Matching -------------------------------------------------------------------
def duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.duplicate_candidates(registry(spark, base_dir).persons)


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.duplicate_groups(registry(spark, base_dir).persons)


def misspelt_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return misspellings.misspelt_persons(write_and_reread(registry(spark, base_dir).persons, "persons"))


def match_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights learnt from the persons alone; how well they rank reviewed pairs is logged."""
    persons = write_and_reread(registry(spark, base_dir).persons, "persons")
    learnt = weights.match_weights(persons)
    scores = weights.reviewed_pair_scores(learnt, persons, identity.known_id_index(persons), read_table(spark, base_dir, REVIEWS))
    logging.getLogger(__name__).info("match weights rank reviewed pairs with an area under the curve of %.4f", weights.ranking_quality(scores))
    return learnt


def hidden_objections(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return matching.hidden_objections(reg.persons, reg.latest_optouts)


def match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = registry(spark, base_dir)
    return matching.match_scores(reg.patients_clean, reg.persons, read_table(spark, base_dir, REVIEWS))


# Incremental publishing -------------------------------------------------------
# Two load cutoffs on received_at for the incremental reports.
REPORT_CUTOFF_BEFORE = "2023-12-31 23:59:59"
REPORT_CUTOFF_AFTER = "2025-06-30 23:59:59"


def changed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = read_feeds(spark, base_dir)
    return incremental.changed_documents(*incremental.documents_around(feeds, REPORT_CUTOFF_BEFORE, REPORT_CUTOFF_AFTER, REPORT_SETTINGS))


def person_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental.person_history(spark, read_feeds(spark, base_dir), fresh_work_path(spark, "person-history"), REPORT_SETTINGS)


def registry_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the registry as of the first cutoff into a new document table,
    then upsert it to the second cutoff; returns the table's content."""
    feeds = read_feeds(spark, base_dir)
    path = fresh_work_path(spark, "documents")
    incremental.upsert_registry(spark, feeds, path, REPORT_SETTINGS, REPORT_CUTOFF_BEFORE)
    return incremental.upsert_registry(spark, feeds, path, REPORT_SETTINGS, REPORT_CUTOFF_AFTER)


# Streaming ------------------------------------------------------------------
def _stream_run(spark: SparkSession, label: str) -> jobs.StreamRun:
    return jobs.StreamRun(
        checkpoint=fresh_work_path(spark, f"{label}-checkpoint"),
        output=fresh_work_path(spark, label),
    )


def _feed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return jobs.feed_stream(spark, base_dir, table, file_glob=f"{table}.parquet")


def streaming_latest_optout(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = identity.retired_crosswalk(read_table(spark, base_dir, IDENTIFIERS))
    table = jobs.run_latest_optout(_feed(spark, base_dir, OPTOUTS), edges, _stream_run(spark, "latest-optout"))
    return table.current(spark)


def streaming_current_address(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = identity.retired_crosswalk(read_table(spark, base_dir, IDENTIFIERS))
    table = jobs.run_current_address(_feed(spark, base_dir, ADDRESSES), edges, _stream_run(spark, "current-address"))
    return jobs.current_address_view(table, spark)


def daily_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = {t: _feed(spark, base_dir, t) for t in (PATIENTS, IDENTIFIERS, ADDRESSES, OPTOUTS)}
    return jobs.run_daily_arrivals(feeds, _stream_run(spark, "daily-arrivals")).current(spark)


def expiry_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which patient ids expired or became valid again, from streamed rows."""
    table = jobs.run_expiry(_feed(spark, base_dir, PATIENTS), _stream_run(spark, "expiry"))
    return expiry.expiry_notices(table.current(spark))


def streaming_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    feeds = {t: _feed(spark, base_dir, t) for t in (PATIENTS, IDENTIFIERS, ADDRESSES, OPTOUTS)}
    run = _stream_run(spark, "registry-documents")
    landing = fresh_work_path(spark, "registry-landing")
    return jobs.run_registry(spark, feeds, run, landing, REPORT_SETTINGS).current(spark)
