"""Invariants of the published documents and shape of the plans."""

from __future__ import annotations

import dataclasses
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare

from mergeline.operators import quality
from mergeline.plans import catalog
from mergeline.plans.registry import Registry, RegistrySettings
from mergeline.sources.tables import Feeds, read_feeds

SETTINGS = catalog.REPORT_SETTINGS


def docs_by_id(df):
    return {r.master_id: json.loads(r.patient_fhir) for r in df.collect()}


def test_documents_hold_registry_invariants(spark, sf001):
    docs = catalog.fhir_patient_json(spark, sf001)
    assert quality.document_invariants(docs).count() == 0
    parsed = docs_by_id(docs)
    assert len(parsed) == docs.count()
    for master, doc in parsed.items():
        assert doc["id"] == master
        assert [i["value"] for i in doc["identifier"] if i["use"] == "usual"] == [master]
        assert doc["name"][0]["use"] == "official"
        if "address" in doc:
            assert [a["use"] for a in doc["address"]].count("home") == 1
            assert doc["address"][0]["use"] == "home"
        assert doc["gender"] in {"male", "female", "unknown"}
        assert None not in doc.values()


def test_document_shape_omits_only_null_fields(spark, sf001):
    for doc in docs_by_id(catalog.fhir_patient_json(spark, sf001)).values():
        keys = list(doc)
        order = ["resourceType", "id", "identifier", "active", "name", "gender", "birthDate",
                 "deceasedDateTime", "address", "extension"]
        assert keys == [k for k in order if k in keys]
        for a in doc.get("address", []):
            assert isinstance(a["line"], list) and len(a["line"]) == 1
            assert isinstance(a["period"], dict)


def test_reordering_and_repartitioning_input_changes_nothing(spark, sf001):
    feeds = read_feeds(spark, sf001)
    shuffled = Feeds(*(df.repartition(5, F.rand(3)).orderBy(F.rand(11)) for df in feeds.as_dict().values()))
    a = Counter(r.patient_fhir for r in Registry(feeds, SETTINGS).documents.collect())
    b = Counter(r.patient_fhir for r in Registry(shuffled, SETTINGS).documents.collect())
    assert a == b


def test_rerun_gives_same_documents(spark, sf0001):
    a = Counter(r.patient_fhir for r in catalog.fhir_patient_json(spark, sf0001).collect())
    b = Counter(r.patient_fhir for r in catalog.fhir_patient_json(spark, sf0001).collect())
    assert a == b


def test_multi_hop_equals_one_hop_without_chains(spark, sf001):
    feeds = read_feeds(spark, sf001)
    reg = Registry(feeds, SETTINGS)
    chained = reg.chains.filter((F.col("hops") > 1) | F.col("endless"))
    successors_retired = reg.crosswalk.join(
        reg.crosswalk.select(F.col("retired_id").alias("successor_id")), "successor_id", "left_semi"
    )
    bad = successors_retired.select("retired_id").union(chained.select("retired_id")).distinct()
    cleaned_ids = feeds.identifiers.join(bad, F.trim("record_id") == F.col("retired_id"), "left_anti")
    plain = Feeds(feeds.patients, cleaned_ids, feeds.addresses, feeds.optouts)
    one = Counter(r.patient_fhir for r in Registry(plain, SETTINGS).documents.collect())
    multi = Counter(
        r.patient_fhir
        for r in Registry(plain, RegistrySettings(**{**SETTINGS.__dict__, "follow_chains": True})).documents.collect()
    )
    assert one == multi


def test_multi_hop_keeps_chain_tails(spark, sf001):
    one = {r.master_id for r in catalog.fhir_patient_json(spark, sf001).collect()}
    multi = {r.master_id for r in catalog.multi_hop_registry(spark, sf001).collect()}
    assert one != multi


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_never_pair_everything(spark, sf0001):
    for job in (catalog.fhir_patient_json, catalog.label_current, catalog.lost_rows, catalog.registry_quarantine,
                catalog.clean_addresses, catalog.duplicate_candidates):
        plan = _plan(job(spark, sf0001))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan), job


def test_cleansing_prunes_columns_at_the_scan(spark, sf0001):
    df = catalog.trim_columns(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("received_at" not in s and "address_type" not in s for s in scans)


def test_hot_key_paths_give_the_same_results(spark, sf001):
    feeds = read_feeds(spark, sf001)
    plain = Registry(feeds, RegistrySettings(**{**SETTINGS.__dict__, "hot_group_rows": None}))
    hot = Registry(feeds, RegistrySettings(**{**SETTINGS.__dict__, "hot_group_rows": 30}))
    hot_addresses = hot._hot_ids_of("addresses")
    assert hot_addresses is not None
    assert "999999999" in {r.record_id for r in hot_addresses.collect()}
    for stage in ("patients_resolved", "addresses_resolved", "optouts_resolved", "addresses_labelled",
                  "person_addresses", "documents"):
        a = compare.spark_rows(getattr(plain, stage))
        b = compare.spark_rows(getattr(hot, stage))
        assert a == b, stage


def test_person_steps_reuse_the_partitioning_by_person(spark, sf0001):
    """With no broadcasts, keeping persons' addresses shuffles them by master
    once; merging open periods and nesting add no exchange on top."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reg = Registry(read_feeds(spark, sf0001), RegistrySettings(**{**SETTINGS.__dict__, "hot_group_rows": None}))
        plan = reg.person_addresses._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    top = plan.split("Union")[0]
    assert "Exchange" not in top
    assert re.search(r"SortAggregate\(key=\[master_id#\d+, line#\d+, city#\d+, postal_code#\d+\]", plan)
    for branch in plan.split("Union")[1:]:
        first_exchange = branch.split("Exchange", 1)
        assert len(first_exchange) == 2 and first_exchange[1].lstrip().startswith("hashpartitioning(master_id")


def test_document_invariants_flag_each_broken_rule(spark):
    # Made-up documents, each breaking one rule; "g" is published twice.
    docs = [
        ("a", '{"id":"a","identifier":[{"use":"old","value":"a"}],"name":[{"use":"official"}],"gender":"male"}'),
        ("b", '{"id":"b","identifier":[{"use":"usual","value":"b"}],"name":[{"use":"usual"},{"use":"official"}],"gender":"male"}'),
        ("c", '{"id":"c","identifier":[{"use":"usual","value":"c"}],"name":[{"use":"official"}],"gender":"x"}'),
        ("d", '{"id":"d","identifier":[{"use":"usual","value":"d"}],"name":[{"use":"official"}],"gender":"male",'
              '"address":[{"use":"old","period":{}}]}'),
        ("e", '{"id":"e","identifier":[{"use":"usual","value":"e"}],"name":[{"use":"official"}],"gender":"male",'
              '"birthDate":"2020-02-31"}'),
        ("f", '{"id":"f","identifier":[{"use":"usual","value":"f"}],"name":[{"use":"official"}],"gender":"male",'
              '"extension":[]}'),
        ("g", '{"id":"g","identifier":[{"use":"usual","value":"g"}],"name":[{"use":"official"}],"gender":"male"}'),
        ("g", '{"id":"g","identifier":[{"use":"usual","value":"g"}],"name":[{"use":"official"}],"gender":"male"}'),
        ("h", '{"id":"h","identifier":[{"use":"usual","value":"h"}],"name":[{"use":"official"}],"gender":"female",'
              '"address":[{"use":"home","line":[null],"period":{"start":"2020-01-01"}}],'
              '"extension":[{"url":"u","valueBoolean":false}]}'),
    ]
    df = spark.createDataFrame(docs, "master_id string, patient_fhir string")
    got = sorted(map(tuple, quality.document_invariants(df).collect()))
    assert got == [("a", "usual_identifier"), ("b", "official_name"), ("c", "gender_code"), ("d", "one_home"),
                   ("e", "date_form"), ("f", "extension_form"), ("g", "one_per_id")]


def test_hot_strangers_are_dropped_before_the_shuffle_by_person(spark):
    from mergeline.plans.registry import keep_rows_of

    # Made-up child rows: a placeholder id that is no person, a busy person and two ordinary ones.
    rows = spark.createDataFrame(
        [("999999999", i) for i in range(60)] + [("P1", i) for i in range(30)] + [("P2", 1), ("P3", 2), ("X", 3)],
        "master_id string, n int",
    )
    persons = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "master_id string")
    hot = spark.createDataFrame([("999999999",), ("P1",)], "master_id string")
    kept = keep_rows_of(rows, persons, hot_keys=hot)
    assert Counter(r.master_id for r in kept.collect()) == Counter({"P1": 30, "P2": 1, "P3": 1})
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = keep_rows_of(rows, persons, hot_keys=hot)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    below_shuffle = plan.split("Exchange hashpartitioning(master_id", 1)[1]
    assert "BroadcastHashJoin" in below_shuffle and "LeftAnti" in below_shuffle


def test_hot_ids_resolve_through_their_own_edges(spark):
    from mergeline.operators import identity

    # Made-up rows: a hot placeholder, a hot retired id and ordinary ids.
    rows = spark.createDataFrame(
        [("999999999", i) for i in range(40)] + [("R1", i) for i in range(20)] + [("R2", 1), ("A", 2), (None, 3)],
        "record_id string, n int",
    )
    edges = spark.createDataFrame([("R1", "S1"), ("R2", "S2"), ("Z", "Y")], "retired_id string, successor_id string")
    hot = spark.createDataFrame([("999999999",), ("R1",)], "record_id string")
    plain = Counter(map(tuple, identity.resolve_master_id(rows, edges).select("record_id", "master_id", "n").collect()))
    split = Counter(map(tuple, identity.resolve_master_id(rows, edges, hot_ids=hot).select("record_id", "master_id", "n").collect()))
    assert split == plain
    assert {(r, m) for r, m, _ in split} == {("999999999", "999999999"), ("R1", "S1"), ("R2", "S2"), ("A", "A"), (None, None)}


@pytest.mark.parametrize("hot_group_rows", [None, 30])
def test_documents_read_addresses_once(spark, sf0001, hot_group_rows):
    settings = dataclasses.replace(catalog.REPORT_SETTINGS, hot_group_rows=hot_group_rows)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = Registry(read_feeds(spark, sf0001), settings).documents._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("address_rows.parquet") == 1
    assert "RoundRobin" not in plan
