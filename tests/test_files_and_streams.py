"""Extract reading, atomic publishing, incremental tables and streaming restarts."""

from __future__ import annotations

import dataclasses
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mergeline.plans import catalog, incremental
from mergeline.plans.registry import Registry
from mergeline.sources.csv_extracts import read_csv_extract
from mergeline.sources.ndjson import publish_lines, read_lines
from mergeline.sources.tables import ADDRESSES, FEED_SCHEMAS, IDENTIFIERS, OPTOUTS, PATIENTS, read_feeds, read_table


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_quoted_newlines_and_doubled_quotes(spark, scratch):
    # A made-up extract with a quoted line break, doubled quotes and empty cells.
    write_text(f"{scratch}/a/part.csv",
               'record_id,line,postal_code,city,country,address_type,start_date,end_date\n'
               '1,"12 rue ""Haute""\nbat. B",75001,Paris,,actuelle,2020-01-01,\n'
               '2,"",  69003 ,lyon,"France",,01/02/2003,""\n')
    rows = read_csv_extract(spark, f"{scratch}/a", FEED_SCHEMAS[ADDRESSES]).orderBy("record_id").collect()
    assert [tuple(r) for r in rows] == [
        ("1", '12 rue "Haute"\nbat. B', "75001", "Paris", None, "actuelle", "2020-01-01", None),
        ("2", None, "  69003 ", "lyon", "France", None, "01/02/2003", None),
    ]


def test_csv_header_only_and_trailing_comma(spark, scratch):
    write_text(f"{scratch}/h/part.csv", "record_id,answer,collected_on\n")
    assert read_csv_extract(spark, f"{scratch}/h", FEED_SCHEMAS[OPTOUTS]).count() == 0
    # A made-up patient extract whose header ends in a comma.
    write_text(f"{scratch}/p/part.csv",
               "record_id,birth_name,usual_name,given_names,birth_date,sex,death_date,valid_until,\n"
               '1,DOE,,"[""Jo""]",2000-01-01,M,,,\n')
    rows = read_csv_extract(spark, f"{scratch}/p", FEED_SCHEMAS[PATIENTS]).collect()
    assert len(rows) == 1 and rows[0]["_c8"] is None and rows[0]["given_names"] == '["Jo"]'


def test_publish_twice_leaves_one_copy(spark, scratch):
    df = spark.createDataFrame([(str(i), f'{{"id":"{i}"}}') for i in range(50)], "master_id string, patient_fhir string")
    out = f"{scratch}/docs"
    publish_lines(df, out)
    publish_lines(df.filter("master_id < '3'"), out)
    lines = Counter(r.value for r in read_lines(spark, out).collect())
    assert lines == Counter(r.patient_fhir for r in df.filter("master_id < '3'").collect())
    assert not [p for p in os.listdir(scratch) if p != "docs"]


def test_failed_publish_keeps_previous_output(spark, scratch):
    good = spark.createDataFrame([(str(i), f"doc{i}") for i in range(20)], "master_id string, patient_fhir string")
    out = f"{scratch}/docs"
    publish_lines(good, out)
    failing = good.withColumn("patient_fhir", F.when(F.col("master_id") == "7", F.raise_error(F.lit("stop"))).otherwise("new"))
    with pytest.raises(Exception):
        publish_lines(failing, out)
    assert Counter(r.value for r in read_lines(spark, out).collect()) == Counter(f"doc{i}" for i in range(20))
    publish_lines(good.withColumn("patient_fhir", F.lit("x")), out)
    assert Counter(r.value for r in read_lines(spark, out).collect()) == Counter({"x": 20})


def test_a_broken_document_stops_the_publication(spark, sf0001, scratch):
    registry = Registry(read_feeds(spark, sf0001), catalog.REPORT_SETTINGS)
    out = f"{scratch}/docs"
    n = registry.publish(out)
    before = Counter(r.value for r in read_lines(spark, out).collect())
    assert sum(before.values()) == n > 0
    broken = registry.documents.withColumn("patient_fhir", F.regexp_replace("patient_fhir", '"gender":"male"', '"gender":"m"'))
    registry = Registry(registry.feeds, catalog.REPORT_SETTINGS)
    registry.documents = broken
    with pytest.raises(ValueError, match="gender_code"):
        registry.publish(out)
    assert Counter(r.value for r in read_lines(spark, out).collect()) == before


def test_a_stop_between_the_renames_is_repaired(spark, scratch):
    lines = lambda text: spark.createDataFrame([("1", text)], "master_id string, patient_fhir string")
    out = f"{scratch}/docs"
    publish_lines(lines("first"), out)
    publish_lines(lines("second"), out)
    # As a run leaves it that stopped after it had set the earlier output aside.
    os.replace(out, f"{scratch}/_docs.replaced-stopped")
    failing = lines("x").withColumn("patient_fhir", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        publish_lines(failing, out)
    assert [r.value for r in read_lines(spark, out).collect()] == ["second"]
    publish_lines(lines("third"), out)
    assert [r.value for r in read_lines(spark, out).collect()] == ["third"]


def test_upsert_chain_equals_full_run_and_writes_only_changes(spark, sf001, scratch):
    feeds = read_feeds(spark, sf001)
    s = catalog.REPORT_SETTINGS
    path = f"{scratch}/table"
    cutoffs = ["2021-12-31 23:59:59", "2023-12-31 23:59:59", "2026-12-31 23:59:59"]
    for c in cutoffs:
        incremental.upsert_registry(spark, feeds, path, s, c)
    final = Counter(map(tuple, incremental.document_table(path).current(spark).collect()))
    full = Counter(map(tuple, incremental.documents_at(feeds, cutoffs[-1], s).collect()))
    assert final == full
    written = incremental.document_table(path).versions(spark).filter("version = 3").count()
    changes = incremental.changed_documents(
        incremental.documents_at(feeds, cutoffs[1], s), incremental.documents_at(feeds, cutoffs[2], s)
    ).count()
    assert written == changes < len(full)


def split_into_files(spark, base_dir, table, folder, parts):
    """Write a table as several files in received_at order (made-up arrival batches)."""
    rows = read_table(spark, base_dir, table).orderBy("received_at").toArrow()
    os.makedirs(folder, exist_ok=True)
    size = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


ALL_FEEDS = (PATIENTS, IDENTIFIERS, ADDRESSES, OPTOUTS)


def test_publish_counts_documents_while_writing(spark, sf0001, scratch):
    reg = Registry(read_feeds(spark, sf0001), catalog.REPORT_SETTINGS)
    n = reg.publish(f"{scratch}/docs")
    assert n == read_lines(spark, f"{scratch}/docs").count() == reg.documents.count()
    with_counts = dict(map(tuple, reg.stage_counts(n).collect()))
    recounted = dict(map(tuple, reg.stage_counts().collect()))
    assert with_counts == recounted


def test_compacted_table_reads_from_its_snapshot(spark, sf0001, scratch):
    feeds = read_feeds(spark, sf0001)
    s = catalog.REPORT_SETTINGS
    path = f"{scratch}/table"
    table = incremental.document_table(path)
    for c in ["2019-12-31 23:59:59", "2022-12-31 23:59:59"]:
        incremental.upsert_registry(spark, feeds, path, s, c)
    table.compact(spark, 2)
    assert table.latest_snapshot(spark) == 2
    # A version covered by the snapshot is no longer read: made-up garbage there changes nothing.
    spark.createDataFrame([("nobody", "{}", False)], "master_id string, patient_fhir string, deleted boolean") \
        .write.mode("append").parquet(f"{path}/version=1")
    incremental.upsert_registry(spark, feeds, path, s, "2026-12-31 23:59:59")
    assert table.next_version(spark) == 4
    got = Counter(map(tuple, table.current(spark).collect()))
    assert got == Counter(map(tuple, incremental.documents_at(feeds, "2026-12-31 23:59:59", s).collect()))


def test_command_line_publishes_the_registry(spark, sf0001, scratch, capsys):
    from mergeline.__main__ import main

    paths = {}
    for table in (PATIENTS, IDENTIFIERS, ADDRESSES, OPTOUTS):
        cols = [f.name for f in FEED_SCHEMAS[table].fields]
        (read_table(spark, sf0001, table).select(*cols).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/{table}"))
        paths[table] = f"{scratch}/{table}"
    s = catalog.REPORT_SETTINGS
    code = main([
        "--patients", paths[PATIENTS], "--identifiers", paths[IDENTIFIERS], "--addresses", paths[ADDRESSES],
        "--optouts", paths[OPTOUTS], "--output", f"{scratch}/out", "--as-of", str(s.as_of),
        "--identifier-system", s.identifier_system, "--optout-url", s.optout_url,
    ])
    assert code == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert {p["stage"] for p in printed} >= {"patients_raw", "documents"}
    got = Counter(r.value for r in read_lines(spark, f"{scratch}/out").collect())
    expected = Counter(r.patient_fhir for r in Registry(read_feeds(spark, sf0001), s).documents.collect())
    assert got == expected


def test_compressed_lines_read_like_plain_ones(spark, scratch):
    df = spark.createDataFrame([(f"line {i} é",) for i in range(50)], "patient_fhir string")
    for _ in range(2):
        publish_lines(df, f"{scratch}/lines", compression="gzip")
    names = [n for n in os.listdir(f"{scratch}/lines") if n.startswith("part-")]
    assert names and all(n.endswith(".gz") for n in names)
    assert sorted(r.value for r in read_lines(spark, f"{scratch}/lines").collect()) == sorted(r.patient_fhir for r in df.collect())
