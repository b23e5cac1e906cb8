"""A small registry written by hand, with the results that it must give.

All persons, ids and addresses are made up for the test.
"""

from __future__ import annotations

import dataclasses
import functools
import json
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline import Feeds, Registry, RegistrySettings
from mergeline.operators.history import nest_kept
from mergeline.operators.identity import merge_records

LANDED = datetime(2024, 6, 1)

# record_id, birth_name, usual_name, given_names, birth_date, sex, death_date, valid_until, _c8
PATIENTS = [
    ("100", "martin", None, '["ana", "lou-ève "]', "1980-02-01", "F", None, None, None),  # absorbed 101
    ("101", "MARTIN", "durand", '["ANA"]', "01/02/1980", "2", None, None, None),  # retired into 100
    ("200", "petit", " ", '["jo"]', "1990/12/31", "H", "2020-05-05", "2020-01-01", None),
    ("300", "roux", None, "[]", "1970-01-01", "x", None, None, None),  # retired without successor
    ("400", "b", None, '["al"]', "2001-01-01", "M", None, None, None),  # two records for one id
    ("400", "a", None, '["al"]', "2001-01-01", "M", None, None, None),
    ("500", "lost", None, None, None, None, None, None, None),  # retired into 501, which is retired into 100
]
# record_id, status, successor_id, modified_on
IDENTIFIERS = [
    ("100", "ACTIF", None, "2020-01-01"),
    ("101", "DÉPRÉCIÉ", " 100", "2021-01-01"),
    ("300", "déprécié", " ", "2021-01-01"),
    ("500", "DEPRECIE", "501", "2021-01-01"),
    ("501", "DEPRECIE", "100", "2021-01-01"),
    ("102", "DEPRECIE", "200", "2019-01-01"),  # listed twice: the later change counts
    ("102", "DEPRECIE", "100", "2022-01-01"),
]
# record_id, line, postal_code, city, country, address_type, start_date, end_date
ADDRESSES = [
    ("100", "1 bd x", "75001", "paris", "france", None, "2010-01-01", None),  # open, behind a later closed row
    ("101", "1 Boulevard X", "75001", "PARIS", "France", None, "2015-01-01", "2016-01-01"),
    ("100", "2 r. y", "69001", "lyon", None, None, "2018-01-01", None),
    ("101", "2 Rue Y", "69001", "Lyon", None, None, "2017-01-01", None),  # the same place, open since earlier
    ("200", "3 av z", "13001", "aix-en-provence", "FRANCE", None, "2000-01-01", "2001-01-01"),
    ("200", "3 av z", "13001", "aix-en-provence", "FRANCE", None, "2000-01-01", "2001-01-01"),
    ("999", "4 r. w", "13001", "nice", None, None, "2000-01-01", None),  # nobody's
]
# record_id, answer, collected_on
OPTOUTS = [
    ("100", "non", "2020-01-01"),
    ("101", "oui", "2020-01-01"),  # the same day: the objection counts
    ("101", "non", "2019-01-01"),
    ("200", "oui", "2020-01-01"),
    ("200", "perhaps", "2021-01-01"),  # a latest answer without meaning
]


@pytest.fixture(scope="module")
def registry(spark) -> Registry:
    def table(rows, names):
        columns = ", ".join(f"{n} string" for n in names.split())
        return spark.createDataFrame([(*r, LANDED) for r in rows], f"{columns}, received_at timestamp_ntz")

    feeds = Feeds(
        table(PATIENTS, "record_id birth_name usual_name given_names birth_date sex death_date valid_until _c8"),
        table(IDENTIFIERS, "record_id status successor_id modified_on"),
        table(ADDRESSES, "record_id line postal_code city country address_type start_date end_date"),
        table(OPTOUTS, "record_id answer collected_on"),
    )
    return Registry(feeds, RegistrySettings(as_of="2025-01-01", identifier_system="urn:id", optout_url="urn:optout"))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_crosswalk(registry):
    assert rows(registry.crosswalk, "retired_id", "successor_id") == [("101", "100"), ("102", "100"), ("500", "501"), ("501", "100")]


def test_addresses_resolve_to_their_person(registry):
    got = rows(registry.addresses_resolved, "record_id", "master_id", "line")
    assert got == [
        ("100", "100", "1 Boulevard X"), ("100", "100", "2 Rue Y"), ("101", "100", "1 Boulevard X"), ("101", "100", "2 Rue Y"),
        ("200", "200", "3 Avenue Z"), ("200", "200", "3 Avenue Z"), ("999", "999", "4 Rue W"),
    ]


def test_merged_persons(registry):
    got = rows(registry.persons, "master_id", "birth_name", "usual_name", "known_ids")
    assert got == [
        ("100", "MARTIN", None, ["100", "101"]), ("200", "PETIT", None, ["200"]),
        ("300", "ROUX", None, ["300"]), ("400", "A", None, ["400"]),
    ]


def test_open_periods(registry):
    got = rows(registry.addresses_kept, "master_id", "record_id", "line", "start_date", "end_date")
    aix = ("200", "200", "3 Avenue Z", date(2000, 1, 1), date(2001, 1, 1))
    assert got == [
        ("100", "100", "2 Rue Y", date(2018, 1, 1), None),
        ("100", "101", "1 Boulevard X", date(2015, 1, 1), date(2016, 1, 1)),
        aix, aix,
        ("999", "999", "4 Rue W", date(2000, 1, 1), None),
    ]


def test_latest_answers(registry):
    got = rows(registry.latest_optouts, "master_id", "opted_out", "collected_on")
    assert got == [("100", True, date(2020, 1, 1)), ("200", None, date(2021, 1, 1))]


def test_consent_history(registry):
    got = rows(registry.consent_history, "master_id", "position", "record_id", "answer", "opted_out", "in_force")
    assert got == [
        ("100", 1, "101", "non", False, False), ("100", 2, "100", "non", False, False), ("100", 3, "101", "oui", True, True),
        ("200", 1, "200", "oui", True, False), ("200", 2, "200", "perhaps", None, True),
    ]


def place(use, line, city, code, country, start, end=None):
    period = {"start": start} | ({"end": end} if end else {})
    known = {"use": use, "line": [line], "city": city, "postalCode": code, "country": country, "period": period}
    return {k: v for k, v in known.items() if v is not None}


def test_documents(registry):
    got = {r.master_id: json.loads(r.patient_fhir) for r in registry.documents.collect()}
    assert got.keys() == {"100", "200", "300", "400"}
    ana = got["100"]
    assert ana["resourceType"] == "Patient" and ana["id"] == "100" and ana["active"] is True
    assert [(i["use"], i["value"]) for i in ana["identifier"]] == [("usual", "100"), ("old", "101")]
    assert [(n["use"], n["family"], n["given"]) for n in ana["name"]] == [("official", "MARTIN", ["Ana", "Lou-Ève"])]
    assert (ana["gender"], ana["birthDate"]) == ("female", "1980-02-01")
    assert ana["address"] == [
        place("home", "2 Rue Y", "Lyon", "69001", None, "2018-01-01"),
        place("old", "1 Boulevard X", "Paris", "75001", "France", "2015-01-01", "2016-01-01"),
    ]
    assert [e["valueBoolean"] for e in ana["extension"]] == [True]
    jo = got["200"]
    assert (jo["active"], jo["gender"], jo["deceasedDateTime"]) == (False, "male", "2020-05-05")
    assert [a["use"] for a in jo["address"]] == ["home", "old"] and "extension" not in jo
    assert got["300"]["gender"] == "unknown" and "address" not in got["300"]


def test_suspect_merges(registry, spark):
    from mergeline.operators.identity import suspect_merges

    merged = spark.createDataFrame(
        [("1", "A", date(2000, 1, 1), "male", ["1", "2", "3", "4"]), ("9", None, None, "unknown", ["9", "8"])],
        "master_id string, birth_name string, birth_date date, gender string, known_ids array<string>",
    )
    clean = spark.createDataFrame(
        [("2", "B", date(2000, 1, 1), "unknown"), ("2", "A", None, "female"), ("3", "B", None, "unknown"), ("4", None, None, None), ("8", "Z", date(1990, 1, 1), "male")],
        "record_id string, birth_name string, birth_date date, gender string",
    )
    got = rows(suspect_merges(merged, clean), "master_id", "record_id", "birth_name_differs", "birth_date_differs", "gender_differs")
    assert got == [("1", "2", False, False, True), ("1", "3", True, False, False)]


def test_reviewed_persons_are_merged(registry, spark):
    verdicts = [
        (1, "200 ", "101", True, 1), (2, "100", "400", True, 1), (3, "400", "100", False, 2),  # withdrawn
        (4, "300", "999", True, 1),  # nobody
    ]
    reviews = spark.createDataFrame(
        [(n, a, b, same, datetime(2024, 1, day)) for n, a, b, same, day in verdicts],
        "review_id long, left_id string, right_id string, same_person boolean, reviewed_at timestamp_ntz",
    )
    merged = registry.with_reviews(reviews)
    assert rows(merged.persons, "master_id", "birth_name", "known_ids") == [
        ("100", "MARTIN", ["100", "101", "200"]), ("300", "ROUX", ["300"]), ("400", "A", ["400"]),
    ]
    assert rows(merged.latest_optouts, "master_id", "opted_out") == [("100", None)]
    ana = next(json.loads(r.patient_fhir) for r in merged.documents.collect() if r.master_id == "100")
    assert [a["line"] for a in ana["address"]] == [["2 Rue Y"], ["1 Boulevard X"], ["3 Avenue Z"], ["3 Avenue Z"]]


def test_implausible_dates(spark):
    from mergeline.operators.quality import implausible_dates

    def table(rows, columns):
        return spark.createDataFrame([(*r, datetime(2020, 6, 1, 8)) for r in rows], columns + ", received_at timestamp_ntz")

    feeds = Feeds(
        table([(" 1", "2020-06-02", "2019-01-01"), ("2", "2020-06-01", None), ("3", "n/a", "2021-01-01")], "record_id string, birth_date string, death_date string"),
        table([("4", "02/06/2020")], "record_id string, modified_on string"),
        table([], "record_id string, start_date string"),
        table([("5", "2020-06-01")], "record_id string, collected_on string"),
    )
    events = spark.createDataFrame(
        [("7", "1", "start_date", date(1999, 1, 1)), ("8", "1", "start_date", date(2000, 1, 1)), ("9", "2", "start_date", date(1900, 1, 1))],
        "record_id string, master_id string, column_name string, value date",
    )
    persons = spark.createDataFrame([("1", date(2000, 1, 1)), ("2", None)], "master_id string, birth_date date")
    got = rows(implausible_dates(feeds, {"addresses": events}, persons), "source", "record_id", "column_name", "rule", "value")
    assert got == [
        ("addresses", "7", "start_date", "before_birth", date(1999, 1, 1)),
        ("identifiers", "4", "modified_on", "after_load", date(2020, 6, 2)),
        ("patients", " 1", "birth_date", "after_load", date(2020, 6, 2)),
        ("patients", " 1", "death_date", "death_before_birth", date(2019, 1, 1)),
        ("patients", "3", "death_date", "after_load", date(2021, 1, 1)),
    ]


def test_residences(registry, spark):
    from mergeline.operators.history import plain_street, residence_history

    assert rows(registry.residences, "master_id", "line", "city", "start_date", "end_date", "n_rows") == [
        ("100", "1 BOULEVARD X", "PARIS", date(2010, 1, 1), None, 2), ("100", "2 RUE Y", "LYON", date(2017, 1, 1), None, 2),
        ("200", "3 AVENUE Z", "AIX EN PROVENCE", date(2000, 1, 1), date(2001, 1, 1), 2),
    ]
    days = [(1, 3), (4, 5), (2, 2), (7, 9), (9, 8), (11, 12)]
    periods = [("1", "L", None, "C", date(2020, 1, a), date(2020, 1, b)) for a, b in days] + [("1", "L", None, "C", None, None)]
    table = spark.createDataFrame(periods, "master_id string, line string, postal_code string, city string, start_date date, end_date date")
    assert rows(residence_history(table), "start_date", "end_date", "n_rows") == [
        (date(2020, 1, 1), date(2020, 1, 5), 3), (date(2020, 1, 11), date(2020, 1, 12), 1), (date(2020, 1, 7), date(2020, 1, 9), 1),
    ]
    lines = {"12bis, bd. de l'Été": "12BIS BOULEVARD DE L ETE", "r.foch": "RUE FOCH", "12 BIS AV X": "12 BIS AV X", "Bldg": "BLDG", " - ": None}
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(plain_street("line")).collect()
    assert [r[0] for r in got] == list(lines.values())


def test_research_extract_hides_small_groups(spark):
    import hashlib
    import hmac

    from mergeline.operators.research import research_extract

    people = [(str(i), date(1980 + i % 10, 1, 1), "male") for i in range(12)] + [("x", None, "female"), ("no", date(1980, 1, 1), "male")]
    persons = spark.createDataFrame(people, "master_id string, birth_date date, gender string")
    homes = spark.createDataFrame(
        [(str(i), "75001" if i < 6 else "69001" if i < 9 else "7500", None if i else "France") for i in range(12)],
        "master_id string, postal_code string, country string",
    )
    extract = research_extract(persons, spark.createDataFrame([("no",)], "master_id string"), homes, b"s", k=5)
    name = lambda i: hmac.new(b"s", str(i).encode(), hashlib.sha256).hexdigest()
    assert {tuple(r) for r in extract.collect()} == {(name(i), 1980, "male", "75" if i < 6 else None) for i in range(12)}


def test_large_feeds_take_more_tasks(registry, monkeypatch):
    from mergeline.operators import ranking

    stages = ("persons", "residences", "addresses_kept", "open_periods_merged", "addresses_labelled", "person_addresses", "documents")
    monkeypatch.setattr(ranking, "TASK_ROWS", 1)
    dealt = Registry(registry.feeds, registry.settings)
    for stage in stages:
        found = getattr(dealt, stage)
        assert found.rdd.getNumPartitions() == len(ADDRESSES), stage
        assert rows(found, *found.columns) == rows(getattr(registry, stage), *found.columns), stage


def test_person_history(spark, registry, scratch):
    from mergeline.plans.incremental import person_history

    early = registry.feeds.patients.filter("record_id = '300'").withColumn("received_at", F.lit("2022-05-05").cast("timestamp_ntz"))
    feeds = dataclasses.replace(registry.feeds, patients=registry.feeds.patients.filter("record_id != '300'").unionByName(early).unionByName(
        early.withColumn("birth_name", F.lit("aaa")).withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    ))
    got = rows(person_history(spark, feeds, f"{scratch}/t", registry.settings), "master_id", "cutoff", "replaced_at")
    end = lambda year: datetime(year, 12, 31, 23, 59, 59, 999999)
    assert got == [("100", end(2024), None), ("200", end(2024), None), ("300", end(2022), end(2024)), ("300", end(2024), None), ("400", end(2024), None)]


def landed_over_years(registry):
    """The small registry with its rows landed in different years."""
    year = lambda df: F.pmod(F.hash(*[c for c in df.columns if c != "received_at"]), F.lit(5)) + 2019
    return Feeds(*(df.withColumn("received_at", F.make_timestamp_ntz(year(df), *[F.lit(n) for n in (5, 5, 0, 0, 0)]))
                   for df in registry.feeds.as_dict().values()))


@pytest.mark.parametrize("changed", [{}, {"hot_group_rows": 1}, {"follow_chains": True}])
def test_versions_in_force_are_the_documents_of_each_cutoff(spark, registry, changed):
    from mergeline.plans.incremental import documents_at
    from mergeline.plans.versions import document_versions

    settings = dataclasses.replace(registry.settings, **changed)
    feeds = landed_over_years(registry)
    cutoffs = [datetime(year, 12, 31) for year in (2020, 2023)]
    versions = sorted(document_versions(feeds, cutoffs, settings).collect(), key=lambda r: r.version)
    in_force = {}
    for version, cutoff in enumerate(cutoffs, 1):
        in_force |= {r.master_id: r.patient_fhir for r in versions if r.version == version}
        assert {k: v for k, v in in_force.items() if v} == dict(map(tuple, documents_at(feeds, cutoff, settings).collect()))


def test_person_history_is_built_in_one_pass(spark, registry, scratch):
    from mergeline.plans.incremental import person_history

    one = registry.feeds.patients.filter("record_id = '300'")
    renamed = [one.withColumn("birth_name", F.lit(f"a{2030 - y}")).withColumn("received_at", F.lit(f"{y}-01-01").cast("timestamp_ntz")) for y in range(2014, 2020)]
    feeds = dataclasses.replace(registry.feeds, patients=functools.reduce(DataFrame.unionByName, renamed))
    jobs = {}
    for n in (2, 6):
        spark.sparkContext.setJobGroup(f"{scratch}-{n}", "history")
        assert person_history(spark, feeds, f"{scratch}/{n}", registry.settings, [datetime(2014 + i, 12, 31) for i in range(n)]).count() == n
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-{n}"))
    assert jobs[6] < 2 * jobs[2]


def test_documents_of_two_cutoffs_are_compared_where_they_lie(spark, registry, monkeypatch):
    from mergeline.plans import incremental

    monkeypatch.setattr(incremental, "tasks_for", lambda spark, rows: 7)
    feeds, first, second = landed_over_years(registry), datetime(2020, 12, 31), datetime(2023, 12, 31)
    changes = incremental.changed_documents(*incremental.documents_around(feeds, first, second, registry.settings))
    assert changes.rdd.getNumPartitions() == 7
    old, new = (dict(map(tuple, incremental.documents_at(feeds, c, registry.settings).collect())) for c in (first, second))
    assert {r.master_id: r.patient_fhir for r in changes.collect()} == {k: new.get(k) for k in old | new if old.get(k) != new.get(k)}


def test_valid_documents(spark):
    from mergeline.operators.fhir import valid_documents

    period = '"address":[{"line":["x"],"period":{"start":"2020-01-02","end":"%s"}}]'
    documents = {
        "ok": '{"id":"ok","name":[{"use":"official","given":["Ana"]}]}',
        "blank": '{"id":"blank","name":[{"use":"official","family":" \u00a0","given":["Ana",null,""]}],"address":[{"line":[null],"period":{}}]}',
        "_": '{"id":"_"}',
        "none": '{"gender":"male"}',
        "text": r'{"id":"text","gender":"a\u0001"}',
        "path": r'{"id":"path","gender":"a\\u0001\n"}',
        "late": '{"id":"late",' + period % "2020-01-02" + "}",
        "back": '{"id":"back",' + period % "2020-01-01" + "}",
    }
    expected = {
        "ok": ("unchanged", None), "blank": ("repaired", None), "_": ("rejected", "id_form"), "none": ("rejected", "id_form"),
        "text": ("rejected", "text_form"), "path": ("unchanged", None), "late": ("unchanged", None), "back": ("rejected", "period_order"),
    }
    got = {r.master_id: r for r in valid_documents(spark.createDataFrame(list(documents.items()), "master_id string, patient_fhir string")).collect()}
    assert {k: (r.outcome, r.reason) for k, r in got.items()} == expected
    assert json.loads(got["blank"].patient_fhir) == {"id": "blank", "name": [{"use": "official", "given": ["Ana"]}]}
    assert all(json.loads(got[k].patient_fhir) == json.loads(documents[k]) for k in documents if k != "blank")


def _aggregate_of(df) -> str:
    """The plan's lines that group rows."""
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = df._jdf.queryExecution().analyzed().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.debug.maxToStringFields")
    return "".join(line for line in plan.splitlines() if "Aggregate [" in line)


def test_merging_carries_identity_columns_once(spark):
    rows = spark.createDataFrame([], "master_id string, record_id string, birth_name string, usual_name string, given_names array<string>, "
                                     "birth_date date, gender string, death_date date, valid_until date")
    # Once for its null flag and once for its value.
    assert _aggregate_of(merge_records(rows)).count("birth_name#") == 2


def test_nesting_carries_address_columns_once(spark):
    rows = spark.createDataFrame([], "master_id string, record_id string, line string, postal_code string, city string, country string, "
                                     "start_date date, end_date date")
    assert _aggregate_of(nest_kept(rows)).count("city#") == 2
