"""Every report that has a DuckDB restatement gives the same rows in Spark."""

from __future__ import annotations

import pytest

import compare
from mergeline.plans import catalog
from mergeline.plans.reference_sql import oracle_queries

# Reports whose catalog function carries a suffix to avoid a name clash with
# the column builders they use.
_FUNCTIONS = {
    "fhir_identifiers": catalog.fhir_identifiers_report,
    "fhir_names": catalog.fhir_names_report,
    "fhir_extension": catalog.fhir_extension_report,
    "fhir_address": catalog.fhir_address_report,
}

# Reports that read extracts or published folders are exercised with their
# scenarios elsewhere; the rest run straight from the catalog.
NAMES = sorted(n for n in oracle_queries() if n in _FUNCTIONS or hasattr(catalog, n))


def _job(name):
    return _FUNCTIONS.get(name) or getattr(catalog, name)


@pytest.fixture(scope="module")
def duck(sf001):
    return compare.duckdb_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return compare.duckdb_connection(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf001, duck, name):
    df = _job(name)(spark, sf001)
    cols, expected = compare.duckdb_rows(duck, oracle_queries()[name])
    got = compare.spark_rows(df)
    assert df.columns == cols
    assert got == expected, compare.diff(got, expected)


@pytest.mark.parametrize(
    "name",
    ["clean_patients", "merge_records", "dedup_open_periods", "label_current", "latest_per_key",
     "nest_addresses", "registry_quarantine", "lost_rows", "crosswalk_conflicts", "expand_street", "address_as_known",
     "expiry_notices", "city_repairs", "hidden_objections", "patient_search_index"],
)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = _job(name)(spark, odd_dir)
    _, expected = compare.duckdb_rows(duck_odd, oracle_queries()[name])
    got = compare.spark_rows(df)
    assert got == expected, compare.diff(got, expected)
