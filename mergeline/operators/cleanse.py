"""Cleansing of the raw feeds.

Each function is one narrow ``select`` over a raw feed (no shuffle), except
:func:`clean_patients` and :func:`dedup_rows`, which end with a ``distinct``
that Spark pre-aggregates map-side. Functions named after a single rule
(``upper_names``, ``title_case_places``...) expose that rule over a whole
table; the ``clean_*`` functions compose them into the registry's inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from mergeline.functions.codes import normalised_status, recode_flag, recode_gender
from mergeline.functions.dates import DATE_FORMATS, as_of_date, iso_date, parse_mixed_dates
from mergeline.functions.json_arrays import decode_json_array, title_case_array
from mergeline.functions.text import (
    STREET_ABBREVIATIONS,
    StreetRule,
    blank_to_null,
    expand_street,
    fold_accents,
    strip_spaces,
    title_case,
    upper_trimmed,
)
from mergeline.sources.tables import PATIENT_COLUMNS

PATIENT_DATE_COLUMNS = ("birth_date", "death_date", "valid_until")

CLEAN_PATIENT_COLUMNS = (
    "record_id", "birth_name", "usual_name", "given_names", "birth_date",
    "gender", "death_date", "valid_until",
)
CLEAN_ADDRESS_COLUMNS = (
    "record_id", "line", "postal_code", "city", "country", "start_date", "end_date",
)
CLEAN_OPTOUT_COLUMNS = ("record_id", "opted_out", "collected_on")


def project_patients(raw: DataFrame) -> DataFrame:
    """The named patient columns, untouched; drops the nameless trailing column
    and the load time."""
    return raw.select(*[c for c in PATIENT_COLUMNS if c != "_c8"])


def trim_address_columns(raw: DataFrame) -> DataFrame:
    """Address id, street line and postcode without outer U+0020 spaces."""
    return raw.select(*[strip_spaces(c).alias(c) for c in ("record_id", "line", "postal_code")])


def upper_names(raw: DataFrame) -> DataFrame:
    """Both family names trimmed of spaces and upper-cased."""
    return raw.select("record_id", *[upper_trimmed(c).alias(c) for c in ("birth_name", "usual_name")])


def title_case_places(raw: DataFrame) -> DataFrame:
    """City and country of each address row in title case."""
    return raw.select("record_id", *[title_case(c).alias(c) for c in ("city", "country")])


def decode_given_names(raw: DataFrame) -> DataFrame:
    """Given names decoded from JSON array text."""
    return raw.select("record_id", decode_json_array("given_names").alias("given_names"))


def title_case_given_names(raw: DataFrame) -> DataFrame:
    """Given names decoded, null elements dropped, each element title-cased."""
    return raw.select("record_id", title_case_array(decode_json_array("given_names")).alias("given_names"))


def parse_patient_dates(raw: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Birth, death and expiry dates parsed from the mixed text forms."""
    return raw.select("record_id", *[parse_mixed_dates(c, formats).alias(c) for c in PATIENT_DATE_COLUMNS])


def recode_patient_gender(raw: DataFrame) -> DataFrame:
    """Sex token recoded to male, female or unknown."""
    return raw.select("record_id", recode_gender("sex").alias("gender"))


def fold_status_accents(raw: DataFrame) -> DataFrame:
    """Identifier status with accented letters folded to their base letter."""
    return raw.select("record_id", fold_accents("status").alias("status_folded"))


def expand_street_lines(raw: DataFrame, rules: Sequence[StreetRule] = STREET_ABBREVIATIONS) -> DataFrame:
    """Street lines title-cased with street-type abbreviations spelled out."""
    return raw.select("record_id", expand_street("line", rules).alias("line"))


def recode_answers(raw: DataFrame) -> DataFrame:
    """Research opt-out answers as true (objects), false or null."""
    return raw.select("record_id", recode_flag("answer").alias("opted_out"))


def validity_flags(raw: DataFrame, as_of: date | str | None = None, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Expiry date and whether the record is still valid on ``as_of``.

    A missing or unreadable expiry counts as valid; ``as_of`` defaults to the
    day of the run.
    """
    valid_until = parse_mixed_dates("valid_until", formats)
    return raw.select(
        "record_id",
        valid_until.alias("valid_until"),
        is_active(valid_until, as_of).alias("active"),
    )


def is_active(valid_until, as_of: date | str | None = None):
    """True when the expiry date is null or not before ``as_of``."""
    return valid_until.isNull() | (valid_until >= as_of_date(as_of))


def iso_address_dates(raw: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Address period dates parsed and re-rendered as ``yyyy-MM-dd``."""
    return raw.select(
        "record_id",
        iso_date(parse_mixed_dates("start_date", formats)).alias("start"),
        iso_date(parse_mixed_dates("end_date", formats)).alias("end"),
    )


def clean_patients(raw: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Cleanse every patient column, then collapse rows that became identical.

    The raw sex token and the nameless column are gone before the distinct,
    so spelling, padding, case and date-format variants of one record collapse
    while rows that differ in any cleansed value all stay.
    """
    return cleanse_patient_rows(raw, formats).distinct()


def cleanse_patient_rows(raw: DataFrame, formats: Sequence[str] = DATE_FORMATS, *, keep: Sequence[str] = ()) -> DataFrame:
    """Every patient row cleansed, repeats kept (no shuffle). ``keep`` names raw
    columns to carry along.

    Jobs that only take a minimum or a set per person (the merge) use these
    rows directly: duplicates cannot change their result, so the distinct's
    shuffle is saved.
    """
    return raw.select(
        blank_to_null(strip_spaces("record_id")).alias("record_id"),
        blank_to_null(upper_trimmed("birth_name")).alias("birth_name"),
        blank_to_null(upper_trimmed("usual_name")).alias("usual_name"),
        title_case_array(decode_json_array("given_names")).alias("given_names"),
        parse_mixed_dates("birth_date", formats).alias("birth_date"),
        recode_gender("sex").alias("gender"),
        parse_mixed_dates("death_date", formats).alias("death_date"),
        parse_mixed_dates("valid_until", formats).alias("valid_until"),
        *keep,
    )


def address_cleansing(
    formats: Sequence[str] = DATE_FORMATS,
    rules: Sequence[StreetRule] = STREET_ABBREVIATIONS,
) -> dict[str, Column]:
    """The cleansing expression of every address column, by output name."""
    return {
        "record_id": blank_to_null(strip_spaces("record_id")),
        "line": blank_to_null(expand_street(strip_spaces("line"), rules)),
        "postal_code": blank_to_null(strip_spaces("postal_code")),
        "city": blank_to_null(title_case("city")),
        "country": blank_to_null(title_case("country")),
        "start_date": parse_mixed_dates("start_date", formats),
        "end_date": parse_mixed_dates("end_date", formats),
    }


def clean_addresses(
    raw: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
    rules: Sequence[StreetRule] = STREET_ABBREVIATIONS,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cleanse every address row; row count unchanged, repeats kept. ``keep`` names
    raw columns to carry along."""
    return raw.select(*[expr.alias(name) for name, expr in address_cleansing(formats, rules).items()], *keep)


def clean_optouts(raw: DataFrame, formats: Sequence[str] = DATE_FORMATS, *, keep: Sequence[str] = ()) -> DataFrame:
    """Cleanse every opt-out row; row count unchanged, repeats kept. ``keep`` names
    raw columns to carry along."""
    return raw.select(
        blank_to_null(strip_spaces("record_id")).alias("record_id"),
        recode_flag("answer").alias("opted_out"),
        parse_mixed_dates("collected_on", formats).alias("collected_on"),
        *keep,
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal to nulls."""
    return df.distinct()


def status_rows(raw_identifiers: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Identifier rows with ids stripped (empty as null) and a normalised status.
    ``keep`` names raw columns to carry along."""
    return raw_identifiers.select(
        blank_to_null(strip_spaces("record_id")).alias("record_id"),
        normalised_status("status").alias("status_norm"),
        blank_to_null(strip_spaces("successor_id")).alias("successor_id"),
        "modified_on",
        *keep,
    )
