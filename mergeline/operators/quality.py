"""Data-quality jobs: rule violations, control totals and silent losses.

Each check is one narrow pass per feed that builds an array of the rules a row
breaks and explodes it, or one aggregation per feed that counts in a single
scan; results are stacked into long tables with ``inline``, never by looping
over rows on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.functions.codes import STATUS_ACTIVE, STATUS_RETIRED, normalised_status, recode_flag
from mergeline.functions.dates import DATE_FORMATS, parse_mixed_dates
from mergeline.functions.json_arrays import decode_json_array
from mergeline.functions.text import STREET_ABBREVIATIONS, StreetRule, blank_to_null, strip_spaces, title_case
from mergeline.operators.cleanse import address_cleansing
from mergeline.operators.fhir import parse_documents
from mergeline.operators.identity import resolve_master_id
from mergeline.sources.tables import Feeds

# Date columns of each feed, by source label.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("birth_date", "death_date", "valid_until"),
    "identifiers": ("modified_on",),
    "addresses": ("start_date", "end_date"),
    "optouts": ("collected_on",),
}

# Quarantine rules that apply to each source.
QUARANTINE_RULES: tuple[tuple[str, str], ...] = (
    ("patients", "bad_date"),
    ("patients", "bad_given_names"),
    ("identifiers", "bad_date"),
    ("identifiers", "bad_status"),
    ("addresses", "bad_date"),
    ("addresses", "end_before_start"),
    ("addresses", "bad_postcode"),
    ("optouts", "bad_date"),
    ("optouts", "bad_answer"),
)

# Countries whose postcodes must be five digits; a missing country counts too.
FIVE_DIGIT_POSTCODE_COUNTRIES = ("France",)


def _feeds_by_source(feeds: Feeds) -> dict[str, DataFrame]:
    return {
        "patients": feeds.patients,
        "identifiers": feeds.identifiers,
        "addresses": feeds.addresses,
        "optouts": feeds.optouts,
    }


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unparsed_dates(feeds: Feeds, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Per feed date column: non-null values, and how many fail to parse."""
    parts = []
    for source, df in _feeds_by_source(feeds).items():
        cols = DATE_COLUMNS[source]
        aggs = []
        for c in cols:
            aggs.append(F.count(c).alias(f"{c}__values"))
            aggs.append(F.count_if(F.col(c).isNotNull() & parse_mixed_dates(c, formats).isNull()).alias(f"{c}__unparsed"))
        counted = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__values").alias("n_values"),
                F.col(f"{c}__unparsed").alias("n_unparsed"),
            )
            for c in cols
        ])
        parts.append(counted.select(F.lit(source).alias("source"), F.inline(rows)))
    return _union_all(parts)


def _violation(rule: str, broken: Column, value: Column) -> Column:
    return F.when(broken, F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))


def _bad_dates(cols: Sequence[str], formats: Sequence[str]) -> list[Column]:
    return [
        _violation("bad_date", F.col(c).isNotNull() & parse_mixed_dates(c, formats).isNull(), F.col(c))
        for c in cols
    ]


def registry_quarantine(feeds: Feeds, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """One row per (raw row, broken rule): source, raw id, rule, raw value.

    A row with several bad date columns gives one ``bad_date`` row per
    offending value. The registry itself is unaffected; this table is for
    review.
    """
    checks: dict[str, list[Column]] = {
        "patients": [
            *_bad_dates(DATE_COLUMNS["patients"], formats),
            _violation(
                "bad_given_names",
                F.col("given_names").isNotNull() & decode_json_array("given_names").isNull(),
                F.col("given_names"),
            ),
        ],
        "identifiers": [
            *_bad_dates(DATE_COLUMNS["identifiers"], formats),
            _violation(
                "bad_status",
                F.coalesce(~normalised_status("status").isin(STATUS_ACTIVE, STATUS_RETIRED), F.lit(True)),
                F.col("status"),
            ),
        ],
        "addresses": [
            *_bad_dates(DATE_COLUMNS["addresses"], formats),
            _violation(
                "end_before_start",
                F.coalesce(parse_mixed_dates("end_date", formats) < parse_mixed_dates("start_date", formats), F.lit(False)),
                F.col("end_date"),
            ),
            _violation(
                "bad_postcode",
                F.col("postal_code").isNotNull()
                & ~strip_spaces("postal_code").rlike(r"^[0-9]{5}\z")
                & F.coalesce(blank_to_null(title_case("country")).isin(*FIVE_DIGIT_POSTCODE_COUNTRIES), F.lit(True)),
                F.col("postal_code"),
            ),
        ],
        "optouts": [
            *_bad_dates(DATE_COLUMNS["optouts"], formats),
            _violation(
                "bad_answer",
                F.col("answer").isNotNull() & recode_flag("answer").isNull(),
                F.col("answer"),
            ),
        ],
    }
    parts = []
    for source, df in _feeds_by_source(feeds).items():
        broken = F.array_compact(F.array(*checks[source]))
        parts.append(
            df.select(F.lit(source).alias("source"), F.col("record_id"), F.explode(broken).alias("_v"))
            .select("source", "record_id", F.col("_v.rule").alias("rule"), F.col("_v.value").alias("value"))
        )
    return _union_all(parts)


def anomaly_counts(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per (source, rule), zero for rules with none."""
    rules = spark.createDataFrame(list(QUARANTINE_RULES), "source string, rule string")
    counts = quarantine.groupBy("source", "rule").agg(F.count(F.lit(1)).alias("n"))
    return rules.join(counts, ["source", "rule"], "left").select(
        "source", "rule", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def late_arrivals(raw_optouts: DataFrame, max_lag_days: int = 30, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Answers that landed more than ``max_lag_days`` days after collection."""
    collected = parse_mixed_dates("collected_on", formats)
    lag = F.datediff(F.to_date("received_at"), collected).cast("bigint")
    return (
        raw_optouts.select("record_id", collected.alias("collected_on"), "received_at", lag.alias("lag_days"))
        .filter(F.col("collected_on").isNotNull() & (F.col("lag_days") > max_lag_days))
    )


def implausible_dates(
    feeds: Feeds, events: dict[str, DataFrame], persons: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Readable dates that cannot be true, one row per (raw row, column, rule).

    ``after_load``: later than the day on which the row landed. ``death_before_birth``:
    before the same row's birth. ``before_birth``: before the birth of the person to
    whom the row belongs; for this ``events`` has, by source, each dated row with
    ``record_id``, ``master_id``, ``column_name`` and ``value``.
    """
    landed = F.to_date("received_at")

    def finding(rule: str, column: str, broken: Column) -> Column:
        value = parse_mixed_dates(column, formats)
        return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), value.alias("value")))

    def after_load(column: str) -> Column:
        return finding("after_load", column, parse_mixed_dates(column, formats) > landed)

    birth, death = (parse_mixed_dates(c, formats) for c in ("birth_date", "death_date"))
    checks = {
        "patients": [after_load("birth_date"), after_load("death_date"), finding("death_before_birth", "death_date", death < birth)],
        "identifiers": [after_load("modified_on")],
        "optouts": [after_load("collected_on")],
    }
    by_source = _feeds_by_source(feeds)
    parts = [
        by_source[source].select("record_id", F.explode(F.array_compact(F.array(*found))).alias("_v"))
        .select(F.lit(source).alias("source"), "record_id", "_v.column_name", "_v.rule", "_v.value")
        for source, found in checks.items()
    ]
    births = persons.filter(F.col("birth_date").isNotNull()).select("master_id", F.col("birth_date").alias("_birth"))
    parts += [
        rows.join(births, "master_id").filter(F.col("value") < F.col("_birth"))
        .select(F.lit(source).alias("source"), "record_id", "column_name", F.lit("before_birth").alias("rule"), "value")
        for source, rows in events.items()
    ]
    return _union_all(parts)


def rows_per_id(df: DataFrame) -> DataFrame:
    """``n_rows`` per ``record_id``, combined before the shuffle."""
    return df.groupBy("record_id").agg(F.count(F.lit(1)).alias("n_rows"))


def lost_rows(
    feeds: Feeds,
    cleansed: dict[str, DataFrame],
    persons: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Rows whose resolved master is not a published person, with the reason.

    ``cleansed`` maps a source label to its cleansed rows. They are counted per id
    first; only these counts are resolved and joined, so a placeholder id with many
    rows is one row from then on.
    """
    per_id = _union_all([rows_per_id(df).withColumn("source", F.lit(source)) for source, df in cleansed.items()])
    resolved = resolve_master_id(per_id.filter(F.col("record_id").isNotNull()), edges)
    counted = resolved.join(persons.select("master_id"), "master_id", "left_anti")
    registry_ids = feeds.identifiers.select(
        F.explode(F.array(blank_to_null(strip_spaces("record_id")), blank_to_null(strip_spaces("successor_id")))).alias("_id")
    )
    patient_ids = feeds.patients.select(blank_to_null(strip_spaces("record_id")).alias("_id"))
    known = registry_ids.unionByName(patient_ids).filter(F.col("_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    retired = edges.select(F.col("retired_id").alias("_id"), F.lit(True).alias("_retired"))
    masters = counted.select(F.col("master_id").alias("_id")).distinct()
    reasons = (
        masters.join(known, "_id", "left")
        .join(retired, "_id", "left")
        .select(
            F.col("_id").alias("master_id"),
            F.when(F.col("_known").isNull(), F.lit("unknown_id"))
            .when(F.col("_retired").isNotNull(), F.lit("master_retired"))
            .otherwise(F.lit("master_without_row"))
            .alias("reason"),
        )
    )
    return counted.join(reasons, "master_id").select("source", "record_id", "master_id", "reason", "n_rows")


_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _bad_day(c: Column) -> Column:
    return c.isNotNull() & (~c.rlike(_ISO_DAY) | F.try_to_date(c, "yyyy-MM-dd").isNull())


def document_invariants(docs: DataFrame) -> DataFrame:
    """One row per (master_id, rule) a published document violates."""
    parsed = parse_documents(docs).select("master_id", "doc")
    d = F.col("doc")
    ids = d["identifier"]
    usual = F.filter(ids, lambda x: x["use"] == "usual")
    names = d["name"]
    addresses = d["address"]
    homes = F.filter(addresses, lambda x: x["use"] == "home")
    periods_bad = F.exists(
        addresses, lambda x: _bad_day(x["period"]["start"]) | _bad_day(x["period"]["end"])
    )
    checks = [
        _violation(
            "usual_identifier",
            F.coalesce((F.size(usual) != 1) | (F.get(usual, 0)["value"] != d["id"]), F.lit(True)),
            F.lit(None),
        ),
        _violation(
            "official_name",
            F.coalesce(
                (F.size(F.filter(names, lambda x: x["use"] == "official")) != 1) | (F.get(names, 0)["use"] != "official"),
                F.lit(True),
            ),
            F.lit(None),
        ),
        _violation("gender_code", F.coalesce(~d["gender"].isin("male", "female", "unknown"), F.lit(True)), F.lit(None)),
        _violation(
            "one_home",
            addresses.isNotNull()
            & F.coalesce((F.size(homes) != 1) | (F.get(addresses, 0)["use"] != "home"), F.lit(True)),
            F.lit(None),
        ),
        _violation(
            "date_form",
            _bad_day(d["birthDate"]) | _bad_day(d["deceasedDateTime"]) | F.coalesce(periods_bad, F.lit(False)),
            F.lit(None),
        ),
        _violation("extension_form", d["extension"].isNotNull() & (F.size(d["extension"]) != 1), F.lit(None)),
    ]
    per_doc = parsed.select("master_id", F.explode(F.array_compact(F.array(*checks))).alias("_v")).select(
        "master_id", F.col("_v.rule").alias("rule")
    )
    repeated = (
        parsed.groupBy("master_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .select("master_id", F.lit("one_per_id").alias("rule"))
    )
    return per_doc.unionByName(repeated).distinct()


# Measures of the control totals, in report order.
TOTAL_MEASURES = (
    "documents", "active", "identifiers_usual", "identifiers_old", "names_usual",
    "gender_male", "gender_female", "gender_unknown", "birth_dates", "deaths",
    "addresses_home", "addresses_old", "optout_true", "optout_false",
)


def registry_totals(docs: DataFrame) -> DataFrame:
    """Control totals over published documents, one row per measure."""
    d = parse_documents(docs).select("doc")
    doc = F.col("doc")

    def count_in(arr: Column, pred) -> Column:
        return F.sum(F.coalesce(F.size(F.filter(arr, pred)), F.lit(0)))

    values = {
        "documents": F.count(F.lit(1)),
        "active": F.count_if(doc["active"]),
        "identifiers_usual": count_in(doc["identifier"], lambda x: x["use"] == "usual"),
        "identifiers_old": count_in(doc["identifier"], lambda x: x["use"] == "old"),
        "names_usual": count_in(doc["name"], lambda x: x["use"] == "usual"),
        "gender_male": F.count_if(doc["gender"] == "male"),
        "gender_female": F.count_if(doc["gender"] == "female"),
        "gender_unknown": F.count_if(doc["gender"] == "unknown"),
        "birth_dates": F.count(doc["birthDate"]),
        "deaths": F.count(doc["deceasedDateTime"]),
        "addresses_home": count_in(doc["address"], lambda x: x["use"] == "home"),
        "addresses_old": count_in(doc["address"], lambda x: x["use"] == "old"),
        "optout_true": count_in(doc["extension"], lambda x: x["valueBoolean"] == F.lit(True)),
        "optout_false": count_in(doc["extension"], lambda x: x["valueBoolean"] == F.lit(False)),
    }
    totals = d.agg(*[v.cast("bigint").alias(k) for k, v in values.items()])
    rows = F.array(*[F.struct(F.lit(k).alias("measure"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("n")) for k in TOTAL_MEASURES])
    return totals.select(F.inline(rows))


PLACE_COLUMNS = ("line", "postal_code", "city", "country")


def address_variants(
    raw_addresses: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
    rules: Sequence[StreetRule] = STREET_ABBREVIATIONS,
) -> DataFrame:
    """Per cleansed place (line, postcode, city, country), how many distinct
    raw spellings collapsed into it and how many rows it holds.

    Raw and cleansed values come from one select over the feed. Counting is
    two combined aggregations, so a place holding a large share of rows costs
    one row per map task in each shuffle.
    """
    cleansed = address_cleansing(formats, rules)
    pairs = raw_addresses.select(
        F.struct(*[F.col(c) for c in PLACE_COLUMNS]).alias("_raw"),
        *[cleansed[c].alias(c) for c in PLACE_COLUMNS],
    )
    per_spelling = pairs.groupBy(*PLACE_COLUMNS, "_raw").agg(F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy(*PLACE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("_n").alias("n_rows")
    )
