"""The reports restated as DuckDB SQL, as an independent check of the Spark jobs.

Each ``*_SQL`` constant is one self-contained statement over the landed tables
registered as views under their own names (``patient_rows``, ``id_registry``,
``address_rows``, ``research_optouts``). They are written from the report
definitions, with window functions where the Spark jobs use aggregations, so
that agreement between the two is meaningful. The tests run both and compare.

DuckDB differs from Spark in a few ways handled here: its regex engine has no
look-behind (street rules use a captured boundary, applied twice so adjacent
matches are not missed), ``\\s`` is ASCII only (outer whitespace is listed
explicitly), and date shapes are checked with full-match regexes before
``try_strptime``.
"""

from __future__ import annotations

import re

from mergeline.functions.codes import GENDER_CODES, OPT_OUT_FALSE, OPT_OUT_TRUE
from mergeline.functions.dates import DATE_FORMATS
from mergeline.functions.text import ACCENTED_LOWER, UNACCENTED_LOWER
from mergeline.sources.tables import SOURCE_LABELS

from mergeline.plans.catalog import (
    REPORT_AS_OF,
    REPORT_CUTOFF_AFTER,
    REPORT_CUTOFF_BEFORE,
    REPORT_IDENTIFIER_SYSTEM,
    REPORT_OPTOUT_URL,
)

# Unicode White_Space, spelled out for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WORD = r"[\p{L}\p{Nd}_]"
_NOT_WORD = r"[^\p{L}\p{Nd}_]"


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip(x: str) -> str:
    return f"trim({x}, ' ')"


def nn(x: str) -> str:
    return f"nullif({x}, '')"


def title(x: str) -> str:
    trimmed = f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    runs = f"regexp_extract_all({trimmed}, '\\p{{L}}+|\\P{{L}}+')"
    return f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || lower(w[2:])), '')"


def fold(x: str) -> str:
    src = ACCENTED_LOWER + ACCENTED_LOWER.upper()
    dst = UNACCENTED_LOWER + UNACCENTED_LOWER.upper()
    return f"translate({x}, '{src}', '{dst}')"


def street(x: str) -> str:
    out = title(x)
    rules = (
        (f"(^|{_NOT_WORD})Bd({_NOT_WORD}|$)", "\\1Boulevard\\2"),
        (f"(^|{_NOT_WORD})Bld({_NOT_WORD}|$)", "\\1Boulevard\\2"),
        (f"(^|{_NOT_WORD})Av({_NOT_WORD}|$)", "\\1Avenue\\2"),
        (f"(^|{_NOT_WORD})R\\.", "\\1Rue"),
    )
    for pattern, repl in rules:
        for _ in range(2):
            out = f"regexp_replace({out}, '{pattern}', '{repl}', 'g')"
    return out


def _shape(fmt: str) -> str:
    return fmt.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")


def _strptime(fmt: str) -> str:
    return fmt.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")


def date(x: str) -> str:
    cases = [
        f"CASE WHEN regexp_full_match({x}, '{_shape(f)}') THEN try_strptime({x}, '{_strptime(f)}')::DATE END"
        for f in DATE_FORMATS
    ]
    return f"coalesce({', '.join(cases)})"


def iso(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d')"


def gender(x: str) -> str:
    token = f"lower({strip(x)})"
    whens = " ".join(f"WHEN {token} IN ({_q(tokens)}) THEN '{code}'" for code, tokens in GENDER_CODES.items())
    return f"CASE {whens} ELSE 'unknown' END"


def flag(x: str) -> str:
    token = f"lower({fold(strip(x))})"
    return f"CASE WHEN {token} IN ({_q(OPT_OUT_TRUE)}) THEN true WHEN {token} IN ({_q(OPT_OUT_FALSE)}) THEN false END"


def decode(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '(?s)\\s*\\[.*\\]\\s*') AND json_valid({x}) "
        f"THEN from_json({x}, '[\"VARCHAR\"]') END"
    )


def title_array(x: str) -> str:
    return f"list_transform(list_filter({x}, lambda e: e IS NOT NULL), lambda e: {title('e')})"


_ADDRESS_ORDER = (
    "start_date DESC NULLS LAST, (end_date IS NOT NULL) ASC, end_date DESC NULLS LAST, "
    "line ASC NULLS LAST, city ASC NULLS LAST, postal_code ASC NULLS LAST, "
    "country ASC NULLS LAST, record_id ASC NULLS LAST"
)

_CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "patients_clean": ((), f"""
        SELECT DISTINCT
            {nn(strip('record_id'))} AS record_id,
            {nn(f"upper({strip('birth_name')})")} AS birth_name,
            {nn(f"upper({strip('usual_name')})")} AS usual_name,
            {title_array(decode('given_names'))} AS given_names,
            {date('birth_date')} AS birth_date,
            {gender('sex')} AS gender,
            {date('death_date')} AS death_date,
            {date('valid_until')} AS valid_until
        FROM patient_rows"""),
    "retirements": ((), f"""
        SELECT {nn(strip('record_id'))} AS retired_id,
               {nn(strip('successor_id'))} AS successor_id,
               {date('modified_on')} AS modified_on
        FROM id_registry
        WHERE upper({fold(strip('status'))}) = 'DEPRECIE'"""),
    "crosswalk": (("retirements",), """
        SELECT retired_id, successor_id FROM (
            SELECT retired_id, successor_id,
                   row_number() OVER (PARTITION BY retired_id
                                      ORDER BY modified_on DESC NULLS LAST, successor_id ASC) AS rn
            FROM retirements
            WHERE retired_id IS NOT NULL AND successor_id IS NOT NULL)
        WHERE rn = 1"""),
    "patients_resolved": (("patients_clean", "crosswalk"), """
        SELECT p.record_id, coalesce(c.successor_id, p.record_id) AS master_id,
               p.birth_name, p.usual_name, p.given_names, p.birth_date, p.gender,
               p.death_date, p.valid_until
        FROM patients_clean p LEFT JOIN crosswalk c ON p.record_id = c.retired_id"""),
    "survivors": (("patients_resolved",), """
        SELECT * FROM patients_resolved WHERE record_id IS NOT NULL AND record_id = master_id"""),
    "ids_per_master": (("patients_resolved",), """
        SELECT master_id,
               list_sort(list_distinct(list(record_id) FILTER (WHERE record_id IS NOT NULL))) AS ids
        FROM patients_resolved WHERE master_id IS NOT NULL GROUP BY master_id"""),
    "persons": (("survivors", "ids_per_master"), """
        SELECT s.master_id, s.birth_name, s.usual_name, s.given_names, s.birth_date, s.gender,
               s.death_date, s.valid_until,
               list_concat([s.master_id], list_filter(k.ids, lambda x: x <> s.master_id)) AS known_ids
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY master_id
                  ORDER BY birth_name ASC NULLS LAST, usual_name ASC NULLS LAST,
                           given_names ASC NULLS LAST, birth_date ASC NULLS LAST,
                           gender ASC NULLS LAST, death_date ASC NULLS LAST,
                           valid_until ASC NULLS LAST) AS rn
              FROM survivors) s
        JOIN ids_per_master k ON s.master_id = k.master_id
        WHERE s.rn = 1"""),
    "addresses_clean": ((), f"""
        SELECT {nn(strip('record_id'))} AS record_id,
               {nn(street(strip('line')))} AS line,
               {nn(strip('postal_code'))} AS postal_code,
               {nn(title('city'))} AS city,
               {nn(title('country'))} AS country,
               {date('start_date')} AS start_date,
               {date('end_date')} AS end_date
        FROM address_rows"""),
    "addresses_resolved": (("addresses_clean", "crosswalk"), """
        SELECT a.record_id, coalesce(c.successor_id, a.record_id) AS master_id,
               a.line, a.postal_code, a.city, a.country, a.start_date, a.end_date
        FROM addresses_clean a LEFT JOIN crosswalk c ON a.record_id = c.retired_id"""),
    "addresses_kept": (("addresses_resolved",), f"""
        SELECT master_id, record_id, line, postal_code, city, country, start_date, end_date FROM (
            SELECT *, row_number() OVER (PARTITION BY master_id, line, city, postal_code
                                         ORDER BY {_ADDRESS_ORDER}) AS rn
            FROM addresses_resolved WHERE master_id IS NOT NULL)
        WHERE end_date IS NOT NULL OR rn = 1"""),
    "addresses_labelled": (("addresses_kept",), f"""
        SELECT *, CASE WHEN rank = 1 THEN 'home' ELSE 'old' END AS use FROM (
            SELECT master_id, record_id, line, postal_code, city, country, start_date, end_date,
                   row_number() OVER (PARTITION BY master_id ORDER BY {_ADDRESS_ORDER})::BIGINT AS rank
            FROM addresses_kept)"""),
    "address_entries": (("addresses_labelled",), f"""
        SELECT master_id, rank,
               struct_pack(use := use, line := [line], city := city, postalCode := postal_code,
                           country := country,
                           period := struct_pack("start" := {iso('start_date')}, "end" := {iso('end_date')})) AS address
        FROM addresses_labelled"""),
    "person_addresses": (("address_entries", "persons"), """
        SELECT e.master_id, list(e.address ORDER BY e.rank) AS addresses
        FROM address_entries e SEMI JOIN persons p ON e.master_id = p.master_id
        GROUP BY e.master_id"""),
    "optouts_clean": ((), f"""
        SELECT {nn(strip('record_id'))} AS record_id,
               {flag('answer')} AS opted_out,
               {date('collected_on')} AS collected_on
        FROM research_optouts"""),
    "optouts_resolved": (("optouts_clean", "crosswalk"), """
        SELECT o.record_id, coalesce(c.successor_id, o.record_id) AS master_id, o.opted_out, o.collected_on
        FROM optouts_clean o LEFT JOIN crosswalk c ON o.record_id = c.retired_id"""),
    "latest_optouts": (("optouts_resolved",), """
        SELECT master_id, opted_out, collected_on FROM (
            SELECT *, row_number() OVER (
                PARTITION BY master_id
                ORDER BY collected_on DESC NULLS LAST,
                         CASE WHEN opted_out THEN 0 WHEN NOT opted_out THEN 1 ELSE 2 END) AS rn
            FROM optouts_resolved WHERE master_id IS NOT NULL)
        WHERE rn = 1"""),
}


_CTES.update({
    "latest_flags": (("persons", "latest_optouts"), """
        SELECT p.master_id, l.opted_out
        FROM persons p LEFT JOIN latest_optouts l ON p.master_id = l.master_id"""),
    "documents": (("persons", "person_addresses", "latest_flags"), f"""
        SELECT p.master_id,
               json_merge_patch('{{}}', to_json(struct_pack(
                   resourceType := 'Patient',
                   id := p.master_id,
                   identifier := list_transform(p.known_ids, lambda x: struct_pack(
                       system := '{REPORT_IDENTIFIER_SYSTEM}',
                       use := CASE WHEN x = p.master_id THEN 'usual' ELSE 'old' END,
                       value := x)),
                   active := (p.valid_until IS NULL OR p.valid_until >= DATE '{REPORT_AS_OF}'),
                   name := list_transform(
                       CASE WHEN p.usual_name IS NULL
                            THEN [struct_pack(use := 'official', family := p.birth_name, given := p.given_names)]
                            ELSE [struct_pack(use := 'official', family := p.birth_name, given := p.given_names),
                                  struct_pack(use := 'usual', family := p.usual_name, given := p.given_names)] END,
                       lambda n: json_merge_patch('{{}}', to_json(n))),
                   gender := p.gender,
                   birthDate := {iso('p.birth_date')},
                   deceasedDateTime := {iso('p.death_date')},
                   address := list_transform(a.addresses, lambda e: json_merge_patch('{{}}', to_json(e))),
                   extension := CASE WHEN f.opted_out IS NOT NULL
                                     THEN [struct_pack(url := '{REPORT_OPTOUT_URL}', valueBoolean := f.opted_out)] END
               )))::VARCHAR AS patient_fhir
        FROM persons p
        LEFT JOIN person_addresses a ON p.master_id = a.master_id
        LEFT JOIN latest_flags f ON p.master_id = f.master_id"""),
})

# Retirement chains walked to their end; a walk that revisits an id stops.
_CHAIN_WALK = """
walk(start_id, cur, hops, visited) AS (
    SELECT retired_id, successor_id, 1, [retired_id] FROM crosswalk
    UNION ALL
    SELECT w.start_id, c.successor_id, w.hops + 1, list_append(w.visited, w.cur)
    FROM walk w JOIN crosswalk c ON w.cur = c.retired_id
    WHERE NOT list_contains(w.visited, w.cur)
)"""

_CHAIN_ENDS = """
    SELECT start_id AS retired_id,
           CASE WHEN cur IN (SELECT retired_id FROM crosswalk) THEN NULL ELSE cur END AS final_id,
           CASE WHEN cur IN (SELECT retired_id FROM crosswalk) THEN NULL ELSE hops END::BIGINT AS hops,
           cur IN (SELECT retired_id FROM crosswalk) AS endless
    FROM (SELECT *, row_number() OVER (PARTITION BY start_id ORDER BY hops DESC) AS rn FROM walk)
    WHERE rn = 1"""


def _cte_text(
    needed: tuple[str, ...],
    overrides: dict[str, tuple[tuple[str, ...], str]] | None = None,
    suffix: str = "",
    sources: dict[str, str] | None = None,
) -> list[str]:
    """CTE definitions for ``needed`` and their dependencies, in order.

    ``overrides`` replaces definitions; ``suffix`` renames every CTE so two
    variants can live in one statement; ``sources`` replaces table names
    (for instance by a filtered subquery).
    """
    defs = {**_CTES, **(overrides or {})}
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in defs[name][0]:
            visit(dep)
        order.append(name)

    for n in needed:
        visit(n)
    out = []
    for n in order:
        body = defs[n][1]
        for table, replacement in (sources or {}).items():
            body = re.sub(rf"\bFROM {table}\b", f"FROM {replacement}", body)
        if suffix:
            for other in order:
                body = re.sub(rf"\b{other}\b", f"{other}{suffix}", body)
        out.append(f"{n}{suffix} AS ({body}\n)")
    return out


def _with(needed: tuple[str, ...], body: str, overrides=None) -> str:
    ctes = _cte_text(needed, overrides)
    if not ctes:
        return body.strip()
    return "WITH " + ",\n".join(ctes) + "\n" + body.strip()


TRIM_COLUMNS_SQL = f"""
SELECT {strip('record_id')} AS record_id, {strip('line')} AS line, {strip('postal_code')} AS postal_code
FROM address_rows"""

UPPER_NAMES_SQL = f"""
SELECT record_id, upper({strip('birth_name')}) AS birth_name, upper({strip('usual_name')}) AS usual_name
FROM patient_rows"""

TITLE_CASE_SQL = f"SELECT record_id, {title('city')} AS city, {title('country')} AS country FROM address_rows"

TITLE_CASE_ARRAY_SQL = f"SELECT record_id, {title_array(decode('given_names'))} AS given_names FROM patient_rows"

DECODE_JSON_ARRAY_SQL = f"SELECT record_id, {decode('given_names')} AS given_names FROM patient_rows"

PARSE_MIXED_DATES_SQL = f"""
SELECT record_id, {date('birth_date')} AS birth_date, {date('death_date')} AS death_date,
       {date('valid_until')} AS valid_until
FROM patient_rows"""

RECODE_GENDER_SQL = f"SELECT record_id, {gender('sex')} AS gender FROM patient_rows"

FOLD_ACCENTS_SQL = f"SELECT record_id, {fold('status')} AS status_folded FROM id_registry"

EXPAND_STREET_SQL = f"SELECT record_id, {street('line')} AS line FROM address_rows"

RECODE_FLAG_SQL = f"SELECT record_id, {flag('answer')} AS opted_out FROM research_optouts"

VALIDITY_FLAG_SQL = f"""
SELECT record_id, valid_until, (valid_until IS NULL OR valid_until >= DATE '{REPORT_AS_OF}') AS active
FROM (SELECT record_id, {date('valid_until')} AS valid_until FROM patient_rows)"""

ISO_DATES_SQL = f"""
SELECT record_id, {iso(date('start_date'))} AS "start", {iso(date('end_date'))} AS "end"
FROM address_rows"""

PROJECT_COLUMNS_SQL = """
SELECT record_id, birth_name, usual_name, given_names, birth_date, sex, death_date, valid_until
FROM patient_rows"""

CLEAN_PATIENTS_SQL = _with(("patients_clean",), "SELECT * FROM patients_clean")
CLEAN_ADDRESSES_SQL = _with(("addresses_clean",), "SELECT * FROM addresses_clean")
CLEAN_OPTOUTS_SQL = _with(("optouts_clean",), "SELECT * FROM optouts_clean")
DEDUP_ROWS_SQL = _with(("optouts_clean",), "SELECT DISTINCT * FROM optouts_clean")

RETIRED_CROSSWALK_SQL = _with(("crosswalk",), "SELECT * FROM crosswalk")
RESOLVE_MASTER_ID_SQL = _with(("addresses_resolved",), "SELECT * FROM addresses_resolved")
SURVIVING_ROWS_SQL = _with(("survivors",), "SELECT * FROM survivors")
COLLECT_KNOWN_IDS_SQL = _with(("ids_per_master",), """
SELECT master_id,
       CASE WHEN list_contains(ids, master_id)
            THEN list_concat([master_id], list_filter(ids, lambda x: x <> master_id))
            ELSE ids END AS known_ids
FROM ids_per_master""")
MERGE_RECORDS_SQL = _with(("persons",), "SELECT * FROM persons")
DISTINCT_PATIENTS_SQL = _with(("persons",), """
SELECT master_id, birth_name, array_to_string(known_ids, ',') AS known_ids FROM persons""")
KNOWN_ID_INDEX_SQL = _with(("persons",), """
SELECT record_id, master_id, CASE WHEN record_id = master_id THEN 'usual' ELSE 'old' END AS use
FROM (SELECT master_id, unnest(known_ids) AS record_id FROM persons)""")
DUPLICATE_ACTIVE_RECORDS_SQL = _with(("survivors",), """
SELECT master_id, count(*) AS n_variants FROM survivors GROUP BY master_id HAVING count(*) >= 2""")
INACTIVE_PATIENTS_SQL = _with(("persons",), f"""
SELECT master_id, valid_until FROM persons WHERE valid_until < DATE '{REPORT_AS_OF}'""")
CROSSWALK_CONFLICTS_SQL = _with(("retirements", "crosswalk"), """
SELECT r.retired_id, count(*) AS n_rows, count(DISTINCT r.successor_id) AS n_successors,
       any_value(c.successor_id) AS kept
FROM retirements r LEFT JOIN crosswalk c ON r.retired_id = c.retired_id
WHERE r.retired_id IS NOT NULL
GROUP BY r.retired_id HAVING count(*) >= 2""")
RETIRED_WITHOUT_SUCCESSOR_SQL = _with(("retirements", "patients_clean"), """
SELECT retired_id,
       retired_id IN (SELECT record_id FROM patients_clean WHERE record_id IS NOT NULL) AS has_patient_row
FROM retirements WHERE retired_id IS NOT NULL
GROUP BY retired_id HAVING count(successor_id) = 0""")

DEDUP_OPEN_PERIODS_SQL = _with(("addresses_kept",), "SELECT * FROM addresses_kept")
OPEN_PERIOD_MERGE_SQL = _with(("addresses_resolved",), """
SELECT master_id, record_id, line, postal_code, city, country, start_date, end_date
FROM addresses_resolved WHERE master_id IS NOT NULL AND end_date IS NOT NULL
UNION ALL
SELECT master_id, record_id, line, postal_code, city, country, start_date, end_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY master_id, line, city, postal_code
        ORDER BY start_date DESC NULLS LAST, line ASC NULLS LAST, city ASC NULLS LAST,
                 postal_code ASC NULLS LAST, country ASC NULLS LAST, record_id ASC NULLS LAST) AS rn
    FROM addresses_resolved WHERE master_id IS NOT NULL AND end_date IS NULL)
WHERE rn = 1""")
LABEL_CURRENT_SQL = _with(("addresses_labelled",), "SELECT * FROM addresses_labelled")
LATEST_PER_KEY_SQL = _with(("latest_optouts",), "SELECT * FROM latest_optouts")
ADDRESS_TIMELINE_SQL = _with(("addresses_labelled",), """
SELECT master_id, city, use, start_date, end_date, rank FROM addresses_labelled
ORDER BY master_id, rank LIMIT 20""")
CURRENT_ADDRESS_SQL = _with(("addresses_labelled", "persons"), """
SELECT a.master_id, a.line, a.postal_code, a.city, a.country, a.start_date, a.end_date,
       a.end_date IS NULL AS is_open
FROM addresses_labelled a SEMI JOIN persons p ON a.master_id = p.master_id
WHERE a.rank = 1""")
RESEARCH_EXCLUSIONS_SQL = _with(("persons", "latest_optouts"), """
SELECT p.master_id, p.known_ids, l.collected_on
FROM persons p JOIN latest_optouts l ON p.master_id = l.master_id
WHERE l.opted_out""")
NEST_ADDRESSES_SQL = _with(("person_addresses",), "SELECT * FROM person_addresses")
ATTACH_ADDRESSES_SQL = _with(("persons", "person_addresses"), """
SELECT p.master_id, a.addresses FROM persons p LEFT JOIN person_addresses a ON p.master_id = a.master_id""")
ATTACH_OPTOUT_SQL = _with(("persons", "latest_optouts"), """
SELECT p.master_id, l.opted_out FROM persons p LEFT JOIN latest_optouts l ON p.master_id = l.master_id""")
FHIR_ADDRESS_SQL = _with(("address_entries",), "SELECT * FROM address_entries")
FHIR_IDENTIFIERS_SQL = _with(("persons",), f"""
SELECT master_id,
       list_transform(known_ids, lambda x: struct_pack(
           system := '{REPORT_IDENTIFIER_SYSTEM}',
           use := CASE WHEN x = master_id THEN 'usual' ELSE 'old' END,
           value := x)) AS identifier
FROM persons""")
FHIR_NAMES_SQL = _with(("persons",), """
SELECT master_id,
       CASE WHEN usual_name IS NULL
            THEN [struct_pack(use := 'official', family := birth_name, given := given_names)]
            ELSE [struct_pack(use := 'official', family := birth_name, given := given_names),
                  struct_pack(use := 'usual', family := usual_name, given := given_names)] END AS name
FROM persons""")
FHIR_EXTENSION_SQL = _with(("persons", "latest_optouts"), f"""
SELECT p.master_id,
       CASE WHEN l.opted_out IS NOT NULL
            THEN [struct_pack(url := '{REPORT_OPTOUT_URL}', valueBoolean := l.opted_out)] END AS extension
FROM persons p LEFT JOIN latest_optouts l ON p.master_id = l.master_id""")

STAGE_COUNTS_SQL = _with(("patients_clean", "persons"), """
SELECT 'patients_raw' AS stage, count(*) AS n_rows FROM patient_rows
UNION ALL SELECT 'identifiers_raw', count(*) FROM id_registry
UNION ALL SELECT 'addresses_raw', count(*) FROM address_rows
UNION ALL SELECT 'optouts_raw', count(*) FROM research_optouts
UNION ALL SELECT 'patients_clean', count(*) FROM patients_clean
UNION ALL SELECT 'patients_merged', count(*) FROM persons
UNION ALL SELECT 'documents', count(*) FROM persons""")

_DATE_COLUMN_SOURCES = (
    ("patients", "patient_rows", ("birth_date", "death_date", "valid_until")),
    ("identifiers", "id_registry", ("modified_on",)),
    ("addresses", "address_rows", ("start_date", "end_date")),
    ("optouts", "research_optouts", ("collected_on",)),
)

UNPARSED_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, '{c}' AS column_name, count({c}) AS n_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {date(c)} IS NULL) AS n_unparsed FROM {table}"
    for src, table, cols in _DATE_COLUMN_SOURCES
    for c in cols
)

LATE_ARRIVALS_SQL = f"""
SELECT record_id, collected_on, received_at, lag_days FROM (
    SELECT record_id, {date('collected_on')} AS collected_on, received_at,
           (received_at::DATE - {date('collected_on')})::BIGINT AS lag_days
    FROM research_optouts)
WHERE collected_on IS NOT NULL AND lag_days > 30"""


def _bad_date_rows(src: str, table: str, cols: tuple[str, ...]) -> list[str]:
    return [
        f"SELECT '{src}' AS source, record_id, 'bad_date' AS rule, {c} AS value FROM {table} "
        f"WHERE {c} IS NOT NULL AND {date(c)} IS NULL"
        for c in cols
    ]


REGISTRY_QUARANTINE_SQL = "\nUNION ALL\n".join(
    [r for src, table, cols in _DATE_COLUMN_SOURCES for r in _bad_date_rows(src, table, cols)]
    + [
        f"SELECT 'patients', record_id, 'bad_given_names', given_names FROM patient_rows "
        f"WHERE given_names IS NOT NULL AND ({decode('given_names')}) IS NULL",
        f"SELECT 'identifiers', record_id, 'bad_status', status FROM id_registry "
        f"WHERE coalesce(upper({fold(strip('status'))}) NOT IN ('ACTIF', 'DEPRECIE'), true)",
        f"SELECT 'addresses', record_id, 'end_before_start', end_date FROM address_rows "
        f"WHERE {date('end_date')} < {date('start_date')}",
        f"SELECT 'addresses', record_id, 'bad_postcode', postal_code FROM address_rows "
        f"WHERE postal_code IS NOT NULL AND NOT regexp_full_match({strip('postal_code')}, '[0-9]{{5}}') "
        f"AND coalesce({nn(title('country'))} = 'France', true)",
        f"SELECT 'optouts', record_id, 'bad_answer', answer FROM research_optouts "
        f"WHERE answer IS NOT NULL AND ({flag('answer')}) IS NULL",
    ]
)

ANOMALY_COUNTS_SQL = f"""
WITH q AS ({REGISTRY_QUARANTINE_SQL}),
rules(source, rule) AS (VALUES
    ('patients', 'bad_date'), ('patients', 'bad_given_names'),
    ('identifiers', 'bad_date'), ('identifiers', 'bad_status'),
    ('addresses', 'bad_date'), ('addresses', 'end_before_start'), ('addresses', 'bad_postcode'),
    ('optouts', 'bad_date'), ('optouts', 'bad_answer'))
SELECT r.source, r.rule, count(q.rule)::BIGINT AS n
FROM rules r LEFT JOIN q ON r.source = q.source AND r.rule = q.rule
GROUP BY r.source, r.rule"""

HOT_IDS_SQL = f"""
WITH ids AS (SELECT {strip('record_id')} AS record_id FROM address_rows WHERE record_id IS NOT NULL)
SELECT record_id, count(*)::DOUBLE AS approx_rows FROM ids GROUP BY record_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ids)"""

LOST_ROWS_SQL = _with(
    ("patients_resolved", "addresses_resolved", "optouts_resolved", "persons", "crosswalk"),
    f"""
, lost AS (
    SELECT 'patients' AS source, record_id, master_id FROM patients_resolved
    UNION ALL SELECT 'addresses', record_id, master_id FROM addresses_resolved
    UNION ALL SELECT 'optouts', record_id, master_id FROM optouts_resolved
), known AS (
    SELECT {nn(strip('record_id'))} AS id FROM id_registry
    UNION SELECT {nn(strip('successor_id'))} FROM id_registry
    UNION SELECT {nn(strip('record_id'))} FROM patient_rows
)
SELECT l.source, l.record_id, l.master_id,
       CASE WHEN l.master_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL) THEN 'unknown_id'
            WHEN l.master_id IN (SELECT retired_id FROM crosswalk) THEN 'master_retired'
            ELSE 'master_without_row' END AS reason,
       count(*) AS n_rows
FROM lost l
WHERE l.master_id IS NOT NULL AND l.master_id NOT IN (SELECT master_id FROM persons)
GROUP BY ALL""",
)
# The lost-rows body continues the WITH list; splice it in.
LOST_ROWS_SQL = LOST_ROWS_SQL.replace("\n, lost AS", ",\nlost AS", 1)



def _recursive(ctes: list[str], body: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + body.strip()


FOLLOW_ID_CHAINS_SQL = _recursive(_cte_text(("crosswalk",)) + [_CHAIN_WALK.strip()], _CHAIN_ENDS)

CHAIN_CYCLES_SQL = _recursive(_cte_text(("crosswalk",)) + [_CHAIN_WALK.strip()], """
SELECT list_min(visited) AS cycle_id, start_id AS record_id, hops::BIGINT AS cycle_length
FROM walk WHERE cur = start_id""")

_CHAIN_END_EDGES = {"crosswalk": ((), """
        SELECT retired_id, final_id AS successor_id FROM chain_ends WHERE NOT endless""")}
MULTI_HOP_REGISTRY_SQL = _recursive(
    _cte_text(("crosswalk",), suffix="_hop")
    + [_CHAIN_WALK.replace("crosswalk", "crosswalk_hop").strip(),
       "chain_ends AS (" + _CHAIN_ENDS.replace("crosswalk", "crosswalk_hop") + "\n)"]
    + _cte_text(("documents",), overrides=_CHAIN_END_EDGES),
    "SELECT master_id, patient_fhir FROM documents",
)

ID_CLUSTERS_SQL = _recursive(
    _cte_text(("retirements",)) + [f"""
nodes AS (
    SELECT DISTINCT id AS node FROM (
        SELECT {nn(strip('record_id'))} AS id FROM id_registry
        UNION ALL SELECT {nn(strip('successor_id'))} FROM id_registry)
    WHERE id IS NOT NULL)""", """
links AS (
    SELECT retired_id AS u, successor_id AS v FROM retirements
    WHERE retired_id IS NOT NULL AND successor_id IS NOT NULL
    UNION
    SELECT successor_id, retired_id FROM retirements
    WHERE retired_id IS NOT NULL AND successor_id IS NOT NULL)""", """
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, l.v FROM reach r JOIN links l ON r.other = l.u)"""],
    """
SELECT node AS record_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach GROUP BY node""",
)

FHIR_PATIENT_JSON_SQL = _with(("documents",), "SELECT master_id, patient_fhir FROM documents")
NDJSON_SINK_SQL = _with(("documents",), "SELECT patient_fhir AS value FROM documents")

REGISTRY_TOTALS_SQL = _with(("persons", "person_addresses", "latest_flags"), f"""
SELECT measure, n FROM (
    SELECT count(*)::BIGINT AS documents,
           (count(*) FILTER (WHERE p.valid_until IS NULL OR p.valid_until >= DATE '{REPORT_AS_OF}'))::BIGINT AS active,
           count(*)::BIGINT AS identifiers_usual,
           sum(len(p.known_ids) - 1)::BIGINT AS identifiers_old,
           count(p.usual_name)::BIGINT AS names_usual,
           (count(*) FILTER (WHERE p.gender = 'male'))::BIGINT AS gender_male,
           (count(*) FILTER (WHERE p.gender = 'female'))::BIGINT AS gender_female,
           (count(*) FILTER (WHERE p.gender = 'unknown'))::BIGINT AS gender_unknown,
           count(p.birth_date)::BIGINT AS birth_dates,
           count(p.death_date)::BIGINT AS deaths,
           count(a.addresses)::BIGINT AS addresses_home,
           coalesce(sum(len(a.addresses) - 1), 0)::BIGINT AS addresses_old,
           (count(*) FILTER (WHERE f.opted_out))::BIGINT AS optout_true,
           (count(*) FILTER (WHERE NOT f.opted_out))::BIGINT AS optout_false
    FROM persons p
    LEFT JOIN person_addresses a ON p.master_id = a.master_id
    LEFT JOIN latest_flags f ON p.master_id = f.master_id
) UNPIVOT (n FOR measure IN (documents, active, identifiers_usual, identifiers_old, names_usual,
                             gender_male, gender_female, gender_unknown, birth_dates, deaths,
                             addresses_home, addresses_old, optout_true, optout_false))""")

DUPLICATE_CANDIDATES_SQL = _with(("persons",), """
, keyed AS (
    SELECT master_id, birth_name, birth_date, given_names[1] AS first_given FROM persons
    WHERE birth_name IS NOT NULL AND birth_date IS NOT NULL AND given_names[1] IS NOT NULL)
SELECT a.master_id AS left_id, b.master_id AS right_id
FROM keyed a JOIN keyed b
  ON a.birth_name = b.birth_name AND a.birth_date = b.birth_date AND a.first_given = b.first_given
 AND a.master_id < b.master_id""").replace("\n, keyed AS", ",\nkeyed AS", 1)

STREAMING_CURRENT_ADDRESS_SQL = _with(("addresses_labelled",), """
SELECT master_id, line, postal_code, city, country, start_date, end_date, end_date IS NULL AS is_open
FROM addresses_labelled WHERE rank = 1""")

DAILY_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, received_at::DATE AS day, count(*) AS n_rows FROM {table} GROUP BY 2"
    for src, table, _ in _DATE_COLUMN_SOURCES
)

CSV_SCAN_SQL = """
SELECT nullif(record_id, '') AS record_id, nullif(line, '') AS line, nullif(postal_code, '') AS postal_code,
       nullif(city, '') AS city, nullif(country, '') AS country, nullif(address_type, '') AS address_type,
       nullif(start_date, '') AS start_date, nullif(end_date, '') AS end_date
FROM address_rows"""


def _as_of_cutoff(cutoff: str) -> dict[str, str]:
    return {
        t: f"(SELECT * FROM {t} WHERE received_at <= TIMESTAMP '{cutoff}') AS {t}"
        for t in ("patient_rows", "id_registry", "address_rows", "research_optouts")
    }


def _documents_at(cutoff: str, suffix: str) -> list[str]:
    return _cte_text(("documents",), suffix=suffix, sources=_as_of_cutoff(cutoff))


REGISTRY_UPSERT_SQL = "WITH " + ",\n".join(_documents_at(REPORT_CUTOFF_AFTER, "_after")) + """
SELECT master_id, patient_fhir FROM documents_after"""

CHANGED_DOCUMENTS_SQL = "WITH " + ",\n".join(
    _documents_at(REPORT_CUTOFF_BEFORE, "_before") + _documents_at(REPORT_CUTOFF_AFTER, "_after")
) + """
SELECT coalesce(a.master_id, b.master_id) AS master_id,
       CASE WHEN b.master_id IS NULL THEN 'added'
            WHEN a.master_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.patient_fhir
FROM documents_after a FULL OUTER JOIN documents_before b ON a.master_id = b.master_id
WHERE a.patient_fhir IS DISTINCT FROM b.patient_fhir"""


ADDRESS_VARIANTS_SQL = f"""
SELECT line, postal_code, city, country, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows FROM (
    SELECT {nn(street(strip('line')))} AS line, {nn(strip('postal_code'))} AS postal_code,
           {nn(title('city'))} AS city, {nn(title('country'))} AS country,
           struct_pack(l := a.line, p := a.postal_code, c := a.city, k := a.country) AS raw, count(*) AS n
    FROM address_rows a
    GROUP BY ALL)
GROUP BY line, postal_code, city, country"""


_DOC_SHAPE = (
    '{"id":"VARCHAR","identifier":[{"use":"VARCHAR","value":"VARCHAR"}],"name":[{"use":"VARCHAR"}],'
    '"gender":"VARCHAR","birthDate":"VARCHAR","deceasedDateTime":"VARCHAR",'
    '"address":[{"use":"VARCHAR","period":{"start":"VARCHAR","end":"VARCHAR"}}],"extension":[{"url":"VARCHAR"}]}'
)


def _bad_day(x: str) -> str:
    return (f"({x} IS NOT NULL AND NOT (regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL))")


DOCUMENT_INVARIANTS_SQL = _with(("documents",), f"""
, parsed AS (SELECT master_id, from_json(patient_fhir, '{_DOC_SHAPE}') AS d FROM documents)
SELECT DISTINCT master_id, rule FROM (
    SELECT master_id, 'usual_identifier' AS rule FROM parsed
    WHERE coalesce(len(list_filter(d.identifier, lambda x: x.use = 'usual')) <> 1
                   OR list_filter(d.identifier, lambda x: x.use = 'usual')[1].value <> d.id, true)
    UNION ALL
    SELECT master_id, 'official_name' FROM parsed
    WHERE coalesce(len(list_filter(d.name, lambda x: x.use = 'official')) <> 1 OR d.name[1].use <> 'official', true)
    UNION ALL
    SELECT master_id, 'gender_code' FROM parsed
    WHERE coalesce(d.gender NOT IN ('male', 'female', 'unknown'), true)
    UNION ALL
    SELECT master_id, 'one_home' FROM parsed
    WHERE d.address IS NOT NULL
      AND coalesce(len(list_filter(d.address, lambda x: x.use = 'home')) <> 1 OR d.address[1].use <> 'home', true)
    UNION ALL
    SELECT master_id, 'date_form' FROM parsed
    WHERE {_bad_day('d.birthDate')} OR {_bad_day('d.deceasedDateTime')}
       OR coalesce(len(list_filter(d.address, lambda x: {_bad_day('x.period.start')} OR {_bad_day('x.period."end"')})) > 0, false)
    UNION ALL
    SELECT master_id, 'extension_form' FROM parsed
    WHERE d.extension IS NOT NULL AND len(d.extension) <> 1
    UNION ALL
    SELECT master_id, 'one_per_id' FROM parsed GROUP BY master_id HAVING count(*) > 1
)""").replace("\n, parsed AS", ",\nparsed AS", 1)


# Characters that names do not hold.
_UNUSED_IN_NAMES = "0123456789!#$%&()*+,/:;<=>?@[]^_`{|}~"


def _one_byte_each(x: str) -> str:
    """Accented letters as other single bytes, since distances are counted in bytes."""
    letters = ACCENTED_LOWER + ACCENTED_LOWER.upper()
    controls = " || ".join(f"chr({i + 1})" for i in range(len(letters) - len(_UNUSED_IN_NAMES)))
    return f"translate({x}, '{letters}', '{_UNUSED_IN_NAMES}' || {controls})"


MISSPELT_PERSONS_SQL = _with(("persons",), f"""
, spelt AS (
    SELECT master_id, {_one_byte_each('birth_name')} AS n, {_one_byte_each('given_names[1]')} AS g, {iso('birth_date')} AS b
    FROM persons WHERE birth_name IS NOT NULL AND given_names[1] IS NOT NULL AND birth_date IS NOT NULL)
SELECT * FROM (
    SELECT l.master_id AS left_id, r.master_id AS right_id,
           (levenshtein(l.n, r.n) + levenshtein(l.g, r.g) + levenshtein(l.b, r.b))::BIGINT AS edits
    FROM spelt l JOIN spelt r ON l.master_id < r.master_id)
WHERE edits BETWEEN 1 AND 2""")

HIDDEN_OBJECTIONS_SQL = _with(("persons", "latest_optouts"), """
SELECT a.master_id, b.master_id AS twin_id, la.opted_out, lb.collected_on AS objected_on
FROM persons a JOIN persons b ON a.master_id <> b.master_id AND a.birth_name = b.birth_name
     AND a.birth_date = b.birth_date AND a.given_names[1] = b.given_names[1]
JOIN latest_optouts lb ON lb.master_id = b.master_id AND lb.opted_out
LEFT JOIN latest_optouts la ON la.master_id = a.master_id
WHERE la.opted_out IS DISTINCT FROM true""")

_ANSWER_DAY = "a.start_date <= q.received_at::DATE AND (a.end_date IS NULL OR a.end_date >= q.received_at::DATE)"


def _address_on_day(name: str, condition: str) -> str:
    return f"""{name} AS (
    SELECT q.n, a.line, a.postal_code, a.city, a.country,
           row_number() OVER (PARTITION BY q.n ORDER BY {_ADDRESS_ORDER.replace("record_id", "a.record_id")}) AS place
    FROM answers q JOIN rows_resolved a ON a.master_id = q.master_id AND {_ANSWER_DAY} {condition})"""


ADDRESS_AS_KNOWN_SQL = _with(("crosswalk",), f"""
, rows_resolved AS (
    SELECT coalesce(c.successor_id, {nn(strip('record_id'))}) AS master_id, {nn(strip('record_id'))} AS record_id,
           {nn(street(strip('line')))} AS line, {nn(strip('postal_code'))} AS postal_code, {nn(title('city'))} AS city,
           {nn(title('country'))} AS country, {date('start_date')} AS start_date, {date('end_date')} AS end_date, received_at
    FROM address_rows LEFT JOIN crosswalk c ON c.retired_id = {nn(strip('record_id'))}),
answers AS (
    SELECT row_number() OVER () AS n, {nn(strip('record_id'))} AS record_id,
           coalesce(c.successor_id, {nn(strip('record_id'))}) AS master_id, received_at
    FROM research_optouts LEFT JOIN crosswalk c ON c.retired_id = {nn(strip('record_id'))}
    WHERE {nn(strip('record_id'))} IS NOT NULL),
{_address_on_day('believed', 'AND a.received_at <= q.received_at')},
{_address_on_day('known', '')}
SELECT q.record_id, q.master_id, q.received_at,
       b.line AS believed_line, b.postal_code AS believed_postal_code, b.city AS believed_city, b.country AS believed_country,
       k.line AS known_line, k.postal_code AS known_postal_code, k.city AS known_city, k.country AS known_country
FROM answers q LEFT JOIN believed b ON b.n = q.n AND b.place = 1 LEFT JOIN known k ON k.n = q.n AND k.place = 1""")

# Every day of every id, with the row in force at its end.
EXPIRY_NOTICES_SQL = f"""
WITH told AS (
    SELECT {nn(strip('record_id'))} AS record_id, received_at, {date('valid_until')} AS valid_until FROM patient_rows),
days AS (
    SELECT record_id, unnest(generate_series(min(received_at)::DATE, (SELECT max(received_at)::DATE FROM told), INTERVAL 1 DAY))::DATE AS day
    FROM told WHERE record_id IS NOT NULL GROUP BY record_id),
last_of_day AS (
    SELECT record_id, received_at::DATE AS day, valid_until, true AS told,
           row_number() OVER (PARTITION BY record_id, received_at::DATE ORDER BY received_at DESC, valid_until DESC NULLS FIRST) AS place
    FROM told),
in_force AS (
    SELECT d.record_id, d.day, l.valid_until
    FROM days d ASOF JOIN (SELECT * FROM last_of_day WHERE place = 1) l ON l.record_id = d.record_id AND d.day >= l.day),
states AS (
    SELECT record_id, day, valid_until IS NULL OR valid_until >= day AS active FROM in_force)
SELECT record_id, day, active FROM (
    SELECT *, lag(active, 1, true) OVER (PARTITION BY record_id ORDER BY day) AS before FROM states)
WHERE active <> before"""

CITY_REPAIRS_SQL = _with(("addresses_clean",), f"""
, plain AS (SELECT record_id, postal_code, upper({fold('city')}) AS city FROM addresses_clean WHERE postal_code IS NOT NULL),
votes AS (
    SELECT postal_code, city, count(DISTINCT record_id) AS votes FROM plain
    WHERE city IS NOT NULL AND record_id IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT v.postal_code, v.city AS usual_city, v.votes, t.all_votes::BIGINT AS all_votes
    FROM votes v JOIN (SELECT postal_code, sum(votes) AS all_votes FROM votes GROUP BY ALL) t ON t.postal_code = v.postal_code
    WHERE 2 * v.votes > t.all_votes)
SELECT p.postal_code, p.city, u.usual_city, u.votes, u.all_votes, p.n_rows
FROM (SELECT postal_code, city, count(*) AS n_rows FROM plain GROUP BY ALL) p JOIN usual u ON u.postal_code = p.postal_code
WHERE p.city IS NULL
   OR (levenshtein(p.city, u.usual_city) BETWEEN 1 AND 2 AND p.city NOT IN (SELECT usual_city FROM usual))""")

LANDING_GAPS_SQL = f"""
WITH landed AS (
    {" UNION ALL ".join(f"SELECT '{label}' AS source, received_at::DATE AS day FROM {table}" for table, label in SOURCE_LABELS.items())}),
calendar AS (
    SELECT source, unnest(generate_series(min(day), (SELECT max(day) FROM landed), INTERVAL 1 DAY))::DATE AS day FROM landed GROUP BY source),
counts AS (
    SELECT c.source, c.day, count(l.day) AS n_rows FROM calendar c LEFT JOIN landed l ON l.source = c.source AND l.day = c.day GROUP BY ALL),
compared AS (
    SELECT *, (SELECT median(b.n_rows)::BIGINT FROM counts b WHERE b.source = c.source AND b.day < c.day
                 AND b.day >= c.day - 91 AND (c.day - b.day) % 7 = 0) AS usual,
           (SELECT min(day) FROM counts b WHERE b.source = c.source) AS first
    FROM counts c)
SELECT source, day, CASE WHEN n_rows = 0 THEN 'missing' ELSE 'thin' END AS gap, n_rows, usual
FROM compared WHERE day - 91 >= first AND n_rows < 0.25 * usual"""


def _search_form(x: str) -> str:
    return f"trim(regexp_replace(lower({fold(x)}), '{_WS}+', ' ', 'g'), ' ')"


PATIENT_SEARCH_INDEX_SQL = _with(("persons", "address_entries"), f"""
, places AS (SELECT e.master_id, e.address.city AS city, e.address.postalCode AS code FROM address_entries e SEMI JOIN persons p ON p.master_id = e.master_id),
entries AS (
    SELECT 'identifier' AS parameter, unnest(known_ids) AS value, master_id FROM persons
    UNION ALL SELECT 'family', {_search_form('birth_name')}, master_id FROM persons
    UNION ALL SELECT 'family', {_search_form('usual_name')}, master_id FROM persons
    UNION ALL SELECT 'given', {_search_form('g')}, master_id FROM (SELECT unnest(given_names) AS g, master_id FROM persons)
    UNION ALL SELECT 'birthdate', {iso('birth_date')}, master_id FROM persons
    UNION ALL SELECT 'gender', gender, master_id FROM persons
    UNION ALL SELECT 'address-city', {_search_form('city')}, master_id FROM places
    UNION ALL SELECT 'address-postalcode', {_search_form('code')}, master_id FROM places)
SELECT DISTINCT * FROM entries WHERE value <> ''""")


def oracle_queries() -> dict[str, str]:
    """Report name to DuckDB SQL."""
    return {
        "trim_columns": TRIM_COLUMNS_SQL,
        "upper_names": UPPER_NAMES_SQL,
        "title_case": TITLE_CASE_SQL,
        "title_case_array": TITLE_CASE_ARRAY_SQL,
        "decode_json_array": DECODE_JSON_ARRAY_SQL,
        "parse_mixed_dates": PARSE_MIXED_DATES_SQL,
        "recode_gender": RECODE_GENDER_SQL,
        "fold_accents": FOLD_ACCENTS_SQL,
        "expand_street": EXPAND_STREET_SQL,
        "recode_flag": RECODE_FLAG_SQL,
        "validity_flag": VALIDITY_FLAG_SQL,
        "iso_dates": ISO_DATES_SQL,
        "project_columns": PROJECT_COLUMNS_SQL,
        "clean_patients": CLEAN_PATIENTS_SQL,
        "clean_addresses": CLEAN_ADDRESSES_SQL,
        "clean_optouts": CLEAN_OPTOUTS_SQL,
        "dedup_rows": DEDUP_ROWS_SQL,
        "retired_crosswalk": RETIRED_CROSSWALK_SQL,
        "resolve_master_id": RESOLVE_MASTER_ID_SQL,
        "surviving_rows": SURVIVING_ROWS_SQL,
        "collect_known_ids": COLLECT_KNOWN_IDS_SQL,
        "merge_records": MERGE_RECORDS_SQL,
        "distinct_patients": DISTINCT_PATIENTS_SQL,
        "known_id_index": KNOWN_ID_INDEX_SQL,
        "duplicate_active_records": DUPLICATE_ACTIVE_RECORDS_SQL,
        "inactive_patients": INACTIVE_PATIENTS_SQL,
        "crosswalk_conflicts": CROSSWALK_CONFLICTS_SQL,
        "retired_without_successor": RETIRED_WITHOUT_SUCCESSOR_SQL,
        "dedup_open_periods": DEDUP_OPEN_PERIODS_SQL,
        "open_period_merge": OPEN_PERIOD_MERGE_SQL,
        "label_current": LABEL_CURRENT_SQL,
        "latest_per_key": LATEST_PER_KEY_SQL,
        "address_timeline": ADDRESS_TIMELINE_SQL,
        "current_address": CURRENT_ADDRESS_SQL,
        "research_exclusions": RESEARCH_EXCLUSIONS_SQL,
        "nest_addresses": NEST_ADDRESSES_SQL,
        "attach_addresses": ATTACH_ADDRESSES_SQL,
        "attach_optout": ATTACH_OPTOUT_SQL,
        "fhir_address": FHIR_ADDRESS_SQL,
        "fhir_identifiers": FHIR_IDENTIFIERS_SQL,
        "fhir_names": FHIR_NAMES_SQL,
        "fhir_extension": FHIR_EXTENSION_SQL,
        "stage_counts": STAGE_COUNTS_SQL,
        "unparsed_dates": UNPARSED_DATES_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "registry_quarantine": REGISTRY_QUARANTINE_SQL,
        "anomaly_counts": ANOMALY_COUNTS_SQL,
        "hot_ids": HOT_IDS_SQL,
        "lost_rows": LOST_ROWS_SQL,
        "follow_id_chains": FOLLOW_ID_CHAINS_SQL,
        "id_clusters": ID_CLUSTERS_SQL,
        "chain_cycles": CHAIN_CYCLES_SQL,
        "fhir_patient_json": FHIR_PATIENT_JSON_SQL,
        "patient_registry": FHIR_PATIENT_JSON_SQL,
        "registry_restart": FHIR_PATIENT_JSON_SQL,
        "streaming_registry": FHIR_PATIENT_JSON_SQL,
        "ndjson_sink": NDJSON_SINK_SQL,
        "multi_hop_registry": MULTI_HOP_REGISTRY_SQL,
        "registry_totals": REGISTRY_TOTALS_SQL,
        "duplicate_candidates": DUPLICATE_CANDIDATES_SQL,
        "streaming_latest_optout": LATEST_PER_KEY_SQL,
        "streaming_current_address": STREAMING_CURRENT_ADDRESS_SQL,
        "daily_arrivals": DAILY_ARRIVALS_SQL,
        "csv_scan": CSV_SCAN_SQL,
        "registry_upsert": REGISTRY_UPSERT_SQL,
        "changed_documents": CHANGED_DOCUMENTS_SQL,
        "address_variants": ADDRESS_VARIANTS_SQL,
        "document_invariants": DOCUMENT_INVARIANTS_SQL,
        "misspelt_persons": MISSPELT_PERSONS_SQL,
        "hidden_objections": HIDDEN_OBJECTIONS_SQL,
        "address_as_known": ADDRESS_AS_KNOWN_SQL,
        "expiry_notices": EXPIRY_NOTICES_SQL,
        "city_repairs": CITY_REPAIRS_SQL,
        "landing_gaps": LANDING_GAPS_SQL,
        "patient_search_index": PATIENT_SEARCH_INDEX_SQL,
    }
