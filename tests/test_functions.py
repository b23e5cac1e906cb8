"""Column functions against plain-Python statements of the same rules.

The strings below are made up for the tests: odd spacing, accents, broken
JSON, impossible dates and abbreviations in awkward places.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from mergeline.functions import (
    decode_json_array,
    expand_street,
    fold_accents,
    parse_mixed_dates,
    recode_flag,
    recode_gender,
    strip_spaces,
    title_case,
    title_case_array,
)
from mergeline.functions.text import ACCENTED_LOWER, UNACCENTED_LOWER

TEXTS = [
    "aix-en-provence", "221b baker  street", "  o'neil \t", "élodie-ÉMILIE", "", " ", " x ",
    "ÇA VA", "l'haÿ-les-roses", "st.-jean 2e", "a\nb", "MÜNCHEN", "x1y2z", "--", "été", None,
]


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def python_title(s):
    if s is None:
        return None
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s.strip())


def test_title_case_restarts_after_any_non_letter(spark):
    assert one_column(spark, TEXTS, title_case) == [python_title(s) for s in TEXTS]


def test_title_case_is_idempotent(spark):
    once = one_column(spark, TEXTS, title_case)
    assert one_column(spark, once, title_case) == once


def test_strip_spaces_only_removes_u0020(spark):
    values = ["  a  ", "\ta\t", " a", "   ", None, " a b "]
    assert one_column(spark, values, strip_spaces) == [None if v is None else v.strip(" ") for v in values]


def test_fold_accents_keeps_length_and_case(spark):
    values = ["DÉPRÉCIÉ", "déprécié", " ACTIF", "ÀÂÇÈÊËÎÏÙÛÜŸ", "ñ", None]
    table = str.maketrans(ACCENTED_LOWER + ACCENTED_LOWER.upper(), UNACCENTED_LOWER + UNACCENTED_LOWER.upper())
    got = one_column(spark, values, fold_accents)
    assert got == [None if v is None else v.translate(table) for v in values]
    assert all(g is None or len(g) == len(v) for g, v in zip(got, values))


def python_date(s):
    shapes = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
              (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"), (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y")]
    if s is None:
        return None
    for rx, fmt in shapes:
        if re.fullmatch(rx, s, flags=re.ASCII):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


DATES = ["2020-01-05", "2020/01/05", "05/01/2020", "05-01-2020", "2020-1-5", " 2020-01-05", "2020-01-05 ",
         "31/02/2020", "29/02/2020", "29/02/2021", "2020-01-05T00:00", "n/a", "", None, "0999-12-31",
         "2020-01-05\n", "2020.01.05", "١٢/٠١/٢٠٢٠"]


def test_parse_mixed_dates(spark):
    assert one_column(spark, DATES, parse_mixed_dates) == [python_date(s) for s in DATES]


def test_recode_gender_never_null(spark):
    values = ["M", " m ", "1", "Homme", "male", "H", "F", "2", "femme", "FEMALE", "U", "X", "", None, "mâle"]
    male = {"m", "1", "homme", "male", "h"}
    female = {"f", "2", "femme", "female"}
    expected = []
    for v in values:
        t = None if v is None else v.strip(" ").lower()
        expected.append("male" if t in male else "female" if t in female else "unknown")
    assert one_column(spark, values, recode_gender) == expected


def test_recode_flag(spark):
    values = ["O", "oui", "TRUE", "1", "Opposé", " N ", "non", "false", "0", "peut-être", "", None, "OPPOSÉ"]
    assert one_column(spark, values, recode_flag) == [True, True, True, True, True, False, False, False, False,
                                                      None, None, None, True]


def python_decode(s):
    if s is None:
        return None
    try:
        v = json.loads(s)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    return [None if e is None else str(e) for e in v]


JSONS = ['["Ana", "lou-ève "]', '["\\tx", null]', 'Ana', '["a"', '["a\tb"]', ' ["x"] ', '[]', '',
         "['Ana']", '["Ana"]]', '["Ana"] ["Bob"]', '["Ana"] x]', '["a]b"]', '["a\\"b"]', '[" x ", null]', '["a" "b"]', '["a",]',
         '["' + "x" * 200_000 + '"]', json.dumps(["x"] * 50_000), '{"a": 1}', 'null', '["\\u00e9t\\u00e9"]', '["a"] junk', None]


def test_decode_json_array(spark):
    assert one_column(spark, JSONS, decode_json_array) == [python_decode(s) for s in JSONS]


def test_title_case_array_drops_nulls_and_keeps_order(spark):
    got = one_column(spark, JSONS, lambda c: title_case_array(decode_json_array(c)))
    expected = []
    for s in JSONS:
        d = python_decode(s)
        expected.append(None if d is None else [python_title(e) for e in d if e is not None])
    assert got == expected


STREETS = [
    ("12 bd haussmann", "12 Boulevard Haussmann"),
    ("12 BLD haussmann", "12 Boulevard Haussmann"),
    ("3 av. foch", "3 Avenue. Foch"),
    ("r.foch", "RueFoch"),
    ("place r. schuman", "Place Rue Schuman"),
    ("avenue des bdx", "Avenue Des Bdx"),
    ("5 bdé", "5 Bdé"),
    ("2 r. du port\nbat b", "2 Rue Du Port\nBat B"),
    ("av", "Avenue"),
    ("bd bd", "Boulevard Boulevard"),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", STREETS)
def test_expand_street(spark, raw, expected):
    assert one_column(spark, [raw], expand_street) == [expected]


def test_a_street_line_is_title_cased_once_per_row(spark):
    lines = spark.createDataFrame([("12 bd x",)], "line string")
    plan = lines.select(expand_street("line").alias("line"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("initcap(") == 1
