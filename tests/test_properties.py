"""Property tests of the column functions on generated values.

Each example is a whole list of generated strings, checked in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mergeline.functions import decode_json_array, fold_accents, iso_date, parse_mixed_dates, title_case

from test_functions import python_date, python_title

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZàâçéèêëîïôùûüÀÂÇÉÈÊËÎÏÔÙÛÜ"
OTHERS = " -'0123456789.,/\t "
texts = st.lists(st.text(alphabet=LETTERS + OTHERS, max_size=25), min_size=1, max_size=60)


def column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@SETTINGS
@given(values=texts)
def test_title_case_matches_rule_and_is_idempotent(spark, values):
    once = column(spark, values, title_case)
    assert once == [python_title(v) for v in values]
    assert column(spark, once, title_case) == once


@SETTINGS
@given(values=texts)
def test_fold_accents_keeps_length_and_is_idempotent(spark, values):
    once = column(spark, values, fold_accents)
    assert [len(v) for v in once] == [len(v) for v in values]
    assert column(spark, once, fold_accents) == once


LAYOUTS = ("%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%d-%m-%Y")
dates = st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(2999, 12, 31))
rendered = st.lists(st.tuples(dates, st.sampled_from(LAYOUTS)), min_size=1, max_size=60)


@SETTINGS
@given(values=rendered)
def test_parse_mixed_dates_reads_every_layout_and_round_trips(spark, values):
    texts_ = [d.strftime(fmt) for d, fmt in values]
    parsed = column(spark, texts_, parse_mixed_dates)
    assert parsed == [d for d, _ in values]
    assert column(spark, texts_, lambda c: iso_date(parse_mixed_dates(c))) == [d.isoformat() for d, _ in values]


@SETTINGS
@given(values=st.lists(st.text(max_size=12), min_size=1, max_size=60))
def test_parse_mixed_dates_on_arbitrary_text(spark, values):
    assert column(spark, values, parse_mixed_dates) == [python_date(v) for v in values]


names = st.lists(st.one_of(st.none(), st.text(max_size=10)), max_size=4)


@SETTINGS
@given(values=st.lists(names, min_size=1, max_size=40))
def test_decode_json_array_round_trips_json_text(spark, values):
    texts_ = [json.dumps(v, ensure_ascii=bool(i % 2)) for i, v in enumerate(values)]
    assert column(spark, texts_, decode_json_array) == values
