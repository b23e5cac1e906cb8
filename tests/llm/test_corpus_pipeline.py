"""The way from documents to training sequences, on a small made-up corpus."""

from __future__ import annotations

import os
import sys
from collections import Counter

import pytest

from made_documents import prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as pipeline
from mergeline.session import shared_work_dir

GOOD = {i: prose(i, 120) for i in range(200)}
NEAR = " ".join([*GOOD[5].split()[:-1], "changed"])
JUNK = {1000 + i: " ".join(w.upper() + "!!" for w in prose(i, 120).split()) for i in range(100)}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", f"host{i % 4}", len(text)) for i, text in (GOOD | JUNK).items()]
    rows += [(2000, "too short", "en", "host1", 9), (2001, None, "en", "host1", None)]
    # Copies, and two texts under one id: one a near copy of text 5, the other new.
    rows += [(2002, GOOD[7], "en", "host2", 1), (2003, NEAR, "en", "host2", 1), (2003, prose(999, 120), "en", "host3", 1), (7, GOOD[7], "en", "host3", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in GOOD), 0) for i in [*GOOD, *JUNK]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    texts = lambda df: Counter(r.text for r in df.collect())
    good = pipeline.good_documents(spark, docs, corpus)
    assert good.columns == docs.columns
    left = texts(good)
    assert not left.keys() & set(JUNK.values()) and left.keys() >= {*GOOD.values(), NEAR, prose(999, 120)}

    ruled = pipeline.rule_abiding_documents(spark, docs, corpus)
    assert texts(ruled) == texts(docs.filter("doc_id not in (2000, 2001)"))

    single = texts(pipeline.distinct_documents(spark, ruled.filter("doc_id < 1000 or doc_id > 1999"), corpus))
    assert set(single.values()) == {1}
    assert single.keys() ^ {*GOOD.values(), prose(999, 120)} in (set(), {NEAR, GOOD[5]})


def test_the_whole_way(spark, corpus):
    assert [name for name, _ in pipeline.STAGES] == ["quality classifier", "quality rules", "near duplicates", "source mix", "packing"]
    before = set(os.listdir(shared_work_dir(spark)))
    packed = pipeline.run(spark, corpus)
    left = set(os.listdir(shared_work_dir(spark))) - before
    assert [name.partition("-")[0] for name in left] == ["stage"]
    used = packed.groupBy("sequence_id").sum("length").toPandas()
    assert (used["sum(length)"] <= 2048).all()
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids <= {*GOOD, 2002, 2003} and len(ids) > 50


@pytest.mark.parametrize(("before", "after"), [("10000", "1000"), ("0", "1000"), ("20", "20")])
def test_python_workers_get_few_texts_at_a_time(spark, before, after):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    earlier = spark.conf.get(key)
    try:
        spark.conf.set(key, before)
        pipeline.send_small_batches(spark)
        assert spark.conf.get(key) == after
    finally:
        spark.conf.set(key, earlier)
