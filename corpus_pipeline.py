"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.llm.additive_quality import score_quality
from mergeline.llm.host_rules import apply_quality_rules
from mergeline.llm.packing import pack_documents
from mergeline.llm.queries import tokenizer_file
from mergeline.llm.shingle_join import ShingleMatch, join_near_duplicates
from mergeline.llm.source_mix import mix_sources
from mergeline.session import passing_tables, write_and_reread
from mergeline.sources.tables import table_path

#: Texts and their shingles are long, so fewer rows than usual go to a Python worker at a time.
BATCH_ROWS = 1_000


def send_small_batches(spark: SparkSession) -> None:
    """Bound the memory that batches take on both sides; a smaller setting of the session stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    send_small_batches(spark)
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return score_quality(docs, labels, whole=True).filter("predicted = 1").select("document.*")


def rule_abiding_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    return apply_quality_rules(docs, whole=True).filter("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Documents are told apart by id and text together, so different texts under one id,
    or without an id, are judged each for itself.
    """
    send_small_batches(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = join_near_duplicates(keyed, ShingleMatch(width=5, percent=80, bands=32), id_col="_key")
    first = groups.filter("_key = component_id").select("_key").distinct()
    # Documents are dealt out by key at every size; only the keys are held in memory.
    return keyed.join(first.hint("shuffle_hash"), "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).drop("_key")


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    mixed = mix_sources(docs, whole=True)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every token in the training sequences."""
    send_small_batches(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", rule_abiding_documents),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents; each is written before the next one starts.

    Once a stage is written, what it and the stage before it wrote on the way is removed.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    with passing_tables(spark) as keep_last:
        for _, stage in STAGES:
            docs = write_and_reread(stage(spark, docs, base_dir), "stage")
            keep_last()
    return docs
