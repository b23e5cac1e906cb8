"""Each operator applied to whole landed tables with production settings.

Every function takes the session and the folder with the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.llm.additive_quality import score_quality
from mergeline.llm.bpe_count import count_tokens
from mergeline.llm.embedding_neighbors import near_embeddings
from mergeline.llm.fill_in_middle import fill_in_middle, restore_texts
from mergeline.llm.host_rules import MEASURES, apply_quality_rules
from mergeline.llm.main_text import extract_main_text
from mergeline.llm.packing import PIECE_COLUMNS, pack_documents
from mergeline.llm.shingle_join import join_near_duplicates
from mergeline.llm.source_mix import mix_sources
from mergeline.llm.training_order import write_training_order
from mergeline.llm.url_filter import HostRule, judge_urls
from mergeline.llm.web_archive import read_archives, write_archives
from mergeline.session import fresh_work_path
from mergeline.sources.tables import table_path

URL_RULES = (
    HostRule("org/", allow=True),
    HostRule("example.org/es/", allow=False),
    HostRule("example.org/en/1", allow=False),
    HostRule("com/fr/", allow=True),
    HostRule("com/de/", allow=False),
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it and its host pass the rules."""
    judged = apply_quality_rules(_table(spark, base_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host_rejected")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_embeddings(_table(spark, base_dir, "embeddings"))


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return join_near_duplicates(_table(spark, base_dir, "documents"))


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences in shuffled order, and where each lies."""
    folder = fresh_work_path(spark, "training-order")
    return write_training_order(_table(spark, base_dir, "documents"), tokenizer_file(), folder, key=2027)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learnt quality score for every document."""
    return score_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back."""
    folder = fresh_work_path(spark, "web-archives")
    records = read_archives(write_archives(_table(spark, base_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, by host rules and by how their URLs are spelled."""
    return judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a mix with weighted sources takes every document."""
    return mix_sources(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048 tokens."""
    packed = pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(), window=2048, end_id=1)
    return packed.select("doc_id", *PIECE_COLUMNS)


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(_table(spark, base_dir, "documents"), tokenizer_file(), limit=1024)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, base_dir, "pages"))


def middle_last_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document as a fill-in-the-middle text and of what it restores to."""
    texts = restore_texts(fill_in_middle(_table(spark, base_dir, "documents")))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
