"""Raw registry feeds: names, declared schemas and loading.

The four feeds land as all-string columns exactly as delivered, plus a
``received_at`` load time. Loading never cleanses anything; that is the job of
:mod:`mergeline.operators.cleanse`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PATIENTS = "patient_rows"
IDENTIFIERS = "id_registry"
ADDRESSES = "address_rows"
OPTOUTS = "research_optouts"
REVIEWS = "match_reviews"

# Short source labels used in reports, by table.
SOURCE_LABELS = {
    PATIENTS: "patients",
    IDENTIFIERS: "identifiers",
    ADDRESSES: "addresses",
    OPTOUTS: "optouts",
}


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Feed columns as delivered (comma-separated extracts), all nullable strings.
PATIENT_COLUMNS = (
    "record_id", "birth_name", "usual_name", "given_names", "birth_date",
    "sex", "death_date", "valid_until", "_c8",
)
IDENTIFIER_COLUMNS = ("record_id", "status", "successor_id", "modified_on")
ADDRESS_COLUMNS = (
    "record_id", "line", "postal_code", "city", "country", "address_type",
    "start_date", "end_date",
)
OPTOUT_COLUMNS = ("record_id", "answer", "collected_on")

FEED_SCHEMAS: dict[str, StructType] = {
    PATIENTS: _strings(*PATIENT_COLUMNS),
    IDENTIFIERS: _strings(*IDENTIFIER_COLUMNS),
    ADDRESSES: _strings(*ADDRESS_COLUMNS),
    OPTOUTS: _strings(*OPTOUT_COLUMNS),
}


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds of one registry run."""

    patients: DataFrame
    identifiers: DataFrame
    addresses: DataFrame
    optouts: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            PATIENTS: self.patients,
            IDENTIFIERS: self.identifiers,
            ADDRESSES: self.addresses,
            OPTOUTS: self.optouts,
        }

    def received_until(self, cutoff: datetime | str | None) -> Feeds:
        """Only the rows that had landed at ``cutoff`` (inclusive)."""
        if cutoff is None:
            return self
        t = F.lit(cutoff).cast("timestamp_ntz")
        return Feeds(*(df.filter(F.col("received_at") <= t) for df in self.as_dict().values()))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table stored as Parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str, cutoff: datetime | str | None = None) -> Feeds:
    """Read the four landed feeds, optionally as they stood at a load cutoff."""
    feeds = Feeds(
        read_table(spark, base_dir, PATIENTS),
        read_table(spark, base_dir, IDENTIFIERS),
        read_table(spark, base_dir, ADDRESSES),
        read_table(spark, base_dir, OPTOUTS),
    )
    return feeds.received_until(cutoff)
