"""Incremental publishing: what changed between two loads, and an upserted
document table that only rewrites changed documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mergeline.operators.ranking import deal_out, first_per_group, tasks_for
from mergeline.plans.registry import Registry, RegistrySettings
from mergeline.plans.versions import document_versions
from mergeline.session import write_and_reread
from mergeline.sources.changelog import ChangelogTable
from mergeline.sources.tables import Feeds

DOCUMENT_TABLE_SCHEMA = StructType([
    StructField("master_id", StringType(), False),
    StructField("patient_fhir", StringType(), True),
])


def document_table(path: str) -> ChangelogTable:
    """The published documents, keyed by person id."""
    return ChangelogTable(path, ["master_id"], DOCUMENT_TABLE_SCHEMA)


def documents_at(feeds: Feeds, cutoff: datetime | str | None, settings: RegistrySettings) -> DataFrame:
    """The registry documents built from the rows landed by ``cutoff``."""
    return Registry(feeds.received_until(cutoff), settings).documents


def upsert_registry(
    spark: SparkSession,
    feeds: Feeds,
    table_path: str,
    settings: RegistrySettings,
    cutoff: datetime | str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Bring the document table at ``table_path`` up to the registry as of
    ``cutoff``: new persons inserted, changed documents replaced, vanished
    persons deleted, equal documents left as they are. Returns the table's
    current content."""
    table = document_table(table_path)
    v = version if version is not None else table.next_version(spark)
    table.commit(spark, documents_at(feeds, cutoff, settings), v)
    return table.current(spark)


def yearly_cutoffs(feeds: Feeds) -> list[datetime]:
    """The last moment of every calendar year in which a feed received a row."""
    years = {
        r[0] for df in feeds.as_dict().values() for r in df.select(F.year("received_at")).distinct().collect() if r[0] is not None
    }
    return [datetime(year, 12, 31, 23, 59, 59, 999999) for year in sorted(years)]


def person_history(
    spark: SparkSession, feeds: Feeds, table_path: str, settings: RegistrySettings, cutoffs: Sequence[datetime] | None = None
) -> DataFrame:
    """Every version of every person's document over ascending load cutoffs.

    The document table at ``table_path`` gets a version for each cutoff, which holds
    what changed since the one before. ``cutoff`` is the one that brought a version, ``replaced_at``
    the one at which it changed or vanished (null while it is published).
    """
    table = document_table(table_path)
    cutoffs = yearly_cutoffs(feeds) if cutoffs is None else list(cutoffs)
    if cutoffs:
        changes = document_versions(feeds, cutoffs, settings)
        table.write_versions(changes.withColumn("deleted", F.col("patient_fhir").isNull()), range(1, len(cutoffs) + 1))
    times = F.array(*[F.lit(c).cast("timestamp_ntz") for c in cutoffs]) if cutoffs else F.array().cast("array<timestamp_ntz>")
    later = F.lead("version").over(Window.partitionBy("master_id").orderBy("version"))
    versions = table.versions(spark)
    versions = deal_out(versions, tasks_for(spark, versions.count()), "master_id")
    return versions.withColumn("_next", later).filter(~F.col("deleted")).select(
        "master_id", F.get(times, F.col("version").cast("int") - 1).alias("cutoff"),
        F.get(times, F.col("_next").cast("int") - 1).alias("replaced_at"), "patient_fhir",
    )


def documents_around(feeds: Feeds, before: datetime | str, after: datetime | str, settings: RegistrySettings) -> tuple[DataFrame, DataFrame]:
    """The documents at two ascending load cutoffs, built in one pass and dealt out
    alike, so that they are compared where both lie."""
    versions = write_and_reread(document_versions(feeds, [before, after], settings), "document-versions")
    dealt = deal_out(versions, tasks_for(versions.sparkSession, versions.count()), "master_id")

    def at(version: int) -> DataFrame:
        latest = first_per_group(dealt.filter(F.col("version") <= version), ["master_id"], [-F.col("version")], ["patient_fhir"])
        return latest.filter(F.col("patient_fhir").isNotNull())

    return at(1), at(2)


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Persons whose document was ``added``, ``removed`` or ``changed``
    between two document sets; ``patient_fhir`` is the later document.

    Documents come from one serialiser with a fixed field order, so equal
    documents are equal strings.
    """
    old = before.select("master_id", F.col("patient_fhir").alias("_old"))
    new = after.select("master_id", F.col("patient_fhir").alias("_new"))
    joined = old.join(new, "master_id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old") != F.col("_new"), F.lit("changed"))
    )
    return joined.select("master_id", change.alias("change"), F.col("_new").alias("patient_fhir")).filter(
        F.col("change").isNotNull()
    )
