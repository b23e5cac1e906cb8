"""FHIR R4 ``Patient`` documents, built as nested Spark structs.

Every builder is a column expression, evaluated per row with no shuffle. The
document is serialised with ``to_json``, which omits null fields at any depth
while keeping null array elements, as the published format requires.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from mergeline.functions.dates import as_of_date, iso_date

# Document field order: resourceType, id, identifier, active, name, gender,
# birthDate, deceasedDateTime, address, extension.
DEFAULT_IDENTIFIER_SYSTEM = "urn:mergeline:patient-id"
DEFAULT_OPTOUT_URL = "urn:mergeline:research-optout"


def fhir_identifiers(known_ids: Column, master_id: Column, system: str = DEFAULT_IDENTIFIER_SYSTEM) -> Column:
    """One identifier per known id: ``usual`` for the master, ``old`` otherwise."""
    return F.transform(
        known_ids,
        lambda x: F.struct(
            F.lit(system).alias("system"),
            F.when(x == master_id, F.lit("usual")).otherwise(F.lit("old")).alias("use"),
            x.alias("value"),
        ),
    )


def fhir_names(birth_name: Column, usual_name: Column, given_names: Column) -> Column:
    """The official name, then the usual name when there is one."""
    official = F.struct(F.lit("official").alias("use"), birth_name.alias("family"), given_names.alias("given"))
    usual = F.struct(F.lit("usual").alias("use"), usual_name.alias("family"), given_names.alias("given"))
    return F.when(usual_name.isNull(), F.array(official)).otherwise(F.array(official, usual))


def fhir_extension(opted_out: Column, url: str = DEFAULT_OPTOUT_URL) -> Column:
    """A one-entry research opt-out extension, or null when there is no answer."""
    return F.when(
        opted_out.isNotNull(),
        F.array(F.struct(F.lit(url).alias("url"), opted_out.alias("valueBoolean"))),
    )


def patient_document(
    *,
    as_of: date | str | None = None,
    system: str = DEFAULT_IDENTIFIER_SYSTEM,
    url: str = DEFAULT_OPTOUT_URL,
) -> Column:
    """The Patient struct from a row of a merged person with its children.

    Expects the columns of merged persons plus ``addresses`` and
    ``opted_out``. ``active`` holds when the expiry date is missing or not
    before ``as_of`` (default: the day of the run); death does not change it.
    """
    valid_until = F.col("valid_until")
    return F.struct(
        F.lit("Patient").alias("resourceType"),
        F.col("master_id").alias("id"),
        fhir_identifiers(F.col("known_ids"), F.col("master_id"), system).alias("identifier"),
        (valid_until.isNull() | (valid_until >= as_of_date(as_of))).alias("active"),
        fhir_names(F.col("birth_name"), F.col("usual_name"), F.col("given_names")).alias("name"),
        F.col("gender").alias("gender"),
        iso_date("birth_date").alias("birthDate"),
        iso_date("death_date").alias("deceasedDateTime"),
        F.col("addresses").alias("address"),
        fhir_extension(F.col("opted_out"), url).alias("extension"),
    )


def patient_json(
    persons: DataFrame,
    *,
    as_of: date | str | None = None,
    system: str = DEFAULT_IDENTIFIER_SYSTEM,
    url: str = DEFAULT_OPTOUT_URL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(master_id, patient_fhir)``: one serialised document per person. ``keep``
    names columns to carry along."""
    doc = patient_document(as_of=as_of, system=system, url=url)
    return persons.select(
        "master_id",
        *keep,
        F.to_json(doc, {"ignoreNullFields": "true"}).alias("patient_fhir"),
    )


# Schema of a published document, for reading documents back.
DOCUMENT_SCHEMA = (
    "resourceType string, id string, "
    "identifier array<struct<system:string,use:string,value:string>>, "
    "active boolean, "
    "name array<struct<use:string,family:string,given:array<string>>>, "
    "gender string, birthDate string, deceasedDateTime string, "
    "address array<struct<use:string,line:array<string>,city:string,postalCode:string,"
    "country:string,period:struct<start:string,end:string>>>, "
    "extension array<struct<url:string,valueBoolean:boolean>>"
)


def parse_documents(docs: DataFrame, column: str = "patient_fhir") -> DataFrame:
    """Published documents parsed back into the ``doc`` struct column."""
    return docs.withColumn("doc", F.from_json(F.col(column), DOCUMENT_SCHEMA))


def without_blanks(value: Column, kind: DataType) -> Column:
    """``value`` without nulls, blank strings and whatever is empty after that, at
    every depth; null if nothing is left."""
    if isinstance(kind, StringType):
        return F.when(~value.rlike(r"(?U)^\s*\z"), value)
    if isinstance(kind, ArrayType):
        kept = F.filter(F.transform(value, lambda x: without_blanks(x, kind.elementType)), lambda x: x.isNotNull())
        return F.when(F.size(kept) > 0, kept)
    if isinstance(kind, StructType):
        fields = [without_blanks(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(F.coalesce(*[F.when(f.isNotNull(), True) for f in fields], F.lit(False)), F.struct(*fields))
    return value


# A control character that FHIR strings must not hold, as JSON text escapes it.
_FORBIDDEN_ESCAPE = r"(?<!\\)(?:\\\\)*\\(?:[bf]|u00(?:0[0-8bBcCeEfF]|1[0-9a-fA-F]))"


def valid_documents(docs: DataFrame) -> DataFrame:
    """Published documents repaired by leaving out blanks, with an ``outcome``.

    ``outcome`` is ``rejected`` with the first ``reason`` that applies (``id_form``,
    ``text_form`` or ``period_order``), else ``repaired`` if anything was left out,
    else ``unchanged``.
    """
    parsed = parse_documents(docs)
    doc = F.col("doc")
    parsed = parsed.withColumn("doc", without_blanks(doc, parsed.schema["doc"].dataType))
    repaired = F.coalesce(F.to_json(doc, {"ignoreNullFields": "true"}), F.lit("{}"))
    backwards = F.exists(doc["address"], lambda a: a["period"]["end"] < a["period"]["start"])
    reason = (
        F.when(~F.coalesce(doc["id"].rlike(r"^[A-Za-z0-9.-]{1,64}\z"), F.lit(False)), "id_form")
        .when(F.col("_repaired").rlike(_FORBIDDEN_ESCAPE), "text_form")
        .when(F.coalesce(backwards, F.lit(False)), "period_order")
    )
    changed = F.when(F.col("_repaired") != F.col("patient_fhir"), "repaired").otherwise("unchanged")
    judged = parsed.withColumn("_repaired", repaired).withColumn("reason", reason)
    outcome = F.when(F.col("reason").isNotNull(), "rejected").otherwise(changed)
    return judged.select("master_id", outcome.alias("outcome"), "reason", F.col("_repaired").alias("patient_fhir"))
