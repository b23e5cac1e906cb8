"""Addresses along two axes of time: when they were valid, and when they were known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.operators.history import ADDRESS_ROW, address_order_parts
from mergeline.operators.ranking import sort_struct

_TOLD = ("line", "postal_code", "city", "country")


def addresses_as_known(answers: DataFrame, addresses: DataFrame) -> DataFrame:
    """For every answer, where its person lived on the day it arrived: as the registry
    believed then (``believed_``) and as it knows now (``known_``).

    ``answers`` has ``record_id``, ``master_id`` and ``received_at``; ``addresses`` the
    address columns and ``received_at``. Rows without a start are never valid. Of several
    valid addresses the first in the order of a person's history counts.
    """
    answers = answers.filter(F.col("master_id").isNotNull()).select("record_id", "master_id", "received_at")
    # Rows sent again say nothing new, so their first arrival counts.
    first_sent = addresses.filter(F.col("start_date").isNotNull()).groupBy(*ADDRESS_ROW).agg(F.min("received_at").alias("arrived"))
    moments = answers.select("master_id", "received_at").distinct()
    day = F.to_date("received_at")
    valid = moments.join(first_sent, "master_id").filter((F.col("start_date") <= day) & F.coalesce(F.col("end_date") >= day, F.lit(True)))
    ranked = sort_struct(address_order_parts(), F.struct(*_TOLD))
    best = valid.groupBy("master_id", "received_at").agg(
        F.min(F.when(F.col("arrived") <= F.col("received_at"), ranked)).alias("believed"), F.min(ranked).alias("known")
    )
    told = [F.col(f"{view}._row.{c}").alias(f"{view}_{c}") for view in ("believed", "known") for c in _TOLD]
    return answers.join(best, ["master_id", "received_at"], "left").select("record_id", "master_id", "received_at", *told)
