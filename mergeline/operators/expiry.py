"""The days on which patient ids expire or become valid again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeline.functions.dates import DATE_FORMATS, parse_mixed_dates
from mergeline.functions.text import blank_to_null, strip_spaces


def expiry_by_day(patients: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """The expiry date that counts for an id at the end of each day on which rows for it
    arrived: that of the last row, of several at one time the latest, null being latest.
    Rows without an id are kept as one group, since they tell how far the feed has come.

    Works on streams too; the state is one row per id and day.
    """
    until = parse_mixed_dates("valid_until", formats)
    rows = patients.select(
        blank_to_null(strip_spaces("record_id")).alias("record_id"), F.to_date("received_at").alias("day"),
        F.struct("received_at", until.isNull().alias("endless"), until.alias("valid_until")).alias("last"),
    )
    return rows.filter(F.col("day").isNotNull()).groupBy("record_id", "day").agg(F.max("last").alias("last")).select("record_id", "day", F.col("last.valid_until").alias("valid_until"))


def expiry_notices(by_day: DataFrame) -> DataFrame:
    """``record_id``, ``day`` and ``active``, for every day on which an id expires or
    becomes valid again, up to the latest day of ``by_day``.

    An id is active until the day of its expiry date, and before its first row. An expiry
    follows from the date alone; no row has to arrive on that day.
    """
    today = by_day.agg(F.max("day").alias("today"))
    days = by_day.filter(F.col("record_id").isNotNull()).groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct("day", "valid_until"))).alias("days"))

    def turns(row, i):
        """What an arrival decides at once, and the expiry that it leaves for later."""
        until, following = row["valid_until"], F.get("days", i + 1)["day"]
        holds = F.coalesce(until >= row["day"], F.lit(True))
        later = holds & until.isNotNull() & F.coalesce(F.date_add(until, 1) < following, F.lit(True))
        entry = lambda day, active: F.struct(day.alias("day"), active.alias("active"))
        now = entry(row["day"], holds)
        return F.when(later, F.array(now, entry(F.date_add(until, 1), F.lit(False)))).otherwise(F.array(now))

    stages = days.select("record_id", F.flatten(F.transform("days", turns)).alias("stages"))
    changed = F.filter("stages", lambda s, i: s["active"] != F.coalesce(F.get("stages", i - 1)["active"], F.lit(True)))
    notices = stages.select("record_id", F.explode(changed).alias("notice")).select("record_id", "notice.day", "notice.active")
    return notices.join(F.broadcast(today), F.col("day") <= F.col("today")).drop("today")
