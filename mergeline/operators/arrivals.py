"""Days on which a feed brought nothing or far less than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Equal weekdays that a day is compared with; odd, so that their median is one of them.
WEEKS = 13


def landing_gaps(arrivals: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Days with fewer rows than ``min_share`` of the median of the same weekday in the 13
    weeks before: ``gap`` is ``missing`` without any row, else ``thin``.

    ``arrivals`` has ``source`` and ``received_at``. A feed is watched from its first
    day to the last day on which any feed brought rows; its first 13 weeks only teach.
    """
    counts = arrivals.filter(F.col("received_at").isNotNull()).groupBy("source", F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    # From here on there is one row per feed and calendar day.
    today = counts.agg(F.max("day").alias("today"))
    calendar = counts.groupBy("source").agg(F.min("day").alias("first")).join(F.broadcast(today)).select(
        "source", F.explode(F.sequence("first", "today")).alias("day")
    )
    days = calendar.join(counts, ["source", "day"], "left").fillna(0, ["n_rows"])
    weeks = Window.partitionBy("source", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    before = F.sort_array(F.collect_list("n_rows").over(weeks))
    judged = days.withColumn("before", before).filter(F.size("before") == WEEKS).withColumn("usual", F.col("before")[WEEKS // 2])
    gap = F.when(F.col("n_rows") == 0, "missing").otherwise("thin")
    return judged.filter(F.col("n_rows") < min_share * F.col("usual")).select("source", "day", gap.alias("gap"), "n_rows", "usual")
