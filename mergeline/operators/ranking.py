"""Top-1 and row numbering within groups, safe under skewed group keys.

Two primitives carry every "latest", "first" and "rank" rule of the registry:

* :func:`first_per_group` keeps the first row of each group under a total
  order. It is an aggregation (``min`` over a struct whose leading fields are
  the sort keys), so Spark combines map-side before the shuffle and a group
  holding a third of all rows costs one row per map task on the wire.

* :func:`number_rows` numbers the rows of each group 1..n in order. Ordinary
  groups use a window. Groups above ``hot_group_rows`` rows are numbered by a
  distributed prefix sum instead: identical rows are pre-aggregated, the rest
  is range-partitioned on (group, order) so one group spans many tasks, and
  each task's local numbers are shifted by the sizes of the earlier tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeline.session import ensure_checkpoint_dir

# Groups larger than this are numbered by the split path. The set of such
# groups has at most (rows / HOT_GROUP_ROWS) members, which bounds the
# broadcast that routes rows between the two paths.
HOT_GROUP_ROWS = 500_000

# Runs of identical rows longer than this are re-expanded in chunks spread
# over several tasks instead of in the one task that holds their count.
COPY_CHUNK_ROWS = 1_000_000

# Rows that one task takes where a large feed is dealt out by :func:`deal_out`.
TASK_ROWS = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """How many tasks ``rows`` need, or None if the usual ones hold them."""
    tasks = math.ceil(rows / TASK_ROWS)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def deal_out(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to ``tasks`` tasks, or as it is without a number.

    Steps that group or join by these keys then work where the rows lie, so the memory
    of a task depends on :data:`TASK_ROWS` and not on the size of the feed.
    """
    return df if tasks is None else df.repartition(tasks, *keys)


# Sort-key builders for first_per_group. Each returns ascending key parts; a
# struct of them compares in the intended order.
def asc_nulls_last(c: Column | str) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def desc_date_nulls_last(c: Column | str) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), -F.unix_date(col)]


def open_period_first(end: Column | str) -> list[Column]:
    col = F.col(end) if isinstance(end, str) else end
    return [col.isNotNull()]


def true_false_null(flag: Column | str) -> list[Column]:
    col = F.col(flag) if isinstance(flag, str) else flag
    return [F.when(col, F.lit(0)).when(~col, F.lit(1)).otherwise(F.lit(2))]


def sort_struct(parts: Sequence[Column], payload: Column | None = None) -> Column:
    """A struct that orders as ``parts`` do, optionally carrying a payload."""
    fields = [p.alias(f"_k{i}") for i, p in enumerate(parts)]
    if payload is not None:
        fields.append(payload.alias("_row"))
    return F.struct(*fields)


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys``: the first row under ``order``.

    ``order`` is a list of ascending key parts (see the builders above); the
    chosen row's ``columns`` are returned beside the keys. Null keys form one
    group, as in ``groupBy``.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    best = F.min(sort_struct(order, payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best._row").getField(c).alias(c) for c in columns]
    )


def _window_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def _split_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    partitions: int,
) -> DataFrame:
    """Row numbers for very large groups, spread over many tasks."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    # Identical rows tie under any order, so number them as one weighted row.
    weighted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = (
        weighted.repartitionByRange(partitions, *[F.col(k) for k in keys], *order)
        .withColumn("_part", F.spark_partition_id())
    )
    # Materialise once so every consumer sees the same task assignment.
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(
        "_upto",
        F.sum("_copies").over(
            Window.partitionBy(*keys, "_part").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    sizes = ranged.groupBy(*keys, "_part").agg(F.sum("_copies").alias("_size"))
    offsets = sizes.select(
        *keys,
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(*keys).orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    placed = local.join(offsets, [*keys, "_part"]).select(
        *cols,
        "_copies",
        (F.col("_offset") + F.col("_upto") - F.col("_copies") + 1).alias("_first"),
    )
    few = placed.filter(F.col("_copies") <= COPY_CHUNK_ROWS).select(
        *cols,
        F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias(rank_col),
    )
    chunk = F.lit(COPY_CHUNK_ROWS)
    many = (
        placed.filter(F.col("_copies") > COPY_CHUNK_ROWS)
        .select(
            *cols,
            "_copies",
            "_first",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk))).alias("_chunk"),
        )
        .repartition(partitions)
        .select(
            *cols,
            F.explode(
                F.sequence(
                    F.col("_first") + F.col("_chunk") * chunk,
                    F.least(
                        F.col("_first") + F.col("_copies") - 1,
                        F.col("_first") + (F.col("_chunk") + 1) * chunk - 1,
                    ),
                )
            ).alias(rank_col),
        )
    )
    return few.unionByName(many).withColumn(rank_col, F.col(rank_col).cast("bigint"))


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column.

    Rows are repeated in chunks, so no long array is ever built.
    """
    columns = [c for c in df.columns if c != times]
    chunk = F.lit(COPY_CHUNK_ROWS)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / chunk))))
    size = F.least(chunk.cast("bigint"), F.col(times) - F.col("_chunk") * chunk)
    return chunks.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy")).select(*columns)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    *,
    hot_group_rows: int | None = HOT_GROUP_ROWS,
    partitions: int | None = None,
    hot_keys: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..n within each group of non-null ``keys``.

    ``order`` holds sort expressions (``Column.desc_nulls_last()`` and the
    like). Rows that tie on every column get distinct numbers in no
    particular order, which cannot be told apart in the output.

    The hot groups are ``hot_keys`` when given (a small, already known key
    table), else those above ``hot_group_rows`` rows, counted here. With
    ``hot_group_rows=None`` and no ``hot_keys`` every group uses the window.
    ``tasks``, when given, is the number of tasks for these ordinary groups.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if hot_keys is not None:
        hot = hot_keys.select(*keys)
    elif hot_group_rows is None:
        return _window_numbers(deal_out(df, tasks, *keys), keys, order, rank_col)
    else:
        hot = hot_groups(df, keys, hot_group_rows)
        if hot is None:
            return _window_numbers(deal_out(df, tasks, *keys), keys, order, rank_col)
    hot = F.broadcast(hot)
    ordinary = _window_numbers(deal_out(df.join(hot, list(keys), "left_anti"), tasks, *keys), keys, order, rank_col)
    heavy = _split_numbers(df.join(hot, list(keys), "left_semi"), keys, order, rank_col, partitions)
    return ordinary.unionByName(heavy)


def hot_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame | None:
    """The keys of groups holding more than ``min_rows`` rows, or None.

    Counting is a partially aggregated ``groupBy``. The result has at most
    ``rows / min_rows`` entries, so it is fetched in one job and returned as
    a small local table, safe to broadcast.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > min_rows).select(*keys)
    rows = hot.collect()
    if not rows:
        return None
    return df.sparkSession.createDataFrame(rows, hot.schema)
