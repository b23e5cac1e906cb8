"""Newline-delimited JSON output, published atomically.

Documents are written in parallel (one part file per task) into a staging
folder beside the destination. Only when that write has committed is the
staging folder swapped into place with two directory renames, so a reader of
the destination sees the previous complete output, or briefly nothing, but
never a partial or mixed set of files. The earlier output stays beside it under
a name that readers skip. A run that stops part-way leaves only a staging folder
that no reader looks at; running again publishes a complete set.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeline.sources.files import restore_interrupted, swap_into_place


def publish_lines(
    df: DataFrame,
    output: str,
    column: str | Column = "patient_fhir",
    *,
    num_files: int | None = None,
    check: Callable[[DataFrame], None] | None = None,
    compression: str | None = None,
) -> str:
    """Write one string column as text lines and publish it at ``output``.

    Earlier content of ``output`` is replaced as a whole. ``num_files`` asks
    for a fixed number of part files (a shuffle-free ``coalesce``); by default
    every task writes its own file, which keeps the write parallel. ``check`` gets
    the written lines before they are published; if it raises an error, the earlier
    output stays in place. ``compression`` names a codec for the files, such as
    ``gzip``; :func:`read_lines` reads them like plain ones.
    """
    spark = df.sparkSession
    output = output.rstrip("/")
    restore_interrupted(spark, output)
    token = uuid.uuid4().hex
    staging = f"{output}.staging-{token}"
    lines = df.select((F.col(column) if isinstance(column, str) else column).alias("value"))
    lines = lines.filter(F.col("value").isNotNull())
    if num_files is not None:
        lines = lines.coalesce(num_files)
    lines.write.mode("errorifexists").text(staging, compression=compression)
    if check is not None:
        check(read_lines(spark, staging))
    swap_into_place(spark, staging, output, token)
    return output


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files back as one ``value`` row per line."""
    return spark.read.text(path)
