"""Comma-separated extracts, as the hospital systems deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multi_line: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a UTF-8 comma-separated file with a header into declared columns.

    Every column is a nullable string; nothing is inferred. Values may hold
    commas, quotes (doubled inside quotes) and line breaks. Empty cells and
    empty quoted strings both read as null.

    ``multi_line`` honours line breaks inside quoted cells. It makes each file
    one task, so large extracts should be delivered as many files (or with
    ``multi_line=False`` when no cell spans lines) to keep the scan parallel.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
