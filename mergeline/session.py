"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for. AQE re-plans joins at run time: it turns a
# sort-merge join into a broadcast only when the measured side is below the
# broadcast threshold, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended options on the session (an explicit opt-in)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the session names it. Only a local-mode
    session without one gets a fresh private temporary folder, set on the
    session so later calls agree; a cluster session must name a shared folder.
    """
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="mergeline-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    folder = shared_work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"


#: Intermediate tables written in the current :func:`passing_tables` block, oldest first.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """For jobs of several steps that each end in a written table.

    Yields a function to call after a step: it removes all intermediate tables that
    were written in this block, except the last one. Call it only when nothing but
    the last table is read any more.
    """
    written: list[str] = []

    def keep_last() -> None:
        while len(written) > 1:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    token = _WRITTEN.set(written)
    try:
        yield keep_last
    finally:
        _WRITTEN.reset(token)


def write_and_reread(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back;
    ``options`` go to the writer.

    This cuts the lineage: a lost executor rereads files instead of repeating
    the steps before them, and the planner knows the table's real size.
    """
    path = fresh_work_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
