"""Folder operations through Hadoop's FileSystem API, so they work on any
storage Spark can write to (local, HDFS, object stores with rename support)."""

from __future__ import annotations

from pyspark.sql import SparkSession


# Folders that this run has put in place.
_MADE_HERE: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def _set_aside(target: str, token: str) -> str:
    """Where an earlier ``target`` is kept; readers skip names with an underscore."""
    parent, _, name = target.rpartition("/")
    return f"{parent}/_{name}.replaced-{token}"


def swap_into_place(spark: SparkSession, staging: str, target: str, token: str) -> None:
    """Move a completely written ``staging`` folder to ``target``.

    An existing ``target`` is renamed aside first. It is kept there, unless this run
    made it. Readers of ``target`` see the old content, briefly nothing, or the new
    content, never a mix.
    """
    earlier = _set_aside(target, token) if path_exists(spark, target) else None
    if earlier:
        rename(spark, target, earlier)
    rename(spark, staging, target)
    if earlier and target in _MADE_HERE:
        fs, path = _fs(spark, earlier)
        fs.delete(path, True)
    _MADE_HERE.add(target)


def restore_interrupted(spark: SparkSession, target: str) -> None:
    """Bring back the latest earlier ``target`` if a run stopped between its renames."""
    if path_exists(spark, target):
        return
    fs, parent = _fs(spark, target.rpartition("/")[0] or "/")
    if not fs.exists(parent):
        return
    prefix = _set_aside(target, "").rpartition("/")[2]
    kept = [s for s in fs.listStatus(parent) if s.getPath().getName().startswith(prefix)]
    if kept:
        rename(spark, max(kept, key=lambda s: s.getModificationTime()).getPath().toString(), target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
