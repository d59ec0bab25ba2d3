"""File operations on whatever storage a path names, through Spark's own file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The path's file system and its path object."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _at(spark, path)
    return fs.exists(place)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order of name."""
    fs, place = _at(spark, pattern)
    return sorted(found.getPath().toString() for found in fs.globStatus(place) or [])


def move(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder; the parent folders of ``new`` are made."""
    fs, place = _at(spark, old)
    _, target = _at(spark, new)
    fs.mkdirs(target.getParent())
    if not fs.rename(place, target):
        raise OSError(f"could not rename {old} to {new}")


def move_dated(spark: SparkSession, files: list[tuple[str, str, int]]) -> None:
    """Rename files of one file system, each given as old path, new path and new modification time.

    The file system is looked up once, which takes far longer than to rename a file.
    """
    if not files:
        return
    fs, _ = _at(spark, files[0][1])
    path = spark._jvm.org.apache.hadoop.fs.Path
    for folder in {new.rpartition("/")[0] for _, new, _ in files}:
        fs.mkdirs(path(folder))
    for old, new, milliseconds in files:
        target = path(new)
        if not fs.rename(path(old), target):
            raise OSError(f"could not rename {old} to {new}")
        fs.setTimes(target, milliseconds, -1)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a file or folder when the application ends; only for those that it made itself."""
    fs, place = _at(spark, path)
    fs.deleteOnExit(place)


def restore_table(spark: SparkSession, path: str) -> None:
    """Bring back a table whose replacement broke off after it had been put aside."""
    path = path.rstrip("/")
    aside = matching(spark, f"{path}.replaced-*")
    if aside and not exists(spark, path):
        move(spark, aside[-1], path)


def replace_table(spark: SparkSession, df, path: str) -> None:
    """Write ``df`` beside the table at ``path`` and put it in the table's place.

    A failure while writing leaves the old table as it is; one between the two renames is
    mended by ``restore_table``.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex
    df.write.parquet(f"{path}.new-{run}")
    if exists(spark, path):
        move(spark, path, f"{path}.replaced-{run}")
    move(spark, f"{path}.new-{run}", path)
    fs, aside = _at(spark, f"{path}.replaced-{run}")
    fs.delete(aside, True)
