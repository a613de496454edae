"""File-system questions about table and landing folders.

Answers come from the Hadoop FileSystem of the session, so they hold for any
storage Spark can read (local disk, HDFS, object stores), not just this host.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible child folders of ``path``, sorted; [] when absent.

    Names starting with '_' or '.' are hidden, as in Spark's own listing.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = [
        status.getPath().getName()
        for status in fs.listStatus(p)
        if status.isDirectory()
    ]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` that are not hidden; [] when absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isFile()]
    return [n for n in names if not n.startswith(("_", "."))]


def has_visible_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` directly holds a data file (not a hidden one)."""
    return bool(file_names(spark, path))


def oldest_file_time(spark: SparkSession, path: str) -> int | None:
    """Epoch milliseconds at which the oldest data file directly in ``path`` was written; None without files."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    files = [s for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    return min((s.getModificationTime() for s in files), default=None)


def folder_state(spark: SparkSession, path: str) -> str:
    """Number, size and newest time of the data files directly in ``path``; changes when one is added."""
    fs, p = _fs_and_path(spark, path)
    files = [s for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    newest = max((s.getModificationTime() for s in files), default=0)
    return f"{len(files)}-{sum(s.getLen() for s in files)}-{newest}"


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=<value>`` child folders of ``path`` (no data read)."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in subdirectories(spark, path) if name.startswith(prefix)]


def add_folders(spark: SparkSession, parent: str, column: str, name: Callable[[str], str], write: Callable[[str], None]) -> set[str]:
    """Put each ``column=<value>`` folder that ``write`` saves at ``<parent>/<name(value)>``; returns the names.

    ``write`` is given a hidden new folder, so that readers see each finished folder as a
    whole.  Nothing may be at its place yet."""
    new = f"{parent}/_new-{uuid.uuid4().hex}"
    write(new)
    fs, new_path = _fs_and_path(spark, new)
    moves = {name(value): f"{new}/{column}={value}" for value in partition_values(spark, new, column)}
    for place, source in moves.items():
        if not fs.rename(_fs_and_path(spark, source)[1], _fs_and_path(spark, f"{parent}/{place}")[1]):
            raise OSError(f"cannot move {source} to {parent}/{place}")
    fs.delete(new_path, True)
    return set(moves)
