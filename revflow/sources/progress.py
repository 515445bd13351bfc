"""Committed-position markers and folder listing on the cluster file system.

A commit creates one empty marker file whose name holds a running number and
the committed value.  Nothing is replaced or deleted, so a reader sees either
the old or the new commit at any moment, and a crash leaves the old one.
Hadoop's FileSystem API does the work, on HDFS, object stores and local disks
alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def _markers(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, folder) if n.startswith("commit-")]


def committed(spark: SparkSession, folder: str) -> str | None:
    """The value committed last under ``folder``; None before the first commit."""
    found = _markers(spark, folder)
    return found[-1].split("-", 2)[2] if found else None


def commit(spark: SparkSession, folder: str, value: str) -> None:
    """Make ``value``, a valid file name, the committed one under ``folder``."""
    found = _markers(spark, folder)
    number = int(found[-1].split("-", 2)[1]) + 1 if found else 0
    fs, p, jvm = _fs_and_path(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, f"commit-{number:012d}-{value}"), False).close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself."""
    fs, p, _ = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s, jvm = _fs_and_path(spark, src)
    return bool(fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)))


def join_files(spark: SparkSession, head: str, parts: list[str], path: str) -> None:
    """Stream ``head`` and then the bytes of ``parts``, in order, into a new file."""
    fs, p, jvm = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(head.encode("utf-8")))
        for part in parts:
            source = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
