"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible storage."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"
# Some clusters disable the commit marker, so pass this write option when downstream readers rely on it.
WRITE_COMMIT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exceeds_entry_limit(spark: SparkSession, folder: str, limit: int) -> bool:
    """Check whether `folder` is a directory tree with more than `limit` non-hidden entries, stopping early if so."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    pending_dirs = [hadoop_path] if fs.isDirectory(hadoop_path) else []
    entry_count = 0
    while pending_dirs and entry_count <= limit:
        entries = fs.listStatusIterator(pending_dirs.pop())
        while entry_count <= limit and entries.hasNext():
            entry = entries.next()
            path = entry.getPath()
            if not path.getName().startswith(("_", ".")):
                entry_count += 1
                if entry.isDirectory():
                    pending_dirs.append(path)
    return entry_count > limit


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
