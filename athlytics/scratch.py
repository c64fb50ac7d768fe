"""Intermediate results that must outlive an executor, kept under the cluster's `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from athlytics import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PROCESS_FOLDER = f"athlytics-{uuid.uuid4().hex}"

_created_folders: set[str] = set()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory, accessible to all executors."""
    folder = f"{_shared_folder(spark)}/{PROCESS_FOLDER}"
    _created_folders.add(folder)
    return f"{folder}/{label}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process. DataFrames backed by them become unusable."""
    while _created_folders:
        fs, folder = files.resolve_hadoop_path(spark, _created_folders.pop())
        fs.delete(folder, True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="athlytics-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage, survives executor loss, and gives downstream steps accurate size statistics
    and column pruning.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. Call only after their last use."""
    for table in tables:
        fs, folder = files.resolve_hadoop_path(
            table.sparkSession, _materialized_paths.pop(table)
        )
        fs.delete(folder, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
