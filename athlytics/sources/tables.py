"""Data lake input tables, each stored at `<folder>/<name>.parquet` as a Parquet file or directory."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from athlytics import files
from athlytics.operators.skew import shuffle_partitions
from athlytics.schema import TABLE_SCHEMAS

BATCH_BYTES_PER_PARTITION = 2**30
# By default the file source ignores files over a week older than the newest one, which would skip backfilled files.
MAX_FILE_AGE = "365000d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table as a file stream, starting from its first file."""
    # The file source rejects a path to a single file but accepts a glob pattern that matches one.
    return stream_files(spark, table_path(folder, f"{{{name}}}"), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession, folder: str, schema: str, whole_backlog: bool = False
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return file_stream_reader(spark, whole_backlog).schema(schema).parquet(folder)


def file_stream_reader(
    spark: SparkSession, whole_backlog: bool = False
) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of age.

    A backlog is split into micro-batches sized by the shuffle partition count, with no row ordering guarantee.
    With `whole_backlog`, all pending files are processed in a single micro-batch instead.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    batch_bytes = BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
    return reader if whole_backlog else reader.option("maxBytesPerTrigger", batch_bytes)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_telemetry")


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_telemetry")


def read_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "athletes")


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `path`, or return an empty DataFrame if it does not exist, such as before a job's first run."""
    return (
        spark.read.load(path, file_format, schema)
        if files.exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def local_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
