"""Compaction of the small files left by ingestion into a few large files per landing date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from athlytics.operators.skew import shuffle_partitions
from athlytics.scratch import materialize
from athlytics.sources.bronze import preserve_leading_bom, is_blank
from athlytics.sources.tables import empty_table

TARGET_FILE_BYTES = 512 * 2**20
MIN_TASK_BYTES = 16 * 2**20


class CompactionError(RuntimeError):
    """Raised when the content of the compacted files does not match the source."""


def compact_lines(
    lines: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write all non-blank lines to `<path>/landed_date=<date>`, verify them, and return the manifest.

    Only the date partitions present in `lines` are overwritten, each in full, so reruns are idempotent.
    """
    non_blank = lines.filter(~is_blank(F.col("line"))).withColumn(
        "landed_date", F.col("landed_at").cast("date")
    )
    source_stats = non_blank.groupBy("landed_date").agg(
        F.count_distinct("file_name").alias("source_files"), _content_fingerprint()
    )
    source_stats = materialize(source_stats, "compaction-source")
    daily_stats = source_stats.select(
        "landed_date", "source_files", "content.line_bytes"
    ).collect()
    _write_files(non_blank, daily_stats, path, file_bytes)

    output_lines = _read_files(lines.sparkSession, daily_stats, path)
    output_stats = output_lines.groupBy("landed_date").agg(
        _content_fingerprint().alias("written"),
        F.count_distinct(F.unhex(F.sha2("line", 256))).alias("distinct_lines"),
        F.count_distinct(F.xxhash64("file_path")).alias("output_files"),
    )
    manifest = materialize(
        source_stats.join(output_stats, "landed_date", "left"), "compaction-manifest"
    )
    if mismatch := manifest.filter(
        ~F.col("content").eqNullSafe(F.col("written"))
    ).first():
        raise CompactionError(
            f"{mismatch.landed_date}: expected {mismatch.content}, found {mismatch.written}"
        )
    return manifest.select(
        "landed_date",
        "source_files",
        "written.line_count",
        "distinct_lines",
        "written.line_bytes",
        "output_files",
    )


def _content_fingerprint() -> Column:
    """Aggregate lines into an order-independent fingerprint: line count, total bytes and checksum."""
    return F.struct(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line")).alias("line_bytes"),
        F.bit_xor(F.xxhash64("line")).alias("checksum"),
    ).alias("content")


def _read_files(spark: SparkSession, daily_stats: list[Row], path: str) -> DataFrame:
    if not daily_stats:
        return empty_table(spark, "line string, landed_date date, file_path string")
    partition_paths = [f"{path}/landed_date={day.landed_date}" for day in daily_stats]
    reader = spark.read.schema("line string, landed_date date").option("basePath", path)
    return (
        reader.text(partition_paths, lineSep="\n")
        .select("*", "_metadata.file_path")
        .filter(F.col("line") != "")
    )


def _write_files(
    lines: DataFrame, daily_stats: list[Row], path: str, file_bytes: int
) -> None:
    """Write each date's lines evenly across as many files as its size requires, capped at its source file count."""
    bytes_per_partition = sum(
        day.line_bytes for day in daily_stats
    ) / shuffle_partitions(lines.sparkSession)
    file_bytes = min(file_bytes, max(MIN_TASK_BYTES, bytes_per_partition))
    map_entries, total_files = [], 0
    for day in daily_stats:
        num_files = min(day.source_files, math.ceil(day.line_bytes / file_bytes))
        map_entries += [
            F.lit(day.landed_date),
            F.array(F.lit(total_files), F.lit(num_files)),
        ]
        total_files += num_files
    if map_entries:
        id_range = F.create_map(*map_entries)[F.col("landed_date")]
        lines = lines.repartitionById(
            total_files,
            id_range[0] + F.pmod(F.hash("file_name", "line_no"), id_range[1]),
        )
    sorted_lines = lines.sortWithinPartitions("landed_date", "file_name", "line_no")
    writer = sorted_lines.select(
        preserve_leading_bom(F.col("line")), "landed_date"
    ).write.partitionBy("landed_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(path)
