"""Distributed listing and reading for directories with many small text files.

Spark's built-in readers track every file on the driver and launch a task for every few dozen files.
"""

from __future__ import annotations

import math
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from io import BufferedReader
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics import files
from athlytics.operators.skew import shuffle_partitions
from athlytics.scratch import materialize
from athlytics.sources.tables import local_table

MAX_DRIVER_ENTRIES = 1_000
TASK_BYTES = 64 * 2**20
SPLIT_BYTES = 16 * 2**20
OPEN_COST_BYTES = 4 * 2**10
BLOCK_BYTES = 64 * 2**10
BLOCKS_PER_BATCH = 256
ENTRIES_PER_BATCH = 10_000

ENTRY_SCHEMA = (
    "file_name string, path string, is_folder boolean, size bigint, modified_ms bigint"
)
BLOCK_SCHEMA = (
    "file_name string, modified_ms bigint, offset bigint, lines array<binary>"
)
# These mirror Spark's readers: which files they skip or decompress, and which file name characters they escape.
HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)\z"
)
URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SmallFilesReader:
    """Reads a directory of small files. `listing` has the same files and `file_name` values as Spark's readers."""

    path: str
    listing: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> SmallFilesReader | None:
        """Create a reader by listing `folder` breadth-first.

        Return None if `folder` has few entries, is a glob pattern, or is not accessible through Arrow.
        """
        if not files.exceeds_entry_limit(spark, folder, MAX_DRIVER_ENTRIES):
            return None
        folder = files.qualify_path(spark, folder)
        try:
            fs, root = resolve_arrow_filesystem(folder)
            if fs.get_file_info(root).type != FileType.Directory:
                return None
        except (OSError, pa.ArrowException):
            return None
        levels = []
        parents = local_table(
            spark, "file_name string, path string", [(_escape_name(folder), root)]
        )
        while num_parents := parents.count():
            partitioned_df = parents.repartition(
                min(num_parents, shuffle_partitions(spark))
            )
            levels.append(
                materialize(
                    partitioned_df.mapInArrow(
                        partial(_list_folders, folder), ENTRY_SCHEMA
                    ),
                    "entries",
                )
            )
            parents = levels[-1].filter("is_folder").select("file_name", "path")
        return cls(
            folder,
            reduce(DataFrame.union, levels).filter(
                ~F.col("is_folder") & (F.col("size") > 0)
            ),
        )

    def is_plain_text(self) -> bool:
        return self.listing.filter(
            F.col("file_name").rlike(COMPRESSED_FILE_PATTERN)
        ).isEmpty()

    def lines(self) -> DataFrame:
        """Read each `line` with its `file_name`, `line_no` (increasing within each file) and `modified_at`.

        Small files are combined into one task, and large files are split across tasks.
        """
        cost_bytes = self.listing.agg(
            F.zeroifnull(F.sum(F.col("size") + OPEN_COST_BYTES))
        ).first()[0]
        num_tasks = max(
            self.listing.sparkSession.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / TASK_BYTES),
        )
        starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(SPLIT_BYTES)))
        end = F.least("size", F.col("start") + SPLIT_BYTES).alias("end")
        splits = self.listing.withColumn("start", starts).select(
            "file_name", "modified_ms", "path", "start", end
        )
        partitioned_df = splits.repartition(num_tasks).sortWithinPartitions(
            "path", "start"
        )
        blocks = partitioned_df.mapInArrow(
            partial(_read_splits, self.path), BLOCK_SCHEMA
        )
        return blocks.select(
            "file_name",
            "modified_ms",
            "offset",
            F.posexplode("lines").alias("place", "line"),
        ).select(
            "file_name",
            (F.col("offset") + F.col("place")).alias("line_no"),
            F.timestamp_millis("modified_ms").alias("modified_at"),
            F.col("line").cast("string"),
        )


def resolve_arrow_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(quote(qualified_path, safe="/:@"))


def _escape_name(name: str) -> str:
    return URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), name)


def _list_folders(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_arrow_filesystem(folder)
    entries = (
        {
            "file_name": f"{parent['file_name']}/{_escape_name(entry.base_name)}",
            "path": entry.path,
            "is_folder": entry.type == FileType.Directory,
            "size": entry.size or 0,
            "modified_ms": (entry.mtime_ns or 0) // 10**6,
        }
        for batch in batches
        for parent in batch.to_pylist()
        for entry in fs.get_file_info(FileSelector(parent["path"]))
        if not HIDDEN_FILE_PATTERN.fullmatch(entry.base_name)
    )
    return map(pa.RecordBatch.from_pylist, batched(entries, ENTRIES_PER_BATCH))


def _read_splits(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_arrow_filesystem(folder)
    blocks = (
        {
            "file_name": split["file_name"],
            "modified_ms": split["modified_ms"],
            "offset": offset,
            "lines": lines,
        }
        for batch in batches
        for split in batch.to_pylist()
        for offset, lines in _read_blocks(
            fs, split["path"], split["start"], split["end"]
        )
        if lines
    )
    return map(pa.RecordBatch.from_pylist, batched(blocks, BLOCKS_PER_BATCH))


def _read_blocks(
    fs: FileSystem, path: str, start: int, end: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield `(offset, lines)` blocks of the complete lines that begin in the byte range `[start, end)`."""
    with BufferedReader(fs.open_input_file(path)) as file:
        offset = 0
        if start:
            offset = file.seek(start - 1) + len(file.readline())
        while offset < end:
            block = file.read(min(BLOCK_BYTES, end - offset) - 1) + file.readline()
            if not block:
                raise OSError(f"{path} has shrunk since it was listed")
            yield offset, (
                block if offset else block.removeprefix(BOM_UTF8)
            ).splitlines()
            offset += len(block)
