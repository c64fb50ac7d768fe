"""A staging copy of bronze data, private to this process, for running a purge end to end."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics import files
from athlytics.functions.json_text import to_single_line
from athlytics.operators.skew import Salting, min_slice_rows, shuffle_partitions
from athlytics.scratch import materialize, scratch_path
from athlytics.sources.bronze import (
    preserve_leading_bom,
    list_files,
    read_all_lines_with_metadata,
)
from athlytics.sources.crowded_folder import resolve_arrow_filesystem

FILES_PER_SUBFOLDER = 1_000


class BronzeStagingWriter:
    """Writes a DataFrame of lines to a new scratch directory, one file per `file_name`.

    Input file names are never used as paths. Each staged file is named with a label built from its landing time
    and a hash of its original name. Files are hash-partitioned into numbered subdirectories so tasks can write
    and list them in parallel. The subdirectory count scales with both line count and file count, so a few large
    files do not end up in a single task.
    """

    def __init__(self, lines: DataFrame) -> None:
        self.spark = lines.sparkSession
        self._folder = files.qualify_path(
            self.spark, scratch_path(self.spark, "bronze")
        )
        label = F.concat_ws(
            "-", F.hex(F.max("landed_at").cast("string")), F.sha2("file_name", 256)
        )
        self._labels = materialize(
            lines.groupBy("file_name").agg(label.alias("label")), "labels"
        )
        labelled_df = Salting.of(lines, ["file_name"]).join(
            lines, self._labels, spread_by="line_no"
        )
        dirs_by_files = self._labels.count() / FILES_PER_SUBFOLDER
        dirs_by_lines = lines.count() / min_slice_rows(self.spark)
        num_dirs = math.ceil(max(1, dirs_by_files, dirs_by_lines))
        self._tasks = min(num_dirs, shuffle_partitions(self.spark))
        bucketed_df = labelled_df.select(
            F.pmod(F.xxhash64("label"), num_dirs).alias("subfolder"),
            "label",
            "line_no",
            "line",
        )
        # Partition by ID, since hash partitioning on so few distinct values would skew the tasks.
        partitioned_df = bucketed_df.repartitionById(
            self._tasks, F.col("subfolder").cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("subfolder", "label", "line_no")
        text = F.concat(
            preserve_leading_bom(to_single_line(F.col("line"))), F.lit("\n")
        ).cast("binary")
        self._write(
            sorted_df.select(
                F.concat_ws("/", "subfolder", "label").alias("path"), text.alias("text")
            )
        )

    def read(self) -> DataFrame:
        """Read the staged files with `read_all_lines_with_metadata`, restoring the original `landed_at` values."""
        landed_at = (
            F.unhex(F.substring_index(_file_label(), "-", 1))
            .cast("string")
            .cast("timestamp_ntz")
        )
        return read_all_lines_with_metadata(self.spark, self._folder).withColumn(
            "landed_at", landed_at
        )

    def delete(self, files_to_delete: DataFrame) -> int:
        """Delete the given files on the executors and return their count. Files outside this copy are ignored."""
        folder = self._folder

        def delete_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_arrow_filesystem(folder)
            for batch in batches:
                for path in batch["path"].to_pylist():
                    # A previous task attempt may have already deleted the file.
                    with suppress(FileNotFoundError):
                        fs.delete_file(f"{root}/{path}")
                yield batch

        matched_files = list_files(self.spark, self._folder).join(
            files_to_delete, "file_name", "left_semi"
        )
        paths = materialize(
            matched_files.select(F.substring_index("file_name", "/", -2).alias("path")),
            "deletions",
        )
        partitioned_df = paths.repartition(
            self._tasks, F.substring_index("path", "/", 1)
        ).sortWithinPartitions("path")
        return partitioned_df.mapInArrow(delete_files, "path string").count()

    def with_original_names(self, rows: DataFrame) -> DataFrame:
        """Replace each staged `file_name` in `rows` with the original file name."""
        return (
            rows.withColumn("label", _file_label())
            .drop("file_name")
            .join(self._labels, "label")
            .select(*rows.columns)
        )

    def _write(self, text_df: DataFrame) -> None:
        """Write one file for each run of consecutive rows with the same `path`.

        Spark's built-in writer would need a directory per file, and the driver would commit them sequentially.
        """
        folder = self._folder

        def concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
            runs = pc.run_end_encode(batch["path"])
            grouped = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["text"]
            )
            concatenated = pc.binary_join(grouped, pa.scalar(b"", batch["text"].type))
            return zip(runs.values.to_pylist(), concatenated.to_pylist())

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_arrow_filesystem(folder)
            chunks = chain.from_iterable(map(concat_by_path, batches))
            for subfolder, subfolder_chunks in groupby(
                chunks, lambda chunk: chunk[0].partition("/")[0]
            ):
                fs.create_dir(f"{root}/{subfolder}")
                # Write to a temp file and rename it, so failed or duplicate attempts cannot leave a truncated file.
                temp_path = f"{root}/{subfolder}/.{uuid.uuid4().hex}"
                for path, file_chunks in groupby(subfolder_chunks, itemgetter(0)):
                    with fs.open_output_stream(temp_path) as file:
                        file.writelines(map(itemgetter(1), file_chunks))
                    fs.move(temp_path, f"{root}/{path}")
                yield pa.record_batch({"subfolder": [subfolder]})

        files.make_folder(self.spark, folder)
        text_df.mapInArrow(write_files, "subfolder string").write.format("noop").mode(
            "append"
        ).save()


def _file_label() -> Column:
    return F.substring_index("file_name", "/", -1)
