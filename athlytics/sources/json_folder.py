"""Directories of JSON records that support idempotent appends."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from athlytics import files
from athlytics.functions.json_text import KEEP_NULLS_OPTIONS
from athlytics.operators.dedup import subtract_all
from athlytics.sources.dated_table import distinct_dates, date_partition_filter
from athlytics.sources.tables import read_or_empty


@dataclass(frozen=True)
class JsonTable:
    """A newline-delimited JSON table with the given `schema`. Preserves nulls, NaN and duplicate records."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        return files.exists(self.spark, self._live_path())

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self._live_path(), self.schema, "json")

    def top_up(self, records: DataFrame) -> None:
        """Append missing records until each occurs at least as often in the table as in `records`.

        Duplicates in the input are preserved, but reruns add no extra copies, even after a crash or when the
        input has grown.
        """
        self.lacking(records).write.mode("append").text(self._live_path())

    def lacking(self, records: DataFrame) -> DataFrame:
        """Return `records` minus the stored records (multiset difference), as JSON strings in `value`."""
        lines = self._as_lines(records)
        path = self._live_path()
        return (
            subtract_all(lines, self.spark.read.text(path)) if self.exists() else lines
        )

    def add_load(self, load_id: str, records: DataFrame) -> None:
        """Append `records` exactly once per `load_id`, without reading existing data.

        Records are first written to a hidden staging directory, whose commit marker records the load as written.
        """
        path = self._live_path()
        staging_path = f"{path}/_loads/{load_id}"
        if not files.exists(self.spark, f"{staging_path}/{files.COMMIT_MARKER}"):
            self._write_aside(records, staging_path)
        for file in files.glob(self.spark, f"{staging_path}/part-*"):
            files.move(self.spark, file, f"{path}/{file.rpartition('/')[2]}")

    def replace(self, records: DataFrame) -> None:
        """Replace the table with `records` once they are fully staged. Old data is archived in `<path>.replaced`."""
        path = self._live_path()
        self._write_aside(records, f"{path}.next")
        if files.exists(self.spark, path):
            files.make_folder(self.spark, f"{path}.replaced")
            files.move(
                self.spark, path, f"{path}.replaced/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )
        self._live_path()

    def _live_path(self) -> str:
        """Return the table path, first promoting a committed replacement if the table directory is missing."""
        staging_path = f"{self.path}.next"
        if not files.exists(self.spark, self.path) and files.exists(
            self.spark, f"{staging_path}/{files.COMMIT_MARKER}"
        ):
            files.move(self.spark, staging_path, self.path)
        return self.path

    def _write_aside(self, records: DataFrame, staging_path: str) -> None:
        self._as_lines(records).write.options(**files.WRITE_COMMIT_MARKER).mode(
            "overwrite"
        ).text(staging_path)

    def _as_lines(self, records: DataFrame, *extra_cols: Column) -> DataFrame:
        record = F.struct(*StructType.fromDDL(self.schema).names)
        options = {
            **KEEP_NULLS_OPTIONS,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }
        return records.select(F.to_json(record, options).alias("value"), *extra_cols)


class PartitionedJsonTable(JsonTable):
    """A JSON table partitioned by the date of `landed_at`. `top_up` scans only the partitions in its input."""

    def read(self) -> DataFrame:
        return super().read().drop("landed_date")

    def top_up(self, records: DataFrame) -> None:
        lines = self._as_lines(
            records, F.col("landed_at").cast("date").alias("landed_date")
        )
        existing_df = read_or_empty(self.spark, self.path, lines.schema.toDDL(), "text")
        pruned_df = existing_df.filter(
            date_partition_filter(distinct_dates(lines, "landed_date"), "landed_date")
        )
        subtract_all(lines, pruned_df).write.partitionBy("landed_date").mode(
            "append"
        ).text(self.path)
