"""Incremental ingestion of new bronze files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.plans.bronze.lines import LANDED_RECORD_SCHEMA, validate_lines
from athlytics.sources.batch_log import BatchTable
from athlytics.streaming.job import StreamJob


class BronzeFileIngestion(StreamJob):
    """Parses a stream of bronze lines into `records`, processing each file exactly once.

    The checkpoint tracks files by name, so it does not matter when a file was written or became visible.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = BatchTable(
            spark, f"{folder}/records", f"{LANDED_RECORD_SCHEMA}, file_name string"
        )
        self.newest = BatchTable(spark, f"{folder}/newest", "landed_at timestamp_ntz")

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_lines(stream)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.records.write_once(batch_no, batch)
        self.newest.write_once(
            batch_no,
            self.records.read([batch_no]).agg(F.max("landed_at").alias("landed_at")),
        )

    def read(self) -> DataFrame:
        """Return all records, each with the `batch_no` in which it was ingested."""
        return self.records.read_numbered()

    def read_arrivals(self, batch_filter: Column) -> DataFrame:
        """Like `read`, but only for batches whose `batch_no` and latest `landed_at` match `batch_filter`."""
        return self.records.read_numbered(
            [
                row.batch_no
                for row in self.newest.read_numbered().filter(batch_filter).collect()
            ]
        )
