"""Identify expired bronze files that are safe to delete once persisted to silver and the dead-letter store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.rules import is_invalid_reading, is_missing_required_field
from athlytics.functions.times import timestamp_literal
from athlytics.operators.dedup import filter_new_keys
from athlytics.operators.skew import Salting
from athlytics.plans.bronze.lines import validate_lines
from athlytics.plans.silver.cleaning import deduplicate_by_content
from athlytics.plans.silver.dead_letters import RAW_DEAD_LETTER_SCHEMA, DeadLetterStore
from athlytics.plans.silver.table import SilverTable
from athlytics.scratch import materialize
from athlytics.sources.bronze import is_blank
from athlytics.sources.tables import read_or_empty

LOG_ENTRY_SCHEMA = "file_name string, last_landed_at timestamp_ntz, line_count bigint, silver_events bigint, dead_letters bigint"
FILE_VERSION_KEY = ["file_name", "last_landed_at", "line_count"]


class RetentionError(RuntimeError):
    """Raised when a record from an expired file is missing from silver or the dead-letter store."""


class BronzeRetention:
    """Releases bronze files for deletion and logs them in `log_folder`. The owner of the files must delete them.

    A file is logged only after its records have been read back from both stores. All earlier steps are
    idempotent, so the next call completes an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver_folder: str,
        dead_letter_folder: str,
        log_folder: str,
    ) -> None:
        self.spark, self.log_folder = spark, log_folder
        self.silver = SilverTable(spark, silver_folder)
        self.dead_letters = DeadLetterStore(
            spark, dead_letter_folder, RAW_DEAD_LETTER_SCHEMA
        )

    def release(
        self, lines: DataFrame, roster: DataFrame, cutoff: datetime
    ) -> DataFrame:
        """Release the files that landed before `cutoff`. `lines` is the output of `read_all_lines_with_metadata`.

        Returns a row with a `released` flag for each file in the folder or the log. `silver_events` and `dead_letters`
        are set only for released files. A file that was rewritten after its release is re-evaluated.
        """
        is_expired = F.col("landed_at") < timestamp_literal(cutoff)
        is_non_blank = ~is_blank(F.col("line"))
        lines = lines.withColumns(
            {"is_filled": is_non_blank, "line": F.when(is_expired, F.col("line"))}
        )
        lines = materialize(lines, "lines")
        version_aggs = F.max("landed_at").alias("last_landed_at"), F.count_if(
            "is_filled"
        ).alias("line_count")
        current_files = materialize(
            lines.groupBy("file_name").agg(*version_aggs), "files"
        )
        expired_files = current_files.filter(
            F.col("last_landed_at") < timestamp_literal(cutoff)
        )
        pending_files = materialize(
            expired_files.join(self._log(), FILE_VERSION_KEY, "left_anti"), "due"
        )
        if not pending_files.isEmpty():
            pending_lines = Salting.of(lines, ["file_name"]).join(
                lines, pending_files, spread_by="line_no", how="left_semi"
            )
            records = materialize(validate_lines(pending_lines), "records")
            self._secure(records, roster)
            pending_files.join(
                _count_records_by_file(records), "file_name", "left"
            ).fillna(0).write.parquet(self.log_folder, mode="append")

        log = self._log()
        all_files = current_files.join(log, FILE_VERSION_KEY, "left").unionByName(
            log.join(current_files, "file_name", "left_anti")
        )
        return all_files.withColumn("released", F.isnotnull("silver_events"))

    def _secure(self, records: DataFrame, roster: DataFrame) -> None:
        events = materialize(deduplicate_by_content(records), "events")
        invalid_records = records.filter(is_invalid_reading())
        self.silver.outlive_bronze()
        self.silver.upsert(events, roster)
        self.dead_letters.take_over(invalid_records)
        if missing_row := filter_new_keys(
            events, self.silver.known(events), "event_uuid"
        ).first():
            raise RetentionError(f"silver lacks the event {missing_row.event_uuid}")
        if missing_row := self.dead_letters.all.lacking(invalid_records).first():
            raise RetentionError(f"the dead letters lack {missing_row.value}")

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_folder, LOG_ENTRY_SCHEMA)


def _count_records_by_file(records: DataFrame) -> DataFrame:
    return records.groupBy("file_name").agg(
        F.count_distinct(
            F.when(~is_missing_required_field(), F.col("event_uuid"))
        ).alias("silver_events"),
        F.count_if(is_invalid_reading()).alias("dead_letters"),
    )
