"""Scheduled incremental job that produces the same silver table and dead letters as the full batch job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from athlytics import files
from athlytics.functions.times import (
    HOUR,
    interval_literal,
    floor_time,
    timestamp_literal,
)
from athlytics.operators.dedup import nulls_last_key
from athlytics.plans.silver.batch_job import SilverRun, read_roster, run_counters
from athlytics.plans.silver.cleaning import DEDUP_ORDER, accepted
from athlytics.plans.silver.dead_letters import RAW_DEAD_LETTER_SCHEMA, DeadLetterStore
from athlytics.plans.silver.table import SilverTable
from athlytics.schema import ROSTER_SCHEMA
from athlytics.sources.batch_log import BATCH_NO, BatchTable
from athlytics.sources.bronze import stream_lines_with_metadata
from athlytics.streaming.intake import BronzeFileIngestion

COUNTERS = ("ingested", "missing", "quarantined", "silver_events")
COUNTS_SCHEMA = "run_at timestamp_ntz, last_arrival bigint, " + ", ".join(
    f"{name} bigint" for name in COUNTERS
)


class HourlySilverJob:
    """Incrementally updates silver and both dead-letter tables. Job state is stored in `folder`.

    Each step persists its roster snapshot and its counts, which also record its high-water marks, before updating
    the outputs. If a step fails, the next call first retries it on the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver_folder: str,
        dead_letter_folder: str,
        folder: str,
    ) -> None:
        self.spark, self.folder = spark, folder
        self.silver = SilverTable(spark, silver_folder)
        self.dead_letters = DeadLetterStore(
            spark, dead_letter_folder, RAW_DEAD_LETTER_SCHEMA
        )
        self.rosters = BatchTable(spark, f"{folder}/rosters", ROSTER_SCHEMA)
        self.counts = BatchTable(spark, f"{folder}/counts", COUNTS_SCHEMA)

    def run_on_folders(
        self, bronze_folder: str, roster_folder: str, run_at: datetime | None = None
    ) -> SilverRun:
        """Ingest all previously unseen JSON Lines files, regardless of age, then call `run`."""
        ingestion = BronzeFileIngestion(self.spark, f"{self.folder}/intake")
        ingestion.start(
            stream_lines_with_metadata(self.spark, bronze_folder)
        ).awaitTermination()
        unprocessed = ingestion.read_arrivals(~self._covered(len(self._finished())))
        steps = self.run(unprocessed, read_roster(self.spark, roster_folder), run_at)
        totals = (
            self.counts.read(steps)
            .agg(*(F.zeroifnull(F.sum(name)) for name in COUNTERS[:3]))
            .first()
        )
        return SilverRun(self.silver.read(), *totals)

    def run(
        self, bronze: DataFrame, roster: DataFrame, run_at: datetime | None = None
    ) -> list[int]:
        """Process rows whose landing hour ended by `run_at` (all rows by default) and return the steps executed.

        If `bronze` has a `batch_no` column, a row that arrives after its hour was processed is counted in the
        first run that sees it.
        """
        defaults = {
            BATCH_NO: F.lit(0).cast("bigint"),
            "raw_text": F.lit(None).cast("string"),
        }
        bronze = bronze.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in bronze.columns
            }
        )
        first_step = step = len(self._finished())
        if self.counts.has(step):
            self._settle(
                step,
                bronze.filter(self._covered(step + 1) & ~self._covered(step)),
                run_at,
            )
            step += 1
        pending = bronze.filter(~self._covered(step))
        if run_at:
            pending = pending.filter(
                F.col("landed_at")
                < F.greatest(
                    _run_hour(run_at), timestamp_literal(self._progress(step).until)
                )
            )
        if not pending.isEmpty() or (
            step and not self._changed_athletes(step, roster).isEmpty()
        ):
            self.rosters.write(step, roster)
            self._settle(step, pending, run_at)
            step += 1
        return list(range(first_step, step))

    def run_log(self) -> DataFrame:
        """Return cumulative counters at the end of each hour. The unpartitioned window has only one row per hour."""
        hourly_counts = (
            self.counts.read(self._finished())
            .groupBy("run_at")
            .sum(*COUNTERS)
            .toDF("run_at", *COUNTERS)
        )
        return hourly_counts.select(
            "run_at",
            *(
                F.sum(name).over(Window.orderBy("run_at")).alias(name)
                for name in COUNTERS
            ),
        )

    def _settle(self, step: int, pending: DataFrame, run_at: datetime | None) -> None:
        roster = self.rosters.read([step])
        changes = self.silver.changes(_deduplicate_events(pending))
        self.counts.write_once(
            step,
            _compute_hourly_counts(
                pending, changes.new, self._progress(step).until, run_at
            ),
        )
        self.silver.rejoin(
            roster, self._changed_athletes(step, roster) if step else None
        )
        self.silver.apply(changes, roster)
        self.dead_letters.route_load(pending, "hourly", step)
        files.make_folder(self.spark, f"{self.folder}/finished/{step}")

    def _finished(self) -> range:
        return range(len(files.glob(self.spark, f"{self.folder}/finished/*")))

    def _progress(self, step: int) -> Row:
        """Return the high-water marks before `step`: landing time (`until`) and batch number (`arrival`)."""
        if not step:
            return Row(until=None, arrival=None)
        previous_counts = self.counts.read(range(step))
        return previous_counts.agg(
            F.max("run_at").alias("until"), F.max("last_arrival").alias("arrival")
        ).first()

    def _covered(self, step: int) -> Column:
        processed_until, last_batch_no = self._progress(step)
        return (
            (F.col("landed_at") < timestamp_literal(processed_until))
            & (F.col(BATCH_NO) <= last_batch_no)
            if processed_until
            else F.lit(False)
        )

    def _changed_athletes(self, step: int, roster: DataFrame) -> DataFrame:
        previous = self.rosters.read([step - 1])
        current = roster.select(*previous.columns)
        return (
            current.exceptAll(previous)
            .union(previous.exceptAll(current))
            .select("athlete_id")
            .distinct()
        )


def _run_hour(run_at: datetime | None) -> Column:
    return floor_time(timestamp_literal(run_at), HOUR)


def _deduplicate_events(readings: DataFrame) -> DataFrame:
    """Keep each event's first accepted row by `DEDUP_ORDER`, with the earliest landing time among its duplicates."""
    by_event = accepted(readings).groupBy("event_uuid")
    deduplicated = by_event.agg(
        F.min(nulls_last_key(DEDUP_ORDER)).alias("copy"),
        F.min("landed_at").alias("landed_at"),
    )
    return deduplicated.select(
        "event_uuid", *(f"copy.{name}" for name in DEDUP_ORDER), "landed_at"
    )


def _compute_hourly_counts(
    readings: DataFrame,
    new_events: DataFrame,
    processed_until: datetime | None,
    run_at: datetime | None,
) -> DataFrame:
    """Compute per-hour counts. Late rows count in the first open hour, or the last processed one if none is open."""
    high_water_mark = timestamp_literal(processed_until)
    one_hour = interval_literal(HOUR)
    earliest_bucket = F.when(
        _run_hour(run_at) <= high_water_mark, high_water_mark
    ).otherwise(high_water_mark + one_hour if run_at else high_water_mark)
    hour_bucket = F.greatest(
        floor_time(F.col("landed_at"), HOUR) + one_hour, earliest_bucket
    ).alias("run_at")
    reading_counts = readings.groupBy(hour_bucket).agg(
        F.max(BATCH_NO).alias("last_arrival"), *run_counters()
    )
    event_counts = new_events.groupBy(hour_bucket).agg(
        F.count("*").alias("silver_events")
    )
    return reading_counts.join(event_counts, "run_at", "left").fillna(0)
