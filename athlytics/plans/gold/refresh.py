"""Incrementally refreshed gold tables that recompute only the rows affected by new and late-arriving readings."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.times import period_index
from athlytics.operators.dedup import filter_new_keys
from athlytics.operators.series import BoundedWindow
from athlytics.operators.skew import Salting, SizeHints, Transform, unchanged
from athlytics.plans.gold.leaderboards import rank_within_seconds
from athlytics.plans.gold.metrics import LOOKBACK_ROWS, recent_history
from athlytics.plans.readings import (
    athlete_series,
    event_date,
    finite_readings,
    timed,
    with_event_date,
)
from athlytics.plans.silver.cleaning import (
    accepted,
    cap_heart_rate,
    deduplicate_by_content,
)
from athlytics.scratch import materialize
from athlytics.sources.batch_log import BATCH_NO, BatchTable, UpsertTable
from athlytics.sources.dated_table import (
    EVENT_DATE,
    distinct_dates,
    date_partition_filter,
)
from athlytics.sources.key_index import KeyIndex

ATHLETE_DAY = ("athlete_id", EVENT_DATE)


class GoldTable(ABC):
    """A gold table keyed by event and partitioned by date. Batch 0 is the initial load; each refresh adds a batch."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(
            spark, folder, self.schema, ["event_uuid"], partition_by=(EVENT_DATE,)
        )
        self.index = KeyIndex(
            spark, f"{folder}/index", "event_uuid string", "event_uuid"
        )

    def build(self, silver: DataFrame) -> None:
        """Build the table from the full history and index its event IDs. No-op if the table already exists."""
        if not self.table.changes.has(0):
            sizes = self._count_history(silver)
            self.table.upsert(self._compute(silver, self._as_new, sizes), batch_no=0)
            self.index.catch_up(*self._ids(silver), added_rows=sizes.total)

    def refresh(self, bronze: DataFrame, silver: DataFrame) -> DataFrame:
        """Ingest the `bronze` events not seen in `silver` or an earlier refresh, and return the upserted rows.

        `silver` is the history that the table was built from. It is read only to index its IDs.
        `bronze` is scanned for IDs before its rows are read, so materialize it first if it is expensive to parse.
        """
        known_ids = materialize(
            self.known(accepted(bronze).select("event_uuid").distinct(), silver),
            "known",
        )
        new_rows = materialize(
            self._as_new(
                cap_heart_rate(
                    filter_new_keys(
                        deduplicate_by_content(bronze), known_ids, "event_uuid"
                    )
                )
            ),
            "new",
        )
        return self.table.upsert(self._restate(new_rows))

    def known(self, events: DataFrame, silver: DataFrame) -> DataFrame:
        """Return the IDs in `events` that are already processed. The lookup shuffles only `events`."""
        return self.index.matches(events, *self._ids(silver))

    def _ids(self, silver: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return all event IDs with their batch number as `part`, and the set of those batch numbers."""
        batches = self.table.changes.batches()
        refreshed_ids = self.table.changes.read_numbered(batches[1:]).select(
            "event_uuid", F.col(BATCH_NO).cast("string")
        )
        return silver.select("event_uuid", F.lit("0").alias("part")).union(
            refreshed_ids
        ), set(map(str, batches))

    def _stored_at(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the stored rows matching the distinct keys in `lookup_df`, reading only their date partitions."""
        dates = distinct_dates(lookup_df)

        def filter_to_keys(stored: DataFrame) -> DataFrame:
            stored = stored.filter(date_partition_filter(dates))
            salting = Salting.of(stored, join_keys, sizes=self._stored_sizes(dates))
            return salting.join(
                stored, lookup_df.select(*join_keys), "event_uuid", "left_semi"
            )

        return self.table.current(narrow=filter_to_keys)

    def _stored_sizes(self, dates: set[date | None]) -> SizeHints | None:
        """Return size hints for the rows `_stored_at` reads from `dates`, or None if row counts are not tracked."""
        return None

    @abstractmethod
    def _count_history(self, silver: DataFrame) -> SizeHints:
        """Return size hints for all of `silver`, by the partition key used in `_compute`."""

    @abstractmethod
    def _as_new(self, events: DataFrame) -> DataFrame:
        """Convert cleaned events to input rows for `_compute`."""

    @abstractmethod
    def _compute(
        self,
        source: DataFrame,
        prepare: Transform = unchanged,
        sizes: SizeHints | None = None,
    ) -> DataFrame:
        """Compute the table's columns for the input rows `prepare(source)`."""

    @abstractmethod
    def _restate(self, new_rows: DataFrame) -> DataFrame:
        """Compute the output rows for `new_rows` and for the stored rows they affect."""


class MetricsTable(GoldTable):
    """Smoothed heart rate, previous speed and elapsed time per reading. An insert recomputes the next nine rows."""

    INPUTS = (
        "event_uuid",
        "athlete_id",
        "event_time",
        "heart_rate",
        "speed",
        EVENT_DATE,
    )
    schema = (
        "event_uuid string, athlete_id string, event_time timestamp_ntz, heart_rate double, speed double, "
        "is_new boolean, smooth_heart_rate double, prev_speed double, elapsed_ms bigint, event_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.day_counts = BatchTable(
            spark,
            f"{folder}/day_counts",
            "athlete_id string, event_date date, count bigint",
        )

    def _count_history(self, silver: DataFrame) -> SizeHints:
        # Rows with a null athlete or date are not valid readings, but count them because their IDs are indexed too.
        self.day_counts.write(0, with_event_date(silver).groupBy(*ATHLETE_DAY).count())
        return SizeHints.of(self.day_counts.read([0]), ["athlete_id"])

    def _stored_sizes(self, dates: set[date | None]) -> SizeHints:
        sizes = SizeHints.of(
            self.day_counts.read().filter(date_partition_filter(dates)), ATHLETE_DAY
        )
        # Each batch may hold another version of a reading.
        return SizeHints(sizes.total, sizes.largest * len(self.day_counts.batches()))

    def _as_new(self, events: DataFrame) -> DataFrame:
        readings = finite_readings(events).withColumn(EVENT_DATE, event_date())
        return readings.select(*self.INPUTS, F.lit(True).alias("is_new"))

    def _compute(
        self,
        source: DataFrame,
        prepare: Transform = unchanged,
        sizes: SizeHints | None = None,
    ) -> DataFrame:
        def metric_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                **recent_history(window),
                "affected": F.max("is_new").over(window.rowsBetween(-LOOKBACK_ROWS, 0)),
            }

        return athlete_series(
            source, prepare, BoundedWindow(metric_columns, before=LOOKBACK_ROWS), sizes
        ).rows

    def _restate(self, new_rows: DataFrame) -> DataFrame:
        new_days = materialize(new_rows.groupBy(*ATHLETE_DAY).count(), "new-days")
        context_days = materialize(self._context_days(new_days), "context-days")
        context_rows = self._stored_at(context_days, ATHLETE_DAY).select(
            *self.INPUTS, F.lit(False).alias("is_new")
        )
        sizes = SizeHints.of(new_days.unionByName(context_days), ["athlete_id"])
        return self._compute(new_rows.unionByName(context_rows), sizes=sizes).filter(
            "affected"
        )

    def _context_days(self, new_days: DataFrame) -> DataFrame:
        """Count stored readings on each athlete's `new_days` and enough adjacent days to cover nine rows each side."""
        for batch_no in set(self.table.changes.batches()).difference(
            self.day_counts.batches()
        ):
            inserted = self.table.changes.read([batch_no]).filter("is_new")
            self.day_counts.write(batch_no, inserted.groupBy(*ATHLETE_DAY).count())
        daily_counts = self.day_counts.read().filter(F.isnotnull(EVENT_DATE))
        stored_counts = daily_counts.join(
            new_days.select("athlete_id").distinct(), "athlete_id", "left_semi"
        )
        days = (
            stored_counts.unionByName(
                new_days.select(*ATHLETE_DAY, F.lit(True).alias("is_new")),
                allowMissingColumns=True,
            )
            .groupBy(*ATHLETE_DAY)
            .agg(
                F.zeroifnull(F.sum("count")).alias("stored"),
                F.max("is_new").alias("touched"),
            )
        )
        is_needed = F.col("touched")
        for direction, sort_order in (("after", F.asc), ("before", F.desc)):
            window = Window.partitionBy("athlete_id").orderBy(sort_order(EVENT_DATE))
            running_count = F.col("passed")
            count_at_last_new_day = F.max(F.when(F.col("touched"), running_count)).over(
                window
            )
            days = days.withColumn("passed", F.sum("stored").over(window))
            days = days.withColumn(
                direction,
                running_count - F.col("stored") - count_at_last_new_day < LOOKBACK_ROWS,
            )
            is_needed |= F.col(direction)
        return days.filter(is_needed & (F.col("stored") > 0)).select(
            *ATHLETE_DAY, F.col("stored").alias("count")
        )


class LeaderboardTable(GoldTable):
    """Per-second rank of each timestamped reading. An insert re-ranks its second and records each row's `old_rank`."""

    INPUTS = (
        "event_uuid",
        "athlete_id",
        "event_time",
        "speed",
        "second_no",
        EVENT_DATE,
    )
    schema = (
        "event_uuid string, athlete_id string, event_time timestamp_ntz, speed double, second_no bigint, "
        "second_start timestamp_ntz, speed_kph double, old_rank int, current_rank int, event_date date"
    )

    def _count_history(self, silver: DataFrame) -> SizeHints:
        # Per-minute counts are an upper bound on per-second counts, with fewer groups and no timestamp parsing.
        minute = F.substring("timestamp", 1, len("yyyy-MM-ddTHH:mm")).alias("minute")
        return SizeHints.of(silver.groupBy(minute).count(), ["minute"])

    def _as_new(self, events: DataFrame) -> DataFrame:
        readings = timed(events).withColumns(
            {
                "second_no": period_index(F.col("event_time"), 1),
                EVENT_DATE: event_date(),
            }
        )
        return readings.select(*self.INPUTS, F.lit(None).cast("int").alias("old_rank"))

    def _compute(
        self,
        source: DataFrame,
        prepare: Transform = unchanged,
        sizes: SizeHints | None = None,
    ) -> DataFrame:
        return rank_within_seconds(source, prepare, sizes)

    def _restate(self, new_rows: DataFrame) -> DataFrame:
        affected_seconds = materialize(
            new_rows.groupBy("second_no", EVENT_DATE).count(), "seconds"
        )
        stored = self._stored_at(affected_seconds, ["second_no"])
        existing_rows = materialize(
            stored.select(*self.INPUTS, F.col("current_rank").alias("old_rank")),
            "rivals",
        )
        counts = affected_seconds.select("second_no", "count").union(
            existing_rows.select("second_no", F.lit(1))
        )
        return self._compute(
            new_rows.unionByName(existing_rows),
            sizes=SizeHints.of(counts, ["second_no"]),
        )
