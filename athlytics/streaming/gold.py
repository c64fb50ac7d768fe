"""Incremental updates to the gold metrics and leaderboard, reusing the batch layer's operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlytics.functions.numbers import is_finite
from athlytics.operators.skew import Salting
from athlytics.plans.gold.leaderboards import rank_within_seconds, with_ranking_columns
from athlytics.plans.gold.metrics import LOOKBACK_ROWS, with_effort
from athlytics.plans.readings import (
    TIME_ORDER,
    event_date,
    finite_readings,
    timed,
    with_event_date,
)
from athlytics.scratch import cached
from athlytics.sources.batch_log import BatchTable, UpsertTable
from athlytics.sources.dated_table import (
    EVENT_DATE,
    distinct_dates,
    date_partition_filter,
)
from athlytics.streaming.job import OutOfOrderError, StreamJob


class LiveMetrics(StreamJob):
    """Appends each reading's smoothed heart rate, acceleration, training zone and movement status to `metrics`.

    A batch fails if a reading is older than its athlete's latest stored one; use `StoredMetrics.refresh` for late data.
    The nine lookback readings are stored in a table because per-key state would confine each athlete to one task.
    """

    needs_order = True

    CARRIED = ("event_uuid", "event_time", "heart_rate", "speed")
    TAILS = (
        "athlete_id string, "
        "tail array<struct<event_uuid string, event_time timestamp_ntz, heart_rate double, speed double>>"
    )
    METRICS = (
        "event_uuid string, athlete_id string, event_time timestamp_ntz, heart_rate double, speed double, "
        "smooth_heart_rate double, acceleration_kph_s double, training_zone string, movement_status string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.metrics = BatchTable(spark, f"{folder}/metrics", self.METRICS)
        self.tails = UpsertTable(spark, f"{folder}/tails", self.TAILS, ["athlete_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "event_uuid", "athlete_id", "timestamp", "heart_rate", "speed"
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        athlete_ids = batch.select("athlete_id").distinct()
        lookback_state = self.tails.current(
            batch_no, lambda stored: stored.join(athlete_ids, "athlete_id", "left_semi")
        )
        with cached(lookback_state.select("athlete_id", F.inline("tail"))) as lookback:
            if batch_no:
                self._check_order(finite_readings(batch), lookback)

            def union_with_lookback(df: DataFrame) -> DataFrame:
                new_readings = finite_readings(df).select(
                    *lookback.columns, F.lit(True).alias("is_new")
                )
                return new_readings.unionByName(lookback, allowMissingColumns=True)

            self.metrics.write_once(
                batch_no, with_effort(batch, union_with_lookback).filter("is_new")
            )
            combined_readings = (
                self.metrics.read([batch_no])
                .select(*lookback.columns)
                .unionByName(lookback)
            )
            self.tails.upsert(self._tails(combined_readings), batch_no)

    def read(self) -> DataFrame:
        return self.metrics.read().drop("heart_rate", "speed")

    def _check_order(self, readings: DataFrame, lookback: DataFrame) -> None:
        earliest = readings.groupBy("athlete_id").agg(
            F.min(F.struct(*TIME_ORDER)).alias("first")
        )
        if (
            violation := lookback.join(earliest, "athlete_id")
            .filter(F.col("first") < F.struct(*TIME_ORDER))
            .first()
        ):
            raise OutOfOrderError(
                f"reading {violation.first.event_uuid} comes after the newer {violation.event_uuid}"
            )

    def _tails(self, readings: DataFrame) -> DataFrame:
        # Spark applies the window group limit to each input partition before the shuffle.
        recency_rank = F.row_number().over(
            Window.partitionBy("athlete_id").orderBy(*map(F.desc, TIME_ORDER))
        )
        latest_readings = readings.withColumn("age", recency_rank).filter(
            F.col("age") <= LOOKBACK_ROWS
        )
        return latest_readings.groupBy("athlete_id").agg(
            F.collect_list(F.struct(*self.CARRIED)).alias("tail")
        )


class LivePodium(StreamJob):
    """Maintains the readings with the top three speeds in each second, regardless of arrival order.

    New readings can only worsen a reading's rank, so readings outside the top three never need to be re-ranked.
    """

    PLACES = 3
    SCHEMA = (
        "event_uuid string, second_start timestamp_ntz, athlete_id string, name string, speed_kph double, "
        "current_rank int, timestamp string, second_no bigint, speed double, event_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/podium", self.SCHEMA, ["event_uuid"], (EVENT_DATE,)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_finite(F.col("speed"))).select(
            "event_uuid", "timestamp", "athlete_id", "name", "speed"
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        dates = distinct_dates(with_event_date(batch)) if batch_no else set()

        def filter_to_affected_seconds(stored: DataFrame) -> DataFrame:
            stored = stored.filter(date_partition_filter(dates))
            seconds = with_ranking_columns(timed(batch)).select("second_no").distinct()
            return Salting.of(stored, ["second_no"]).join(
                stored, seconds, "event_uuid", "left_semi"
            )

        stored_leaders = self.table.current(
            batch_no, filter_to_affected_seconds
        ).filter(self._on_podium())
        with cached(
            stored_leaders.select(*batch.columns, F.lit(True).alias("held"))
        ) as previous_leaders:
            ranked = rank_within_seconds(
                batch.unionByName(previous_leaders, allowMissingColumns=True), timed
            )
            # Upsert previous leaders too: the updated rank is what removes a displaced reading from the top three.
            self.table.upsert(
                ranked.filter(self._on_podium() | F.col("held")).select(
                    "*", event_date()
                ),
                batch_no,
            )

    def read(self) -> DataFrame:
        return (
            self.table.current()
            .filter(self._on_podium())
            .drop("timestamp", "second_no", "speed", EVENT_DATE)
        )

    def _on_podium(self) -> Column:
        return F.col("current_rank") <= self.PLACES
