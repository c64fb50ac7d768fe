"""Streaming jobs for deduplication, late data routing and loading the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.times import MINUTE, interval_literal, timestamp_literal
from athlytics.operators.bloom import bloom_prefilter
from athlytics.operators.dedup import subtract_distinct
from athlytics.plans.readings import with_event_date, with_event_time
from athlytics.plans.silver.cleaning import deduplicate_by_arrival
from athlytics.plans.silver.table import SilverTable
from athlytics.schema import BRONZE_SCHEMA, READING_SCHEMA, READING_COLUMNS
from athlytics.sources.batch_log import BatchTable
from athlytics.sources.dated_table import (
    EVENT_DATE,
    distinct_dates,
    date_partition_filter,
)
from athlytics.sources.roster import deduplicate_roster
from athlytics.streaming.job import ArrivalOrderedJob, StreamJob


class ResendFilter(StreamJob):
    """Deduplicates packets into `passed`, however late the duplicates arrive. Packets without an ID are all kept.

    The job deduplicates against its own output, so there is no growing state store. A duplicate has the same
    event time as its original, so each batch only scans the partitions for its own event dates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.passed = BatchTable(
            spark,
            f"{folder}/passed",
            f"{READING_SCHEMA}, {EVENT_DATE} date",
            partition_by=(EVENT_DATE,),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*READING_COLUMNS)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        packets = with_event_date(batch)
        has_id = F.isnotnull("event_uuid")
        existing = self.passed.read_before(batch_no)
        if batch_no:
            existing = bloom_prefilter(
                existing.filter(date_partition_filter(distinct_dates(packets))),
                batch,
                "event_uuid",
            )
        new_packets = subtract_distinct(packets.filter(has_id), existing)
        self.passed.write_once(
            batch_no, new_packets.unionByName(packets.filter(~has_id))
        )

    def read(self) -> DataFrame:
        return self.passed.read().drop(EVENT_DATE)


class StreamingSilver(ArrivalOrderedJob):
    """Appends the first valid copy of each event to `silver`, with heart rate capped and roster details joined.

    Existing events are looked up in the silver table's own index. An unbounded state store would have to be
    reloaded on every scheduled run.
    """

    allows_split_ties = False

    def __init__(self, spark: SparkSession, folder: str, athletes: DataFrame) -> None:
        super().__init__(spark, folder)
        self.roster = deduplicate_roster(athletes)
        self.silver = SilverTable(spark, f"{folder}/silver")

    def store_in_order(self, batch: DataFrame, batch_no: int) -> None:
        self.silver.insert(deduplicate_by_arrival(batch), self.roster)

    def read(self) -> DataFrame:
        return self.silver.read().select(
            *READING_COLUMNS, "landed_at", "name", "country"
        )


class LatenessGate(ArrivalOrderedJob):
    """Routes on-time rows to `live`, and late or unusable rows to the `side` output for the batch layer.

    Spark's built-in watermark would drop late rows, and one fast device clock would advance it for all devices.
    This job stores its own watermark in `ledger`, one row per batch, and only advances it from rows whose
    event time is at or before `landed_at`.
    """

    JUDGED = f"{BRONZE_SCHEMA}, event_time timestamp_ntz, verdict string"
    LEDGER = (
        "landed_date date, watermark timestamp_ntz, on_time bigint, late bigint, unusable bigint, "
        "next_watermark timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness_seconds: int = 10 * MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self.limit_seconds = allowed_lateness_seconds
        self.live = BatchTable(spark, f"{folder}/live", self.JUDGED)
        self.side = BatchTable(spark, f"{folder}/side", self.JUDGED)
        self.ledger = BatchTable(spark, f"{folder}/ledger", self.LEDGER)

    def store_in_order(self, batch: DataFrame, batch_no: int) -> None:
        watermark = timestamp_literal(
            self.ledger.read([batch_no - 1]).first().next_watermark
            if batch_no
            else None
        )
        valid_event_time = F.when(
            F.col("event_time") <= F.col("landed_at"), F.col("event_time")
        )
        status = (
            F.when(valid_event_time.isNull(), "unusable")
            .when(valid_event_time < watermark, "late")
            .otherwise("on_time")
        )
        classified = with_event_time(batch).withColumn("verdict", status)
        self.live.write_once(batch_no, classified.filter(F.col("verdict") == "on_time"))
        self.side.write_once(batch_no, classified.filter(F.col("verdict") != "on_time"))
        written = self.live.read([batch_no]).unionByName(self.side.read([batch_no]))
        batch_metrics = written.agg(
            F.max("landed_at").cast("date").alias("landed_date"),
            watermark.alias("watermark"),
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in ("on_time", "late", "unusable")
            ),
            F.greatest(
                watermark,
                F.max(valid_event_time) - interval_literal(self.limit_seconds),
            ).alias("next_watermark"),
        )
        self.ledger.write_once(batch_no, batch_metrics)

    def read(self) -> DataFrame:
        return self.ledger.read().drop("next_watermark")
