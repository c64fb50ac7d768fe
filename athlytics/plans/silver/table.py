"""The silver table. All jobs write silver through `SilverTable`, which keeps the storage layout consistent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics import files
from athlytics.operators.bloom import bloom_prefilter
from athlytics.operators.dedup import filter_new_keys, nulls_last_key
from athlytics.plans.readings import with_event_date
from athlytics.plans.silver.cleaning import (
    DEDUP_ORDER,
    cap_heart_rate,
    enrich_with_roster,
)
from athlytics.schema import SILVER_SCHEMA
from athlytics.scratch import materialize
from athlytics.sources.dated_table import (
    EVENT_DATE,
    DatePartitionedTable,
    distinct_dates,
    date_partition_filter,
    writing_unsorted,
)
from athlytics.sources.key_index import KeyIndex
from athlytics.sources.tables import empty_table

# Deduplication compares the original, uncapped heart rate. `landed_at` and `load` are null if a job does not set them.
STORED_SILVER_SCHEMA = (
    f"{SILVER_SCHEMA}, sent_heart_rate double, landed_at timestamp_ntz, load string"
)
INDEX_ENTRY_SCHEMA = f"event_uuid string, copy_hash bigint, {EVENT_DATE} date"
OUTLIVES_BRONZE = "_outlives_bronze"


@dataclass(frozen=True)
class ChangeSet:
    """A load's `events`, with its inserts (`new`) and its updates (`replacing`) to rows in partition `rival_date`."""

    events: DataFrame
    new: DataFrame
    replacing: DataFrame | None = None


class SilverTable:
    """A Parquet table partitioned by event date, with an event id index in the hidden `_index` folder.

    Methods expect `events` to be accepted readings with unique ids and uncapped heart rates. Each event produces one
    row per `roster` entry for its athlete. A folder with any other layout is rejected before anything is written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.dated = DatePartitionedTable(spark, folder, STORED_SILVER_SCHEMA)
        self.dated.check_layout()
        self.index = KeyIndex(
            spark, f"{folder}/_index", INDEX_ENTRY_SCHEMA, "event_uuid"
        )

    def read(self) -> DataFrame:
        return self.dated.read()

    def append(self, silver: DataFrame) -> None:
        """Append rows that are already in silver format, such as imported historical data."""
        self.dated.append(_to_stored_schema(silver))

    def rebuild(self, events: DataFrame, roster: DataFrame, source: DataFrame) -> None:
        """Overwrite the whole table. `source` is the cheap-to-scan DataFrame that the events were derived from.

        After `outlive_bronze`, this instead re-enriches the existing rows with the roster and upserts `events`.
        """
        if files.exists(self.dated.spark, f"{self.dated.path}/{OUTLIVES_BRONZE}"):
            self.rejoin(roster, None)
            self.upsert(events, roster)
        else:
            self.dated.overwrite(
                _to_stored_schema(_to_silver_rows(events, roster, source))
            )

    def outlive_bronze(self) -> None:
        """Write a permanent marker indicating that the table may hold the only copy of an event."""
        files.make_folder(self.dated.spark, f"{self.dated.path}/{OUTLIVES_BRONZE}")

    def insert(self, events: DataFrame, roster: DataFrame) -> None:
        """Insert only new events. Idempotent, because ids are checked against the table itself."""
        events = materialize(events, "events")
        self.append(
            _to_silver_rows(
                filter_new_keys(events, self.known(events), "event_uuid"),
                roster,
                events,
            )
        )

    def upsert(self, events: DataFrame, roster: DataFrame) -> None:
        """Upsert events, keeping the first version by `DEDUP_ORDER`, so any load order matches a full rebuild."""
        self.apply(self.changes(events), roster)

    def known(self, events: DataFrame) -> DataFrame:
        """Return the index entries for events already in the table. The lookup shuffles only `events`."""
        existing = self.read()
        if not (
            part_files := {
                "/".join(file.split("/")[-2:]) for file in existing.inputFiles()
            }
        ):
            return empty_table(existing.sparkSession, INDEX_ENTRY_SCHEMA)
        part_file_col = F.substring_index("_metadata.file_path", "/", -2).alias("part")
        entries = existing.select(
            "event_uuid",
            F.xxhash64(_stored_dedup_sort_key()).alias("copy_hash"),
            EVENT_DATE,
            part_file_col,
        )
        return self.index.matches(events, entries, part_files)

    def changes(self, events: DataFrame) -> ChangeSet:
        """Compute the inserts and updates for `events`. The result stays readable while the table is rewritten."""
        events = materialize(events, "events")
        if not self.dated.exists():
            return ChangeSet(events, new=events)
        index_matches = materialize(self.known(events), "known")
        inserts = filter_new_keys(events, index_matches, "event_uuid")
        # Nearly all matched events are exact duplicates, so read existing rows only where the hash differs.
        hash_differs = F.xxhash64(nulls_last_key(DEDUP_ORDER)) != F.col("copy_hash")
        conflicts = materialize(
            events.join(index_matches, "event_uuid").filter(hash_differs), "clashes"
        )
        if not (dates := distinct_dates(conflicts)):
            return ChangeSet(events, inserts)
        existing = bloom_prefilter(
            self.read().filter(date_partition_filter(dates)),
            conflicts,
            "event_uuid",
            stored_rows=self.index.size(),
        )
        existing_sort_keys = existing.select(
            "event_uuid", _stored_dedup_sort_key().alias("rival")
        )
        superseding = conflicts.join(existing_sort_keys, "event_uuid").filter(
            nulls_last_key(DEDUP_ORDER) < F.col("rival")
        )
        updates = superseding.select(
            *events.columns, F.col(EVENT_DATE).alias("rival_date")
        ).distinct()
        # Materialize the updates so Spark knows they are small and avoids shuffling the partitions being rewritten.
        return ChangeSet(events, inserts, materialize(updates, "replacing"))

    def apply(self, changes: ChangeSet, roster: DataFrame) -> None:
        """Apply changes, rewriting only partitions with superseded rows. Deletes run first to prevent duplicates."""
        to_append = changes.new
        updates = changes.replacing
        if updates is not None and (dates := distinct_dates(updates, "rival_date")):
            with writing_unsorted(self.dated.spark):
                self.dated.rewrite_dates(
                    dates, lambda df: df.join(updates, "event_uuid", "left_anti")
                )
            to_append = to_append.unionByName(updates.drop("rival_date"))
        self.append(_to_silver_rows(to_append, roster, changes.events))

    def rejoin(self, roster: DataFrame, athletes: DataFrame | None) -> None:
        """Re-enrich the partitions containing `athletes` (all if None) with `roster`. May add or remove rows."""
        if not self.dated.exists() or (athletes is not None and athletes.isEmpty()):
            return
        athlete_dates = self.read().select("athlete_id", EVENT_DATE).distinct()
        if athletes is not None:
            athlete_dates = athlete_dates.join(athletes, "athlete_id")

        def refresh_roster_details(df: DataFrame) -> DataFrame:
            return enrich_with_roster(
                df.drop("name", "country").distinct(), roster, df
            ).select(*df.columns)

        if dates := distinct_dates(athlete_dates):
            self.dated.rewrite_dates(dates, refresh_roster_details)


def _stored_dedup_sort_key() -> Column:
    raw_heart_rate = F.coalesce("sent_heart_rate", "heart_rate")
    return nulls_last_key(DEDUP_ORDER).withField("heart_rate", raw_heart_rate)


def _to_silver_rows(
    events: DataFrame, roster: DataFrame, source: DataFrame
) -> DataFrame:
    return enrich_with_roster(
        cap_heart_rate(events.withColumn("sent_heart_rate", F.col("heart_rate"))),
        roster,
        source,
    )


def _to_stored_schema(silver: DataFrame) -> DataFrame:
    template = empty_table(silver.sparkSession, STORED_SILVER_SCHEMA)
    return with_event_date(
        template.unionByName(silver, allowMissingColumns=True).select(*template.columns)
    )
