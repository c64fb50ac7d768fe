"""Maintain the athlete table and backfill athlete names and countries in silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.plans.silver.cleaning import enrich_with_roster
from athlytics.schema import ROSTER_SCHEMA, ROSTER_UPLOAD_SCHEMA
from athlytics.scratch import cached, materialize
from athlytics.sources.batch_log import UpsertTable
from athlytics.sources.dated_table import (
    EVENT_DATE,
    DatePartitionedTable,
    distinct_dates,
)
from athlytics.sources.json_folder import JsonTable
from athlytics.sources.roster import (
    deduplicate_roster,
    parse_roster_entries,
    find_malformed_documents,
)

UPLOAD_ORDER = ("uploaded_at", "file_id", "position")
UPLOAD_SCHEMA = "uploaded_at timestamp_ntz, file_id bigint, position int"


def find_key_violations(documents: DataFrame) -> DataFrame:
    """Return one row per duplicated athlete id, plus a row with a null id if any entry is missing its id."""
    return (
        parse_roster_entries(documents)
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct(F.struct("name", "country")).alias("variants"),
        )
        .filter((F.col("entries") > 1) | F.col("athlete_id").isNull())
    )


def _details_changed() -> Column:
    return ~(
        F.col("name").eqNullSafe(F.col("old_name"))
        & F.col("country").eqNullSafe(F.col("old_country"))
    )


def _rename_details_as_old(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"name": "old_name", "country": "old_country"})


class AthleteTable:
    """Stores one entry per athlete with its source `upload`, and quarantines malformed documents and null ids."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.entries = UpsertTable(
            spark,
            f"{folder}/entries",
            f"{ROSTER_SCHEMA}, upload struct<{UPLOAD_SCHEMA}>",
            ["athlete_id"],
        )
        self.unreadable = JsonTable(
            spark, f"{folder}/unreadable_documents", ROSTER_UPLOAD_SCHEMA
        )
        self.without_id = JsonTable(
            spark, f"{folder}/entries_without_id", f"{UPLOAD_SCHEMA}, {ROSTER_SCHEMA}"
        )

    def seed(self, athletes: DataFrame) -> None:
        """Seed the table from a manually maintained roster. No-op if the table already exists."""
        null_upload = F.lit(None).cast(f"struct<{UPLOAD_SCHEMA}>")
        self.entries.upsert(
            deduplicate_roster(athletes).withColumn("upload", null_upload), batch_no=0
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Upsert each athlete's latest uploaded entry, and return every athlete with the `outcome`.

        Athletes are never deleted, and an older upload never overwrites a newer one, even if applied out of order.
        """
        existing = self.entries.current()
        self.unreadable.top_up(find_malformed_documents(documents))
        with cached(parse_roster_entries(documents)) as entries:
            self.without_id.top_up(entries.filter(F.col("athlete_id").isNull()))
            upserted = self.entries.upsert(_filter_newer_entries(entries, existing))
        is_upserted = F.col("upload").isNotNull()
        outcome = (
            F.when(F.col("was_stored").isNull(), "inserted")
            .when(is_upserted & _details_changed(), "updated")
            .otherwise("unchanged")
        )
        previous = (
            _rename_details_as_old(existing)
            .withColumnRenamed("upload", "old_upload")
            .withColumn("was_stored", F.lit(True))
        )
        return previous.join(upserted, "athlete_id", "full").select(
            "athlete_id",
            F.when(is_upserted, F.col("name"))
            .otherwise(F.col("old_name"))
            .alias("name"),
            F.when(is_upserted, F.col("country"))
            .otherwise(F.col("old_country"))
            .alias("country"),
            F.coalesce("upload.file_id", "old_upload.file_id").alias("file_id"),
            outcome.alias("outcome"),
        )


def _filter_newer_entries(entries: DataFrame, existing: DataFrame) -> DataFrame:
    entry = F.struct(F.struct(*UPLOAD_ORDER).alias("upload"), "name", "country")
    latest = (
        entries.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.max(entry).alias("latest"))
    )
    return (
        latest.join(existing.select("athlete_id", "upload"), "athlete_id", "left")
        .filter(F.col("upload").isNull() | (F.col("latest.upload") > F.col("upload")))
        .select("athlete_id", "latest.*")
    )


def backfill_roster_details(
    silver: DatePartitionedTable, athletes: DataFrame
) -> DataFrame:
    """Backfill name and country from the current roster, rewriting only the date partitions with changes.

    Returns the changed rows, with `old_name` and `old_country` alongside the new values.
    """
    roster = materialize(deduplicate_roster(athletes), "roster")

    def with_current_details(df: DataFrame) -> DataFrame:
        return enrich_with_roster(_rename_details_as_old(df), roster, df)

    output_cols = (
        "event_uuid",
        "athlete_id",
        "old_name",
        "old_country",
        "name",
        "country",
    )
    changed = materialize(
        with_current_details(silver.read())
        .filter(_details_changed())
        .select(*output_cols, EVENT_DATE),
        "restated",
    )
    if dates := distinct_dates(changed):
        silver.rewrite_dates(
            dates, lambda df: with_current_details(df).select(*df.columns)
        )
    return changed.select(*output_cols)
