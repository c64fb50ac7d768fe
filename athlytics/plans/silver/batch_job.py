"""Full-refresh batch job: read all of bronze, write dead letters and rebuild silver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.rules import is_invalid_reading, is_missing_required_field
from athlytics.plans.bronze.lines import validate_lines
from athlytics.plans.silver.cleaning import deduplicate_by_content
from athlytics.plans.silver.dead_letters import RAW_DEAD_LETTER_SCHEMA, DeadLetterStore
from athlytics.plans.silver.table import SilverTable
from athlytics.scratch import materialize
from athlytics.sources.bronze import read_lines
from athlytics.sources.roster import read_documents, parse_roster_entries

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class SilverRun:
    """The silver table and row counts produced by a job run."""

    silver: DataFrame
    ingested: int
    missing: int
    quarantined: int

    def report(self) -> str:
        """Format the row counts and a preview for the job log."""
        counts = f"ingested {self.ingested}, missing {self.missing}, quarantined {self.quarantined}"
        return "\n".join(
            [counts, *(str(row.asDict()) for row in preview(self.silver).collect())]
        )


def run_counters() -> list[Column]:
    """Return aggregate expressions that count raw readings: total, rejected, and quarantined (rejected or capped)."""
    return [
        F.count("*").alias("ingested"),
        F.count_if(is_missing_required_field()).alias("missing"),
        F.count_if(is_invalid_reading()).alias("quarantined"),
    ]


def preview(silver: DataFrame) -> DataFrame:
    """Return five arbitrary rows for spot-checking the roster join."""
    return silver.select("name", "country", "heart_rate", "speed", "timestamp").limit(
        PREVIEW_ROWS
    )


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Read and materialize all entries from a folder of roster documents."""
    return materialize(
        parse_roster_entries(read_documents(spark, folder)).drop("position"), "roster"
    )


def run_silver_job(
    spark: SparkSession,
    bronze_folder: str,
    roster_folder: str,
    silver_folder: str,
    dead_letter_folder: str,
) -> SilverRun:
    """Route invalid JSON lines to the dead-letter store, then overwrite silver with the capped and enriched events.

    The roster is not deduplicated before the join, so two entries for an athlete duplicate all of their readings.
    Use `roster_key_check` to find duplicate keys beforehand. Events and dead letters from files that
    `BronzeRetention` has released for deletion are preserved.
    """
    silver = SilverTable(spark, silver_folder)
    observation = Observation()
    # Parsing is the expensive step, so materialize the parsed columns once and reuse them for all outputs.
    records = validate_lines(read_lines(spark, bronze_folder))
    records = materialize(records.observe(observation, *run_counters()), "records")
    dead_letters = DeadLetterStore(spark, dead_letter_folder, RAW_DEAD_LETTER_SCHEMA)
    dead_letters.route(dead_letters.with_deleted(records, bronze_folder))
    silver.rebuild(
        deduplicate_by_content(records), read_roster(spark, roster_folder), records
    )
    return SilverRun(silver.read(), **observation.get)
