"""Silver-layer jobs that run against a directory of tables and write their output to scratch storage."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import parse_object
from athlytics.functions.rules import is_missing_required_field
from athlytics.plans.silver.batch_job import run_counters, run_silver_job
from athlytics.plans.silver.dead_letters import DeadLetterStore, quarantine_readings
from athlytics.plans.silver.hourly import HourlySilverJob
from athlytics.plans.silver.incremental import merge_load, upsert_load
from athlytics.plans.silver.retention import BronzeRetention
from athlytics.plans.silver.roster import (
    AthleteTable,
    find_key_violations,
    backfill_roster_details,
)
from athlytics.plans.silver.table import SilverTable
from athlytics.plans.silver.warehouse import summarise_load, load_warehouse
from athlytics.schema import (
    BRONZE_SCHEMA,
    READING_SCHEMA,
    ROSTER_SCHEMA,
    SILVER_COLUMNS,
)
from athlytics.scratch import scratch_path
from athlytics.sources.bronze import write_lines
from athlytics.sources.bronze_copy import BronzeStagingWriter
from athlytics.sources.dated_table import EVENT_DATE, distinct_dates
from athlytics.sources.json_folder import JsonTable, PartitionedJsonTable
from athlytics.sources.roster import (
    deduplicate_roster,
    find_malformed_documents,
    write_documents,
)
from athlytics.sources.tables import (
    empty_table,
    read_athletes,
    read_bronze,
    read_silver,
    read_table,
    table_path,
)

SCHEDULED_RUNS = 3
RETAINED_FROM = datetime(2026, 4, 22)

log = logging.getLogger(__name__)


def bronze_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Restore the bronze and roster folders from their tables, run the batch job, and return the silver table."""
    lake = scratch_path(spark, "lake")
    write_lines(read_table(spark, tables, "bronze_lines"), f"{lake}/bronze")
    write_documents(read_table(spark, tables, "roster_files"), f"{lake}/roster")
    result = run_silver_job(
        spark,
        f"{lake}/bronze",
        f"{lake}/roster",
        f"{lake}/silver",
        f"{lake}/dead_letters",
    )
    log.info("%s", result.report())
    return result.silver.select("athlete_id", "event_uuid", *SILVER_COLUMNS[2:])


def silver_run_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Count the readings that a full silver run ingests, rejects and quarantines."""
    return read_bronze(spark, tables).agg(*run_counters())


def hourly_silver_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill every hour in which data landed, and return the run log."""
    job = _hourly_job(spark, scratch_path(spark, "lake"))
    job.run(
        read_bronze(spark, tables), deduplicate_roster(read_athletes(spark, tables))
    )
    return job.run_log()


def scheduled_lake_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest bronze and roster files out of order over several runs, and return the silver and dead-letter rows."""
    lake = scratch_path(spark, "lake")
    job = _hourly_job(spark, lake)
    lines = read_table(spark, tables, "bronze_lines")
    documents = read_table(spark, tables, "roster_files")
    for run_no in range(SCHEDULED_RUNS):
        write_lines(
            lines.filter(F.pmod(F.hash("file_name"), SCHEDULED_RUNS) == run_no),
            f"{lake}/bronze/{run_no}",
        )
        write_documents(
            documents.filter(F.pmod("file_id", SCHEDULED_RUNS) == run_no),
            f"{lake}/roster/{run_no}",
        )
        log.info("%s", job.run_on_folders(f"{lake}/bronze", f"{lake}/roster").report())
    silver = job.silver.read().select(F.lit("silver").alias("store"), *SILVER_COLUMNS)
    malformed_text = F.when(
        parse_object(F.col("raw_text"), READING_SCHEMA).isNull(), F.col("raw_text")
    )
    dead_letters = (
        job.dead_letters.read()
        .withColumnRenamed("folder", "store")
        .withColumn("raw_text", malformed_text)
    )
    return silver.unionByName(dead_letters, allowMissingColumns=True)


def _hourly_job(spark: SparkSession, lake: str) -> HourlySilverJob:
    return HourlySilverJob(
        spark, f"{lake}/silver", f"{lake}/dead_letters", f"{lake}/runs"
    )


def bronze_retention_purge(spark: SparkSession, tables: str) -> DataFrame:
    """Purge expired files from a copy of bronze once persisted to silver and the dead letters, and return the log."""
    lake = scratch_path(spark, "lake")
    bronze = BronzeStagingWriter(read_table(spark, tables, "bronze_lines"))
    retention = BronzeRetention(
        spark, f"{lake}/silver", f"{lake}/dead_letters", f"{lake}/released"
    )
    file_statuses = retention.release(
        bronze.read(), empty_table(spark, ROSTER_SCHEMA), RETAINED_FROM
    )
    purged_count = bronze.delete(file_statuses.filter("released"))
    log.info("purged %d files", purged_count)
    return bronze.with_original_names(file_statuses).select(
        "file_name",
        "last_landed_at",
        F.col("released").alias("purged"),
        "line_count",
        "silver_events",
        "dead_letters",
    )


def warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load silver into the warehouse table, and return the load summary by date."""
    silver_folder = table_path(tables, "warehouse_telemetry")
    return summarise_load(
        load_warehouse(spark, silver_folder, location=scratch_path(spark, "warehouse"))
    )


def silver_incremental_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge bronze into a copy of silver, and return the table with new rows flagged as `inserted`."""
    lake = scratch_path(spark, "lake")
    silver = SilverTable(spark, f"{lake}/silver")
    quarantine = PartitionedJsonTable(spark, f"{lake}/quarantine", BRONZE_SCHEMA)
    silver.append(read_silver(spark, tables))
    merge_load(
        silver,
        read_bronze(spark, tables),
        read_athletes(spark, tables),
        quarantine,
        load="bronze",
    )
    return silver.read().select(*SILVER_COLUMNS, F.isnotnull("load").alias("inserted"))


def silver_partition_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Build date-partitioned silver from one load per landing date, and return the final table."""
    silver = SilverTable(spark, scratch_path(spark, "silver"))
    bronze = read_bronze(spark, tables).withColumn(
        "landed_date", F.col("landed_at").cast("date")
    )
    for landed_date in sorted(distinct_dates(bronze, "landed_date")):
        upsert_load(
            silver,
            bronze.filter(F.col("landed_date") == landed_date),
            read_athletes(spark, tables),
        )
    return silver.read().select(*SILVER_COLUMNS, EVENT_DATE)


def silver_roster_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill a copy of silver with the current roster details, and return the changed rows."""
    silver = SilverTable(spark, scratch_path(spark, "silver"))
    silver.append(read_silver(spark, tables))
    return backfill_roster_details(silver.dated, read_athletes(spark, tables))


def roster_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all uploads into the manually maintained roster, and return every athlete with the outcome."""
    athletes = AthleteTable(spark, scratch_path(spark, "athletes"))
    athletes.seed(read_athletes(spark, tables))
    return athletes.apply(read_table(spark, tables, "roster_files"))


def roster_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate or null athlete ids in the uploads, and log a warning if any upload is malformed."""
    documents = read_table(spark, tables, "roster_files")
    if malformed_count := find_malformed_documents(documents).count():
        log.warning(
            "%d roster documents cannot be read; unreadable_roster_documents lists them",
            malformed_count,
        )
    return find_key_violations(documents)


def unreadable_roster_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the malformed roster uploads that teams need to resubmit."""
    return find_malformed_documents(read_table(spark, tables, "roster_files"))


def dead_letter_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Route the same readings twice to simulate a rerun, and return the contents of both dead-letter folders."""
    dead_letters = DeadLetterStore(spark, scratch_path(spark, "dead-letters"))
    bronze = read_bronze(spark, tables)
    dead_letters.route(bronze)
    dead_letters.route(bronze)
    return dead_letters.read()


def dead_letter_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Write rejected readings to the dead-letter store, replay them, and return the outcome of each."""
    folder = scratch_path(spark, "dead-letters")
    bronze = read_bronze(spark, tables)
    dead_letters = DeadLetterStore(spark, folder)
    dead_letters.missing.top_up(bronze.filter(is_missing_required_field()))
    return dead_letters.replay(
        bronze, JsonTable(spark, f"{folder}/recovered", READING_SCHEMA)
    )


def quarantine_tagged(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quarantined and accepted rows, and return the quarantined rows tagged with the rules they violate."""
    quarantined, _ = quarantine_readings(
        read_bronze(spark, tables), scratch_path(spark, "quarantine")
    )
    return quarantined
