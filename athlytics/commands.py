"""Telemetry data lake jobs. Timestamps are ISO 8601, in UTC.

These are the entry points for schedulers and operators. Each takes a SparkSession and its input and output locations.
`python -m athlytics` exposes every public function as a subcommand and its parameters as options. A returned
DataFrame is shown or written out, and a returned string is printed.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from athlytics import schema
from athlytics.catalog import QUERIES, STREAM_JOBS
from athlytics.plans.bronze.compaction import compact_lines
from athlytics.plans.bronze.faults import FaultRates, inject_faults, write_faulty_bronze
from athlytics.plans.bronze.lines import LANDED_RECORD_SCHEMA, read_landed_records
from athlytics.plans.bronze.messages import to_keyed_messages
from athlytics.plans.dashboard.operations import compute_health_metrics
from athlytics.plans.gold.metrics import GOLD_VIEW, create_gold_view, sort_newest_first
from athlytics.plans.gold.published import publish_gold_view
from athlytics.plans.gold.refresh import LeaderboardTable, MetricsTable
from athlytics.plans.silver.batch_job import read_roster, run_silver_job
from athlytics.plans.silver.dead_letters import (
    RAW_DEAD_LETTER_SCHEMA,
    DeadLetterStore,
    quarantine_readings,
)
from athlytics.plans.silver.hourly import HourlySilverJob
from athlytics.plans.silver.incremental import merge_load, upsert_load
from athlytics.plans.silver.retention import BronzeRetention
from athlytics.plans.silver.roster import AthleteTable, backfill_roster_details
from athlytics.plans.silver.table import SilverTable
from athlytics.plans.silver.warehouse import (
    SILVER_TABLE,
    summarise_load,
    load_warehouse,
    register_folder,
)
from athlytics.scratch import materialize
from athlytics.sources import topic as kafka
from athlytics.sources.bronze import (
    read_lines_with_metadata,
    read_all_lines_with_metadata,
)
from athlytics.sources.json_folder import JsonTable, PartitionedJsonTable
from athlytics.sources.roster import read_uploads
from athlytics.sources.tables import stream_files
from athlytics.streaming.all_layers import run_medallion_pipeline
from athlytics.streaming.cleaning import StreamingSilver
from athlytics.streaming.health import (
    MonitoredIngestion,
    TopicView,
    build_health_report,
)

KAFKA = "kafka://"


class UsageError(ValueError):
    """Raised when a command is given an unknown name."""


def publish(
    spark: SparkSession,
    readings: str,
    target: str,
    topic: str = kafka.TOPIC,
    kafka_settings: Path | None = None,
) -> None:
    """Publish a Parquet table of readings as keyed JSON messages to kafka://SERVERS or to a folder."""
    messages_df = to_keyed_messages(spark.read.parquet(readings))
    if target.startswith(KAFKA):
        kafka.send(messages_df, _kafka_options(target, kafka_settings), topic)
    else:
        kafka.send_to_folder(messages_df, target)


def ingest(
    spark: SparkSession,
    source: str,
    lake: str,
    every: str | None = None,
    topic: str = kafka.TOPIC,
    kafka_settings: Path | None = None,
) -> None:
    """Ingest messages from kafka://SERVERS or a Parquet folder into LAKE/bronze as JSON lines."""
    job = MonitoredIngestion(
        spark, lake, _topic_view(spark, source, topic, kafka_settings)
    )
    job.start(
        _read_message_stream(spark, source, topic, kafka_settings), every
    ).awaitTermination()


def ingest_health(
    spark: SparkSession, lake: str, as_of: datetime | None = None
) -> DataFrame:
    """Report throughput, backlog, latency and status of the ingest job in LAKE, as of AS_OF (default: now)."""
    return build_health_report(spark, lake, as_of or datetime.now(UTC)).orderBy(
        "batch_no", ascending=False
    )


def compact(spark: SparkSession, bronze: str, target: str) -> DataFrame:
    """Compact a bronze folder into a few large files per ingestion date in TARGET, and verify the output."""
    return compact_lines(read_lines_with_metadata(spark, bronze), target)


def corrupt(
    spark: SparkSession,
    readings: str,
    target: str,
    dropout: float = FaultRates.dropout,
    spike: float = FaultRates.spike,
    duplicate: float = FaultRates.duplicate,
    seed: int = 42,
) -> None:
    """Inject reproducible faults into Parquet readings and write the result as a bronze folder for load tests."""
    rates = FaultRates(dropout, spike, duplicate)
    write_faulty_bronze(
        inject_faults(spark.read.parquet(readings), rates, seed), target
    )


def validate(spark: SparkSession, bronze: str, folder: str) -> DataFrame:
    """Split a bronze folder into FOLDER/quarantine and FOLDER/accepted, and report rule violations."""
    tagged_df, _ = quarantine_readings(_parsed(spark, bronze), folder)
    return (
        tagged_df.groupBy("severity", "reasons")
        .count()
        .orderBy("count", ascending=False)
    )


def build_silver(
    spark: SparkSession, bronze: str, roster: str, silver: str, dead_letters: str
) -> str:
    """Rebuild silver from a bronze folder and a folder of roster documents, and write the dead letters."""
    return run_silver_job(spark, bronze, roster, silver, dead_letters).report()


def hourly_silver(
    spark: SparkSession,
    bronze: str,
    roster: str,
    silver: str,
    dead_letters: str,
    runs: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Do what build-silver does, for the files that no run has seen, and report the log in RUNS (default: SILVER.runs).

    With RUN_AT, files that landed after the last full hour before it wait for a later run.
    """
    job = HourlySilverJob(
        spark, silver, dead_letters, runs or f"{silver.rstrip('/')}.runs"
    )
    print(job.run_on_folders(bronze, roster, run_at).report())
    return job.run_log().orderBy("run_at", ascending=False)


def merge_silver(
    spark: SparkSession,
    bronze: str,
    athletes: str,
    silver: str,
    quarantine: str,
    load: str,
) -> None:
    """Insert new bronze events into a silver folder with load ID LOAD. Existing events are never updated."""
    table = SilverTable(spark, silver)
    quarantine_table = PartitionedJsonTable(spark, quarantine, LANDED_RECORD_SCHEMA)
    merge_load(
        table,
        _parsed(spark, bronze),
        spark.read.parquet(athletes),
        quarantine_table,
        load,
    )


def upsert_silver(spark: SparkSession, bronze: str, athletes: str, silver: str) -> None:
    """Upsert a bronze folder into silver, producing the same result as a full recompute."""
    upsert_load(
        SilverTable(spark, silver), _parsed(spark, bronze), spark.read.parquet(athletes)
    )


def upsert_roster(
    spark: SparkSession, athletes: str, roster: str, folder: str
) -> DataFrame:
    """Upsert a folder of roster documents into the athlete table in FOLDER, which is seeded from ATHLETES."""
    table = AthleteTable(spark, folder)
    table.seed(spark.read.parquet(athletes))
    return table.apply(read_uploads(spark, roster))


def restate_silver(spark: SparkSession, silver: str, athletes: str) -> DataFrame:
    """Backfill names and countries in silver from the roster, and report the changed rows."""
    return backfill_roster_details(
        SilverTable(spark, silver).dated, spark.read.parquet(athletes)
    )


def replay_letters(spark: SparkSession, bronze: str, dead_letters: str) -> DataFrame:
    """Replay dead letters that are only missing an ID into BRONZE/recovered, and report every dead letter's outcome."""
    recovered_table = JsonTable(spark, f"{bronze}/recovered", schema.READING_SCHEMA)
    return DeadLetterStore(spark, dead_letters, RAW_DEAD_LETTER_SCHEMA).replay(
        _parsed(spark, bronze), recovered_table
    )


def release_bronze(
    spark: SparkSession,
    bronze: str,
    roster: str,
    silver: str,
    dead_letters: str,
    cutoff: datetime,
    log: str | None = None,
) -> DataFrame:
    """Persist files ingested before CUTOFF to silver and the dead-letter store, and report which are safe to delete.

    Deletable files are also recorded in LOG (default: SILVER.released). The bronze folder is not modified.
    """
    retention = BronzeRetention(
        spark, silver, dead_letters, log or f"{silver.rstrip('/')}.released"
    )
    return retention.release(
        read_all_lines_with_metadata(spark, bronze), read_roster(spark, roster), cutoff
    )


def load(
    spark: SparkSession,
    silver: str,
    table: str = SILVER_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Create or replace a warehouse table from a silver folder, and report a load summary by date."""
    return summarise_load(load_warehouse(spark, silver, table, location)).orderBy(
        "event_date"
    )


def gold(
    spark: SparkSession,
    silver: str | None = None,
    table: str = SILVER_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Query the gold view over a warehouse table or a silver folder, newest first."""
    return sort_newest_first(
        create_gold_view(
            spark, _resolve_table_name(spark, silver, table), strict=strict
        )
    )


def publish_gold(
    spark: SparkSession, table: str = SILVER_TABLE, view: str = GOLD_VIEW
) -> None:
    """Register the gold view over a warehouse table in the catalog so that any session can query it."""
    publish_gold_view(spark, table, view)


def refresh_gold(spark: SparkSession, silver: str, bronze: str, folder: str) -> None:
    """Build the gold metrics and leaderboard from silver in FOLDER once, then refresh the rows affected by BRONZE."""
    silver_df = spark.read.parquet(silver)
    readings_df = _parsed(spark, bronze)
    for table in (
        MetricsTable(spark, f"{folder}/metrics"),
        LeaderboardTable(spark, f"{folder}/leaderboard"),
    ):
        table.build(silver_df)
        table.refresh(readings_df, silver_df)


def dashboard(
    spark: SparkSession,
    silver: str | None = None,
    table: str = SILVER_TABLE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report row count, lag behind AS_OF (default: now) and active sensors for a warehouse table or silver folder."""
    return compute_health_metrics(
        spark, _resolve_table_name(spark, silver, table), as_of
    )


def sql(
    spark: SparkSession,
    statement: str,
    silver: str | None = None,
    table: str = SILVER_TABLE,
) -> DataFrame:
    """Run a Spark SQL statement against the silver table and its gold view."""
    _resolve_table_name(spark, silver, table)
    if GOLD_VIEW in statement.lower():
        create_gold_view(spark, table)
    return spark.sql(statement)


def all_layers(
    spark: SparkSession,
    source: str,
    athletes: str,
    lake: str,
    topic: str = kafka.TOPIC,
    kafka_settings: Path | None = None,
) -> DataFrame:
    """Process the topic through bronze and silver under LAKE, and report the gold view, newest first."""
    messages_df = _read_message_stream(spark, source, topic, kafka_settings)
    return sort_newest_first(
        run_medallion_pipeline(messages_df, spark.read.parquet(athletes), lake)
    )


def stream(
    spark: SparkSession, job: str, source: str, folder: str, every: str | None = None
) -> DataFrame:
    """Run a streaming job on a Parquet folder until it catches up, or indefinitely with trigger interval EVERY."""
    job_class, source_schema = _get_choice(STREAM_JOBS, job)
    stream_job = job_class(spark, folder)
    stream_job.start(
        stream_files(spark, source, source_schema, stream_job.needs_order), every
    ).awaitTermination()
    return stream_job.read()


def stream_silver(
    spark: SparkSession,
    source: str,
    athletes: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Stream bronze readings from a Parquet folder into FOLDER/silver."""
    job = StreamingSilver(spark, folder, spark.read.parquet(athletes))
    job.start(
        stream_files(spark, source, schema.BRONZE_SCHEMA, job.needs_order), every
    ).awaitTermination()


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a registered query against a folder of tables."""
    return _get_choice(QUERIES, name)(spark, tables)


def _get_choice[Choice](choices: dict[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise UsageError(
            f"there is no {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def _parsed(spark: SparkSession, bronze: str) -> DataFrame:
    return materialize(read_landed_records(spark, bronze), "landed")


def _resolve_table_name(spark: SparkSession, silver: str | None, table: str) -> str:
    if silver:
        register_folder(spark, silver, table)
    return table


def _kafka_options(address: str, settings: Path | None) -> dict[str, str]:
    return kafka.kafka_options(
        address.removeprefix(KAFKA), settings and kafka.read_client_settings(settings)
    )


def _read_message_stream(
    spark: SparkSession, source: str, topic: str, settings: Path | None
) -> DataFrame:
    if source.startswith(KAFKA):
        return kafka.subscribe(spark, _kafka_options(source, settings), topic)
    return kafka.subscribe_to_folder(spark, source)


def _topic_view(
    spark: SparkSession, source: str, topic: str, settings: Path | None
) -> TopicView:
    if source.startswith(KAFKA):
        return partial(
            kafka.read_retained, spark, _kafka_options(source, settings), topic
        )
    return lambda since: kafka.read_folder(spark, source)
