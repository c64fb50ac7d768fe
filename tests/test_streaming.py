"""Tests that streaming jobs produce the expected results across micro-batches, restarts and crashes."""

import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from athlytics.functions.times import DAY, parse_event_time, period_index
from athlytics.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA, ROSTER_SCHEMA, SILVER_SCHEMA
from athlytics.sources.batch_log import BatchTable
from athlytics.sources.json_folder import JsonTable
from athlytics.sources.replay import balanced_batch_number, replay
from athlytics.sources.tables import read_athletes, read_table, stream_files
from athlytics.streaming import queries
from athlytics.streaming.aggregates import MinuteFigures, NewestReadings, RedZoneAlerts
from athlytics.streaming.all_layers import run_medallion_pipeline
from athlytics.streaming.cleaning import LatenessGate, StreamingSilver, ResendFilter
from athlytics.streaming.gold import LiveMetrics, LivePodium
from athlytics.streaming.health import MonitoredIngestion, build_health_report
from athlytics.streaming.ingest import BronzeMessageIngestion, QuarantineSplit
from athlytics.streaming.silences import SilenceAlerts
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from tests.crashing import crash_after
from tests.rows import as_line, at, column, data_files, frame, make_message, reading


def any_order(rows):
    return F.pmod(F.hash(*rows.columns), F.lit(3))


def landing_order(rows):
    return balanced_batch_number(rows, F.col("landed_at"), 4)


def event_order(rows):
    return balanced_batch_number(rows, parse_event_time(F.col("timestamp")), 4)


def landing_dates(rows):
    return period_index(F.col("landed_at"), DAY)


def replay_with_crashes(job, rows, assign_batches):
    """Replay `rows` through the job with two injected crashes and return its output.

    The second batch fails after its first write. The third fails after its last write, before Spark commits it.
    """
    crashes = iter(
        [None, crash_after(BatchTable, "write"), crash_after(type(job), "store")]
    )

    def start_query(stream_df):
        if crash := next(crashes, None):
            with crash:
                job.start(stream_df).awaitTermination()
        return job.start(stream_df)

    replay(rows, assign_batches(rows), start_query)
    assert next(crashes, None) is None
    return job.read()


def append_and_run(job, schema, rows):
    """Append rows to the job's source and run the job until all available data is processed."""
    frame(job.spark, schema, rows).write.parquet(f"{job.folder}/source", mode="append")
    job.start(
        stream_files(job.spark, f"{job.folder}/source", schema)
    ).awaitTermination()


@pytest.mark.parametrize(
    ("definition", "job_class", "table", "batches"),
    [
        ("topic_to_bronze", BronzeMessageIngestion, "topic_messages", any_order),
        ("stream_quarantine_split", QuarantineSplit, "topic_messages", any_order),
        ("stream_dedup", ResendFilter, "bronze_telemetry", any_order),
        ("stream_athlete_state", NewestReadings, "bronze_telemetry", any_order),
        ("stream_late_rows", LatenessGate, "bronze_telemetry", landing_dates),
        ("stream_sensor_silences", SilenceAlerts, "bronze_telemetry", landing_order),
        ("stream_red_zone_alerts", RedZoneAlerts, "warehouse_telemetry", any_order),
        ("stream_live_leaderboard", LivePodium, "warehouse_telemetry", any_order),
        ("stream_gold_metrics", LiveMetrics, "warehouse_telemetry", event_order),
    ],
)
def test_job_writes_exactly_once_across_crashes(
    spark, tmp_path, awkward_folder, definition, job_class, table, batches
):
    result_df = replay_with_crashes(
        job_class(spark, str(tmp_path)),
        read_table(spark, awkward_folder, table),
        batches,
    )
    assert_matches_reference_sql(result_df, awkward_folder, definition)


def test_streaming_silver_matches_reference_sql_after_crashes(
    spark, tmp_path, awkward_folder
):
    job = StreamingSilver(spark, str(tmp_path), read_athletes(spark, awkward_folder))
    result_df = replay_with_crashes(
        job, read_table(spark, awkward_folder, "bronze_telemetry"), landing_order
    )
    assert_matches_reference_sql(result_df, awkward_folder, "stream_silver")


def assert_minute_metrics_match(metrics_df, tables):
    expected = {
        start: metrics
        for start, *metrics in run_reference_sql(tables, "exact_minute_figures")
    }
    assert_same_rows(
        metrics_df.drop("active_sensors"),
        [(start, *metrics[:-1]) for start, metrics in expected.items()],
    )
    for row in metrics_df.collect():
        assert row.active_sensors == pytest.approx(
            expected[row.window_start][-1], rel=0.1, abs=2
        )


def test_minute_metrics_are_exact_except_approximate_sensor_count(spark, sample_tables):
    assert_minute_metrics_match(
        queries.stream_minute_kpis(spark, sample_tables), sample_tables
    )


def test_minute_metrics_match_reference_sql_after_crashes(
    spark, tmp_path, awkward_folder
):
    bronze_df = read_table(spark, awkward_folder, "bronze_telemetry")
    metrics_df = replay_with_crashes(
        MinuteFigures(spark, str(tmp_path)), bronze_df, any_order
    )
    assert_minute_metrics_match(metrics_df, awkward_folder)


def test_ingestion_preserves_extra_fields_and_quarantines_undecodable_bytes(
    spark, tmp_path
):
    # The undecodable values are synthetic test data.
    payload = {"event_uuid": "a", "battery": {"level": 7}}
    undecodable = [None, b"", b"\xff", b"{broken"]
    job = BronzeMessageIngestion(spark, str(tmp_path))
    append_and_run(
        job,
        MESSAGE_SCHEMA,
        [
            make_message(*entry)
            for entry in enumerate([*undecodable, json.dumps(payload, indent=2)])
        ],
    )
    assert [json.loads(row.line) for row in job.bronze.read().collect()] == [payload]
    assert column(job.quarantine.read(), "msg_value", by="msg_offset") == undecodable


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    job = NewestReadings(spark, f"{tmp_path}/job")
    query = job.start(
        stream_files(spark, str(source_dir), BRONZE_SCHEMA), every="100 milliseconds"
    )
    try:
        for row in (reading("newer", 5), reading("late", 1)):
            frame(spark, BRONZE_SCHEMA, [row]).write.parquet(
                str(source_dir), mode="append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("event_uuid", "packets"), [("newer", 2)])


def test_inactivity_alert_opens_on_timeout_and_closes_when_sensor_resumes(
    spark, tmp_path
):
    job = SilenceAlerts(spark, str(tmp_path))
    append_and_run(
        job,
        BRONZE_SCHEMA,
        [
            reading("a", landed_at=at(0)),
            reading("b", athlete_id=None, landed_at=at(300)),
        ],
    )
    assert job.read().isEmpty()
    append_and_run(
        job, BRONZE_SCHEMA, [reading("c", athlete_id=None, landed_at=at(301))]
    )
    assert_same_rows(job.read(), [("ada", at(0), None)])
    append_and_run(job, BRONZE_SCHEMA, [reading("d", landed_at=at(900))])
    assert_same_rows(job.read(), [("ada", at(0), at(900))])


def test_late_reading_can_retract_red_zone_alert(spark, tmp_path):
    job = RedZoneAlerts(spark, str(tmp_path))
    append_and_run(
        job,
        SILVER_SCHEMA,
        [reading(str(second), second, heart_rate=170.0) for second in range(10)],
    )
    assert column(job.read(), "window_start", by="window_start") == [
        at(-20),
        at(-10),
        at(0),
    ]
    append_and_run(job, SILVER_SCHEMA, [reading("late", -1)])
    assert_same_rows(job.read(), [("ada", at(0), 10, 170.0)])


def test_health_report_classifies_lag_bad_data_and_inactivity_without_changing_past_batches(
    spark, tmp_path
):
    # All messages are synthetic; the last one is intentionally malformed.
    messages = [
        make_message(0, as_line(reading("a"))),
        make_message(5, as_line(reading("b", 900)), 900),
        make_message(6, "{", 900),
    ]
    job = MonitoredIngestion(
        spark, str(tmp_path), lambda since: frame(spark, MESSAGE_SCHEMA, messages)
    )
    for message in messages:
        append_and_run(job, MESSAGE_SCHEMA, [message])
    report_df = build_health_report(spark, job.folder, as_of=at(1000))
    expected = [
        (2, 900, 1000, "LAGGING"),
        (1, 0, 1000, "HEALTHY"),
        (0, 0, None, "DEGRADED"),
    ]
    assert_same_rows(
        report_df.select("backlog", "lag_seconds", "device_delay_p50_ms", "status"),
        expected,
    )
    assert all("/ledger/" in file for file in report_df.inputFiles())
    assert column(
        build_health_report(spark, job.folder, as_of=at(2000)), "status", by="batch_no"
    )[3:] == ["SILENT"]

    rows_before = report_df.collect()
    messages.append(make_message(7, as_line(reading("c", 2000)), 2000))
    append_and_run(job, MESSAGE_SCHEMA, messages[3:])
    updated_report_df = build_health_report(spark, job.folder, as_of=at(2001))
    assert_same_rows(updated_report_df.filter("batch_no < 3"), rows_before)
    assert column(updated_report_df, "status", by="batch_no")[3:] == ["HEALTHY"]


def test_backfilled_file_is_ingested_regardless_of_age(spark, tmp_path):
    job = BronzeMessageIngestion(spark, str(tmp_path))
    append_and_run(job, MESSAGE_SCHEMA, [make_message(1, as_line(reading("recent")))])
    frame(
        spark, MESSAGE_SCHEMA, [make_message(0, as_line(reading("old")))]
    ).write.parquet(f"{tmp_path}/backfill")
    for file in data_files(tmp_path / "backfill"):
        os.utime(
            file.rename(tmp_path / "source" / file.name), (time.time() - 9 * DAY,) * 2
        )
    append_and_run(job, MESSAGE_SCHEMA, [])
    assert column(job.read(), "event_uuid") == ["old", "recent"]


@pytest.mark.parametrize(
    "job_class", [LiveMetrics, SilenceAlerts, LatenessGate, StreamingSilver]
)
def test_order_dependent_job_fails_on_out_of_order_batch(spark, tmp_path, job_class):
    extra_args = (
        [frame(spark, ROSTER_SCHEMA, [])] if job_class is StreamingSilver else []
    )
    job = job_class(spark, str(tmp_path), *extra_args)
    append_and_run(job, BRONZE_SCHEMA, [reading("later", 1000)])
    append_and_run(job, BRONZE_SCHEMA, [])
    rows_before = job.read().collect()
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        append_and_run(job, BRONZE_SCHEMA, [reading("earlier")])
    assert job.needs_order
    assert_same_rows(job.read(), rows_before)


def test_health_monitor_accounts_for_every_message(spark, tables):
    batches = queries.stream_health_monitor(spark, tables).orderBy("batch_no").collect()
    count_sql = "SELECT count(*), count(*) FILTER (NOT is_object) FROM defined"
    ((message_count, undecodable_count),) = run_reference_sql(
        tables, "topic_records", count_sql
    )
    assert (
        sum(batch.messages for batch in batches)
        == batches[0].messages + batches[0].backlog
        == message_count
    )
    assert sum(batch.undecodable for batch in batches) == undecodable_count
    assert (batches[-1].backlog, batches[-1].lag_seconds) == (0, 0)


def test_medallion_pipeline_is_idempotent_after_crash(spark, tmp_path):
    payloads = [
        as_line(reading("a", heart_rate=300)),
        as_line(reading("b", speed=9)),
        as_line(reading(None)),
        None,
    ]
    frame(
        spark, MESSAGE_SCHEMA, [make_message(*entry) for entry in enumerate(payloads)]
    ).write.parquet(f"{tmp_path}/topic")
    topic_df = stream_files(spark, f"{tmp_path}/topic", MESSAGE_SCHEMA)
    athletes_df = frame(spark, ROSTER_SCHEMA, [("ada", "Ada", None)])

    def run_pipeline():
        return run_medallion_pipeline(
            topic_df, athletes_df, f"{tmp_path}/lake", "lake_silver", "lake_gold"
        )

    with crash_after(JsonTable, "top_up"):
        run_pipeline()
    for _ in range(2):
        assert_same_rows(
            run_pipeline().select("name", "hr_bpm", "current_rank"),
            [("Ada", 220.0, 2), ("Ada", 160.0, 1)],
        )
    assert not spark.catalog.getTable("lake_silver").isTemporary
    assert spark.read.text(f"{tmp_path}/lake/dead_letters/all").count() == 2
