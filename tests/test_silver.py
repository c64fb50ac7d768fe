"""Tests for silver job output, idempotency and crash recovery."""

import json
import math
import os
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from athlytics import files
from athlytics.functions.times import DAY, HOUR
from athlytics.operators import skew
from athlytics.plans.silver import queries
from athlytics.plans.silver.batch_job import run_silver_job
from athlytics.plans.silver.dead_letters import (
    RAW_DEAD_LETTER_SCHEMA,
    DeadLetterStore,
    quarantine_readings,
)
from athlytics.plans.silver.hourly import HourlySilverJob
from athlytics.plans.silver.incremental import merge_load, upsert_load
from athlytics.plans.silver.roster import AthleteTable, backfill_roster_details
from athlytics.plans.silver.table import SilverTable
from athlytics.plans.silver.warehouse import LoadError, load_warehouse
from athlytics.schema import (
    BRONZE_SCHEMA,
    READING_SCHEMA,
    ROSTER_SCHEMA,
    ROSTER_UPLOAD_SCHEMA,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
)
from athlytics.sources.batch_log import BatchTable
from athlytics.sources.dated_table import DatePartitionedTable, PartitionLayoutError
from athlytics.sources.json_folder import JsonTable, PartitionedJsonTable
from athlytics.sources.tables import read_athletes, read_bronze
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from tests.crashing import crash_after
from tests.rows import as_line, at, column, data_files, frame, reading


@pytest.fixture
def athletes(spark):
    return frame(spark, ROSTER_SCHEMA, [("ada", "Ada", "Norland")])


def test_batch_job_routes_and_cleans_records_across_reruns(spark, tmp_path):
    bronze_dir, roster_dir, silver_dir, dead_letter_dir = (
        tmp_path / name for name in ("bronze", "roster", "silver", "letters")
    )
    bronze_dir.mkdir()
    roster_dir.mkdir()
    spike = reading("spike", heart_rate=300)
    rows = [
        reading("limit", heart_rate=220),
        spike,
        spike,
        reading("guest", athlete_id="bo"),
        reading(None),
    ]
    # All lines are synthetic; the last one is intentionally malformed.
    (bronze_dir / "first.json").write_text(
        "\n".join([*map(as_line, rows), "", "{broken"])
    )
    (roster_dir / "team.json").write_text(
        json.dumps([{"athlete_id": "ada", "name": "Ada"}], indent=2)
    )
    paths = list(map(str, (bronze_dir, roster_dir, silver_dir, dead_letter_dir)))

    result = run_silver_job(spark, *paths)
    assert (result.ingested, result.missing, result.quarantined) == (6, 2, 4)
    assert "'name': 'Ada'" in result.report()
    expected = [
        ("limit", 220.0, "Ada"),
        ("spike", 220.0, "Ada"),
        ("guest", 100.0, None),
    ]
    assert_same_rows(result.silver.select("event_uuid", "heart_rate", "name"), expected)

    (bronze_dir / "second.json").write_text(as_line(spike))
    assert run_silver_job(spark, *paths).silver.count() == 3
    dead_letters_df = (
        DeadLetterStore(spark, str(dead_letter_dir), RAW_DEAD_LETTER_SCHEMA)
        .read()
        .select("folder", "heart_rate", "raw_text")
    )
    rejected = [
        (folder, *record)
        for folder in ("missing", "all")
        for record in ((100.0, None), (None, "{broken"))
    ]
    assert_same_rows(dead_letters_df, rejected + [("all", 300.0, None)] * 3)


def test_dead_letter_folder_is_empty_when_no_records_are_routed_to_it(spark, tmp_path):
    dead_letters = DeadLetterStore(spark, str(tmp_path))
    dead_letters.route(
        frame(spark, READING_SCHEMA, [reading("a"), reading("b", heart_rate=math.nan)])
    )
    assert_same_rows(
        dead_letters.read().select("folder", "heart_rate"), [("all", math.nan)]
    )


def test_dead_letter_replay_matches_reference_sql_and_assigns_unique_ids(spark, tables):
    outcomes_df = queries.dead_letter_replay(spark, tables)
    assert_same_rows(
        outcomes_df.drop("replay_uuid"),
        run_reference_sql(tables, "dead_letter_outcomes"),
    )
    assert outcomes_df.filter(
        F.isnotnull("replay_uuid") != (F.col("outcome") == "recovered")
    ).isEmpty()
    id_count, distinct_id_count = outcomes_df.agg(
        F.count("replay_uuid"), F.count_distinct("replay_uuid")
    ).first()
    assert id_count == distinct_id_count > 0


def test_replayed_dead_letter_is_recovered_once_and_not_requeued(spark, tmp_path):
    blank = reading("blank", heart_rate=None)
    resent = reading("resent", heart_rate=None)
    bronze_df = frame(
        spark,
        READING_SCHEMA,
        [reading(None), reading(None), blank, blank, resent, reading("resent")],
    )
    dead_letters = DeadLetterStore(spark, str(tmp_path))
    recovered = JsonTable(spark, f"{tmp_path}/recovered", READING_SCHEMA)
    dead_letters.route(bronze_df)
    with crash_after(JsonTable, "top_up"):
        dead_letters.replay(bronze_df, recovered)
    dead_letters.replay(bronze_df, recovered)
    dead_letters.route(bronze_df)
    assert column(dead_letters.replay(bronze_df, recovered), "outcome") == ["kept"]
    assert column(dead_letters.missing.read(), "event_uuid") == ["blank", "blank"]
    assert [
        event_uuid[:7] for event_uuid in column(recovered.read(), "event_uuid")
    ] == ["replay-"]


def test_flagged_readings_are_quarantined_and_accepted(spark, tmp_path):
    bronze_df = frame(
        spark,
        BRONZE_SCHEMA,
        [
            reading("a"),
            reading("b", speed=-1.0, timestamp=""),
            reading("c", heart_rate=None),
        ],
    )
    quarantine_readings(bronze_df, str(tmp_path))
    quarantined_df, accepted_df = quarantine_readings(bronze_df, str(tmp_path))
    expected = [
        ("b", "bad_timestamp,negative_speed", "flag"),
        ("c", "missing_hr", "reject"),
    ]
    assert_same_rows(
        quarantined_df.select("event_uuid", "reasons", "severity"), expected
    )
    assert column(accepted_df, "event_uuid") == ["a", "b"]


def make_hourly_job(spark, lake_dir):
    return HourlySilverJob(
        spark, f"{lake_dir}/silver", f"{lake_dir}/letters", f"{lake_dir}/runs"
    )


def land(folder, name, lines, offset_seconds=0):
    """Write a file and set its modification time to `offset_seconds` after the base test timestamp."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines))
    os.utime(folder / name, (at(offset_seconds).replace(tzinfo=UTC).timestamp(),) * 2)


def test_late_arriving_file_is_ingested_once_in_next_run(spark, tmp_path):
    job = make_hourly_job(spark, tmp_path)
    bronze_dir = tmp_path / "bronze"
    roster_dir = tmp_path / "roster"
    land(roster_dir, "team", ["[]"])
    ingested_counts = []
    mtime_offsets = [1, HOUR - 2, -9 * DAY, 2 * HOUR, 2 * HOUR]
    for name, mtime_offset, run_hour in zip("abcdd", mtime_offsets, [1, 2, 2, 2, 3]):
        land(bronze_dir, name, [as_line(reading(name))], mtime_offset)
        ingested_counts.append(
            job.run_on_folders(
                str(bronze_dir), str(roster_dir), at(run_hour * HOUR)
            ).ingested
        )
    assert ingested_counts == [1, 1, 1, 0, 1]
    assert_same_rows(
        job.run_log(),
        [
            (at(hour * HOUR), count, 0, 0, count)
            for hour, count in [(1, 1), (2, 3), (3, 4)]
        ],
    )
    assert column(job.silver.read(), "event_uuid") == list("abcd")


@pytest.mark.parametrize(
    "crash",
    [(DatePartitionedTable, "rewrite_dates", 2), (files, "move", 1)],
    ids=["silver", "letters"],
)
def test_scheduled_runs_match_batch_job_after_crash(spark, tmp_path, crash):
    job = make_hourly_job(spark, tmp_path)
    bronze_dir = tmp_path / "bronze"
    roster_dir = tmp_path / "roster"
    spike = as_line(reading("spike", heart_rate=300))
    input_paths = (str(bronze_dir), str(roster_dir))
    # All lines are synthetic; the first two bronze files end with an intentionally malformed line.
    land(bronze_dir, "first", [as_line(reading("moves", DAY)), spike, "{broken"])
    land(roster_dir, "first", ['{"athlete_id": "ada", "name": "Ada"}'])
    job.run_on_folders(*input_paths)
    land(
        bronze_dir,
        "second",
        [as_line(reading("moves")), spike, as_line(reading(None)), "{broken"],
    )
    land(
        roster_dir,
        "second",
        ['[{"athlete_id": "ada", "name": "Ada"},', '{"athlete_id": "ada"}]'],
    )
    with crash_after(*crash):
        job.run_on_folders(*input_paths)
    land(bronze_dir, "third", [as_line(reading("guest", athlete_id="bo"))])
    assert job.run_on_folders(*input_paths).ingested == 5

    batch_run = run_silver_job(
        spark, *input_paths, f"{tmp_path}/batch/silver", f"{tmp_path}/batch/letters"
    )
    assert_same_rows(
        job.silver.read().select(*SILVER_COLUMNS),
        batch_run.silver.select(*SILVER_COLUMNS),
    )
    assert_same_rows(
        job.dead_letters.read(),
        DeadLetterStore(
            spark, f"{tmp_path}/batch/letters", RAW_DEAD_LETTER_SCHEMA
        ).read(),
    )
    assert job.dead_letters.read().filter("raw_text = '{broken'").count() == 4
    assert_same_rows(
        job.run_log(),
        [(at(HOUR), batch_run.ingested, batch_run.missing, batch_run.quarantined, 3)],
    )


def test_hourly_job_handles_failures_reruns_and_missed_hours(spark, tmp_path, athletes):
    rows = [
        reading("a"),
        reading(None),
        reading("a", HOUR),
        reading("b", HOUR, heart_rate=300.0),
    ]
    bronze_df = frame(
        spark,
        BRONZE_SCHEMA,
        [*rows, reading("c", 3 * HOUR), reading("too new", 5 * HOUR)],
    )
    job = make_hourly_job(spark, tmp_path)
    job.run(bronze_df, athletes, at(HOUR))
    with crash_after(BatchTable, "write", calls=2):
        job.run(bronze_df, athletes, at(2 * HOUR))
    for run_at in (at(5.5 * HOUR), at(5.5 * HOUR), at(HOUR)):
        job.run(bronze_df, athletes, run_at)
    expected_log = [
        (at(HOUR), 2, 1, 1, 1),
        (at(2 * HOUR), 4, 1, 2, 2),
        (at(4 * HOUR), 5, 1, 2, 3),
    ]
    assert_same_rows(job.run_log(), expected_log)
    expected_silver = [("a", 100.0, "Ada"), ("b", 220.0, "Ada"), ("c", 100.0, "Ada")]
    assert_same_rows(
        job.silver.read().select("event_uuid", "heart_rate", "name"), expected_silver
    )
    assert column(job.dead_letters.all.read(), "heart_rate") == [100.0, 300.0]


def test_warehouse_load_is_idempotent(spark, tmp_path):
    silver_df = frame(
        spark, SILVER_SCHEMA, [reading("a"), reading("b", timestamp=None)]
    )
    silver_df.write.parquet(f"{tmp_path}/silver")
    for _ in range(2):
        load_warehouse(spark, f"{tmp_path}/silver", "loaded_twice")
    assert_same_rows(
        spark.sql("SELECT * EXCEPT (event_date) FROM loaded_twice"), silver_df
    )


def test_row_count_mismatch_fails_load_and_preserves_existing_table(
    spark, tmp_path, monkeypatch
):
    for name, event_uuids in (("old", "a"), ("new", "bc")):
        frame(spark, SILVER_SCHEMA, map(reading, event_uuids)).write.parquet(
            f"{tmp_path}/{name}"
        )
    load_warehouse(spark, f"{tmp_path}/old", "guarded")
    original_overwrite = DatePartitionedTable.overwrite
    monkeypatch.setattr(
        DatePartitionedTable,
        "overwrite",
        lambda table, df: original_overwrite(table, df.limit(1)),
    )
    with pytest.raises(LoadError, match="1 of 2 rows"):
        load_warehouse(spark, f"{tmp_path}/new", "guarded")
    assert column(spark.table("guarded"), "event_uuid") == ["a"]


def test_unpartitioned_table_is_rejected_before_any_write(spark, tmp_path):
    frame(spark, SILVER_SCHEMA, [reading("a")]).write.parquet(f"{tmp_path}/silver")
    land(tmp_path / "bronze", "first", [as_line(reading(None))])
    files_before = data_files(tmp_path)
    with pytest.raises(PartitionLayoutError):
        run_silver_job(
            spark,
            *(
                f"{tmp_path}/{name}"
                for name in ("bronze", "bronze", "silver", "letters")
            ),
        )
    with pytest.raises(PartitionLayoutError):
        make_hourly_job(spark, tmp_path)
    assert data_files(tmp_path) == files_before


def test_warehouse_load_rejects_schema_mismatch(spark, tmp_path):
    frame(spark, SILVER_SCHEMA, [reading("a")]).withColumn(
        "speed", F.lit("fast")
    ).write.parquet(f"{tmp_path}/silver")
    with pytest.raises(LoadError, match="speed:double"):
        load_warehouse(spark, f"{tmp_path}/silver", "never_loaded")
    assert not spark.catalog.tableExists("never_loaded")


def test_merge_is_idempotent_after_partial_commit(spark, tmp_path, athletes):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    quarantine = PartitionedJsonTable(spark, f"{tmp_path}/bad", BRONZE_SCHEMA)
    silver.append(frame(spark, SILVER_SCHEMA, [reading("a")]))
    rows = [
        reading("a", heart_rate=50.0),
        reading("b", heart_rate=300.0),
        reading("c", -DAY),
        reading(None),
    ]
    # Simulate a partial commit, which leaves some of the load's rows in both outputs.
    for committed_rows in (rows[:2], rows, rows):
        merge_load(
            silver,
            frame(spark, BRONZE_SCHEMA, committed_rows),
            athletes,
            quarantine,
            "load",
        )
    expected = [("a", 100.0, None), ("b", 220.0, "load"), ("c", 100.0, "load")]
    assert_same_rows(silver.read().select("event_uuid", "heart_rate", "load"), expected)
    assert column(quarantine.read(), "event_uuid") == [None, "b"]


def test_silver_matches_reference_sql_when_roster_exceeds_broadcast_threshold(
    spark, awkward_tables, monkeypatch
):
    assert skew.fits_broadcast(read_athletes(spark, awkward_tables))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    assert not skew.fits_broadcast(read_athletes(spark, awkward_tables))
    assert_matches_reference_sql(
        queries.bronze_to_silver(spark, awkward_tables),
        awkward_tables,
        "bronze_to_silver",
    )


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(
    spark, tmp_path, athletes
):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    initial_rows = [
        reading("moves"),
        reading("stays", DAY),
        reading("undated", timestamp=None),
    ]
    upsert_load(silver, frame(spark, BRONZE_SCHEMA, initial_rows), athletes)
    unaffected_files = data_files(tmp_path / "silver" / "event_date=2026-04-21")
    updates_df = frame(
        spark,
        BRONZE_SCHEMA,
        [reading("moves", -DAY), reading("stays", DAY + 1), reading("undated", -DAY)],
    )
    with crash_after(DatePartitionedTable, "rewrite_dates"):
        upsert_load(silver, updates_df, athletes)
    upsert_load(silver, updates_df, athletes)
    files_after_retry = data_files(tmp_path)
    upsert_load(silver, updates_df, athletes)
    assert [event_date.day for event_date in column(silver.read(), "event_date")] == [
        19,
        21,
        19,
    ]
    assert unaffected_files and unaffected_files < files_after_retry == data_files(
        tmp_path
    )


def test_upsert_of_new_and_duplicate_events_skips_indexed_files(
    spark, tmp_path, athletes
):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    for row in (reading("old"), reading("newer", DAY)):
        upsert_load(silver, frame(spark, BRONZE_SCHEMA, [row]), athletes)
    # Intentionally corrupt the file so that any attempt to read it fails.
    for file in data_files(tmp_path / "silver" / "event_date=2026-04-20"):
        file.write_bytes(bytes(100))
    upsert_load(
        silver,
        frame(spark, BRONZE_SCHEMA, [reading("old"), reading("newest", DAY)]),
        athletes,
    )
    assert column(silver.read().filter("event_date = '2026-04-21'"), "event_uuid") == [
        "newer",
        "newest",
    ]
    assert len(data_files(tmp_path / "silver" / "event_date=2026-04-20")) == 1


def test_upsert_deduplicates_by_sort_order_with_null_duplicate_and_empty_input(
    spark, tmp_path, athletes
):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    empty_id_row = reading("", athlete_id=None, timestamp=None)
    first_batch = [
        empty_id_row,
        empty_id_row,
        reading(None),
        reading("spike", heart_rate=math.nan),
        reading("a", athlete_id=None),
    ]
    second_batch = [
        empty_id_row,
        reading("spike", heart_rate=300.0, speed=9.0),
        reading("a"),
        reading("b", heart_rate=None),
    ]
    for batch in (first_batch, second_batch * 2, []):
        upsert_load(silver, frame(spark, BRONZE_SCHEMA, batch), athletes)
    expected = [
        ("", 100.0, 5.0, None),
        ("spike", 220.0, 9.0, "Ada"),
        ("a", 100.0, 5.0, "Ada"),
    ]
    assert_same_rows(
        silver.read().select("event_uuid", "heart_rate", "speed", "name"), expected
    )


def test_incremental_loads_match_full_recompute(spark, tmp_path, awkward_tables):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    bronze_df = read_bronze(spark, awkward_tables)
    for bucket in range(2):
        batch_df = bronze_df.filter(
            F.pmod(F.hash(*bronze_df.columns), F.lit(2)) == bucket
        )
        upsert_load(silver, batch_df, read_athletes(spark, awkward_tables))
    result_df = silver.read().select(*SILVER_COLUMNS, "event_date")
    assert_matches_reference_sql(result_df, awkward_tables, "silver_partition_refresh")


def test_roster_backfill_is_idempotent(spark, tmp_path, athletes):
    rows = [
        reading("a", name="ADA"),
        reading("b", athlete_id="left", name="Bo", timestamp=None),
    ]
    silver = SilverTable(spark, f"{tmp_path}/silver")
    silver.append(
        frame(
            spark,
            SILVER_SCHEMA,
            [*rows, reading("c", DAY, name="Ada", country="Norland")],
        )
    )
    assert column(backfill_roster_details(silver.dated, athletes), "old_name") == [
        "ADA",
        "Bo",
    ]
    assert column(silver.read(), "name") == ["Ada", None, "Ada"]
    assert backfill_roster_details(silver.dated, athletes).isEmpty()


def test_roster_keeps_latest_upload_when_applied_out_of_order(
    spark, tmp_path, athletes
):
    # Synthetic uploads; one is intentionally truncated.
    newer = [
        (2, at(9), '[{"athlete_id": "ada", "name": "New"}, {"name": "Nobody"}]'),
        (3, at(9), "[{"),
    ]
    older = [(1, at(0), '{"athlete_id": "ada", "name": "Old"}')]
    table = AthleteTable(spark, str(tmp_path))
    table.seed(athletes)
    outcomes = [
        table.apply(frame(spark, ROSTER_UPLOAD_SCHEMA, uploads)).first().outcome
        for uploads in (newer, newer, older)
    ]
    assert outcomes == ["updated", "unchanged", "unchanged"]
    assert_same_rows(table.entries.current().drop("upload"), [("ada", "New", None)])
    assert_same_rows(table.unreadable.read(), newer[1:])
    assert column(table.without_id.read(), "name", by="name") == ["Nobody"]
