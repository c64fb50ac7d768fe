"""Test that releasing expired bronze files for deletion loses no data across job failures and later runs."""

import os
from datetime import UTC, timedelta

import pytest
from pyspark.sql import functions as F

from athlytics import commands
from athlytics.plans.silver.dead_letters import RAW_DEAD_LETTER_SCHEMA, DeadLetterStore
from athlytics.plans.silver.queries import RETAINED_FROM, bronze_retention_purge
from athlytics.plans.silver.retention import RetentionError
from athlytics.plans.silver.table import SilverTable
from athlytics.schema import BRONZE_LINE_SCHEMA
from athlytics.sources import bronze_copy, crowded_folder
from athlytics.sources.bronze import list_files
from athlytics.sources.bronze_copy import BronzeStagingWriter
from tests.comparing import assert_same_rows
from tests.crashing import crash_after
from tests.rows import as_line, at, frame, reading

# Intentionally malformed synthetic test data.
MALFORMED_LINE = "{broken"
CUTOFF = 100


def land(directory, file_name, mtime_offset_seconds, *lines):
    (directory / file_name).write_text("".join(f"{line}\n" for line in lines))
    os.utime(
        directory / file_name,
        (0, at(mtime_offset_seconds).replace(tzinfo=UTC).timestamp()),
    )


@pytest.fixture
def folders(tmp_path):
    bronze_dir = tmp_path / "bronze"
    roster_dir = tmp_path / "roster"
    bronze_dir.mkdir()
    roster_dir.mkdir()
    (roster_dir / "team.json").write_text('{"athlete_id": "ada", "name": "Ada"}')
    spike_line = as_line(reading("spike", heart_rate=300))
    land(
        bronze_dir,
        "old.json",
        0,
        as_line(reading("old")),
        spike_line,
        spike_line,
        "",
        MALFORMED_LINE,
    )
    land(bronze_dir, "blank.json", 1, " ")
    land(bronze_dir, "new.json", CUTOFF, as_line(reading("new")), MALFORMED_LINE)
    return [str(tmp_path / name) for name in ("bronze", "roster", "silver", "letters")]


def release(spark, folders):
    log_df = commands.release_bronze(spark, *folders, cutoff=at(CUTOFF))
    basename = F.substring_index("file_name", "/", -1)
    return log_df.select(
        basename, "released", "line_count", "silver_events", "dead_letters"
    )


def test_release_resumes_after_crash_and_rebuild_preserves_data_from_deleted_files(
    spark, tmp_path, folders
):
    expected = [
        ("old.json", True, 4, 2, 3),
        ("blank.json", True, 0, 0, 0),
        ("new.json", False, 2, None, None),
    ]
    with crash_after(DeadLetterStore, "take_over"):
        release(spark, folders)
    assert_same_rows(release(spark, folders), expected)
    assert len(os.listdir(tmp_path / "bronze")) == 3

    (tmp_path / "bronze" / "old.json").unlink()
    assert_same_rows(release(spark, folders), expected)

    (tmp_path / "roster" / "team.json").write_text(
        '{"athlete_id": "ada", "name": "Ada B."}'
    )
    commands.build_silver(spark, *folders)
    silver_df = spark.read.parquet(folders[2]).select(
        "event_uuid", "heart_rate", "name"
    )
    assert_same_rows(
        silver_df,
        [
            ("old", 100.0, "Ada B."),
            ("spike", 220.0, "Ada B."),
            ("new", 100.0, "Ada B."),
        ],
    )
    dead_letters_df = (
        DeadLetterStore(spark, folders[3], RAW_DEAD_LETTER_SCHEMA)
        .all.read()
        .select("heart_rate", "raw_text")
    )
    assert_same_rows(dead_letters_df, [(300.0, None), (None, MALFORMED_LINE)] * 2)

    land(tmp_path / "bronze", "blank.json", CUTOFF + 1, as_line(reading("added")))
    assert ("blank.json", False, 1, None, None) in release(spark, folders).collect()


@pytest.mark.parametrize("ran_before", [False, True])
def test_hourly_job_does_not_duplicate_dead_letters_from_released_files(
    spark, tmp_path, folders, ran_before
):
    if ran_before:
        commands.hourly_silver(spark, *folders)
    land(
        tmp_path / "bronze",
        "late comer.json",
        2,
        as_line(reading("late", heart_rate=400)),
    )
    release(spark, folders)
    (tmp_path / "bronze" / "old.json").unlink()
    commands.hourly_silver(spark, *folders)
    dead_letters_df = (
        DeadLetterStore(spark, folders[3], RAW_DEAD_LETTER_SCHEMA)
        .all.read()
        .select("heart_rate", "raw_text")
    )
    assert_same_rows(
        dead_letters_df, [(300.0, None), (None, MALFORMED_LINE)] * 2 + [(400.0, None)]
    )


@pytest.mark.parametrize(
    "store, write", [(SilverTable, "upsert"), (DeadLetterStore, "route")]
)
def test_release_aborts_on_lost_write(
    spark, tmp_path, folders, monkeypatch, store, write
):
    monkeypatch.setattr(store, write, lambda *args: None)
    with pytest.raises(RetentionError):
        release(spark, folders)
    assert not (tmp_path / "silver.released").exists()


def test_staging_writer_deletes_only_selected_files_it_owns(spark, tmp_path):
    land(tmp_path, "foreign.json", 0, "{}")
    lines = [
        ("../a", 1, at(0), "first"),
        ("", 2, at(1.5), "third"),
        ("", 1, at(1), "second"),
    ]
    writer = BronzeStagingWriter(frame(spark, BRONZE_LINE_SCHEMA, lines))
    selected_df = writer.read().filter(F.col("line") == "first").select("file_name")
    assert writer.delete(selected_df.union(list_files(spark, str(tmp_path)))) == 1
    assert (tmp_path / "foreign.json").exists()
    remaining_df = (
        writer.with_original_names(writer.read()).orderBy("line_no").drop("line_no")
    )
    assert remaining_df.collect() == [("", at(1.5), "second"), ("", at(1.5), "third")]


def test_purging_many_files_uses_few_directories_and_preserves_recent_files(
    spark, tmp_path, monkeypatch
):
    staging_dir = tmp_path / "the copy"
    monkeypatch.setattr(bronze_copy, "scratch_path", lambda *args: str(staging_dir))
    lines, expected, recent_contents = [], [], []
    for i in range(1_500):
        name = f"{i}.json"
        event_line = as_line(reading(f"event-{i}"))
        is_expired = i % 3 > 0
        landed_at = RETAINED_FROM - timedelta(microseconds=i % 3)
        lines += [
            (name, 3, landed_at, MALFORMED_LINE),
            (name, 1, landed_at, event_line),
            (name, 2, landed_at, ""),
        ]
        expected.append(
            (name, landed_at, is_expired, 2, *([1, 1] if is_expired else [None, None]))
        )
        recent_contents += [] if is_expired else [f"{event_line}\n\n{MALFORMED_LINE}\n"]
    frame(spark, BRONZE_LINE_SCHEMA, lines).write.parquet(
        str(tmp_path / "bronze_lines.parquet")
    )

    assert_same_rows(bronze_retention_purge(spark, str(tmp_path)), expected)
    assert sum(path.is_dir() for path in staging_dir.rglob("*")) == 2
    assert sorted(
        path.read_text() for path in staging_dir.rglob("*") if path.is_file()
    ) == sorted(recent_contents)


def test_release_is_idempotent_after_directory_exceeds_driver_listing_limit(
    spark, folders, monkeypatch
):
    first_result = release(spark, folders).collect()
    monkeypatch.setattr(crowded_folder, "MAX_DRIVER_ENTRIES", 0)
    assert_same_rows(release(spark, folders), first_result)
    assert (
        DeadLetterStore(spark, folders[3], RAW_DEAD_LETTER_SCHEMA).all.read().count()
        == 3
    )


@pytest.mark.parametrize("count", [0, 25_000])
def test_staging_writer_preserves_all_lines_in_order(spark, count):
    lines = [("long.json", i, at(0), f"line {i}") for i in range(count)]
    staged_df = (
        BronzeStagingWriter(frame(spark, BRONZE_LINE_SCHEMA, lines[::-1]))
        .read()
        .orderBy("line_no")
    )
    assert [row.line for row in staged_df.collect()] == [line for *_, line in lines]


def test_staging_writer_distributes_few_large_files_across_tasks(
    spark, small_slices, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        BronzeStagingWriter, "_write", lambda writer, df: written_dfs.append(df)
    )
    lines = [(f"{i % 40}.json", i, at(0), "{}") for i in range(4_000)]
    BronzeStagingWriter(frame(spark, BRONZE_LINE_SCHEMA, lines))
    lines_per_task = [
        count
        for _, count in written_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(lines_per_task) == len(lines)
    assert max(lines_per_task) < len(lines) / 2
