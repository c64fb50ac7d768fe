"""Tests for batch logs, JSON tables, the key index and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from athlytics import files
from athlytics.files import COMMIT_MARKER
from athlytics.scratch import (
    SHARED_FOLDER_SETTING,
    drop_materialized,
    materialize,
    release_scratch,
    scratch_path,
)
from athlytics.sources.batch_log import BatchTable, UpsertTable
from athlytics.sources.json_folder import JsonTable
from athlytics.sources.key_index import KeyIndex
from tests.comparing import assert_same_rows
from tests.crashing import crash_after
from tests.rows import data_files, frame

KEY_VALUE_SCHEMA = "key string, value int"


def test_write_once_rewrites_only_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_no in (0, 1):
        table.write_once(
            batch_no, frame(spark, KEY_VALUE_SCHEMA, [("first", batch_no)])
        )
    (tmp_path / "batch_no=1" / COMMIT_MARKER).unlink()
    assert_same_rows(table.read(), [("first", 0)])
    for batch_no in (0, 1):
        table.write_once(
            batch_no, frame(spark, KEY_VALUE_SCHEMA, [("second", batch_no)])
        )
    assert_same_rows(table.read(), [("first", 0), ("second", 1)])


def test_upsert_table_reads_latest_versions_starting_from_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    for version, key in enumerate(["a", None, "b", None]):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(key, version)]))
    assert_same_rows(table.current(), [("a", 0), ("b", 2), (None, 3)])
    assert_same_rows(table.current(before=2), [("a", 0), (None, 1)])
    assert {Path(path).parent.name for path in table.current().inputFiles()} == {
        "batch_no=2",
        "batch_no=3",
    }


def test_upsert_fails_when_previous_batch_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the batch before 1"):
        UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
            frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), batch_no=1
        )


def test_crash_during_replace_causes_no_data_loss(spark, tmp_path):
    table = JsonTable(spark, f"{tmp_path}/letters", KEY_VALUE_SCHEMA)
    new_df = frame(spark, KEY_VALUE_SCHEMA, [("new", 2)])
    table.top_up(frame(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    with pytest.raises(SparkRuntimeException, match="staged"):
        table.replace(
            spark.range(1).selectExpr(
                "string(raise_error('staged')) AS key", "id AS value"
            )
        )
    assert_same_rows(table.read(), [("old", 1)])
    with crash_after(files, "move"):
        table.replace(new_df)
    assert_same_rows(table.read(), new_df)


@pytest.mark.usefixtures("small_slices")
def test_key_index_tracks_added_and_removed_parts_across_crashes_and_growth(
    spark, tmp_path
):
    index = KeyIndex(spark, str(tmp_path), "id bigint", "id")
    incoming_df = spark.range(0, 3000, 50)
    history_df = spark.range(3000).selectExpr("id", "string(id DIV 100) AS part")

    def find_matching_ids(*part_numbers):
        parts = set(map(str, part_numbers))
        return sorted(
            row.id
            for row in index.matches(
                incoming_df, history_df.filter(history_df.part.isin(parts)), parts
            ).collect()
        )

    assert find_matching_ids(0) == [0, 50]
    with crash_after(DataFrameWriter, "insertInto"):
        find_matching_ids(0, 1)
    assert find_matching_ids(1, 2) == [100, 150, 200, 250]
    with crash_after(DataFrameWriter, "insertInto"):
        find_matching_ids(*range(30))
    assert find_matching_ids(*range(30)) == list(range(0, 3000, 50))
    assert len(data_files(tmp_path / "entries")) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_drop_materialized_only_drops_tables_created_by_this_process(spark):
    materialized_df = materialize(spark.range(3))
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(str(table_dir)))
    assert table_dir.exists()
    drop_materialized(materialized_df)
    assert not table_dir.exists()


def test_release_scratch_deletes_only_own_files_from_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    other_job_file = shared_dir / "athlytics-of-another-job"
    other_job_file.touch()
    assert materialize(spark.range(3)).count() == 3
    assert data_files(shared_dir)
    release_scratch(spark)
    assert other_job_file.exists()
    assert not data_files(shared_dir)


def test_scratch_path_requires_shared_folder_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    assert scratch_path(spark, "rows")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(spark, "rows")
