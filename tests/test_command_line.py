"""End-to-end CLI tests for the data lake, where each step reads the output of an earlier one."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from athlytics.cli import main
from athlytics.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA, ROSTER_SCHEMA
from tests.rows import as_line, column, frame, make_message, reading

READINGS = [reading("a"), reading("b", 1, heart_rate=300.0), reading(None, 2)]


@pytest.fixture
def athlytics(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ~ to a directory of synthetic inputs and returns stdout without spaces."""
    messages = [
        make_message(offset, as_line(row)) for offset, row in enumerate(READINGS)
    ]
    frame(spark, MESSAGE_SCHEMA, messages).write.parquet(f"{tmp_path}/topic")
    frame(spark, BRONZE_SCHEMA, READINGS).write.parquet(f"{tmp_path}/readings")
    frame(spark, ROSTER_SCHEMA, [("ada", "Ada", "Norland")]).write.parquet(
        f"{tmp_path}/athletes"
    )
    documents = {
        "roster": json.dumps({"athlete_id": "ada", "name": "Ada B."}, indent=2)
    }
    for subdir, text in (
        documents | {"bronze": "\n".join(map(as_line, READINGS))}
    ).items():
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "first.json").write_text(text)

    def run(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_end_to_end_from_topic_to_dashboard(spark, athlytics):
    athlytics("ingest --source ~/topic --lake ~/lake")
    assert "HEALTHY" in athlytics("ingest-health --lake ~/lake")
    build_command = "build-silver --bronze ~/lake/bronze --roster ~/roster --silver ~/silver --dead-letters ~/letters"
    assert "ingested3,missing1,quarantined2" in athlytics(build_command)
    assert "recovered" in athlytics(
        "replay-letters --bronze ~/lake/bronze --dead-letters ~/letters"
    )
    athlytics(build_command)
    assert "|2026-04-20|3|1|0|" in athlytics(
        "load --silver ~/silver --table shown --location ~/warehouse"
    )
    assert "|3|2026-04-2008:00:02|58|1|" in athlytics(
        "dashboard --table shown --as-of 2026-04-20T10:01+02:00"
    )
    assert "2.Aerobic(Green)" in athlytics("gold --table shown --strict")
    athlytics("publish-gold --table shown --view shown_gold")
    assert spark.newSession().table("shown_gold").count() == 3
    assert "AdaB." in athlytics(
        "sql --silver ~/silver --table in_place --statement TABLE`gold_fatigue_analysis`"
    )


def test_incremental_jobs_on_bronze_directory(spark, tmp_path, athlytics):
    next_hour = (datetime.now(UTC) + timedelta(hours=1)).isoformat()
    path_args = (
        "--bronze ~/bronze --roster ~/roster --silver ~/hourly --dead-letters ~/letters"
    )
    hourly_command = f"hourly-silver {path_args} --run-at {next_hour}"
    assert (
        athlytics(hourly_command).count("|3|1|2|2|")
        == athlytics(hourly_command).count("|3|1|2|2|")
        == 1
    )
    athlytics(
        "merge-silver --bronze ~/bronze --athletes ~/athletes --silver ~/merged --quarantine ~/bad --load first"
    )
    assert column(spark.read.parquet(f"{tmp_path}/merged"), "load") == ["first"] * 2
    athlytics("upsert-silver --bronze ~/bronze --athletes ~/athletes --silver ~/dated")
    athlytics(
        "upsert-roster --athletes ~/athletes --roster ~/roster --folder ~/entries --output ~/current"
    )
    assert "|Ada|Norland|AdaB.|NULL|" in athlytics(
        "restate-silver --silver ~/dated --athletes ~/current"
    )
    assert column(spark.read.parquet(f"{tmp_path}/dated"), "name") == ["Ada B."] * 2
    (tmp_path / "bronze" / "second.json").write_text(
        as_line(reading("late", 0.5, speed=9))
    )
    athlytics("refresh-gold --silver ~/dated --bronze ~/bronze --folder ~/gold")
    assert column(
        spark.read.parquet(f"{tmp_path}/gold/leaderboard/changes/batch_no=1"),
        "current_rank",
    ) == [2, 1]


def test_all_silver_jobs_run_sequentially_on_same_directory(spark, tmp_path, athlytics):
    common_args = "--bronze ~/bronze --silver ~/silver"
    commands = {
        "c": f"build-silver {common_args} --roster ~/roster --dead-letters ~/letters",
        "d": f"merge-silver {common_args} --athletes ~/athletes --quarantine ~/bad --load second",
        "e": f"upsert-silver {common_args} --athletes ~/athletes",
        "f": f"hourly-silver {common_args} --roster ~/roster --dead-letters ~/letters",
    }
    for event_uuid, command in commands.items():
        # Both lines are synthetic; the second is intentionally malformed.
        (tmp_path / "bronze" / f"{event_uuid}.json").write_text(
            as_line(reading(event_uuid)) + "\n{broken"
        )
        athlytics(command)
    athlytics("restate-silver --silver ~/silver --athletes ~/athletes")
    assert "|2026-04-20|6|1|0|" in athlytics(
        "load --silver ~/silver --table in_turns --location ~/warehouse"
    )
    assert column(spark.table("in_turns"), "name") == ["Ada"] * 6
    athlytics("validate --bronze ~/bronze --folder ~/validated")
    rejected_dfs = spark.read.json([f"{tmp_path}/bad"]), spark.read.json(
        f"{tmp_path}/letters/all"
    )
    rejected_dfs += (spark.read.parquet(f"{tmp_path}/validated/quarantine"),)
    assert [df.filter("raw_text = '{broken'").count() for df in rejected_dfs] == [
        2,
        4,
        4,
    ]


def test_published_messages_can_be_ingested(spark, tmp_path, athlytics):
    for _ in range(2):
        athlytics("publish --readings ~/readings --target ~/sent")
        athlytics("ingest --source ~/sent --lake ~/lake")
    assert column(spark.read.json(f"{tmp_path}/lake/bronze"), "event_uuid") == [
        None,
        None,
        "a",
        "a",
        "b",
        "b",
    ]


def test_bronze_layer_commands(spark, tmp_path, athlytics):
    athlytics("publish --readings ~/readings --target ~/sent")
    assert (
        column(spark.read.parquet(f"{tmp_path}/sent"), "msg_key", by="msg_key")
        == [b"ada"] * 3
    )
    assert "|flag|hr_over_limit|1|" in athlytics(
        "validate --bronze ~/bronze --folder ~/validated"
    )
    athlytics("corrupt --readings ~/readings --target ~/faulty --duplicate 1 --seed 7")
    athlytics("compact --bronze ~/faulty --target ~/compacted --output ~/manifest")
    assert column(
        spark.read.parquet(f"{tmp_path}/manifest"), "line_count", by="landed_date"
    ) == [6]


def test_streaming_jobs(spark, tmp_path, athlytics):
    assert "|ada|b|" in athlytics(
        "stream --job newest --source ~/readings --folder ~/newest"
    )
    athlytics("stream-silver --source ~/readings --athletes ~/athletes --folder ~/live")
    assert column(spark.read.parquet(f"{tmp_path}/live/silver"), "heart_rate") == [
        100,
        220,
    ]
    assert "|Ada|Norland|" in athlytics(
        "all-layers --source ~/topic --athletes ~/athletes --lake ~/lake"
    )


def test_queries_run_by_name(spark, sample_tables, capsys):
    main(
        ["query", "--name", "latest_readings", "--tables", sample_tables, "--rows", "3"]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--name", "unheard_of", "--tables", sample_tables])
    assert "gold_fatigue_view" in capsys.readouterr().err
