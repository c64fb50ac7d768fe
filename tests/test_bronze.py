"""Tests for the bronze layer: compaction, publishing, fault injection and Kafka integration."""

import math
from datetime import UTC, date

import pytest

from athlytics.plans.bronze import queries
from athlytics.plans.bronze.compaction import CompactionError, compact_lines
from athlytics.plans.bronze.faults import FaultRates, inject_faults, write_faulty_bronze
from athlytics.plans.bronze.lines import read_landed_records
from athlytics.plans.bronze.messages import to_keyed_messages, audit_offsets
from athlytics.plans.readings import with_finite_measures
from athlytics.schema import (
    BRONZE_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READING_COLUMNS,
)
from athlytics.sources import topic
from athlytics.sources.tables import empty_table, read_bronze, read_silver
from tests.comparing import assert_same_rows, connect
from tests.rows import at, data_files, frame, reading


def test_compaction_manifest_matches_input(spark, tables):
    manifest = queries.bronze_compaction(spark, tables)
    expected = connect(tables).sql(
        r"""SELECT landed_at::DATE, count(DISTINCT file_name), count(*), count(DISTINCT line), sum(strlen(line))
            FROM bronze_lines WHERE NOT regexp_full_match(line, '[ \t]*') GROUP BY 1"""
    )
    assert_same_rows(manifest.drop("output_files"), expected.fetchall())
    assert all(1 <= row.output_files <= row.source_files for row in manifest.collect())


def test_compaction_overwrites_only_input_dates_and_preserves_bytes(spark, tmp_path):
    # Synthetic lines containing the bytes that text readers are most likely to alter.
    texts = ["\ufeff{}", "{broken", "{broken", " padded\t", "carriage\r", "ünï"]
    today_df = frame(
        spark,
        BRONZE_LINE_SCHEMA,
        [("a", i, at(0), text) for i, text in enumerate([*texts, " "])],
    )
    compact_lines(
        frame(spark, BRONZE_LINE_SCHEMA, [("b", 1, at(-86_400), "earlier")]),
        str(tmp_path),
    )
    compact_lines(today_df, str(tmp_path))
    assert [
        row.landed_date for row in compact_lines(today_df, str(tmp_path)).collect()
    ] == [date(2026, 4, 20)]
    stored = b"".join(path.read_bytes() for path in data_files(tmp_path)).decode()
    assert sorted(stored.split("\n")[:-1]) == sorted(["", *texts, "earlier"])
    assert "\n\ufeff{}\n" in stored


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    lines = frame(
        spark,
        BRONZE_LINE_SCHEMA,
        [(f"file {i}", 1, at(0), "x" * 100) for i in range(300)],
    )
    assert (
        compact_lines(lines, str(tmp_path), file_bytes=10_000).first().output_files == 3
    )


def test_compaction_fails_on_read_back_mismatch(spark, tmp_path):
    with pytest.raises(CompactionError):
        compact_lines(
            frame(spark, BRONZE_LINE_SCHEMA, [("a", 1, at(0), "not\none line")]),
            str(tmp_path),
        )


def test_published_messages_decode_to_source_readings(spark, tables):
    expected = with_finite_measures(read_bronze(spark, tables)).select(
        "athlete_id", *READING_COLUMNS
    )
    assert_same_rows(
        queries.publish_keyed_messages(spark, tables).drop("msg_value"), expected
    )


def test_offsets_are_contiguous_across_sends_to_directory(spark, tmp_path):
    messages = to_keyed_messages(frame(spark, READING_SCHEMA, map(reading, "abcde")))
    for num_partitions in (2, 3, 1):
        topic.send_to_folder(messages.repartition(num_partitions), str(tmp_path))
    audit = audit_offsets(topic.read_folder(spark, str(tmp_path)))
    assert audit.groupBy().sum(
        "deliveries", "redelivered", "gaps", "first_offset"
    ).first() == (15, 0, 0, 0)


def test_subscribe_rejects_directory_without_message_schema(spark, tmp_path):
    frame(spark, "key string, value string", [("ada", "{}")]).write.parquet(
        f"{tmp_path}/other"
    )
    with pytest.raises(ValueError, match="lacks .*msg_value"):
        topic.subscribe_to_folder(spark, f"{tmp_path}/other")


def test_fault_injection_matches_rates_and_preserves_other_values(spark, tables):
    before = {
        row.event_uuid: row
        for row in read_silver(spark, tables).select(*READING_COLUMNS).collect()
    }
    after = queries.fault_injection(spark, tables).collect()
    dropouts, spikes = (
        [row.heart_rate for row in after if row.fault == fault]
        for fault in ("dropout", "spike")
    )
    duplicates = [row for row in after if row.copies == 2]
    for affected, rate in (
        (dropouts, 0.01),
        (spikes, 0.99 * 0.005),
        (duplicates, 0.01),
    ):
        assert abs(len(affected) - rate * len(before)) <= 5 * math.sqrt(
            rate * (1 - rate) * len(before)
        )
    assert set(dropouts) == {None}
    assert set(spikes) <= set(range(300, 401))
    overrides = {
        row.event_uuid: {"heart_rate": row.heart_rate}
        for row in after
        if row.fault != "none"
    }
    expected = [
        (row.asDict() | overrides.get(event_uuid, {})).values()
        for event_uuid, row in before.items()
    ]
    assert_same_rows([row[:6] for row in after], expected)


def test_fault_injection_depends_on_seed_not_partitioning(spark, sample_tables):
    readings = read_silver(spark, sample_tables)
    assert_same_rows(inject_faults(readings.repartition(5)), inject_faults(readings))
    assert (
        not inject_faults(readings, seed=1).exceptAll(inject_faults(readings)).isEmpty()
    )


def test_injected_duplicates_are_written_as_exact_copies(spark, tmp_path):
    readings = frame(spark, READING_SCHEMA, [reading("a"), reading("b", speed=None)])
    path = str(tmp_path / "bronze")
    write_faulty_bronze(inject_faults(readings, FaultRates(0, 0, 1)), path)
    assert_same_rows(
        read_landed_records(spark, path).select(*READING_COLUMNS),
        readings.union(readings),
    )


def test_rejects_out_of_range_fault_rate():
    with pytest.raises(ValueError, match="between 0 and 1"):
        FaultRates(spike=5)


def test_kafka_records_are_normalized_to_message_schema_in_utc(spark):
    kafka_schema = "key binary, value binary, `partition` int, `offset` bigint, `timestamp` timestamp"
    messages = topic.normalize_kafka_records(
        frame(
            spark, kafka_schema, [(b"ada", b"{}", 3, 17, at(0.25).replace(tzinfo=UTC))]
        )
    )
    assert messages.dtypes == empty_table(spark, MESSAGE_SCHEMA).dtypes
    assert_same_rows(messages, [(3, 17, at(0.25), b"ada", b"{}")])


def test_client_properties_map_to_kafka_options(tmp_path):
    properties = tmp_path / "client.properties"
    properties.write_text(
        "# made up for the test\n\nsecurity.protocol = SASL_SSL\nsasl.jaas.config=Module a=b;\n"
    )
    assert topic.kafka_options(
        "broker:9092", topic.read_client_settings(properties)
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": "Module a=b;",
    }
