"""Bronze layer jobs, run against a directory of tables. Output files are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.bronze.compaction import compact_lines
from athlytics.plans.bronze.faults import inject_faults, write_faulty_bronze
from athlytics.plans.bronze.lines import profile_json_fields, validate_lines
from athlytics.plans.bronze.messages import to_keyed_messages, audit_offsets
from athlytics.scratch import scratch_path
from athlytics.sources import topic
from athlytics.sources.bronze import parse_readings
from athlytics.sources.tables import read_bronze, read_silver, read_table


def bronze_line_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Validate raw lines against the bronze schema, preserving the full text of invalid lines."""
    return validate_lines(read_table(spark, tables, "bronze_lines").drop("landed_at"))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the keys and value types observed in device payloads."""
    return profile_json_fields(read_table(spark, tables, "bronze_lines"))


def bronze_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the bronze files by landing date, and return the verified manifest."""
    return compact_lines(
        read_table(spark, tables, "bronze_lines"), scratch_path(spark, "compacted")
    )


def topic_offset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing and redelivered messages per topic partition."""
    return audit_offsets(read_table(spark, tables, "topic_messages"))


def publish_keyed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all bronze readings to a file sink, then read them back and return the decoded messages."""
    sink_path = scratch_path(spark, "topic")
    topic.send_to_folder(to_keyed_messages(read_bronze(spark, tables)), sink_path)
    messages = topic.read_folder(spark, sink_path).selectExpr(
        "string(msg_key)", "string(msg_value)"
    )
    return parse_readings(messages, "msg_value").drop("status")


def fault_injection(spark: SparkSession, tables: str) -> DataFrame:
    """Inject faults into the silver history, write it as a bronze directory, and return each reading's fault."""
    faulty_readings = inject_faults(read_silver(spark, tables))
    write_faulty_bronze(faulty_readings, scratch_path(spark, "faulty-bronze"))
    return faulty_readings
