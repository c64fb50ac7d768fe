"""Validation and profiling of raw JSON lines against the declared bronze schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import json_type, parse_marked_fields
from athlytics.operators.columns import with_column_no_pushdown
from athlytics.schema import BRONZE_SCHEMA, NUMBER_FIELDS, READING_COLUMNS, TEXT_FIELDS
from athlytics.sources.bronze import (
    STATUS_OK,
    parse_readings,
    is_blank,
    read_lines_with_metadata,
)

LANDED_RECORD_SCHEMA = f"{BRONZE_SCHEMA}, raw_text string"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into a reading with a `status`. Invalid lines are preserved in `raw_text`."""
    return with_raw_text(parse_readings(lines.filter(~is_blank(F.col("line"))), "line"))


def with_raw_text(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "raw_text", F.when(F.col("status") != STATUS_OK, F.col("line"))
    ).drop("line")


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze directory as readings with `landed_at` and `raw_text`."""
    return validate_lines(read_lines_with_metadata(spark, path)).select(
        *READING_COLUMNS, "landed_at", "raw_text"
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: line count, first and last seen, and whether it matches the schema."""
    field_name = F.col("field_name")
    field_type = F.col("json_type")
    is_valid_text = field_name.isin(*TEXT_FIELDS) & field_type.isin("string", "null")
    is_valid_number = field_name.isin(*NUMBER_FIELDS) & field_type.isin(
        "number", "null"
    )
    keys = F.map_keys("fields")
    is_overridden = F.array_contains(
        F.slice(keys, F.col("pos") + 2, F.size(keys)), F.col("key")
    )
    return (
        with_column_no_pushdown(lines, "fields", parse_marked_fields(F.col("line")))
        .select("landed_at", "fields", F.posexplode("fields"))
        .filter(~is_overridden)
        .groupBy(
            F.substr("key", F.lit(2)).alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("fits_schema", is_valid_text | is_valid_number)
    )
