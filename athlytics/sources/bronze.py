"""The bronze layer: newline-delimited JSON, one reading per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_object,
    to_single_line,
    get_string_field,
)
from athlytics.functions.times import as_utc
from athlytics.operators.columns import with_column_no_pushdown
from athlytics.schema import READING_SCHEMA, READING_COLUMNS, TEXT_FIELDS
from athlytics.sources.crowded_folder import SmallFilesReader
from athlytics.sources.tables import file_stream_reader

STATUS_OK = "ok"
STATUS_WRONG_TYPE = "wrong_type"
STATUS_MALFORMED = "malformed_json"


def is_blank(line: Column) -> Column:
    return line.rlike(r"\A[ \t]*+\z")


def preserve_leading_bom(line: Column) -> Column:
    """Prepend a newline if the line starts with a byte order mark, which readers strip at the start of a file."""
    return F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line)).otherwise(
        line
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the non-blank lines of all files under `folder` into a `line` column."""
    return read_lines_with_metadata(spark, folder).select("line")


def read_lines_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but include `file_name`, `line_no` (increasing within each file) and `landed_at`.

    `landed_at` is the file's modification time.
    """
    return read_all_lines_with_metadata(spark, folder).filter(~is_blank(F.col("line")))


def read_all_lines_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines_with_metadata`, but include blank lines. Zero-byte files produce no rows."""
    if (reader := SmallFilesReader.at(spark, folder)) and reader.is_plain_text():
        return reader.lines().select(
            "file_name",
            "line_no",
            as_utc(F.col("modified_at")).alias("landed_at"),
            "line",
        )
    metadata_cols = _file_name(), F.monotonically_increasing_id().alias("line_no")
    return _select_lines_with_metadata(
        spark.read.text(folder, recursiveFileLookup=True), *metadata_cols
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each `file_name` that `read_all_lines_with_metadata` would return, without opening any files."""
    if reader := SmallFilesReader.at(spark, folder):
        return reader.listing.select("file_name")
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return listing.select(_file_name())


def stream_lines_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each non-blank `line` under `folder` with its `file_name` and `landed_at`."""
    text_df = file_stream_reader(spark).text(folder, recursiveFileLookup=True)
    return _select_lines_with_metadata(text_df, _file_name()).filter(
        ~is_blank(F.col("line"))
    )


def _file_name() -> Column:
    return F.col("_metadata.file_path").alias("file_name")


def _select_lines_with_metadata(
    text_df: DataFrame, *metadata_cols: Column
) -> DataFrame:
    landed_at = as_utc(F.col("_metadata.file_modification_time")).alias("landed_at")
    return text_df.select(*metadata_cols, landed_at, F.col("value").alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Restore a bronze directory by writing the `line` column as text files."""
    lines.select(preserve_leading_bom(to_single_line(F.col("line")))).write.text(folder)


def parse_readings(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON in `json_col` once, into the six reading columns and a `status`.

    Input that is not exactly one JSON object is flagged `malformed_json` and yields nulls. A heart rate or
    speed that is neither numeric nor null is flagged `wrong_type`, and only that field is set to null.
    Unknown keys are ignored.
    """
    raw, parsed = F.col(json_col), F.col("_parsed")
    fields = {
        name: (
            get_string_field(parsed, raw, name) if name in TEXT_FIELDS else parsed[name]
        )
        for name in READING_COLUMNS
    }
    # Only the few rows with a null numeric field are reparsed, to distinguish type mismatches from missing values.
    raw_values = F.from_json(
        raw, "heart_rate string, speed string", STRICT_JSON_OPTIONS
    )
    status = (
        F.when(parsed.isNull(), STATUS_MALFORMED)
        .when(
            parsed["heart_rate"].isNull() & raw_values["heart_rate"].isNotNull(),
            STATUS_WRONG_TYPE,
        )
        .when(
            parsed["speed"].isNull() & raw_values["speed"].isNotNull(),
            STATUS_WRONG_TYPE,
        )
        .otherwise(STATUS_OK)
    )
    parsed_df = with_column_no_pushdown(
        df, "_parsed", parse_object(raw, READING_SCHEMA)
    )
    return parsed_df.withColumns({**fields, "status": status}).drop("_parsed")
