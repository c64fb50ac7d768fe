"""The roster of athletes, which teams upload as multi-line JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import (
    STRICT_JSON_OPTIONS,
    document_objects,
    get_string_field,
)
from athlytics.functions.times import as_utc
from athlytics.operators.columns import with_column_no_pushdown
from athlytics.operators.dedup import deduplicate_by_key
from athlytics.schema import ROSTER_SCHEMA, ROSTER_COLUMNS

# The separator for JSON text sequences (RFC 7464). It cannot occur in valid JSON.
RECORD_SEPARATOR = "\x1e"
SUBSTITUTE = "\x1a"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document into `body`. A file contains one document, or several delimited by record separators."""
    return spark.read.text(
        folder, lineSep=RECORD_SEPARATOR, recursiveFileLookup=True
    ).toDF("body")


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents with a stable `file_id` and the file modification time as `uploaded_at`."""
    return read_documents(spark, folder).select(
        F.xxhash64("_metadata.file_path", "body").alias("file_id"),
        as_utc(F.col("_metadata.file_modification_time")).alias("uploaded_at"),
        "body",
    )


def write_documents(documents: DataFrame, folder: str) -> None:
    """Restore a roster directory from the `body` column, combining documents to avoid small files."""
    body = F.replace("body", F.lit(RECORD_SEPARATOR), F.lit(SUBSTITUTE))
    documents.select(body).write.text(folder, lineSep=RECORD_SEPARATOR)


def parse_roster_entries(documents: DataFrame) -> DataFrame:
    """Explode each `body` into one row per JSON object, with `position`, `athlete_id`, `name` and `country`."""
    objects = documents.select(
        "*", F.posexplode(document_objects(F.col("body"))).alias("position", "_text")
    )
    entries = with_column_no_pushdown(
        objects.drop("body"),
        "_entry",
        F.from_json("_text", ROSTER_SCHEMA, STRICT_JSON_OPTIONS),
    )
    fields = {
        name: get_string_field(F.col("_entry"), F.col("_text"), name)
        for name in ROSTER_COLUMNS
    }
    return entries.withColumns(fields).drop("_entry", "_text")


def find_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose `body` is neither a JSON object nor a JSON array."""
    return documents.filter(document_objects(F.col("body")).isNull())


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Keep the first row per non-null `athlete_id`, ordered by name and country, so the join key is unique."""
    return deduplicate_by_key(
        roster.filter(F.col("athlete_id").isNotNull()),
        "athlete_id",
        ("name", "country"),
    )
