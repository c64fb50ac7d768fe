"""Load a silver folder into the catalog table that views and dashboards query by name."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from athlytics.operators.skew import rebalance_for_write
from athlytics.plans.readings import with_event_date, with_event_time
from athlytics.schema import SILVER_SCHEMA, SILVER_COLUMNS
from athlytics.sources.dated_table import EVENT_DATE, DatePartitionedTable

SILVER_TABLE = "silver_telemetry"
SLOTS = ("blue", "green")


class LoadError(RuntimeError):
    """Raised when the source does not match the silver schema or the load fails row count validation."""


def load_warehouse(
    spark: SparkSession,
    silver_folder: str,
    table_name: str = SILVER_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Create or replace `table_name` with the rows of a silver folder, and return the table."""
    return replace_table(spark.read.parquet(silver_folder), table_name, location)


def replace_table(
    silver: DataFrame, table_name: str, location: str | None = None
) -> DataFrame:
    """Replace the table with a blue-green load, switching over only after the row count is validated.

    Loads alternate between two folders under `location`, which defaults to a path in the Spark warehouse directory.
    """
    spark = silver.sparkSession
    check_silver_schema(silver.schema)
    location = (
        location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table_name}.loads"
    )
    staging = DatePartitionedTable(
        spark, f"{location}/{_get_inactive_slot(spark, table_name)}", SILVER_SCHEMA
    )
    staging.overwrite(with_event_date(silver.select(*SILVER_COLUMNS)))
    if (loaded_count := staging.read().count()) != (source_count := silver.count()):
        raise LoadError(
            f"{loaded_count} of {source_count} rows arrived, so {table_name} stays as it was"
        )
    staging.register(table_name)
    return spark.table(table_name)


def append_to_table(silver: DataFrame, table_name: str = SILVER_TABLE) -> None:
    """Append silver rows to an existing warehouse table."""
    check_silver_schema(silver.schema)
    rebalance_for_write(
        with_event_date(silver.select(*SILVER_COLUMNS)), EVENT_DATE
    ).write.insertInto(table_name)


def _get_inactive_slot(spark: SparkSession, table_name: str) -> str:
    if not spark.catalog.tableExists(table_name):
        return SLOTS[0]
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()[0]
    )
    return SLOTS[metadata.get("location", "").endswith(f"/{SLOTS[0]}")]


def register_folder(
    spark: SparkSession, silver_folder: str, view_name: str = SILVER_TABLE
) -> None:
    """Register a silver folder as a temporary view, so this session can query it in place without loading it."""
    spark.read.schema(SILVER_SCHEMA).parquet(silver_folder).createOrReplaceTempView(
        view_name
    )


def check_silver_schema(schema: StructType) -> None:
    """Raise `LoadError` if a silver column is missing or has the wrong type. Ignores order and extra columns."""
    actual_types = {field.name: field.dataType for field in schema}
    mismatched_fields = [
        field
        for field in StructType.fromDDL(SILVER_SCHEMA)
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched_fields:
        expected = ", ".join(field.simpleString() for field in mismatched_fields)
        raise LoadError(f"expected {expected} in {schema.simpleString()}")


def summarise_load(df: DataFrame) -> DataFrame:
    """Return the row, athlete and null-name counts and the first and last event time for each event date."""
    return (
        with_event_time(df)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.count_if(F.col("name").isNull()).alias("unnamed_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
