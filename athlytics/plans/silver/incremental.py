"""Incrementally load bronze rows into silver without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.functions.rules import is_invalid_reading
from athlytics.plans.silver.cleaning import deduplicate_by_content
from athlytics.plans.silver.table import SilverTable
from athlytics.sources.json_folder import JsonTable
from athlytics.sources.roster import deduplicate_roster


def merge_load(
    silver: SilverTable,
    bronze: DataFrame,
    athletes: DataFrame,
    quarantine: JsonTable,
    load: str,
) -> None:
    """Quarantine invalid rows and insert new events tagged with `load`. Existing events are never updated."""
    quarantine.top_up(bronze.filter(is_invalid_reading()))
    silver.insert(
        deduplicate_by_content(bronze).withColumn("load", F.lit(load)),
        deduplicate_roster(athletes),
    )


def upsert_load(silver: SilverTable, bronze: DataFrame, athletes: DataFrame) -> None:
    """Upsert a load so that silver matches a full recompute over all loads so far."""
    silver.upsert(deduplicate_by_content(bronze), deduplicate_roster(athletes))
