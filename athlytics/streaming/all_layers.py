"""End-to-end medallion pipeline: topic to bronze, bronze to silver, silver to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.plans.bronze.lines import with_raw_text
from athlytics.plans.gold.metrics import GOLD_VIEW, create_gold_view
from athlytics.plans.readings import with_finite_measures
from athlytics.plans.silver.dead_letters import RAW_DEAD_LETTER_SCHEMA, DeadLetterStore
from athlytics.plans.silver.incremental import upsert_load
from athlytics.plans.silver.table import SilverTable
from athlytics.plans.silver.warehouse import SILVER_TABLE
from athlytics.schema import READING_COLUMNS
from athlytics.streaming.ingest import BronzeMessageIngestion


class BronzeToSilverJob(BronzeMessageIngestion):
    """Writes each batch to bronze, then reuses the parsed readings to route dead letters and upsert into silver."""

    decoded_columns = (*READING_COLUMNS, "status")

    def __init__(self, spark: SparkSession, folder: str, athletes: DataFrame) -> None:
        super().__init__(spark, folder)
        self.athletes = athletes
        self.silver = SilverTable(spark, f"{folder}/silver")
        self.dead_letters = DeadLetterStore(
            spark, f"{folder}/dead_letters", RAW_DEAD_LETTER_SCHEMA
        )

    def land(self, batch: DataFrame, batch_no: int) -> None:
        super().land(batch, batch_no)
        records = with_finite_measures(with_raw_text(batch.filter(F.isnotnull("line"))))
        self.dead_letters.route_load(records, "landing", batch_no)
        upsert_load(self.silver, records, self.athletes)


def run_medallion_pipeline(
    messages: DataFrame,
    athletes: DataFrame,
    lake_path: str,
    silver_table: str = SILVER_TABLE,
    gold_view: str = GOLD_VIEW,
) -> DataFrame:
    """Incrementally load the `messages` stream into bronze and silver under `lake_path`, and return the gold view.

    Every step is idempotent, so rerunning after an interruption produces the same tables.
    """
    job = BronzeToSilverJob(messages.sparkSession, lake_path, athletes)
    job.start(messages).awaitTermination()
    job.silver.dated.register(silver_table)
    return create_gold_view(job.spark, silver_table, gold_view)
