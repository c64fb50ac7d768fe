"""A plain Parquet table partitioned by `event_date`, which any engine can read."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from athlytics import files
from athlytics.functions.sql_text import quoted
from athlytics.operators.skew import Transform, rebalance_for_write
from athlytics.sources.tables import empty_table, read_or_empty

EVENT_DATE = "event_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 8


class PartitionLayoutError(RuntimeError):
    """Raised when a table directory contains entries other than date partitions."""


def distinct_dates(df: DataFrame, column: str = EVENT_DATE) -> set[date | None]:
    """Collect the distinct dates in `column` to the driver, which is safe because dates have low cardinality."""
    return {row[0] for row in df.select(column).distinct().collect()}


def date_partition_filter(
    dates: Collection[date | None], column: str = EVENT_DATE
) -> Column:
    """Build a partition-pruning predicate for `dates`. None selects the null partition."""
    in_dates = F.col(column).isin(sorted(day.isoformat() for day in dates if day))
    return in_dates | F.col(column).isNull() if None in dates else in_dates


def date_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return rebalance_for_write(df, EVENT_DATE).write.partitionBy(EVENT_DATE)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so writes that span only a few dates skip the sort by date."""
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table at `path` with the columns in `schema` plus `event_date`. Assumes a single writer at a time."""

    spark: SparkSession
    path: str
    schema: str

    def check_layout(self) -> None:
        """Raise `PartitionLayoutError` if the directory has non-hidden entries other than date partitions.

        With a mixed layout, Spark would read either the partitions or the other entries and silently skip the rest.
        """
        names = (
            path.rpartition("/")[2] for path in files.glob(self.spark, f"{self.path}/*")
        )
        if unexpected := [
            name for name in names if not name.startswith(("_", ".", f"{EVENT_DATE}="))
        ]:
            raise PartitionLayoutError(
                f"{self.path} is not partitioned by {EVENT_DATE}: it holds {unexpected[0]}"
            )

    def register(self, table_name: str) -> None:
        """Register the directory and its current partitions as an external table. Dropping it keeps the files."""
        files.make_folder(self.spark, self.path)
        layout_ddl = f"PARTITIONED BY ({EVENT_DATE} date) LOCATION {quoted(files.qualify_path(self.spark, self.path))}"
        self.spark.catalog.dropTempView(table_name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet {layout_ddl}"
        )
        self.spark.catalog.recoverPartitions(table_name)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, f"{self.schema}, {EVENT_DATE} date")

    def append(self, df: DataFrame) -> None:
        date_partitioned_writer(df).parquet(self.path, mode="append")

    def overwrite(self, df: DataFrame) -> None:
        date_partitioned_writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def rewrite_dates(
        self, dates: Collection[date | None], transform: Transform
    ) -> None:
        """Rewrite only the partitions for `dates` by applying `transform`, which must preserve each row's date.

        Spark stages the new files and commits them only after every task has succeeded.
        """
        metrics = Observation()
        partition = F.coalesce(F.col(EVENT_DATE).cast("string"), F.lit(NULL_PARTITION))
        df = transform(self.read().filter(date_partition_filter(dates))).observe(
            metrics, F.collect_set(partition).alias("dates")
        )
        df.write.partitionBy(EVENT_DATE).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path, "overwrite")
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        for empty_date in {str(day or NULL_PARTITION) for day in dates}.difference(
            metrics.get["dates"]
        ):
            empty_table(self.spark, self.schema).write.parquet(
                f"{self.path}/{EVENT_DATE}={empty_date}", "overwrite"
            )
