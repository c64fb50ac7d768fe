"""Base classes for streaming jobs. Each job has one directory, one checkpoint and an idempotent batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from athlytics.sources.batch_log import BatchTable

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class OutOfOrderError(RuntimeError):
    """Raised when a batch is out of order relative to stored data, which would make the job's output incorrect."""


class StreamJob(ABC):
    """Base job that applies `transform` to a stream and passes each resulting micro-batch to `store`."""

    output_mode = "append"
    # Whether the result depends on batch order, in which case a backlog must not be split by size.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write a batch's results. Must be idempotent: after a crash, Spark retries with the same data and `batch_no`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output. Safe to call from any process, even while the job is running."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with `every` as its trigger interval. By default, process all available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _use_state_store_defaults(stream.sparkSession):
            return writer.start()


class ArrivalOrderedJob(StreamJob):
    """Base job that requires batches in `landed_at` order. An out-of-order batch fails before its rows are written."""

    needs_order = True
    # Whether rows with the same `landed_at` may be split across batches.
    allows_split_ties = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.spans = BatchTable(
            spark,
            f"{folder}/spans",
            "first timestamp_ntz, before timestamp_ntz, last timestamp_ntz",
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        time_range = batch.agg(
            F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
        )
        time_range = time_range.withColumn(
            "before",
            self.spans.read([batch_no - 1] if batch_no else []).select("last").scalar(),
        )
        self.spans.write_once(
            batch_no, time_range.withColumn("last", F.greatest("last", "before"))
        )
        batch_start, previous_end, _ = self.spans.read([batch_no]).first()
        if (
            batch_start
            and previous_end
            and (
                batch_start < previous_end
                if self.allows_split_ties
                else batch_start <= previous_end
            )
        ):
            raise OutOfOrderError(
                f"batch {batch_no} starts at {batch_start}, but rows up to {previous_end} are stored"
            )
        self.store_in_order(batch, batch_no)

    @abstractmethod
    def store_in_order(self, batch: DataFrame, batch_no: int) -> None:
        """Write a batch that has passed the arrival order check in `store`."""


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query retains the configs it was started with."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
