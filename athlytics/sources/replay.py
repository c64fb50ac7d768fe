"""Backfills that replay a stored table, in order, through an order-sensitive streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from athlytics import files
from athlytics.functions.times import period_index
from athlytics.operators.skew import Salting
from athlytics.scratch import scratch_path


def replay(
    df: DataFrame, batch_col: Column, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream all rows unchanged, one micro-batch per integer value of `batch_col`, in ascending order.

    The file source cannot group specific files into one micro-batch, so each batch's files are moved into the
    source directory separately. The query runs until it catches up, then restarts from its checkpoint for the
    next batch.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "replay")
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
        f"{folder}/waiting"
    )
    batch_paths = {
        int(path.rpartition("=")[2]): path
        for path in files.glob(spark, f"{folder}/waiting/batch=*")
    }
    files.make_folder(spark, f"{folder}/inbox")
    stream = spark.readStream.schema(df.drop("batch").schema).parquet(
        f"{folder}/inbox", recursiveFileLookup=True
    )
    for batch_no in sorted(batch_paths):
        files.move(spark, batch_paths[batch_no], f"{folder}/inbox/{batch_no}")
        start_query(stream).awaitTermination()


def balanced_batch_number(
    df: DataFrame, time_col: Column, num_batches: int = 3
) -> Column:
    """Assign roughly equal-sized batches by quantiles of `time_col`. Null timestamps go in the first batch."""
    second = period_index(time_col, 1)
    bounds = df.select(
        F.percentile_approx(second, [i / num_batches for i in range(num_batches)], 100)
    ).first()[0]
    return sum(
        (F.when(second > bound, 1).otherwise(0) for bound in (bounds or [])[1:]),
        F.lit(0),
    )


def assign_broker_time_batches(messages: DataFrame, period_seconds: int) -> DataFrame:
    """Add a `batch` column simulating a consumer that drains every partition after each period of broker time."""
    periods = messages.groupBy(
        "partition_id",
        period_index(F.col("broker_time"), period_seconds).alias("period"),
    )
    end_offsets = periods.agg(F.max("msg_offset").alias("end"))
    end_offsets = end_offsets.groupBy("partition_id").agg(
        F.collect_list(F.struct("period", "end")).alias("ends")
    )
    joined_df = Salting.of(messages, ["partition_id"]).join(
        messages, end_offsets, spread_by="msg_offset"
    )
    candidate_periods = F.filter(
        "ends", lambda period: period["end"] >= F.col("msg_offset")
    )
    return joined_df.select(
        *messages.columns, F.array_min(candidate_periods)["period"].alias("batch")
    )
