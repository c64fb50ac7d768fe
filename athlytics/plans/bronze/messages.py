"""Producing messages for the telemetry topic, and auditing the consumed offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.json_text import encode_reading
from athlytics.operators.series import BoundedWindow, Series

OFFSET_BLOCK_BITS = 12


def to_keyed_messages(readings: DataFrame) -> DataFrame:
    """Encode each reading as a message, keyed by athlete so that an athlete's messages share a topic partition."""
    return readings.select(
        F.col("athlete_id").alias("msg_key"), encode_reading().alias("msg_value")
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report deliveries, redeliveries and offset gaps per topic partition."""

    def gap_to_previous_block(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap_before": F.zeroifnull(
                F.col("first_offset") - F.lag("last_offset").over(window) - 1
            )
        }

    return (
        Series.of(
            messages,
            "partition_id",
            ["block"],
            _summarise_offset_blocks,
            BoundedWindow(gap_to_previous_block, before=1),
        )
        .rows.groupBy("partition_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.col("deliveries") - F.col("offsets")).alias("redelivered"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap_before") > 0)).alias("gaps"),
            (F.max("last_offset") - F.min("first_offset") - F.sum("offsets") + 1).alias(
                "missing_offsets"
            ),
            F.max(F.greatest("largest_gap", "gap_before")).alias("largest_gap"),
        )
    )


def _summarise_offset_blocks(messages: DataFrame) -> DataFrame:
    """Summarise each block of 4096 consecutive offsets, so that only the summaries need sorting."""
    block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS).alias("block")
    offsets = F.col("seen")
    gap_sizes = F.transform(
        offsets, lambda offset, index: offset - F.get(offsets, index - 1) - 1
    )
    return (
        messages.groupBy("partition_id", block)
        .agg(
            F.count("*").alias("deliveries"),
            F.sort_array(F.collect_set("msg_offset")).alias("seen"),
        )
        .withColumn("gap_sizes", F.filter(gap_sizes, lambda size: size > 0))
        .select(
            "partition_id",
            "block",
            "deliveries",
            F.size(offsets).alias("offsets"),
            F.array_min(offsets).alias("first_offset"),
            F.array_max(offsets).alias("last_offset"),
            F.size("gap_sizes").alias("gaps"),
            F.array_max("gap_sizes").alias("largest_gap"),
        )
    )
