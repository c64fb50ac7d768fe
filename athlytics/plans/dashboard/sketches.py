"""Mergeable sketches that approximate metrics whose exact computation would shuffle every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.functions.times import DAY, HOUR, floor_time
from athlytics.operators.skew import limit_fan_in
from athlytics.plans.readings import drop_null_athlete_ids, with_finite_measures
from athlytics.schema import NUMBER_FIELDS

# 2^14 HyperLogLog registers have a standard error of 0.8%.
REGISTER_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# With this many counters, the error in a frequent id's count is less than 0.15% of all rows.
TRACKED_IDS = 3_000
SKETCH_MERGE_GROUPS = 64


def distinct_sketch(col_name: str, register_bits: int = REGISTER_BITS) -> Column:
    """Aggregate the non-null values of a string column into a HyperLogLog sketch."""
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), register_bits
    )


def store_hourly_summaries(bronze: DataFrame, path: str) -> DataFrame:
    """Write a row count and sketches of sensors and events per landing hour, and return all stored hours.

    Only the landing date partitions present in `bronze` are overwritten.
    """
    summaries = (
        limit_fan_in(bronze)
        .groupBy(floor_time(F.col("landed_at"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("athlete_id").alias("sensors"),
            distinct_sketch("event_uuid").alias("events"),
        )
    )
    summaries = summaries.withColumn("landed_date", F.col("hour").cast("date"))
    writer = summaries.write.partitionBy("landed_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    return bronze.sparkSession.read.schema(summaries.schema).parquet(path)


def activity_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up the hourly summaries into row, sensor and event counts per hour, per day and overall."""
    metrics = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("active_sensors"),
        F.hll_sketch_estimate(F.hll_union_agg("events")).alias("distinct_events"),
    ]
    starts = F.create_map(
        F.lit("hour"), F.col("hour"), F.lit("day"), floor_time(F.col("hour"), DAY)
    )
    by_period = summaries.select(
        "*", F.explode(starts).alias("grain", "period_start")
    ).groupBy("grain", "period_start")
    grand_total = summaries.agg(F.lit("all").alias("grain"), *metrics)
    return by_period.agg(*metrics).unionByName(grand_total, allowMissingColumns=True)


def quantiles_by_country(silver: DataFrame) -> DataFrame:
    """Compute approximate percentiles of finite heart rates and speeds per country."""
    fractions = [percentile / 100 for percentile in PERCENTILES]

    def summarise_measure(col_name: str) -> Column:
        estimates = F.percentile_approx(col_name, fractions, PERCENTILE_ACCURACY).alias(
            "estimates"
        )
        return F.struct(
            F.lit(col_name).alias("measure"),
            F.count(col_name).alias("value_count"),
            estimates,
        )

    return (
        with_finite_measures(limit_fan_in(silver))
        .groupBy("country")
        .agg(F.inline(F.array(*map(summarise_measure, NUMBER_FIELDS))))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", F.lit(list(PERCENTILES))[F.col("index")])
        .select("country", "measure", "percentile", "value_count", "estimate")
    )


def busiest_sensors(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every id with at least `min_share` of the rows, and none with less than half that share."""
    if min_share < 0.005:
        raise ValueError("the sketch cannot tell shares below 0.5% apart")
    # Merge in two stages so that no single task receives a sketch from every input partition.
    top_k = F.expr(f"approx_top_k(athlete_id, {TRACKED_IDS}, {TRACKED_IDS})")
    sketches = (
        drop_null_athlete_ids(limit_fan_in(bronze))
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(top_k.alias("frequent"), F.count("*").alias("merged_rows"))
    )
    return (
        sketches.withColumn(
            "total_rows", F.sum("merged_rows").over(Window.partitionBy())
        )
        .select("total_rows", F.inline("frequent"))
        .groupBy(F.col("item").alias("athlete_id"))
        .agg(
            F.sum("count").alias("estimated_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
