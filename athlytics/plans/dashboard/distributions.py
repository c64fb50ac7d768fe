"""Rollups and scatter plot data over the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.functions.numbers import clamp, is_finite
from athlytics.operators.top import top_n_per_group
from athlytics.plans.readings import with_event_date, with_finite_measures
from athlytics.schema import NUMBER_FIELDS


def totals_by_country(silver: DataFrame) -> DataFrame:
    """Roll up row counts, athlete counts and means at each `grain`: `day` (per country), `country`, and `all`."""
    # Pre-aggregate to one row per athlete and day, so the readings are not replicated for each of the three grains.
    sums = [F.sum(name).alias(f"{name}_sum") for name in NUMBER_FIELDS]
    counts = [F.count(name).alias(f"{name}_count") for name in NUMBER_FIELDS]
    athlete_days = (
        with_event_date(with_finite_measures(silver))
        .groupBy("country", "event_date", "athlete_id")
        .agg(F.count("*").alias("row_count"), *sums, *counts)
    )
    metrics = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.count_distinct("athlete_id").alias("athletes"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in NUMBER_FIELDS
        ),
    ]
    grain = (
        F.when(F.grouping("event_date") == 0, "day").otherwise("country").alias("grain")
    )
    by_country = athlete_days.groupingSets(
        [["country", "event_date"], ["country"]], "country", "event_date"
    )
    grand_total = athlete_days.agg(F.lit("all").alias("grain"), *metrics)
    totals = by_country.agg(grain, *metrics).unionByName(
        grand_total, allowMissingColumns=True
    )
    return totals.select("grain", "country", "event_date", *grand_total.columns[1:])


def scatter_grid(silver: DataFrame) -> DataFrame:
    """Build a 2D histogram with 1 km/h by 10 bpm bins. Out-of-range values are clamped, and nulls get their own bin."""

    def bin_column(col_name: str, width: int, low: int, high: int) -> Column:
        floored = F.floor(clamp(F.col(col_name), low, high))
        return (
            (floored - F.pmod(floored, F.lit(width)))
            .cast("int")
            .alias(f"{col_name}_bin")
        )

    return (
        with_finite_measures(silver)
        .groupBy(bin_column("speed", 1, -1, 16), bin_column("heart_rate", 10, -10, 220))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("athlete_id").alias("athletes"),
        )
    )


def sample_by_country(
    silver: DataFrame, sample_size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` points per country, with its total point count as `population`.

    The points with the lowest event id hashes are selected, so the sample does not depend on partitioning.
    """
    points = silver.filter(is_finite(F.col("speed")) & is_finite(F.col("heart_rate")))
    hashed_points = points.withColumn("lot", F.xxhash64(F.lit(seed), "event_uuid"))
    sample = top_n_per_group(
        hashed_points, "country", ["lot", "event_uuid"], sample_size, place="sample_no"
    )
    populations = points.groupBy(F.col("country").alias("of_country")).agg(
        F.count("*").alias("population")
    )
    return sample.join(
        populations, F.col("country").eqNullSafe(F.col("of_country"))
    ).select(
        "country",
        "sample_no",
        "population",
        "event_uuid",
        "name",
        "speed",
        "heart_rate",
    )
