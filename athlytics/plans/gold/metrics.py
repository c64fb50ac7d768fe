"""Per-reading effort metrics, computed over a trailing window of each athlete's readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import acceleration, movement_status, training_zone
from athlytics.functions.times import millis_between
from athlytics.operators.series import BoundedWindow
from athlytics.operators.skew import Transform
from athlytics.plans.gold.leaderboards import per_second_series, with_ranking_columns
from athlytics.plans.readings import (
    athlete_series,
    with_event_time,
    with_finite_measures,
)

# The heart rate moving average covers the current row and this many preceding rows.
LOOKBACK_ROWS = 9

GOLD_VIEW = "gold_fatigue_analysis"


def smooth_heart_rate(history: WindowSpec) -> Column:
    return F.avg("heart_rate").over(history.rowsBetween(-LOOKBACK_ROWS, 0))


def recent_history(history: WindowSpec) -> dict[str, Column]:
    return {
        "smooth_heart_rate": smooth_heart_rate(history),
        "prev_speed": F.lag("speed").over(history),
        "elapsed_ms": millis_between(
            F.lag("event_time").over(history), F.col("event_time")
        ),
    }


def effort_columns() -> dict[str, Column]:
    """Derive unrounded acceleration, training zone and movement status from the `recent_history` columns."""
    speed_change = F.col("speed") - F.col("prev_speed")
    return {
        "acceleration_kph_s": acceleration(speed_change, F.col("elapsed_ms")),
        "training_zone": training_zone(F.col("smooth_heart_rate")),
        "movement_status": movement_status(speed_change),
    }


def with_history(source: DataFrame, prepare: Transform) -> DataFrame:
    """Add the `recent_history` columns to `prepare(source)`."""
    return athlete_series(
        source, prepare, BoundedWindow(recent_history, before=LOOKBACK_ROWS)
    ).rows


def with_effort(source: DataFrame, prepare: Transform) -> DataFrame:
    return with_history(source, prepare).withColumns(effort_columns())


def fatigue_analysis(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Compute acceleration, smoothed heart rate, zone, movement status and per-second rank for every silver row.

    Null athlete IDs and null event times each form their own window partition, so no rows are dropped. With
    `strict`, an unparsable timestamp fails the query instead.
    """

    def prepare(df: DataFrame) -> DataFrame:
        return with_finite_measures(with_event_time(df, strict))

    series = per_second_series(silver, prepare).with_rows(
        with_ranking_columns(with_history(silver, prepare))
    )
    # Add the labels last, because their numeric inputs are cheaper to shuffle.
    ranked = series.with_dense_rank("current_rank").rows.withColumns(effort_columns())
    return ranked.select(
        "event_uuid",
        "athlete_id",
        "name",
        "country",
        "event_time",
        "location",
        "speed_kph",
        F.round("smooth_heart_rate").alias("hr_bpm"),
        F.round("acceleration_kph_s", 2).alias("acceleration_kph_s"),
        "training_zone",
        "movement_status",
        "current_rank",
    )


def create_gold_view(
    spark: SparkSession,
    silver_table: str,
    view_name: str = GOLD_VIEW,
    strict: bool = False,
) -> DataFrame:
    """Create or replace the temporary gold view over `silver_table`, and return it.

    The query plan depends on the table's current data, so recreate the view after reloading the table.
    Use `publish_gold_view` for a view that is visible to other sessions and reflects table updates.
    """
    fatigue_analysis(spark.table(silver_table), strict).createOrReplaceTempView(
        view_name
    )
    return spark.table(view_name)


def sort_newest_first(gold: DataFrame) -> DataFrame:
    """Sort gold rows for display. This requires a global sort, so the view itself is left unordered."""
    return gold.orderBy(F.desc("event_time"), "current_rank", "event_uuid")
