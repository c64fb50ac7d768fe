"""Short-horizon heart rate forecasting, for early warning of training zone changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import steady_state_heart_rate
from athlytics.functions.numbers import clamp
from athlytics.functions.rules import MAX_HEART_RATE, MAX_SPEED
from athlytics.functions.times import interval_literal, timestamp_literal
from athlytics.operators.moments import fit_least_squares
from athlytics.operators.series import BoundedWindow
from athlytics.plans.readings import athlete_series, plausible_readings
from athlytics.schema import NUMBER_FIELDS
from athlytics.scratch import materialize

HORIZON_READINGS = 10
HORIZON_SECONDS = 30
# Lag features use the means of consecutive blocks of readings ("laps"). The latest lap ends at the current row.
LAP_READINGS = 5
LAPS = 3
LOOKBACK_ROWS = LAPS * LAP_READINGS - 1


def _build_features(window: WindowSpec) -> dict[str, Column]:
    """Build point-in-time features as differences centred near zero. Features for a lap before a pause are 0."""
    heart_rate = F.col("heart_rate")
    speed = F.col("speed")
    features = {
        "to_settled": steady_state_heart_rate(speed) - heart_rate,
        "pace": speed - MAX_SPEED / 2,
    }
    for lap in range(LAPS):
        start_offset = (lap + 1) * LAP_READINGS - 1
        is_recent = F.col("event_time") - F.lag("event_time", start_offset).over(
            window
        ) <= interval_literal(3 * start_offset)
        for name in NUMBER_FIELDS:
            drift = F.lag(f"lap_{name}", lap * LAP_READINGS).over(window) - F.col(name)
            features[f"{name}_drift_{lap}"] = F.when(is_recent, drift).otherwise(0.0)
    return features


def forecast_heart_rate(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Train on readings before `train_before`, and predict heart rate ten readings ahead from then on.

    The model is a linear regression on the change in heart rate. Without training data, it predicts no change.
    """

    def example_columns(window: WindowSpec) -> dict[str, Column]:
        lap_frame = window.rowsBetween(1 - LAP_READINGS, 0)
        return {
            **{f"lap_{name}": F.avg(name).over(lap_frame) for name in NUMBER_FIELDS},
            "future_heart_rate": F.lead("heart_rate", HORIZON_READINGS).over(window),
            "future_time": F.lead("event_time", HORIZON_READINGS).over(window),
            "features": F.struct(
                *(value.alias(name) for name, value in _build_features(window).items())
            ),
        }

    output_cols = (
        "event_uuid",
        "athlete_id",
        "event_time",
        "heart_rate",
        "future_heart_rate",
    )
    series = athlete_series(
        silver,
        plausible_readings,
        BoundedWindow(example_columns, LOOKBACK_ROWS, HORIZON_READINGS),
    )
    feature_cols = series.rows.select("features.*").columns
    examples = series.rows.filter(
        F.col("future_time") - F.col("event_time") <= interval_literal(HORIZON_SECONDS)
    )
    examples = materialize(
        examples.select(*output_cols, "future_time", "features.*"), "examples"
    )

    # To avoid leakage, train only on examples whose label was also observed before the cutoff.
    train_df = examples.filter(F.col("future_time") < timestamp_literal(train_before))
    predicted_change = fit_least_squares(
        train_df, feature_cols, label="(future_heart_rate - heart_rate)"
    )
    prediction = (
        F.col("heart_rate")
        if predicted_change is None
        else clamp(F.col("heart_rate") + predicted_change, 0.0, MAX_HEART_RATE)
    )
    holdout_df = examples.filter(F.col("event_time") >= timestamp_literal(train_before))
    return holdout_df.select(*output_cols, prediction.alias("predicted_heart_rate"))
