"""Per-athlete models of heart rate response to speed. Fits use aggregates, so no athlete's rows are collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.rules import is_plausible
from athlytics.functions.times import interval_literal
from athlytics.operators.series import BoundedWindow
from athlytics.plans.readings import (
    athlete_series,
    drop_null_athlete_ids,
    plausible_readings,
)

MIN_POINTS = 3
MIN_EXAMPLES = 30
# Predictors with a squared correlation above this are treated as collinear.
MAX_COLLINEARITY = 0.9999


def _has_variance(name: str) -> Column:
    # Compare min and max, because floating-point error can give a constant column a slightly positive variance.
    return F.min(name) < F.max(name)


def speed_correlation(silver: DataFrame) -> DataFrame:
    """Return each athlete's mean speed and heart rate, their correlation, and the regression slope in bpm per km/h."""
    is_defined = (
        (F.count("*") >= MIN_POINTS)
        & _has_variance("speed")
        & _has_variance("heart_rate")
    )
    covariance = F.when(is_defined, F.covar_pop("speed", "heart_rate"))
    return (
        drop_null_athlete_ids(silver)
        .filter(is_plausible())
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("points"),
            F.avg("speed").alias("mean_speed"),
            F.avg("heart_rate").alias("mean_heart_rate"),
            F.try_divide(
                covariance, F.sqrt(F.var_pop("speed") * F.var_pop("heart_rate"))
            ).alias("correlation"),
            F.try_divide(covariance, F.var_pop("speed")).alias("slope"),
        )
    )


def fit_heart_rate_response(silver: DataFrame) -> DataFrame:
    """Fit a least-squares model per athlete, using consecutive readings about one second apart:

    heart_rate = intercept + carry_over * previous heart_rate + speed_gain * speed
    """

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": F.lag("heart_rate").over(window),
            "step": F.col("event_time") - F.lag("event_time").over(window),
        }

    # Regressing on the change in heart rate is equivalent, and avoids catastrophic cancellation in a small RMSE.
    moments = (
        athlete_series(silver, plausible_readings, BoundedWindow(lag_columns, before=1))
        .rows.filter(
            F.col("step").between(interval_literal(0.5), interval_literal(1.5))
        )
        .withColumn("change", F.col("heart_rate") - F.col("before"))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("examples"),
            (_has_variance("before") & _has_variance("speed")).alias("both_vary"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("before", "speed", "change")
            ),
            *(
                F.var_pop(name).alias(f"var_{name}")
                for name in ("before", "speed", "change")
            ),
            F.covar_pop("before", "speed").alias("before_speed"),
            F.covar_pop("before", "change").alias("before_change"),
            F.covar_pop("speed", "change").alias("speed_change"),
        )
        .filter(F.col("examples") >= MIN_EXAMPLES)
    )
    var_product = F.expr("var_before * var_speed")
    cov_squared = F.expr("before_speed * before_speed")
    determinant = F.when(
        F.col("both_vary") & (cov_squared <= MAX_COLLINEARITY * var_product),
        var_product - cov_squared,
    )
    coefficients = {
        "pull": F.try_divide(
            F.expr("before_change * var_speed - speed_change * before_speed"),
            determinant,
        ),
        "speed_gain": F.try_divide(
            F.expr("speed_change * var_before - before_change * before_speed"),
            determinant,
        ),
    }
    return moments.withColumns(coefficients).selectExpr(
        "athlete_id",
        "examples",
        "mean_change - pull * mean_before - speed_gain * mean_speed AS intercept",
        "1 + pull AS carry_over",
        "speed_gain",
        "sqrt(abs(var_change - pull * before_change - speed_gain * speed_change)) AS rmse",
    )
