"""Athlete effort metrics: training zones, movement status and acceleration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from athlytics.functions.numbers import clamp, finite_or_null, ieee_divide
from athlytics.functions.rules import MAX_SPEED

# Training zones in order of increasing intensity, and the minimum heart rates for zones 2 to 4.
ZONE_LABELS = (
    "1. Recovery (Blue)",
    "2. Aerobic (Green)",
    "3. Threshold (Orange)",
    "4. VO2 Max (Red)",
)
ZONE_LOWER_BOUNDS = (120, 150, 170)

# Movement labels, and the maximum speed change (km/h) between two readings that counts as steady.
ACCELERATING = "🚀 ACCELERATING"
BRAKING = "🛑 BRAKING"
STEADY = "STEADY"
STEADY_KPH = 0.5

# Heart rate converges to the resting rate plus BEATS_PER_KPH * speed, with exponential smoothing per reading.
RESTING_HEART_RATE = 60
BEATS_PER_KPH = 10
HEART_RATE_SMOOTHING_FACTOR = 0.1

KPH_PER_METRE_PER_SECOND = 3.6


def heart_rate_zone(heart_rate: Column) -> Column:
    """Return the training zone number (1 to 4). A null heart rate maps to zone 1."""
    zone = F.lit(1)
    for zone_number, lower_bound in enumerate(ZONE_LOWER_BOUNDS, start=2):
        zone = F.when(heart_rate >= lower_bound, zone_number).otherwise(zone)
    return zone


def training_zone(heart_rate: Column) -> Column:
    return F.elt(heart_rate_zone(heart_rate), *map(F.lit, ZONE_LABELS))


def movement_status(speed_change: Column) -> Column:
    return (
        F.when(speed_change > STEADY_KPH, ACCELERATING)
        .when(speed_change < -STEADY_KPH, BRAKING)
        .otherwise(STEADY)
    )


def acceleration(speed_change: Column, elapsed_ms: Column) -> Column:
    """Compute acceleration in km/h per second. Readings less than a millisecond apart yield infinity or NaN."""
    return ieee_divide(speed_change, elapsed_ms / 1000)


def ranked_speed(speed: Column) -> Column:
    """Round speed to two decimals for leaderboard display and ranking. Non-finite values become null."""
    return F.round(finite_or_null(speed), 2)


def steady_state_heart_rate(speed: Column) -> Column:
    """Return the expected heart rate at a sustained speed."""
    return RESTING_HEART_RATE + BEATS_PER_KPH * clamp(speed, 0.0, MAX_SPEED)
