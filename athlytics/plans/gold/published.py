"""Publish the gold view as a permanent catalog view for reporting tools in other sessions.

The catalog stores a view as SQL text, so it cannot adapt to the table's hot keys as `fatigue_analysis` does. Instead,
each athlete's history is split into fixed time buckets, each padded with the readings just before it. Per-second
ranks are computed over distinct speeds only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.effort import (
    ACCELERATING,
    BRAKING,
    STEADY,
    STEADY_KPH,
    ZONE_LOWER_BOUNDS,
    ZONE_LABELS,
)
from athlytics.functions.sql_text import quoted
from athlytics.functions.times import DEVICE_TIME_PATTERN
from athlytics.plans.gold.metrics import GOLD_VIEW, LOOKBACK_ROWS
from athlytics.plans.readings import event_date

TIME_BUCKET_SECONDS = 300

GOLD_VIEW_SQL = f"""
WITH parsed AS (
    SELECT event_uuid, athlete_id, name, country, location,
        if(abs(heart_rate) < double('inf'), heart_rate, NULL) AS heart_rate,
        if(abs(speed) < double('inf'), speed, NULL) AS speed,
        explode_outer(array(
            if(timestamp RLIKE {quoted(DEVICE_TIME_PATTERN)}, try_cast(timestamp AS TIMESTAMP_NTZ), NULL)
        )) AS event_time
    FROM :silver
), readings AS (
    SELECT *, round(speed, 2) AS speed_kph,
        (event_time - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL '1' SECOND AS second_no,
        second_no DIV {TIME_BUCKET_SECONDS} AS stretch
    FROM parsed
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, stretch ORDER BY event_time DESC, event_uuid DESC) AS age
    FROM readings
), stretch_ends AS (
    SELECT athlete_id, stretch,
        stretch IS DISTINCT FROM lag(stretch) OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid) AS opens,
        collect_list(struct(event_time, event_uuid, heart_rate, speed)) OVER (
            PARTITION BY athlete_id ORDER BY event_time, event_uuid ROWS BETWEEN {LOOKBACK_ROWS} PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM aged WHERE age <= {LOOKBACK_ROWS}
), extended AS (
    SELECT athlete_id, stretch, event_time, event_uuid, heart_rate, speed, true AS is_own,
        name, country, location, second_no, speed_kph
    FROM readings
    UNION ALL
    SELECT athlete_id, stretch, inline(earlier), false, NULL, NULL, NULL, NULL, NULL FROM stretch_ends WHERE opens
), measured AS (
    SELECT *,
        avg(heart_rate) OVER (
            PARTITION BY athlete_id, stretch ORDER BY event_time, event_uuid ROWS {LOOKBACK_ROWS} PRECEDING
        ) AS smooth,
        speed - lag(speed) OVER history AS gain,
        (event_time - lag(event_time) OVER history) DIV INTERVAL '0.001' SECOND AS elapsed_ms
    FROM extended
    WINDOW history AS (PARTITION BY athlete_id, stretch ORDER BY event_time, event_uuid)
), ranks AS (
    SELECT second_no AS ranked_second, speed_kph AS ranked_speed,
        dense_rank() OVER (PARTITION BY second_no ORDER BY speed_kph DESC) AS current_rank
    FROM readings GROUP BY second_no, speed_kph
)
SELECT event_uuid, athlete_id, name, country, event_time, location, speed_kph, round(smooth) AS hr_bpm,
    round(if(elapsed_ms = 0, gain * double('inf'), try_divide(gain, elapsed_ms / 1000)), 2) AS acceleration_kph_s,
    elt(1 + {" + ".join(f"if(smooth >= {bound}, 1, 0)" for bound in ZONE_LOWER_BOUNDS)},
        {", ".join(map(quoted, ZONE_LABELS))}) AS training_zone,
    CASE WHEN gain > {STEADY_KPH}D THEN {quoted(ACCELERATING)} WHEN gain < -{STEADY_KPH}D THEN {quoted(BRAKING)}
        ELSE {quoted(STEADY)} END AS movement_status,
    current_rank
FROM measured JOIN ranks ON second_no <=> ranked_second AND speed_kph <=> ranked_speed
WHERE is_own
"""


def publish_gold_view(
    spark: SparkSession, silver_table: str, view_name: str = GOLD_VIEW
) -> None:
    """Create or replace the view over a catalog table without reading data. The view reflects later table updates."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {GOLD_VIEW_SQL.replace(':silver', silver_table)}"
    )


def daily_zone_report(spark: SparkSession, view_name: str = GOLD_VIEW) -> DataFrame:
    """Count readings, athletes and first places per day and training zone in the named view."""
    # A session that has already queried the view may have a stale file listing cached.
    spark.catalog.refreshTable(view_name)
    return (
        spark.table(view_name)
        .groupBy(event_date(), "training_zone")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.count_if(F.col("current_rank") == 1).alias("first_places"),
        )
    )
