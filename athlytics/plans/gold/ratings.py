"""All-time athlete ratings from pairwise speed comparisons (the Bradley-Terry model).

Athletes in the same grid cell and minute form a contest. Each pair in a contest counts as one game, won by the
higher top speed. A mass start would produce too many pairs, so games are never enumerated: wins are derived
from each athlete's rank in the contest, and the sums over opponents come from `reciprocal_pair_sums`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.functions.geo import grid_cell
from athlytics.functions.rules import in_sensor_range
from athlytics.functions.times import MINUTE, period_index
from athlytics.operators.pair_sums import reciprocal_pair_sums
from athlytics.operators.series import Series, running_sum
from athlytics.operators.skew import Salting
from athlytics.plans.readings import fixes
from athlytics.scratch import materialize

CELL_DECIMALS = 2
LATITUDE_CELLS = 180 * 10**CELL_DECIMALS + 1
LONGITUDE_CELLS = 360 * 10**CELL_DECIMALS + 1


def rate_athletes(silver: DataFrame, iterations: int = 10) -> DataFrame:
    """Return `games`, `wins` and `rating` for each athlete with at least one opponent. All ratings start at 1."""
    entries = materialize(_score_entries(silver), "entries")
    athlete_salting = Salting.of(entries, ["athlete_id"])
    contest_salting = Salting.of(entries, ["contest"])
    totals = entries.groupBy("athlete_id").agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )
    # In the first iteration all ratings are 1, so each game adds 1/2 to the sum over opponents.
    ratings = totals.withColumn("rating", _next_rating(F.lit(1.0), F.col("games") / 2))
    for _ in range(iterations - 1):
        ratings = materialize(ratings, "ratings")
        rated_entries = athlete_salting.join(
            entries.select("contest", "athlete_id"), ratings, spread_by="contest"
        )
        pair_sums = reciprocal_pair_sums(
            rated_entries, "athlete_id", "rating", contest_salting
        )
        ratings = pair_sums.withColumn(
            "rating", _next_rating(F.col("rating"), F.col("pair_sum"))
        ).drop("pair_sum")
    return ratings


def _next_rating(rating: Column, sum_over_opponents: Column) -> Column:
    # Regularise with one draw against a rating of 1, so ratings stay finite if unbeaten and positive if winless.
    return (F.col("wins") + 0.5) / (sum_over_opponents + 1 / (rating + 1))


def _entries(silver: DataFrame) -> DataFrame:
    """Return each athlete's top speed per contest. The contest key losslessly encodes the minute and grid cell."""
    cell_lat, cell_lon = grid_cell(F.col("location"), CELL_DECIMALS)
    contest_key = (
        period_index(F.col("event_time"), MINUTE) * LATITUDE_CELLS + cell_lat
    ) * LONGITUDE_CELLS + cell_lon
    valid_fixes = fixes(silver.filter(in_sensor_range(F.col("speed"))))
    return valid_fixes.groupBy(contest_key.alias("contest"), "athlete_id").agg(
        F.max("speed").alias("speed")
    )


def _score_entries(silver: DataFrame) -> DataFrame:
    """Compute `games` and `wins` for each entry that has opponents. A tie counts as half a win."""
    contest_series = Series.of(
        silver, "contest", ("speed", "athlete_id"), _entries
    ).computed_once()
    one = F.lit(1)
    ranked = contest_series.with_running(
        from_slowest=running_sum(one),
        not_faster=running_sum(one, ties=True),
        from_fastest=running_sum(one, backward=True),
        not_slower=running_sum(one, backward=True, ties=True),
    )
    games = F.col("from_slowest") + F.col("from_fastest") - 2
    wins = (games + F.col("not_faster") - F.col("not_slower")) / 2
    return ranked.rows.filter(games > 0).select(
        "contest", "athlete_id", games.alias("games"), wins.alias("wins")
    )
