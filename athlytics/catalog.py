"""Registry of queries and streaming jobs. A query takes a SparkSession and a table folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.bronze import queries as bronze
from athlytics.plans.dashboard import queries as dashboard
from athlytics.plans.geo import queries as geo
from athlytics.plans.gold import queries as gold
from athlytics.plans.models import queries as models
from athlytics.plans.quality import queries as quality
from athlytics.plans.silver import queries as silver
from athlytics.plans.training import queries as training
from athlytics.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from athlytics.streaming import queries as streaming
from athlytics.streaming.aggregates import MinuteFigures, NewestReadings, RedZoneAlerts
from athlytics.streaming.cleaning import LatenessGate, ResendFilter
from athlytics.streaming.gold import LiveMetrics, LivePodium
from athlytics.streaming.ingest import QuarantineSplit
from athlytics.streaming.job import StreamJob
from athlytics.streaming.silences import SilenceAlerts


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = public_functions(
    bronze, silver, gold, quality, dashboard, training, geo, models, streaming
)

# Streaming jobs that only require an input stream and a folder, each paired with its input schema.
STREAM_JOBS: dict[str, tuple[type[StreamJob], str]] = {
    "quarantine": (QuarantineSplit, MESSAGE_SCHEMA),
    "resends": (ResendFilter, BRONZE_SCHEMA),
    "lateness": (LatenessGate, BRONZE_SCHEMA),
    "silences": (SilenceAlerts, BRONZE_SCHEMA),
    "minutes": (MinuteFigures, BRONZE_SCHEMA),
    "newest": (NewestReadings, BRONZE_SCHEMA),
    "red-zone": (RedZoneAlerts, SILVER_SCHEMA),
    "metrics": (LiveMetrics, SILVER_SCHEMA),
    "podium": (LivePodium, SILVER_SCHEMA),
}
