"""A Spark data lake for ingesting, cleaning, analysing and serving athletes' wearable-sensor telemetry."""

__version__ = "0.1.0"
