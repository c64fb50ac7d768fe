"""Data sources and sinks: the message topic, JSON directories and Parquet tables."""
