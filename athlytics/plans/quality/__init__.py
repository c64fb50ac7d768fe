"""Data quality reports for the sensors and the feed."""
