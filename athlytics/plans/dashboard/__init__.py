"""Metrics, tables and chart data for the operations and reporting dashboards."""
