"""Helpers for controlling when expensive column expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but block predicate pushdown so downstream filters do not re-evaluate the expression.

    Spark pushes a filter through a projection by inlining the expression, which would parse the same
    JSON or timestamp several times per row. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
