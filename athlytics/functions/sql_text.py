"""Helpers for embedding Python values as SQL literals where parameter binding is unavailable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def isin_large_list(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for a large list of strings, avoiding the per-value JVM call that `isin` makes."""
    return F.expr(f"{column} IN ({', '.join(map(quoted, sorted(values)))})")
