"""Split the ordered rows of hot keys into contiguous, evenly sized slices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from athlytics.operators.columns import with_column_no_pushdown
from athlytics.operators.skew import SAMPLE_ROWS_PER_SLICE

SLICE = "_slice"
IS_OVERLAP = "_borrowed"
FULL_PRECISION_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries in ascending order. A position is a row's key followed by its sort columns.

    Each entry in `borders` holds three JSON-encoded positions: `first`, where the next slice starts, and
    `margin_start` and `margin_end`, which delimit the overlap between the two slices. They are embedded in the
    plan as literals, so they are consistent across query branches and task retries.
    """

    position_type: StructType
    borders: Sequence[Row]

    @classmethod
    def find(
        cls, sample: DataFrame, key: str, order: Sequence[str], before: int, after: int
    ) -> SliceBoundaries | None:
        """Split each key at every `SAMPLE_ROWS_PER_SLICE`-th sampled row. Return None if no key has enough rows.

        Boundaries are based on row counts rather than time intervals, so a key is split even if all its rows
        share a timestamp. The sample is a subset of the data, so an overlap of `before` and `after` sampled rows
        contains at least that many rows. Slices are longer than the overlap, so no window spans two boundaries.
        """
        rows_per_slice = max(SAMPLE_ROWS_PER_SLICE, before + 1, after + 1)
        window = Window.partitionBy(key).orderBy(*order)
        position = F.col("first")
        rows_before = F.col("rows_before")
        boundaries = (
            sample.withColumn(
                "first", F.to_json(F.struct(key, *order), FULL_PRECISION_JSON_OPTIONS)
            )
            .select(
                F.col(key).alias("key"),
                position,
                F.lag(position, before).over(window).alias("margin_start"),
                F.lead(position, after).over(window).alias("margin_end"),
                F.lead(position, rows_per_slice - 1)
                .over(window)
                .isNotNull()
                .alias("fills_a_slice"),
                (F.row_number().over(window) - 1).alias("rows_before"),
            )
            .filter(
                (rows_before > 0)
                & (rows_before % rows_per_slice == 0)
                & F.col("fills_a_slice")
            )
            .collect()
        )
        boundaries.sort(
            key=lambda boundary: (
                boundary.key is not None,
                boundary.key,
                boundary.rows_before,
            )
        )
        return (
            cls(sample.select(key, *order).schema, boundaries) if boundaries else None
        )

    @property
    def is_hot(self) -> Column:
        key = F.col(self.position_type.names[0])
        hot_keys = {boundary.key for boundary in self.borders}
        in_hot_keys = key.isin(sorted(hot_keys - {None}))
        return in_hot_keys | key.isNull() if None in hot_keys else in_hot_keys

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before it, or 0 if its key is not split."""
        df = df.withColumns({"_position": self._position(), SLICE: F.lit(0)})
        # Binary search that resolves one bit per projection, which keeps it within whole-stage codegen.
        for bit in reversed(range(len(self.borders).bit_length())):
            midpoints = self._positions(
                "first", self.borders[2**bit - 1 :: 2 ** (bit + 1)]
            )
            df = df.withColumn(
                SLICE,
                2 * F.col(SLICE)
                + _indicator(F.get(midpoints, SLICE) <= F.col("_position")),
            )
        return with_column_no_pushdown(df.drop("_position"), SLICE, F.col(SLICE))

    def lend_margins(self, df: DataFrame) -> DataFrame:
        """Replicate slice-indexed rows near a boundary into the adjacent slice and flag the copies as overlap."""
        own_slice = F.col("_own_slice")
        position = self._position()
        copy_to_prev = _indicator(
            position < F.get(self._positions("margin_end", self.borders), own_slice - 1)
        )
        copy_to_next = _indicator(
            position >= F.get(self._positions("margin_start", self.borders), own_slice)
        )
        return (
            df.withColumnRenamed(SLICE, "_own_slice")
            .withColumn(
                SLICE,
                F.explode_outer(
                    F.sequence(own_slice - copy_to_prev, own_slice + copy_to_next)
                ),
            )
            .withColumn(IS_OVERLAP, F.col(SLICE) != own_slice)
            .drop("_own_slice")
        )

    def _position(self) -> Column:
        return F.when(self.is_hot, F.struct(*self.position_type.names))

    def _positions(self, field: str, boundaries: Sequence[Row]) -> Column:
        positions_json = F.lit(
            "[" + ",".join(boundary[field] for boundary in boundaries) + "]"
        )
        return F.from_json(
            positions_json, ArrayType(self.position_type), FULL_PRECISION_JSON_OPTIONS
        )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
