"""Skew-resistant window functions for keys that may be too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task, and adaptive query execution cannot split it. A
`Series` splits each hot key into contiguous slices, evaluates the window per slice, and exchanges only the data
needed across boundaries: a few overlapping rows, or one summary row. The results match those of a standard
window, and when there are no hot keys, so does the query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from athlytics.operators.cuts import IS_OVERLAP, SLICE, SliceBoundaries
from athlytics.operators.skew import SizeHints, Transform, sample_for_slicing, unchanged
from athlytics.scratch import materialize


@dataclass(frozen=True)
class BoundedWindow:
    """Window `columns` over at most `before` preceding and `after` following rows. Each may use earlier columns."""

    columns: Callable[[WindowSpec], Mapping[str, Column]]
    before: int = 0
    after: int = 0


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the current row and all preceding rows of its key (following, if `backward`).

    With `ties`, the frame also includes all rows tied with the current row on the first sort column.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    ties: bool = False


def running_sum(
    value: Column, backward: bool = False, ties: bool = False
) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
        backward,
        ties,
    )


def running_max(value: Column, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, backward)


def running_min(value: Column, backward: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, backward)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `key` (string or integer; nulls form one group) and sorted by `order`, nulls first.

    `order` must uniquely identify each row within a key. Transformations return a new series; `rows` returns the
    resulting DataFrame.
    """

    frame: DataFrame
    key: str
    order: tuple[str, ...]
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        source_df: DataFrame,
        key: str,
        order: Sequence[str],
        transform: Transform = unchanged,
        neighbours: BoundedWindow | None = None,
        sizes: SizeHints | None = None,
    ) -> Series:
        """Build a series from `transform(source_df)` and add the window columns defined by `neighbours`.

        This counts `source_df` and samples it if it is large. `transform` runs after sampling, so computing slice
        boundaries does not require parsing every row. With `neighbours`, every position in the transformed sample
        must also exist in the full result: `transform` may filter, derive columns and group by `key` and `order`.
        Passing `sizes` skips the count, and also the sampling if the hints rule out a hot key.
        """
        sample_df = sample_for_slicing(source_df, sizes)
        overlap = (neighbours.before, neighbours.after) if neighbours else (0, 0)
        boundaries = (
            None
            if sample_df is None
            else SliceBoundaries.find(transform(sample_df), key, order, *overlap)
        )
        series = cls(source_df, key, tuple(order), boundaries).with_rows(
            transform(source_df)
        )
        return series._with_neighbours(neighbours) if neighbours else series

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE) if self.cuts else self.frame

    @property
    def hot_rows(self) -> DataFrame:
        return self.frame.filter(self.cuts.is_hot)

    @property
    def slice_key(self) -> tuple[str, ...]:
        return (self.key, SLICE) if self.cuts else (self.key,)

    def window(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        return _ordered_window(self.slice_key, self.order, backward)

    def with_rows(self, df: DataFrame) -> Series:
        """Reuse the slice boundaries for `df`, such as an expensive result distributed like its cheaper source."""
        return replace(self, frame=self.cuts.number_slices(df) if self.cuts else df)

    def with_columns(self, **columns: Column) -> Series:
        return replace(self, frame=self.frame.withColumns(columns))

    def computed_once(self) -> Series:
        """Materialize the rows if the plan will read them more than once, to avoid expensive recomputation."""
        return (
            replace(self, frame=materialize(self.frame, "series"))
            if self.cuts
            else self
        )

    def with_running(self, **specs: RunningAggregate) -> Series:
        """Add running sums, maxima and minima over each key's full history."""
        local_series = self.with_columns(
            **{name: self._inside_slice(spec) for name, spec in specs.items()}
        )
        if not self.cuts:
            return local_series
        global_aggs = {
            name: spec.combine(F.col(name), self._carried(name, spec))
            for name, spec in specs.items()
        }
        joined_df = local_series.join_carry(self._carry(self.hot_rows, specs))
        return replace(self, frame=joined_df.withColumns(global_aggs).drop("_carry"))

    def with_dense_rank(self, name: str) -> Series:
        """Add the dense rank within each key by the first sort column, descending with nulls last."""
        order_col = self.order[0]
        local_rank = F.dense_rank().over(
            _ordered_window(self.slice_key, [order_col], backward=True)
        )
        if not self.cuts:
            return self.with_columns(**{name: local_rank})
        # Ties may span slices. Count each value in its lowest slice, so it only offsets ranks in slices below that.
        is_min_slice = F.col(SLICE) == F.min(SLICE).over(
            Window.partitionBy(self.key, order_col)
        )
        distinct_df = (
            self.hot_rows.select(*self.slice_key, order_col)
            .distinct()
            .withColumn("_ends", is_min_slice)
        )
        carry_df = self._carry(
            distinct_df,
            {"above": running_sum(F.col("_ends").cast("int"), backward=True)},
        )
        rank = (local_rank + F.zeroifnull("_carry.above")).cast("int")
        return replace(
            self, frame=self.join_carry(carry_df).withColumn(name, rank).drop("_carry")
        )

    def summarise_runs(
        self, run_id_col: str, is_run_start: Column, *aggs: Column
    ) -> DataFrame:
        """Compute `aggs` for each run of rows starting where `is_run_start` is true. Runs are numbered per key from 1.

        A run that crosses a slice boundary produces multiple partial aggregates with the same `run_id_col` value.
        """
        start_flag = is_run_start.cast("int")
        partials_df = (
            self.frame.withColumn("_piece", self._inside_slice(running_sum(start_flag)))
            .groupBy(*self.slice_key, "_piece")
            .agg(F.max(start_flag).alias("_opened"), *aggs)
        )
        series = replace(self, frame=partials_df, order=("_piece",)).computed_once()
        return series.with_running(
            **{run_id_col: running_sum(F.col("_opened"))}
        ).rows.drop("_piece", "_opened")

    def _with_neighbours(self, neighbours: BoundedWindow) -> Series:
        df = self.cuts.lend_margins(self.frame) if self.cuts else self.frame
        for name, column in neighbours.columns(self.window()).items():
            df = df.withColumn(name, column)
        return replace(
            self,
            frame=df.filter(~F.col(IS_OVERLAP)).drop(IS_OVERLAP) if self.cuts else df,
        )

    def _inside_slice(self, spec: RunningAggregate) -> Column:
        if spec.ties:
            return spec.aggregate(spec.value).over(
                _ordered_window(self.slice_key, self.order[:1], spec.backward)
            )
        return spec.aggregate(spec.value).over(
            _cumulative_frame(self.window(spec.backward), Window.currentRow)
        )

    def _carried(self, name: str, spec: RunningAggregate) -> Column:
        """Return the contribution of other slices to a row's running aggregate."""
        prefix_agg = F.col("_carry")[name]
        if not spec.ties:
            return prefix_agg
        tie = F.col("_carry")[f"{name}_tie"]
        return spec.combine(
            prefix_agg,
            F.when(F.col(self.order[0]).eqNullSafe(tie["value"]), tie["beyond"]),
        )

    def _carry(self, df: DataFrame, specs: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice, aggregate the preceding slices and any rows in later slices that tie with its last row."""
        order_col = self.order[0]
        tie_specs = {name: spec for name, spec in specs.items() if spec.ties}
        agg_df = df.groupBy(*self.slice_key, *([order_col] if tie_specs else [])).agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in specs.items())
        )
        slice_aggs = [
            spec.aggregate(F.col(name)).alias(name) for name, spec in specs.items()
        ]
        for name, spec in tie_specs.items():
            tie_agg = spec.aggregate(F.col(name)).over(
                _preceding_slices_window([self.key, order_col], not spec.backward)
            )
            agg_df = agg_df.withColumn(
                f"{name}_tie",
                F.struct(F.col(order_col).alias("value"), tie_agg.alias("beyond")),
            )
            slice_aggs.append(
                (F.min if spec.backward else F.max)(f"{name}_tie").alias(f"{name}_tie")
            )
        prefix_aggs = (
            spec.aggregate(F.col(name))
            .over(_preceding_slices_window([self.key], spec.backward))
            .alias(name)
            for name, spec in specs.items()
        )
        carry = F.struct(*prefix_aggs, *(f"{name}_tie" for name in tie_specs))
        return (
            agg_df.groupBy(*self.slice_key)
            .agg(*slice_aggs)
            .select(*self.slice_key, carry.alias("_carry"))
        )

    def join_carry(self, per_slice_df: DataFrame) -> DataFrame:
        """Left join each slice's `_carry` column onto its rows. It is null for keys that are not split."""
        # Safe to broadcast: there is one row per slice, capped by `MAX_SLICES` regardless of data size.
        carry_df = per_slice_df.select(
            F.col(self.key).alias("_of_key"), F.col(SLICE).alias("_of_slice"), "_carry"
        )
        join_condition = F.col(self.key).eqNullSafe(F.col("_of_key")) & F.col(
            SLICE
        ).eqNullSafe(F.col("_of_slice"))
        return self.frame.join(F.broadcast(carry_df), join_condition, "left").drop(
            "_of_key", "_of_slice"
        )


def _ordered_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], backward: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *(map(F.desc, order_cols) if backward else order_cols)
    )


def _preceding_slices_window(
    partition_cols: Sequence[str], backward: bool
) -> WindowSpec:
    return _cumulative_frame(_ordered_window(partition_cols, [SLICE], backward), -1)


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
