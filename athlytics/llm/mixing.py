"""Mix sources to target weights, measured in words.

If a source's target is 1.4 times its size, each document is included once, and a second time with probability 0.4.
The extra copies are sampled with the cube method, so each source's word and document counts are both within about
one document of their expected values. Planning the mix shuffles only ids and sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.llm.cube import balanced_sample
from athlytics.llm.frames import (
    first_per_group,
    join_with_auto_broadcast,
    quoted_columns,
    salted_join,
    materialize_stage,
    temp_column_name,
)
from athlytics.llm.words import word_count
from athlytics.operators.dedup import repeat_rows
from athlytics.operators.series import Series, running_sum
from athlytics.operators.skew import Transform, fits_broadcast


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `total` times the corpus size, split by weight and capped at `max_epochs` per source.

    `weighting` adds a `weight` column to a DataFrame with one row per `source`.
    """

    weighting: Transform
    total: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def weights_by_source(weights: Mapping[str, float], others: float = 0.0) -> Transform:
    """Return a transform that assigns `weights` by source, defaulting to `others` for unlisted or null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, "source"), F.lit(float(others))),
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Transform:
    """Return a transform that assigns `weights` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"line": F.lit(0), "is_null": F.isnull("source")})
        ranked = (
            Series.of(keyed, "line", ["is_null", "source"])
            .with_running(place=running_sum(F.lit(1)))
            .rows
        )
        weight = F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, its source's `source_size` and `target`, and its `copies`.

    Null is treated as its own source, and ids may be duplicated or null. Rows with the same id, source and text are
    duplicates, whose copy counts differ by at most one. A null or empty text has size 0, and a source with no words
    contributes nothing. Empty input returns no rows.
    """
    base_copies = F.call_function("div", "takes", "repeats")
    remainder = F.col("takes") % F.col("repeats")
    allocations = (
        F.struct(copies.alias("copies"), row_count.alias("rows"))
        for copies, row_count in (
            (base_copies + 1, remainder),
            (base_copies, F.col("repeats") - remainder),
        )
    )
    allocated = _sample_copy_counts(docs, config).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.inline(F.array(*allocations)),
    )
    return repeat_rows(allocated.filter(F.col("rows") > 0), "rows")


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate full rows as planned by `plan_mix`. Duplicates are represented by the row that sorts first."""
    copies_col = temp_column_name("takes")
    group_col = temp_column_name("group")
    copy_counts = (
        _sample_copy_counts(docs, config)
        .filter(F.col("takes") > 0)
        .withColumnRenamed("takes", copies_col)
    )
    unique_docs = join_with_auto_broadcast(
        docs,
        copy_counts.filter(F.col("repeats") == 1).select(
            *_dedup_key_columns(), copies_col
        ),
        _dedup_key_columns(),
    )
    mixed = unique_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)
    duplicate_keys = copy_counts.filter(F.col("repeats") > 1).select(
        *_dedup_key_columns(), copies_col
    )
    if duplicate_keys.isEmpty():
        return mixed
    duplicate_docs = join_with_auto_broadcast(
        docs, duplicate_keys, _dedup_key_columns()
    ).withColumn(group_col, F.struct(*_dedup_key_columns().values()))
    deduplicated = first_per_group(duplicate_docs, group_col).select(
        F.struct(*quoted_columns(docs)).alias("row"), copies_col
    )
    return mixed.union(repeat_rows(deduplicated, copies_col).select("row.*"))


def _dedup_key_columns() -> dict[str, Column]:
    """Return the deduplication key columns. Within a source, `unit` alone distinguishes non-duplicate rows."""
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source").cast("string"),
        "unit": F.xxhash64("doc_id", "text"),
    }


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per deduplication key, with its input row count (`repeats`) and output row count (`takes`).

    Only the last copy is sampled, so any number of duplicates affects the balance no more than a single row does.
    """
    doc_sizes = docs.select(
        *(value.alias(name) for name, value in _dedup_key_columns().items()),
        word_count().alias("size"),
    )
    units = materialize_stage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats")),
        "sizes",
    )
    source_size = F.sum(F.col("size") * F.col("repeats")).alias("source_size")
    totals = units.groupBy("source").agg(
        source_size, F.count("*").alias("stratum_units")
    )
    sources = _allocate_targets(
        materialize_stage(
            config.weighting(materialize_stage(totals, "totals")), "sources"
        ),
        config,
    )

    # Wrap the join key in a struct to make the join null-safe.
    lookup, units = (
        df.withColumn("stratum", F.struct("source")) for df in (sources, units)
    )
    if fits_broadcast(sources):
        joined = units.join(F.broadcast(lookup.drop("source")), "stratum")
    else:
        joined = salted_join(units, lookup.drop("source"), "stratum", spread_by="unit")
    expected_copies = F.col("repeats") * F.zeroifnull(
        F.try_divide("target", "source_size")
    )
    joined = joined.drop("stratum").withColumns(
        {
            "certain": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
        }
    )
    sampled = balanced_sample(joined, "source", "unit", config.seed)
    return sampled.withColumn(
        "takes", F.col("certain") + F.col("chance").cast("bigint")
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by weight, iteratively redistributing the excess of capped sources to the rest."""
    cap = config.max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = config.total * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight
