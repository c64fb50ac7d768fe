"""Data skew mitigation, mainly for joins on hot keys.

A *slice* is the number of rows that one key may send to one task: a fraction of a balanced shuffle partition.
A key is *hot* if it would fill two slices or more. Hot keys are detected in a sample with a fixed number of
rows per slice, and there are at most `MAX_SLICES`, so the statistics collected to the driver stay bounded.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.athlytics.minSliceRows"
MIN_SLICE_ROWS = 65_536
SLICES_PER_PARTITION = 8
MAX_SLICES = 32_768
SAMPLE_ROWS_PER_SLICE = 256

MAX_BROADCAST_BYTES = 128 * 2**20
ROW_OVERHEAD_BYTES = 100
MAX_FAN_IN = 10_000
WRITE_SALT_BUCKETS = 8

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a key costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


class SizeHints(NamedTuple):
    """Row counts known to the caller: the `total`, and an upper bound for the `largest` key."""

    total: int
    largest: int

    @classmethod
    def of(cls, counts: DataFrame, keys: Sequence[str]) -> SizeHints:
        """Build hints from a table whose `count` column holds full or partial row counts per key."""
        key_counts = counts.groupBy(*keys).agg(F.sum("count").alias("rows"))
        return cls(
            *key_counts.agg(
                F.zeroifnull(F.sum("rows")), F.zeroifnull(F.max("rows"))
            ).first()
        )


def sample_for_slicing(
    source: DataFrame, sizes: SizeHints | None = None
) -> DataFrame | None:
    """Sample about `SAMPLE_ROWS_PER_SLICE` rows per slice of `source`, or return None if it cannot have a hot key.

    Triggers a count of `source` unless `sizes` is given.
    """
    spark = source.sparkSession
    total_rows = sizes.total if sizes else source.count()
    max_key_rows = sizes.largest if sizes else total_rows
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * shuffle_partitions(spark))
    slice_rows = max(min_slice_rows(spark), total_rows / num_slices)
    if max_key_rows < 2 * slice_rows:
        return None
    return source.sample(fraction=min(1.0, SAMPLE_ROWS_PER_SLICE / slice_rows), seed=0)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check whether a table of string columns is small enough to broadcast.

    The size is measured because Spark's own estimate can be far off after parsing or deduplication.
    """
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes = ROW_OVERHEAD_BYTES + F.octet_length(F.concat_ws("", *lookup.columns))
    return lookup.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def limit_fan_in(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch or top-N, where one task merges every partition's partial result."""
    return df.coalesce(MAX_FAN_IN)


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Cluster rows by output partition, so that each is written as a few large files.

    Unlike a repartition, a rebalance splits a partition that is too large for one task. The salt also preserves
    parallelism for a small load that falls almost entirely in one partition.
    """
    salt = F.pmod(F.xxhash64(rows.columns[0]), F.lit(WRITE_SALT_BUCKETS))
    return (
        rows.withColumn("_lane", salt)
        .hint("rebalance", *partition_by, "_lane")
        .drop("_lane")
    )


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
    the case for a side that was just aggregated or deduplicated on the key. Salting works for any plan.
    """

    keys: tuple[str, ...]
    ways_by_key_hash: dict[int, int]

    @classmethod
    def of(
        cls,
        source: DataFrame,
        keys: Sequence[str],
        prepare: Transform = unchanged,
        sizes: SizeHints | None = None,
    ) -> Salting:
        """Detect hot keys in `prepare(source)`. Sampling happens first, so `prepare` is cheap to apply."""
        sample = sample_for_slicing(source, sizes)
        if sample is None:
            return cls(tuple(keys), {})
        num_salts = F.floor(F.count("*") / SAMPLE_ROWS_PER_SLICE).alias("ways")
        hot_keys = (
            prepare(sample)
            .groupBy(F.xxhash64(*keys))
            .agg(num_salts)
            .filter(F.col("ways") >= 2)
            .collect()
        )
        return cls(tuple(keys), dict(sorted(hot_keys, key=lambda row: -row.ways)))

    def join(
        self, facts: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left or semi join, salting the fact rows of hot keys by the hash of `spread_by`."""
        if not self.ways_by_key_hash:
            return facts.join(lookup, list(self.keys), how)
        num_salts = self._ways()
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
        )
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _ways(self) -> Column:
        key_hash = F.xxhash64(*self.keys)
        hot_hashes = F.from_json(
            F.lit(json.dumps(list(self.ways_by_key_hash))), "array<bigint>"
        )
        salt_counts = F.from_json(
            F.lit(json.dumps(list(self.ways_by_key_hash.values()))), "array<int>"
        )
        is_hot = key_hash.isin(list(self.ways_by_key_hash))
        return F.when(
            is_hot, F.map_from_arrays(hot_hashes, salt_counts)[key_hash]
        ).otherwise(1)
