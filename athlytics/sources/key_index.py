"""A bucketed index for looking up incoming keys in a large history without shuffling or sorting the history."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from athlytics import files
from athlytics.functions.sql_text import isin_large_list, quoted
from athlytics.operators.skew import min_slice_rows, shuffle_partitions
from athlytics.sources.tables import empty_table, local_table, read_or_empty

LEDGER = "part string, segment int, buckets int, planned_rows bigint, rows bigint"
# Rebuild the index once a bucket has MAX_SEGMENTS files or the history exceeds MAX_GROWTH times its planned rows.
MAX_SEGMENTS = 128
MAX_GROWTH = 4


@dataclass(frozen=True)
class KeyIndex:
    """A bucketed index with the given `schema` over a history of immutable parts, such as files or batches.

    The index is purely derived data: each lookup first indexes any missing parts and ignores deleted ones.
    Writers therefore do not need to maintain it, and a crash cannot leave it inconsistent.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str

    def matches(
        self, incoming_df: DataFrame, history_df: DataFrame, parts: set[str]
    ) -> DataFrame:
        """Return the distinct rows of `history_df` whose key appears in `incoming_df`, which must have unique keys.

        `history_df` has the columns in `schema` plus a `part` column with values from `parts`. Filtering on
        `part` should prune its scan.
        """
        num_buckets = self.catch_up(history_df, parts)
        # Match the bucket count. If the input had more partitions, Spark would shuffle the index to match it.
        keys = incoming_df.select(self.key).repartition(num_buckets, self.key)
        matched_df = self._entries(num_buckets).join(
            keys.hint("shuffle_hash"), self.key, "left_semi"
        )
        return matched_df.filter(isin_large_list("part", parts)).drop("part").distinct()

    def size(self) -> int:
        """Return the number of index entries as of the last lookup, including entries for deleted parts."""
        return max((entry.rows for entry in self._ledger()), default=0)

    @property
    def _ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def _ledger(self) -> list[Row]:
        return read_or_empty(self.spark, self._ledger_path, LEDGER).collect()

    def catch_up(
        self, history_df: DataFrame, parts: set[str], added_rows: int | None = None
    ) -> int:
        """Index any missing parts and return the bucket count. Pass `added_rows` to skip counting their rows.

        The ledger has one row per part and is written after the corresponding index entries.
        """
        ledger = self._ledger()
        latest = max(ledger, key=lambda entry: entry.segment, default=None)
        missing_parts = parts.difference(entry.part for entry in ledger)
        if not missing_parts:
            return latest.buckets
        new_df = history_df.filter(isin_large_list("part", missing_parts))
        total_rows = (new_df.count() if added_rows is None else added_rows) + (
            latest.rows if latest else 0
        )
        if (
            latest
            and latest.segment + 1 < MAX_SEGMENTS
            and total_rows <= MAX_GROWTH * latest.planned_rows
        ):
            segment, num_buckets, planned_rows = (
                latest.segment + 1,
                latest.buckets,
                latest.planned_rows,
            )
        else:
            if latest:
                empty_table(self.spark, LEDGER).write.parquet(
                    self._ledger_path, mode="overwrite"
                )
                missing_parts, new_df, total_rows = (
                    parts,
                    history_df,
                    history_df.count(),
                )
            segment, planned_rows = 0, max(total_rows, min_slice_rows(self.spark))
            num_buckets = min(
                shuffle_partitions(self.spark),
                math.ceil(planned_rows / min_slice_rows(self.spark)),
            )
        new_df = new_df.select(*self._entries(num_buckets).columns).repartition(
            num_buckets, self.key
        )
        new_df.write.insertInto(self._name(num_buckets), overwrite=segment == 0)
        ledger_rows = [
            (part, segment, num_buckets, planned_rows, total_rows)
            for part in sorted(missing_parts)
        ]
        local_table(self.spark, LEDGER, ledger_rows).coalesce(1).write.parquet(
            self._ledger_path, mode="append"
        )
        return num_buckets

    def _entries(self, num_buckets: int) -> DataFrame:
        """Read the index as a catalog table, since Spark only gets bucketing metadata from the catalog."""
        table_name = self._name(num_buckets)
        location = files.qualify_path(self.spark, f"{self.path}/entries")
        layout_ddl = f"USING parquet CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION {quoted(location)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, part string) {layout_ddl}"
        )
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def _name(self, num_buckets: int) -> str:
        return f"key_index_{hashlib.sha256(files.qualify_path(self.spark, self.path).encode()).hexdigest()[:24]}_{num_buckets}"
