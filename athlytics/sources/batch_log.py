"""Tables stored as numbered batches, which makes batch retries idempotent."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from athlytics import files
from athlytics.operators.skew import Transform, rebalance_for_write, unchanged
from athlytics.sources.tables import empty_table

BATCH_NO = "batch_no"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table stored under `<path>/batch_no=<n>`. A batch becomes visible once committed."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        markers = files.glob(self.spark, f"{self._folder('*')}/{files.COMMIT_MARKER}")
        batch_nos = (
            int(re.findall(rf"/{BATCH_NO}=(\d+)/", marker)[-1]) for marker in markers
        )
        return sorted(
            batch_no for batch_no in batch_nos if before is None or batch_no < before
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_no: int) -> bool:
        return files.exists(
            self.spark, f"{self._folder(batch_no)}/{files.COMMIT_MARKER}"
        )

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch, overwriting any output from a previous attempt."""
        df = df.select(*self._columns())
        if self.partition_by:
            df = rebalance_for_write(df, *self.partition_by)
        writer = df.write.options(
            **files.WRITE_COMMIT_MARKER, partitionOverwriteMode="static"
        )
        writer.save(
            self._folder(batch_no),
            self.file_format,
            "overwrite",
            list(self.partition_by),
        )

    def write_once(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. Committed files are never rewritten."""
        if not self.has(batch_no):
            self.write(batch_no, df)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(batches).drop(BATCH_NO)

    def read_before(self, batch_no: int) -> DataFrame:
        """Read all batches before `batch_no`. The result is stable across retries of that batch."""
        return self.read(self.batches(before=batch_no))

    def read_numbered(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include the `batch_no` column."""
        schema = f"{self.schema}, {BATCH_NO} bigint"
        folders = [
            self._folder(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        if not folders:
            return empty_table(self.spark, schema)
        df = self.spark.read.load(folders, self.file_format, schema, basePath=self.path)
        return df.select(*self._columns(), BATCH_NO)

    def _folder(self, batch_no: int | str) -> str:
        return f"{self.path}/{BATCH_NO}={batch_no}"

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class UpsertTable:
    """A merge-on-read table stored as batches of changed rows. Reads return the latest version of each key.

    An upsert writes only the changed rows. A full snapshot is written every `snapshot_every` upserts, so a
    read never merges more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: tuple[str, ...] = (),
        snapshot_every: int = 100,
    ) -> None:
        self.key = tuple(key)
        self.snapshot_every = snapshot_every
        self.changes = BatchTable(
            spark, f"{path}/changes", schema, partition_by=partition_by
        )
        self.snapshots = BatchTable(
            spark, f"{path}/snapshots", schema, partition_by=partition_by
        )

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the stored batch. Idempotent per `batch_no`."""
        batch_no = self.changes.next_batch() if batch_no is None else batch_no
        if batch_no and not self.changes.has(batch_no - 1):
            raise ValueError(f"{self.changes.path} lacks the batch before {batch_no}")
        self.changes.write_once(batch_no, df)
        if (batch_no + 1) % self.snapshot_every == 0:
            self.snapshots.write_once(batch_no, self.current(before=batch_no + 1))
        return self.changes.read([batch_no])

    def current(
        self, before: int | None = None, narrow: Transform = unchanged
    ) -> DataFrame:
        """Return the latest row per key, optionally considering only batches earlier than `before`.

        `narrow` filters rows before the merge. It may only reference columns that upserts never change.
        """
        snapshot_batches, change_batches = self._live_batches(before)
        versions = narrow(self._versions(snapshot_batches, change_batches))
        if len(snapshot_batches) + len(change_batches) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(BATCH_NO))
            )
            versions = versions.withColumn("_age", version_rank).filter(
                F.col("_age") == 1
            )
        return versions.drop(BATCH_NO, "_age")

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshots = self.snapshots.batches(before)[-1:]
        start = max(snapshots, default=-1) + 1
        return snapshots, list(
            takewhile(
                self.changes.has,
                count(start) if before is None else range(start, before),
            )
        )

    def _versions(
        self, snapshot_batches: list[int], change_batches: list[int]
    ) -> DataFrame:
        versions = self.changes.read_numbered(change_batches)
        return (
            versions.unionByName(self.snapshots.read_numbered(snapshot_batches))
            if snapshot_batches
            else versions
        )
