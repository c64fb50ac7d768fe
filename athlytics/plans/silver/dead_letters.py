"""Store invalid readings as dead letters and replay the recoverable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import reading_digest
from athlytics.functions.rules import (
    violated_rules,
    is_invalid_reading,
    is_missing_required_field,
)
from athlytics.operators.bloom import bloom_prefilter
from athlytics.operators.columns import with_column_no_pushdown
from athlytics.operators.dedup import filter_new_keys, repeat_rows
from athlytics.operators.skew import Salting
from athlytics.plans.silver.cleaning import accepted
from athlytics.schema import READING_SCHEMA
from athlytics.scratch import cached, materialize
from athlytics.sources.bronze import list_files
from athlytics.sources.json_folder import JsonTable

# Dead letters retain the raw text of lines that do not match the bronze schema.
RAW_DEAD_LETTER_SCHEMA = f"{READING_SCHEMA}, raw_text string"


class DeadLetterStore:
    """Dead-letter tables: `missing` holds the readings silver rejects, and `all` also includes the capped ones.

    `settled` tracks the records a replay removed from `missing`, so later runs do not write them again. `released`
    retains the dead letters of bronze files eligible for deletion, so later runs still count them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = READING_SCHEMA
    ) -> None:
        self.missing = JsonTable(spark, f"{folder}/missing", schema)
        self.all = JsonTable(spark, f"{folder}/all", schema)
        self.settled = JsonTable(spark, f"{folder}/settled", "digest string")
        self.released = JsonTable(
            spark, f"{folder}/released", f"{schema}, file_name string"
        )

    def route(self, readings: DataFrame) -> None:
        """Append invalid rows unchanged, skipping those already stored. `readings` must be the full raw history."""
        with cached(readings.filter(is_invalid_reading())) as invalid:
            self.all.top_up(invalid)
            self.missing.top_up(self._unsettled(invalid))

    def route_load(self, readings: DataFrame, job_name: str, load_no: int) -> None:
        """Idempotently write the invalid readings of a job's next load, without scanning existing dead letters.

        Only the first load, which holds the full history, is checked against what other jobs may have written.
        If readings have a `file_name`, rows from released files are skipped because they were written on release.
        """
        if "file_name" in readings.columns and self.released.exists():
            readings = self._unreleased(readings.filter(is_invalid_reading()))
            if not load_no:
                readings = readings.unionByName(
                    self.released.read(), allowMissingColumns=True
                )
        if not load_no:
            self.route(readings)
            return
        with cached(readings.filter(is_invalid_reading())) as invalid:
            self.all.add_load(f"{job_name}-{load_no}", invalid)
            self.missing.add_load(f"{job_name}-{load_no}", self._unsettled(invalid))

    def take_over(self, readings: DataFrame) -> None:
        """Store the dead letters of bronze files before deletion, given all their `readings` with a `file_name`."""
        self.released.top_up(readings.filter(is_invalid_reading()))
        self.route(self.released.read())

    def with_deleted(self, readings: DataFrame, bronze_folder: str) -> DataFrame:
        """Union a bronze folder's `readings` with the dead letters of released files since deleted from it."""
        if not self.released.exists():
            return readings
        released = self.released.read()
        deleted_files = released.select("file_name").subtract(
            list_files(readings.sparkSession, bronze_folder)
        )
        return readings.unionByName(
            _filter_by_file_names(released, deleted_files).drop("file_name"),
            allowMissingColumns=True,
        )

    def read(self) -> DataFrame:
        """Return the union of `missing` and `all`, with a `folder` column naming each record's source."""
        missing = self.missing.read().select(F.lit("missing").alias("folder"), "*")
        return missing.unionByName(self.all.read().withColumn("folder", F.lit("all")))

    def replay(self, readings: DataFrame, recovered: JsonTable) -> DataFrame:
        """Stage recoverable dead letters for the next silver run and return the classified records.

        Only records with outcome `kept` remain in `missing`. Recovered readings are written before `missing` is
        overwritten, so a crash between the writes loses no data.
        """
        classified = materialize(
            classify_dead_letters(self.missing.read(), readings), "triage"
        )
        outcome = F.col("outcome")
        recovered.top_up(
            classified.filter(outcome == "recovered").withColumn(
                "event_uuid", F.col("replay_uuid")
            )
        )
        self.settled.top_up(
            classified.filter(outcome != "kept").withColumn("digest", reading_digest())
        )
        self.missing.replace(
            repeat_rows(classified.filter(outcome == "kept"), "copies")
        )
        return classified

    def _unreleased(self, invalid: DataFrame) -> DataFrame:
        # Records ingested without a file name are treated as unreleased.
        invalid = materialize(invalid.fillna("", ["file_name"]), "letters")
        return _filter_by_file_names(
            invalid,
            invalid.select("file_name").subtract(
                self.released.read().select("file_name")
            ),
        )

    def _unsettled(self, invalid: DataFrame) -> DataFrame:
        missing = invalid.filter(is_missing_required_field()).select(
            *self.missing.read().columns
        )
        if not self.settled.read().inputFiles():
            return missing
        # Malformed lines all share one digest and are never resolved by a replay, so exclude them from the join.
        is_resolvable = F.isnotnull("event_uuid") | F.isnotnull("heart_rate")
        record_counts = (
            missing.filter(is_resolvable)
            .groupBy(*missing.columns)
            .count()
            .withColumn("digest", reading_digest())
        )
        unresolved = filter_new_keys(record_counts, self.settled.read(), "digest").drop(
            "digest"
        )
        return missing.filter(~is_resolvable).unionByName(
            repeat_rows(unresolved, "count")
        )


def _filter_by_file_names(dead_letters: DataFrame, file_names: DataFrame) -> DataFrame:
    with_digest = dead_letters.withColumn("digest", reading_digest())
    return (
        Salting.of(dead_letters, ["file_name"])
        .join(with_digest, file_names, spread_by="digest", how="left_semi")
        .drop("digest")
    )


def tag_bad_readings(readings: DataFrame) -> DataFrame:
    """Return readings that violate a rule, with all `reasons` and a `severity` showing if silver rejects them."""
    return (
        with_column_no_pushdown(readings, "reasons", violated_rules())
        .filter(F.col("reasons") != "")
        .withColumn(
            "severity", F.when(is_missing_required_field(), "reject").otherwise("flag")
        )
    )


def quarantine_readings(
    readings: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the `quarantine` and `accepted` tables in `folder`. Flagged readings appear in both."""

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}", mode="overwrite")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    return write_and_reload(tag_bad_readings(readings), "quarantine"), write_and_reload(
        accepted(readings), "accepted"
    )


def classify_dead_letters(dead_letters: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each distinct dead letter with its `copies` count, its `outcome` and, if recovered, its `replay_uuid`.

    The outcome is `superseded` if `readings` has an accepted row for the same event, `recovered` if only the event
    id is missing, and `kept` otherwise.
    """
    record_counts = dead_letters.groupBy(*dead_letters.columns).agg(
        F.count("*").alias("copies")
    )
    accepted_ids = (
        accepted(bloom_prefilter(readings, dead_letters, "event_uuid"))
        .select("event_uuid")
        .distinct()
    )
    joined = Salting.of(dead_letters, ["event_uuid"]).join(
        record_counts.withColumn("digest", reading_digest()),
        accepted_ids.withColumn("came_whole", F.lit(True)),
        spread_by="digest",
        how="left",
    )
    is_recoverable = F.isnull("event_uuid") & F.isnotnull("heart_rate")
    is_recoverable &= F.isnotnull("athlete_id") & F.isnotnull("timestamp")
    outcome = (
        F.when(F.col("came_whole"), "superseded")
        .when(is_recoverable, "recovered")
        .otherwise("kept")
    )
    replay_uuid = F.when(is_recoverable, F.concat(F.lit("replay-"), "digest"))
    return joined.select(
        *dead_letters.columns,
        "copies",
        outcome.alias("outcome"),
        replay_uuid.alias("replay_uuid"),
    )
