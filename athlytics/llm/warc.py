"""Read and write pages as dictionary-compressed WARC files.

Records are compressed individually to allow random access. Shared content, such as headers and page markup, is
stored in a Zstandard dictionary at the start of each file. Each task streams its partition to a single file on any
filesystem supported by `pyarrow.fs`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from athlytics import files
from athlytics.llm.arrays import sanitize_text
from athlytics.llm.frames import (
    bounded_sample,
    join_with_auto_broadcast,
    salted_join,
    materialize_stage,
)
from athlytics.llm.warc_records import (
    Capture,
    build_dictionary_frame,
    build_warcinfo_record,
    build_page_record,
    read_captures,
)

SUFFIX = ".warc.zst"
CAPTURE_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, "
    "payload binary, file string"
)
CAPTURES_PER_BATCH = 256
PAYLOAD_BYTES_PER_BATCH = 2**22
WRITE_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard settings. Training uses up to `sample_records` distinct payloads, each truncated to `sample_bytes`."""

    level: int = 3
    dictionary_bytes: int = 2**16
    sample_records: int = 1000
    sample_bytes: int = 2**15


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return `file`, `records` and `bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is written as a response
    and the others as revisits of it. Null ids sort lowest. Duplicate rows produce duplicate records. Null html becomes
    an empty payload, a null url becomes `about:blank`, and empty input produces no files.

    Each file is written under a temporary name and renamed when complete. Task retries rewrite the same records.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary").alias("payload")
    df = pages.select(
        F.col("page_id").cast("bigint"), sanitize_text("url").alias("url"), payload
    )
    join_keys = {"page_id": F.col("page_id"), "digest": F.sha2("payload", 256)}
    digests = materialize_stage(
        df.withColumns(join_keys | {"size": F.length("payload")}).select(
            *join_keys, "size"
        ),
        "digests",
    )
    aggregates = F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    originals = materialize_stage(
        digests.groupBy("digest", "size").agg(*aggregates), "originals"
    )
    dictionary = _train_dictionary(
        df, originals.select(F.col("refers_to").alias("page_id")), date, compression
    )
    revisits = _find_revisits(
        digests, originals.where(F.col("size") >= min_revisit_bytes).drop("size")
    )
    records = join_with_auto_broadcast(df, revisits, join_keys, "left")

    files.make_folder(spark, folder)
    write = partial(
        _write_partition,
        files.qualify_path(spark, folder),
        date,
        dictionary,
        compression.level,
    )
    return materialize_stage(
        records.mapInArrow(write, "file string, records bigint, bytes bigint"),
        "archives",
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a folder of archives. Payloads are verified even when not returned."""
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(CAPTURE_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(uri)
            with fs.open_input_file(path) as archive:
                for captures in batch_captures(read_captures(archive)):
                    rows = [capture._asdict() | {"file": uri} for capture in captures]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return listing.select("path").mapInArrow(read_partition, schema)


def batch_captures(captures: Iterable[Capture]) -> Iterator[list[Capture]]:
    """Batch captures by record count and payload size, so consecutive large pages do not accumulate in memory."""
    batch, batch_bytes = [], 0
    for capture in captures:
        batch.append(capture)
        batch_bytes += len(capture.payload or b"")
        if len(batch) == CAPTURES_PER_BATCH or batch_bytes >= PAYLOAD_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _find_revisits(digests: DataFrame, originals: DataFrame) -> DataFrame:
    duplicates = salted_join(
        digests, originals.where(F.col("copies") > 1), "digest", spread_by="page_id"
    )
    revisits = duplicates.where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return materialize_stage(
        revisits.select("page_id", "digest", "refers_to").distinct(), "revisits"
    )


def _train_dictionary(
    pages: DataFrame, page_ids: DataFrame, date: str, compression: CompressionConfig
) -> bytes:
    """Train a Zstandard dictionary. Return empty bytes if there are too few samples, as the dictionary is optional."""
    sampled_ids = F.broadcast(
        bounded_sample(page_ids, "page_id", compression.sample_records)
    )
    payload_prefix = F.substring("payload", 1, compression.sample_bytes)
    samples = (
        pages.join(sampled_ids, "page_id", "left_semi")
        .groupBy("page_id")
        .agg(F.min("url"), F.min(payload_prefix))
    )
    records = [
        build_page_record(page_id, url, bytes(payload), None, date)
        for page_id, url, payload in sorted(samples.collect())
    ]
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_partition(
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    if (first_row := next(rows, None)) is None:
        return
    task = TaskContext.get()
    file_name = f"part-{task.partitionId():06d}{SUFFIX}"
    fs, path = _resolve_filesystem(folder)
    temp_path = posixpath.join(path, f"_{file_name}.{task.taskAttemptId()}")
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    ) as archive:
        n_bytes = archive.write(
            build_dictionary_frame(dictionary)
            + compressor.compress(build_warcinfo_record(file_name, date))
        )
        for row in chain([first_row], rows):
            n_bytes += archive.write(compressor.compress(build_page_record(*row, date)))
            n_records += 1
    fs.move(temp_path, posixpath.join(path, file_name))
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [n_records], "bytes": [n_bytes]}
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))
