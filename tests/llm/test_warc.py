import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from athlytics.llm.queries import archived_pages, read_corpus
from athlytics.llm.warc import (
    PAYLOAD_BYTES_PER_BATCH,
    CompressionConfig,
    batch_captures,
    read_archives,
    write_archives,
)
from athlytics.llm.warc_records import Capture, read_captures
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            page[0]
            for page in pages
            if (page[2] or "") == (html or "") and page[0] is not None
        ]
        is_revisit = (
            page_id != max(matching_ids, default=None)
            and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("crawl") / "with space 100%"
    rows = [
        (
            i,
            f"https://example.org/{i}",
            f"<html><p>{generate_text(i % 250, 80)}</p></html>",
        )
        for i in range(300)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1)
    manifest = write_archives(pages, str(output_dir), datetime(2026, 1, 2, tzinfo=UTC))
    [path] = output_dir.iterdir()
    assert manifest.select("records", "bytes").collect() == [(300, path.stat().st_size)]
    return path


def test_archive_has_dictionary_frame_then_one_frame_per_record(archive):
    data = archive.read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    remaining, records = data[8 + size :], []
    assert magic == 0x184D2A5D and dictionary.dict_id()
    while remaining:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == 301 and all(
        record.count(b"WARC/1.1\r\n") == 1 for record in records
    )
    assert (
        b"WARC-Type: warcinfo" in records[0]
        and b"WARC-Date: 2026-01-02T00:00:00Z" in records[1]
    )
    original_id = records[251].partition(b"WARC-Record-ID: ")[2].split()[0]
    assert b"WARC-Refers-To: " + original_id in records[1]
    assert len(data) - size < 0.7 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_duplicate_pages_do_not_dominate_dictionary_sample(spark, tmp_path):
    footer = generate_text(0, 60)
    rows = [
        (i, None, generate_text(i, 50) + footer if i <= 40 else "gone")
        for i in range(1, 20_000)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1)
    compression = CompressionConfig(sample_records=40)
    write_archives(pages, f"{tmp_path}/archives", compression=compression)
    data = next((tmp_path / "archives").iterdir()).read_bytes()
    _, size = struct.unpack("<II", data[:8])
    assert footer[100:140].encode() in zstandard.decompress(data[8 : 8 + size])


def test_batches_are_limited_by_payload_bytes_and_record_count():
    large, revisit = (
        Capture(1, "", "", 0, "", None, body)
        for body in (bytes(PAYLOAD_BYTES_PER_BATCH // 2), None)
    )
    assert list(map(len, batch_captures([large] * 4 + [revisit] * 300))) == [
        2,
        2,
        256,
        44,
    ]


def test_corrupt_archive_raises(archive, tmp_path):
    # Both files are corrupted on purpose.
    for corrupted in (
        archive.read_bytes()[:-20],
        archive.read_bytes()[:-20] + bytes(20),
    ):
        (tmp_path / "damaged").write_bytes(corrupted)
        with pytest.raises((ValueError, zstandard.ZstdError)), (
            tmp_path / "damaged"
        ).open("rb") as file:
            list(read_captures(file))


def test_write_fails_if_output_directory_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(archive.parent))


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_rows_round_trip(spark, tmp_path, odd_rows, min_revisit_bytes):
    pages = [
        (page_id, source and f"http://{source}/é\r\nWARC-Type: x", html)
        for page_id, html, _, source in odd_rows
    ]
    output_dir = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        output_dir,
        None,
        min_revisit_bytes,
    )
    expected = [
        (*record, (html or "").encode() if record[3] == "response" else None)
        for record, (_, _, html) in zip(
            expected_records(pages, min_revisit_bytes), pages
        )
    ]
    assert_same_rows(
        read_archives(spark, output_dir).select(*REPORT_COLUMNS, "payload"), expected
    )


def test_query_reports_every_page(spark, sample_tables):
    pages = read_corpus(spark, sample_tables, "pages").collect()
    assert_same_rows(archived_pages(spark, sample_tables), expected_records(pages))
