"""Tests that directories with many files are read on the executors and match Spark's built-in reader."""

import gzip

import pytest

from athlytics.sources import crowded_folder
from athlytics.sources.bronze import (
    list_files,
    read_lines,
    read_all_lines_with_metadata,
)

# Synthetic files with intentionally unusual names and malformed content.
EDGE_CASE_FILES = {
    "plain.json": b"one\n\ntwo\n",
    "line ends.json": b"a\r\nb\rc\n\r\n\x0b\x0c\x1c\xc2\x85\xe2\x80\xa8\nunended",
    "mark.json": b"\xef\xbb\xbffirst\n\xef\xbb\xbfsecond\n",
    "only mark.json": b"\xef\xbb\xbf",
    "not utf-8.json": b"\xff\x00\xfe\n",
    "empty.json": b"",
    "long.json": b"".join(b"x" * (i % 150) + b"\r\n" for i in range(300)),
    "a b/100%20 #1?/ä 　+&=;,@$!'()*~[]{}^|`<>\".json": b"deep\n",
    "_day=1/kept.json": b"kept\n",
    "_temporary/hidden.json": b"hidden\n",
    ".hidden.json": b"hidden\n",
    "upload.json._COPYING_": b"hidden\n",
}


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def read_folder_contents(spark, directory):
    lines = read_all_lines_with_metadata(spark, directory).orderBy(
        "file_name", "line_no"
    )
    binary_lines = lines.select("file_name", "landed_at", lines.line.cast("binary"))
    return (
        lines.dtypes,
        binary_lines.collect(),
        sorted(list_files(spark, directory).collect()),
    )


def test_large_directory_avoids_per_file_index_on_driver(spark, tmp_path):
    directory = write_files(
        tmp_path, {f"{i % 3}/{i}.json": b"{}\n{}\n" for i in range(1_500)}
    )
    for df, count in [
        (read_all_lines_with_metadata(spark, directory), 3_000),
        (list_files(spark, directory), 1_500),
    ]:
        assert df.distinct().count() == df.count() == count
        assert len(df.inputFiles()) < 10


def test_read_lines_avoids_per_file_index_on_driver(spark, tmp_path):
    directory = write_files(
        tmp_path, {f"{i % 3}/{i}.json": b"%d\n \n" % i for i in range(1_500)}
    )
    lines = read_lines(spark, directory)
    assert sorted(lines.collect()) == sorted((str(i),) for i in range(1_500))
    assert len(lines.inputFiles()) < 10


@pytest.mark.parametrize("split_bytes, block_bytes", [(2**20, 2**16), (100, 7), (3, 1)])
def test_file_metadata_and_lines_match_spark_reader(
    spark, tmp_path, monkeypatch, split_bytes, block_bytes
):
    directory = write_files(tmp_path / "bronze 100%", EDGE_CASE_FILES)
    expected = read_folder_contents(spark, directory)
    monkeypatch.setattr(crowded_folder, "MAX_DRIVER_ENTRIES", 0)
    monkeypatch.setattr(crowded_folder, "SPLIT_BYTES", split_bytes)
    monkeypatch.setattr(crowded_folder, "BLOCK_BYTES", block_bytes)
    assert read_folder_contents(spark, directory) == expected


@pytest.mark.parametrize(
    "pattern, expected", [("", ["packed", "plain"]), ("/*.json", ["plain"])]
)
def test_supports_compressed_files_and_glob_patterns(
    spark, tmp_path, monkeypatch, pattern, expected
):
    monkeypatch.setattr(crowded_folder, "MAX_DRIVER_ENTRIES", 0)
    directory = write_files(
        tmp_path, {"a.json": b"plain\n", "b.json.gz": gzip.compress(b"packed\n")}
    )
    assert (
        sorted(
            row.line
            for row in read_all_lines_with_metadata(
                spark, directory + pattern
            ).collect()
        )
        == expected
    )
