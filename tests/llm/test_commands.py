"""CLI tests for the corpus jobs. The email addresses in the texts are fictitious."""

import pytest

from athlytics.cli import main
from athlytics.llm import commands
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def job(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output directory."""

    def run(command, **options):
        output_dir = str(tmp_path / command)
        main(
            [
                command,
                f"--output={output_dir}",
                *(f"--{name}={value}" for name, value in options.items()),
            ],
            commands,
        )
        return output_dir

    return run


@pytest.fixture
def docs(spark, tmp_path):
    body = generate_text(1, 200)
    texts = [
        f"{body} ann@example.org",
        f"{body} bob@example.org",
        f"{body} end",
        generate_text(2, 100),
        "short",
    ]
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "docs"))
    return str(tmp_path / "docs")


def test_jobs_chain_from_raw_texts_to_sequences(spark, tmp_path, job, docs):
    spark.createDataFrame([(0, 1)], "doc_id bigint, quality int").write.parquet(
        labels_dir := str(tmp_path / "labels")
    )
    deduped_dir = job(
        "drop-copies",
        docs=job("keep-good", docs=job("mask", docs=docs), labels=labels_dir),
    )
    assert {row.doc_id for row in spark.read.parquet(deduped_dir).collect()} == {
        0,
        2,
        3,
    }

    mixed_dir = job(
        "mix",
        docs=job("drop-similar", docs=deduped_dir),
        weights="web=1,books=2",
        total=2,
    )
    token_counts = spark.read.parquet(job("count-tokens", docs=mixed_dir)).collect()
    assert sorted(row.doc_id for row in token_counts) == [0, 0, 3, 3]

    sequences = spark.read.parquet(job("pack", docs=mixed_dir, length=256)).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 256 for row in sequences)
    assert sum(row.length for row in sequences) == sum(
        row.n_tokens + 1 for row in token_counts
    )


@pytest.mark.parametrize("command", ["score", "identify-language"])
def test_models_score_every_document(spark, job, docs, command):
    assert (
        spark.read.parquet(job(command, docs=docs, training=docs)).dropna().count() == 5
    )


def test_archives_persist_after_command_finishes(spark, tmp_path, job, sample_tables):
    manifest_dir = job(
        "archive", pages=f"{sample_tables}/pages.parquet", folder=tmp_path / "warc"
    )
    sizes = sorted(file.stat().st_size for file in (tmp_path / "warc").iterdir())
    assert sizes and sizes == sorted(
        row.bytes for row in spark.read.parquet(manifest_dir).collect()
    )


@pytest.mark.parametrize("weights", ["web", "web=much", "web=-1", "web=nan"])
def test_rejects_invalid_weights(job, capsys, weights):
    with pytest.raises(SystemExit):
        job("mix", docs="unread", weights=weights)
    assert "error: weights" in capsys.readouterr().err
