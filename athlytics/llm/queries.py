"""Corpus queries with production settings, over the `documents`, `labels` and `pages` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.llm.exact_dedup import label_exact_duplicates
from athlytics.llm.jaccard_join import cluster_near_duplicates
from athlytics.llm.language import LanguageModels
from athlytics.llm.mixing import MixConfig, round_robin_weights, plan_mix
from athlytics.llm.packing import build_packing_manifest
from athlytics.llm.perplexity import PitmanYorModel
from athlytics.llm.personal_data import detect_pii
from athlytics.llm.quality import QualityModel
from athlytics.llm.shingles import SimilarityConfig
from athlytics.llm.tokens import count_tokens
from athlytics.llm.warc import read_archives, write_archives
from athlytics.scratch import scratch_path
from athlytics.sources.tables import table_path

BASE_KINDS = ("email", "ip", "card", "phone")
HELD_OUT_FOLD = 2
TOKEN_LIMIT = 1024
TRAINING_MIX = MixConfig(round_robin_weights([3, 1, 2]), total=1.5, max_epochs=2)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return QualityModel.fit(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four base kinds, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        read_corpus(spark, data_dir)
        .select("doc_id", detect_pii().alias("found"))
        .select(
            "doc_id",
            *(
                F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in BASE_KINDS
            ),
            F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _is_held_out(folds=7)
    model = PitmanYorModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.seatings.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on three of four folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _is_held_out(folds=4)
    predictions = LanguageModels.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    archive_dir = scratch_path(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    captures = read_archives(spark, archive_dir, payloads=False)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_corpus(spark, data_dir), TRAINING_MIX)
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the fixed rules and the quality classifier."""
    scored_docs = fit_quality_model(spark, data_dir).judge(read_corpus(spark, data_dir))
    return scored_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the 1024-token context limit."""
    return count_tokens(read_corpus(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return label_exact_duplicates(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return build_packing_manifest(read_corpus(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a 90% Jaccard threshold on three-word shingles."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(width=3, percent=90)
    )


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(HELD_OUT_FOLD)
