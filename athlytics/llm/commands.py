"""Jobs for text corpora. All tables are Parquet, so one job's output can be the next job's input.

`python -m athlytics.llm` exposes each function as a subcommand and its parameters as options.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from athlytics.commands import UsageError
from athlytics.llm import exact_dedup, jaccard_join, mixing, packing, tokens
from athlytics.llm.language import LanguageModels
from athlytics.llm.perplexity import PitmanYorModel
from athlytics.llm.personal_data import mask_pii
from athlytics.llm.quality import MAX_EXAMPLES, QualityModel
from athlytics.llm.shingles import SimilarityConfig
from athlytics.llm.warc import write_archives


def mask(spark: SparkSession, docs: str) -> DataFrame:
    """Replace PII in each document's text with placeholder tags."""
    return spark.read.parquet(docs).withColumn("text", mask_pii())


def keep_good(
    spark: SparkSession, docs: str, labels: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Keep documents that pass both the rule-based quality filters and a boosted-tree classifier trained on LABELS."""
    docs_df = spark.read.parquet(docs)
    return QualityModel.fit(
        docs_df, spark.read.parquet(labels), max_examples
    ).keep_good(docs_df)


def drop_copies(spark: SparkSession, docs: str) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return exact_dedup.drop_copies(spark.read.parquet(docs))


def drop_similar(
    spark: SparkSession,
    docs: str,
    width: int = SimilarityConfig.width,
    percent: int = SimilarityConfig.percent,
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of PERCENT on WIDTH-word shingles."""
    return jaccard_join.drop_similar(
        spark.read.parquet(docs), SimilarityConfig(width, percent)
    )


def mix(
    spark: SparkSession,
    docs: str,
    weights: str,
    total: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample TOTAL times the corpus word count by source WEIGHTS, e.g. books=3,web=1. Unlisted sources are excluded."""
    config = mixing.MixConfig(
        mixing.weights_by_source(_parse_weights(weights)), total, max_epochs, seed
    )
    return mixing.mix(spark.read.parquet(docs), config)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str | None = None,
    length: int = packing.SEQUENCE_LENGTH,
    end_id: int = packing.END_ID,
) -> DataFrame:
    """Tokenize the documents and pack the token ids into training sequences of at most LENGTH tokens."""
    chunks = packing.split_into_pieces(
        spark.read.parquet(docs), tokenizer, length, end_id
    )
    return packing.assemble_sequences(packing.pack_sequences(chunks, length))


def count_tokens(
    spark: SparkSession, docs: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens."""
    return tokens.count_tokens(spark.read.parquet(docs), tokenizer)


def score(spark: SparkSession, docs: str, training: str) -> DataFrame:
    """Compute each document's perplexity under a language model fitted on the TRAINING documents."""
    return PitmanYorModel.fit(spark.read.parquet(training)).score(
        spark.read.parquet(docs)
    )


def identify_language(spark: SparkSession, docs: str, training: str) -> DataFrame:
    """Predict each document's language, choosing among the `lang` labels of the TRAINING documents."""
    return LanguageModels.fit(spark.read.parquet(training)).identify(
        spark.read.parquet(docs)
    )


def archive(spark: SparkSession, pages: str, folder: str) -> DataFrame:
    """Write the PAGES to WARC files in a new FOLDER, and list the files."""
    return write_archives(spark.read.parquet(pages), folder)


def _parse_weights(text: str) -> dict[str, float]:
    try:
        weights = {
            source: float(weight)
            for source, weight in (entry.rsplit("=", 1) for entry in text.split(","))
        }
    except ValueError:
        raise UsageError(f"weights look like books=3,web=1, not {text}") from None
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise UsageError("weights must be finite and not negative")
    return weights
