"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last return
rows of `documents` and preserve every column, regardless of its name. Null texts are treated as empty, null ids and
sources are allowed, and empty input yields empty output. See `athlytics.llm` for how each operator handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from athlytics.llm.exact_dedup import drop_copies
from athlytics.llm.frames import materialize_stage
from athlytics.llm.jaccard_join import drop_similar
from athlytics.llm.mixing import mix
from athlytics.llm.packing import build_packing_manifest
from athlytics.llm.queries import TRAINING_MIX, fit_quality_model, read_corpus
from athlytics.llm.shingles import SimilarityConfig
from athlytics.scratch import drop_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including empty texts, using a tree model trained on the labels in `sf_dir`."""
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id. Fully identical rows are also reduced to one."""
    return drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity over five-word shingles and keep the lowest-id row of each cluster."""
    return drop_similar(docs, SimilarityConfig(width=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the training mix. Each row appears zero, one or two times and keeps its id."""
    return mix(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into 2048-token sequences. Repeated documents are packed each time."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus(spark, sf_dir)
    materialized = []
    for name, transform in STAGES:
        docs = materialize_stage(transform(spark, docs, sf_dir), name)
        drop_materialized(*materialized)
        materialized = [docs]
    return docs
