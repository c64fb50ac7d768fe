"""Language identification: predict the language whose character model has the lowest cross-entropy per character.

The models are trained on a bounded sample, which also bounds the broadcast size. Part of the sample is held out
to calibrate the confidence score and the threshold for rejecting a text as being in none of the known languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.llm.arrays import (
    SLICE_BYTES,
    map_texts,
    broadcast_with_worker_cache,
    records,
    slice_by_bytes,
    sanitize_text,
)
from athlytics.llm.frames import deterministic_uniform, materialize_stage
from athlytics.llm.kneser_ney import (
    CharacterModel,
    extract_character_ngrams,
    cross_entropies,
    estimate,
)

UNDETERMINED = "und"
CALIBRATION_STRIDE = 5
# Calibration also uses excerpts of these lengths, to capture the models' uncertainty on short texts.
EXCERPT_LENGTHS = (8, 24, 72, 216)
# Beyond roughly this length, cross-entropy varies with a text's topic rather than with sampling noise.
SATURATION_LENGTH = 400
# A slice's n-grams use many times more memory than its text.
PREDICTION_SLICE_BYTES = SLICE_BYTES // 2


@dataclass(frozen=True)
class TrainingConfig:
    """The n-gram `order` and the limits on the training sample, in characters per language and in total."""

    order: int = 5
    max_characters_each: int = 1_000_000
    max_characters: int = 16_000_000
    max_languages: int = 1000


class Calibration(NamedTuple):
    """Held-out statistics: the softmax scale, each language's mean cross-entropy, and the sorted anomaly scores."""

    sharpness: float
    usual_entropies: np.ndarray
    sorted_surprises: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    order: int
    calibration: Calibration

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModels:
        """Train on `text` and `lang`. Rows with no language or no letters are ignored, and duplicates count once."""
        sample = materialize_stage(
            _sample_training_texts(docs, config), "language-sample"
        )
        is_holdout = F.col("place") % CALIBRATION_STRIDE == 0
        order = config.order

        def fit_language(rows: pa.Table) -> pa.Table:
            model = estimate(
                extract_character_ngrams(rows["text"].combine_chunks(), order)
            )
            return pa.table(
                {"lang": rows["lang"][:1]}
                | {name: [array] for name, array in model._asdict().items()}
            )

        schema = "lang string, hashes array<bigint>, probabilities array<float>, kept_masses array<float>"
        fitted = (
            sample.filter(~is_holdout)
            .groupBy("lang")
            .applyInArrow(fit_language, schema)
            .toArrow()
            .sort_by("lang")
        )
        columns = (
            [cell.values.to_numpy() for cell in fitted[name]]
            for name in CharacterModel._fields
        )
        models = list(map(CharacterModel, *columns))
        holdout = (
            sample.filter(is_holdout)
            .toArrow()
            .sort_by([("lang", "ascending"), ("place", "ascending")])
        )
        labels = pc.index_in(holdout["lang"], fitted["lang"]).to_numpy()
        calibration = _calibrate(
            holdout["text"].combine_chunks(), labels, models, order
        )
        return cls(fitted["lang"].to_pylist(), models, order, calibration)

    def identify(
        self, docs: DataFrame, false_rejection_rate: float = 0.01
    ) -> DataFrame:
        """Return `doc_id`, the predicted `lang_pred`, its `score` and `cross_entropy`, and `rejected` for each row.

        The score is the probability that the prediction is correct among the trained languages. A text is rejected if
        it is more anomalous than all but `false_rejection_rate` of the texts that really are in a trained language.
        A text that is null or has no letters is rejected as `und` with score 0, as is every text if no language was
        trained. Predictions depend only on the full text, so duplicates agree. Ties go to the language that sorts first.
        """
        # Broadcast only the fields. The class would pull in `fit`, whose imports may be missing on executors.
        fields = broadcast_with_worker_cache(docs.sparkSession, vars(self), dict)
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        result = F.struct(
            F.lit(UNDETERMINED), F.lit(0.0), F.lit(None), F.lit(True)
        ).cast(f"struct<{schema}>")
        if self.languages:
            prediction = map_texts(
                "text",
                lambda texts: _predict_languages(
                    texts, false_rejection_rate, **fields()
                ),
                schema,
                PREDICTION_SLICE_BYTES,
            )
            result = F.when(_has_letter(), prediction).otherwise(result)
        return materialize_stage(
            docs.select("doc_id", result.alias("verdict")).select(
                "doc_id", "verdict.*"
            ),
            "languages",
        )


def _predict_languages(
    texts: pa.Array,
    false_rejection_rate: float,
    languages: list[str],
    models: list[CharacterModel],
    order: int,
    calibration: Calibration,
) -> pa.Array:
    sharpness, baseline_entropies, anomaly_scores = calibration
    entropies, lengths = _score_texts(texts, models, order)
    best = entropies.argmin(axis=1)
    min_entropies = entropies.min(axis=1)
    tail_counts = len(anomaly_scores) - np.searchsorted(
        anomaly_scores,
        _anomaly_score(min_entropies - baseline_entropies[best], lengths),
    )
    return records(
        lang_pred=pa.array(languages).take(best),
        score=_posterior(entropies, lengths, sharpness).max(axis=1),
        cross_entropy=min_entropies,
        rejected=(tail_counts + 1) / (len(anomaly_scores) + 1) <= false_rejection_rate,
    )


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _sample_training_texts(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample each language's distinct texts in random order, numbered by `place`, up to its character budget."""
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(F.isnotnull("lang") & _has_letter()).withColumn(
        "lot", deterministic_uniform("text")
    )
    # Duplicates are sampled together, so the sampling fraction must be computed from distinct texts only.
    distinct = labelled.select(
        "lang", "lot", F.length("text").alias("length")
    ).distinct()
    totals = materialize_stage(
        distinct.groupBy("lang").agg(
            F.sum("length").alias("total"), F.min("lot").alias("first")
        ),
        "totals",
    )
    num_languages = totals.count()
    if num_languages > config.max_languages:
        raise ValueError(
            f"`lang` has {num_languages} values, but max_languages is {config.max_languages}"
        )
    char_budget = min(
        config.max_characters_each, config.max_characters // max(num_languages, 1)
    )

    is_sampled = F.col("lot") <= F.col("first") + 2 * char_budget / F.col("total")
    sampled = (
        labelled.join(F.broadcast(totals), "lang")
        .filter(is_sampled)
        .select("lang", "lot", "text")
        .distinct()
    )
    window = Window.partitionBy("lang").orderBy("lot", "text")
    remaining_budget = (
        char_budget - F.sum(F.length("text")).over(window) + F.length("text")
    )
    ranked = sampled.select(
        "lang",
        "text",
        F.row_number().over(window).alias("place"),
        remaining_budget.alias("room"),
    )
    return ranked.filter(F.col("room") > 0).select(
        "lang", "place", F.left("text", "room").alias("text")
    )


def _score_texts(
    texts: pa.Array, models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = extract_character_ngrams(texts, order)
    return cross_entropies(ngrams, models), np.diff(ngrams.offsets)


def _calibrate(
    texts: pa.Array, labels: np.ndarray, models: list[CharacterModel], order: int
) -> Calibration:
    if not len(texts):
        return Calibration(1.0, np.zeros(len(models)), np.zeros(0))
    variants = [
        texts,
        *(pc.utf8_slice_codeunits(texts, 0, length) for length in EXCERPT_LENGTHS),
    ]
    batch_scores = (
        _score_texts(batch, models, order)
        for batch in slice_by_bytes(pa.concat_arrays(variants), SLICE_BYTES)
    )
    entropies, lengths = map(np.concatenate, zip(*batch_scores))
    labels = np.tile(labels, len(variants))
    label_indices = np.arange(len(labels)), labels

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _posterior(entropies, lengths, sharpness)[label_indices] + 1e-6
        ).sum()

    char_counts = np.maximum(np.bincount(labels, lengths, len(models)), 1)
    bits = np.bincount(labels, entropies[label_indices] * lengths, len(models))
    # A language with too few texts for a holdout set has no baseline, so its predictions are never rejected.
    baseline_entropies = np.where(bits > 0, bits / char_counts, np.inf)
    anomaly_scores = np.sort(
        _anomaly_score(entropies[label_indices] - baseline_entropies[labels], lengths)
    )
    return Calibration(
        min(np.geomspace(0.05, 20, 40), key=log_loss),
        baseline_entropies,
        anomaly_scores,
    )


def _posterior(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    odds = np.exp(
        sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies.min(axis=1, keepdims=True) - entropies)
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _anomaly_score(excess_entropy: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return excess_entropy / np.sqrt(1 / np.maximum(lengths, 1) + 1 / SATURATION_LENGTH)
