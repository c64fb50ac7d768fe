import math
from collections import Counter

import pyarrow as pa
import pytest

from athlytics.llm.kneser_ney import (
    ALPHABET_SIZE,
    extract_character_ngrams,
    cross_entropies,
    estimate,
)
from athlytics.llm.language import LanguageModels, TrainingConfig
from athlytics.llm.queries import language_predictions
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text

# Syllables for three synthetic languages.
NORTHERN = ("sk", "or", "vi", "en", "ka")
SOUTHERN = ("la", "mi", "ño", "en", "ka")
FOREIGN = ("жу", "ра", "ли")


def extract_ngrams(text, order):
    padded = "^" * (order - 1) + text
    return [padded[start : start + order] for start in range(len(text))]


def reference_cross_entropy(train_texts, text, order):
    counts = {
        order: Counter(
            ngram for example in train_texts for ngram in extract_ngrams(example, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for seen, count in ngram_counts.items() if seen[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(
        math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)
    ) / len(text)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_hashed_model_matches_reference_cross_entropy(order):
    train_texts = [generate_text(seed, 30) for seed in range(5)]
    texts = [generate_text(9, 20), "k", "unseen ж letters", generate_text(0, 30)]
    model = estimate(extract_character_ngrams(pa.array(train_texts), order))
    entropies = cross_entropies(
        extract_character_ngrams(pa.array(texts), order), [model]
    )[:, 0]
    assert entropies == pytest.approx(
        [reference_cross_entropy(train_texts, text, order) for text in texts], rel=1e-5
    )


def test_models_fit_on_bounded_sample_identify_known_languages_and_reject_unknown(
    spark,
):
    def generate_rows(start, count, syllables, lang):
        return [
            (seed, generate_text(seed, 5 + seed % 60, syllables), lang)
            for seed in range(start, start + count)
        ]

    duplicates = [(0, generate_text(0, 50, NORTHERN), "no")] * 1000
    train_df = documents(
        spark,
        generate_rows(0, 900, NORTHERN, "no")
        + generate_rows(1000, 900, SOUTHERN, "so")
        + duplicates,
    )
    models = LanguageModels.fit(train_df, TrainingConfig(max_characters_each=40_000))
    held_out = (
        generate_rows(2000, 200, NORTHERN, "no")
        + generate_rows(3000, 200, SOUTHERN, "so")
        + generate_rows(4000, 20, FOREIGN, "fo")
    )
    predictions = {
        row.doc_id: row
        for row in models.identify(documents(spark, [*held_out, (1, "enka")])).collect()
    }
    known = [
        (predictions[doc_id], lang) for doc_id, _, lang in held_out if lang != "fo"
    ]
    assert all(
        prediction.lang_pred == lang and prediction.score > 0.99
        for prediction, lang in known
    )
    assert sum(prediction.rejected for prediction, _ in known) <= 0.04 * len(known)
    assert all(predictions[doc_id].rejected for doc_id in range(4000, 4020))
    assert predictions[1].score < min(prediction.score for prediction, _ in known)


def test_model_size_is_bounded_for_single_long_text(spark):
    models = LanguageModels.fit(
        documents(spark, [(1, generate_text(1, 50_000))]),
        TrainingConfig(max_characters=100),
    )
    assert len(models.models[0].hashes) <= 5 * 101


def test_handles_edge_case_rows(odd_docs, odd_rows):
    predictions_df = LanguageModels.fit(odd_docs).identify(odd_docs)
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True)
        for doc_id, text, *_ in odd_rows
    ]
    assert_same_rows(
        predictions_df.selectExpr(
            "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        expected,
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_tables, sample_rows):
    true_labels = {row.doc_id: row.lang for row in sample_rows}
    held_out = language_predictions(spark, sample_tables).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.97 * len(held_out)
