from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from athlytics.llm.boosted_trees import BoostingConfig, fit_forest
from athlytics.llm.quality import QualityModel, compute_statistics
from athlytics.llm.queries import quality_verdicts, read_corpus
from tests.comparing import assert_same_rows
from tests.llm.corpus import split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_quality_result(doc_id, text, *_):
    counts = counted_plainly(text)
    return doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", *"Bé😀#|  \n\r\v"]), max_size=40
        ).map("".join),
        min_size=1,
    )
)
def test_statistics_match_reference(texts):
    statistics = compute_statistics(pa.array(texts))
    assert list(zip(*(statistics[name] for name in COUNT_COLUMNS))) == list(
        map(counted_plainly, texts)
    )


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(
        axis=1
    ) / 3 > rng.normal(0, 0.1, 4000)

    def probability_deltas(forest, feature):
        points = rng.random((50, 3)).repeat(100, axis=0)
        points[:, feature] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.probability(points).reshape(50, 100))

    unconstrained, constrained = (
        fit_forest(features[:3000], labels[:3000], constraints, BoostingConfig())
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        np.mean((unconstrained.probability(features[3000:]) > 0.5) == labels[3000:])
        > 0.9
    )
    assert probability_deltas(unconstrained, 0).min() < -0.01
    assert (
        probability_deltas(constrained, 0).min() >= -1e-12
        and probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        probability_deltas(constrained, 2).min()
        < -0.01
        < 0.01
        < probability_deltas(constrained, 2).max()
    )


def test_model_predicts_held_out_labels(spark, sample_tables):
    docs = read_corpus(spark, sample_tables)
    labels = read_corpus(spark, sample_tables, "labels")
    model = QualityModel.fit(docs, labels.filter("doc_id % 3 > 0"), max_examples=200)
    held_out = model.judge(docs).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    assert (
        held_out.agg(F.avg(F.expr("int((score >= 0.5) = (quality = 1))"))).first()[0]
        > 0.97
    )


def test_handles_edge_case_rows_without_negative_examples(spark, odd_docs, odd_rows):
    labels = spark.createDataFrame(
        [(7, 1), (7, 1), (None, 0), (4, None), (404, 0)], "doc_id bigint, quality int"
    )
    model = QualityModel.fit(odd_docs, labels)
    expected = [reference_quality_result(*row) for row in odd_rows]
    results_df = model.judge(odd_docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert_same_rows(results_df, [(*row, not row[-1]) for row in expected])
    assert model.keep_good(odd_docs).columns == odd_docs.columns
    assert_same_rows(
        model.keep_good(odd_docs).select("doc_id"),
        [row[:1] for row in expected if not row[-1]],
    )


def test_query_matches_reference(spark, sample_tables, sample_rows):
    results = quality_verdicts(spark, sample_tables).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [reference_quality_result(*row) for row in sample_rows],
    )
    assert {(row.base_failed, row.kept) for row in results} == {
        (True, False),
        (False, False),
        (False, True),
    }
