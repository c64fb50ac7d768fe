import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from athlytics.llm.parcels import serialize_columns, deserialize_columns
from athlytics.llm.perplexity import PitmanYorModel
from athlytics.llm.queries import language_model_scores
from athlytics.llm.restaurants import SamplingConfig
from athlytics.llm.seating import Occupancy, Prior, draw_dish_weights, draw_tables
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, split_lowercase_words, generate_text

FAST_SAMPLING = SamplingConfig(burn_in=1, samples=2)
END_TOKEN = " end"


def tokenize(text):
    return [*split_lowercase_words(text), END_TOKEN]


def base_scores(train_rows, rows):
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 1) / denominator) for count in freqs
        )


def log_stirling(customers, discount):
    row = np.zeros(1)
    for n in range(1, customers):
        row = np.logaddexp(
            [*(row + np.log(n - discount * np.arange(1, n + 1))), -np.inf],
            [-np.inf, *row],
        )
    return row


def test_column_serialization_round_trips_all_dtypes():
    columns = list(
        map(
            np.array,
            (
                [127],
                [3, 128],
                [2**31],
                [-(2**63), 2**63 - 1],
                [2**62, 1],
                [0.5, -2],
                [True],
                [],
            ),
        )
    )
    assert [
        column.tolist() for column in deserialize_columns(serialize_columns(*columns))
    ] == [column.tolist() for column in columns]


@pytest.mark.parametrize("customers", [1, 7, 128, 129, 900])
@pytest.mark.parametrize("rate", [0.05, 3.0, 400.0])
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_sampled_table_counts_match_stirling_distribution(customers, rate, discount):
    tables = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, discount) + tables * math.log(rate)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ tables
    std = math.sqrt(pmf @ (tables - pmf @ tables) ** 2)
    samples = draw_tables(
        np.full(20_000, customers),
        np.full(20_000, rate),
        discount,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(
        mean, abs=0.1 * std
    ) and samples.std() == pytest.approx(std, rel=0.1)


def test_gibbs_sampler_matches_exact_posterior_on_small_model():
    child = Prior(0.5, 1.0)
    parent = Prior(0.4, 2.0)
    vocab_size = 3
    contexts = np.array([0, 0, 1, 1])
    words = np.array([0, 1, 0, 1])
    counts = np.array([5, 2, 1, 4])

    def seating_probability(prior, customers, tables):
        table_factor = math.prod(
            prior.strength + prior.discount * table for table in range(sum(tables))
        )
        stirling_factor = math.prod(
            math.exp(log_stirling(c, prior.discount)[t - 1])
            for c, t in zip(customers, tables)
        )
        return (
            table_factor
            * stirling_factor
            / math.prod(prior.strength + i for i in range(sum(customers)))
        )

    states, joint_probs = [], []
    for tables in product(*(range(1, count + 1) for count in counts)):
        parent_counts = tables[0] + tables[2], tables[1] + tables[3]
        child_prob = seating_probability(
            child, counts[:2], tables[:2]
        ) * seating_probability(child, counts[2:], tables[2:])
        for parent_tables in product(*(range(1, count + 1) for count in parent_counts)):
            states.append([*tables, *parent_tables])
            joint_probs.append(
                child_prob
                * seating_probability(parent, parent_counts, parent_tables)
                / vocab_size ** sum(parent_tables)
            )

    rng, tables, parent_tables, samples = (
        np.random.default_rng(0),
        counts,
        np.ones(2),
        [],
    )
    for _ in range(4000):
        rate, parent_counts = parent.opening_rate(
            parent_tables.sum(), rng
        ) / vocab_size, np.bincount(words, tables).astype(int)
        parent_tables = draw_tables(
            parent_counts, np.full(2, rate), parent.discount, rng
        )
        samples.append([*tables, *parent_tables])
        weights = draw_dish_weights(
            Occupancy(parent_counts, parent_tables), rate, parent.discount, rng
        )
        rates = (
            child.opening_rate(np.bincount(contexts, tables), rng)[contexts]
            * weights[words]
        )
        tables = draw_tables(
            counts, rates / (weights.sum() + rate), child.discount, rng
        )
    assert np.mean(samples, axis=0) == pytest.approx(
        np.average(states, axis=0, weights=joint_probs), abs=0.15
    )


def test_scores_match_closed_form_when_bigrams_are_unique(spark):
    train_texts = ["a b c a", "C b a c"]
    texts = ["a b a", "b b unknown c", ""]
    bigrams = [
        pair for text in train_texts for pair in pairwise([END_TOKEN, *tokenize(text)])
    ]
    sampling = SamplingConfig(Prior(0.5, 1.0), Prior(1e-9, 2.0), burn_in=0, samples=1)

    def probability(context, word):
        parent_prob = (sum(pair[1] == word for pair in bigrams) + 2.0 / 5) / (
            2.0 + len(bigrams)
        )
        context_count = sum(pair[0] == context for pair in bigrams)
        return (
            0.5 * ((context, word) in bigrams)
            + (1.0 + 0.5 * context_count) * parent_prob
        ) / (1.0 + context_count)

    expected = [
        sum(
            math.log10(probability(*pair))
            for pair in pairwise([END_TOKEN, *tokenize(text)])
        )
        for text in texts
    ]
    model = PitmanYorModel.fit(documents(spark, enumerate(train_texts)), sampling)
    assert_same_rows(
        model.score(documents(spark, enumerate(texts))).select("doc_id", "score"),
        enumerate(expected),
    )


def test_sharded_model_is_normalized_and_independent_of_partitioning(spark):
    # The training texts are so short that texts of up to five words hold nearly all the probability mass.
    lengths = [i % 2 + 2 * (i % 50 == 0) for i in range(900)]
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(" ".join(rng.choice(["a", "a", "b"], length)) for length in lengths)
    )
    sampling = SamplingConfig(
        Prior(0.5, 1.0), Prior(0.5, 1.0), burn_in=1, samples=2, block_bytes=100
    )
    all_texts = [
        " ".join(words)
        for length in range(6)
        for words in product(["a", "b", "unknown"], repeat=length)
    ]
    eval_df = documents(spark, enumerate(all_texts))
    scores = (
        PitmanYorModel.fit(documents(spark, rows), sampling).score(eval_df).collect()
    )
    assert sum(10**row.score for row in scores) == pytest.approx(1, abs=1e-3)
    assert_same_rows(
        [row[:4] for row in scores], base_scores(rows, enumerate(all_texts))
    )
    assert_same_rows(
        PitmanYorModel.fit(documents(spark, rows).repartition(5), sampling).score(
            eval_df
        ),
        scores,
    )


def test_handles_edge_case_rows(spark, odd_docs, odd_rows):
    model = PitmanYorModel.fit(odd_docs, FAST_SAMPLING)
    unseen = [(1, generate_text(99, 30))]
    assert_same_rows(
        model.score(odd_docs).drop("score", "perplexity"),
        base_scores(odd_rows, odd_rows),
    )
    assert_same_rows(
        model.score(documents(spark, unseen)).drop("score", "perplexity"),
        base_scores(odd_rows, unseen),
    )


def test_query_outperforms_baseline_on_held_out_documents(
    spark, sample_tables, sample_rows
):
    train_rows = [
        row for row in sample_rows if zlib.crc32(str(row.doc_id).encode()) % 7 != 2
    ]
    scores = language_model_scores(spark, sample_tables).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores]
    assert_same_rows(actual, base_scores(train_rows, sample_rows))
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize(row.text)) for row in train_rows)
    }
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(sample_rows) - len(train_rows)
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )
