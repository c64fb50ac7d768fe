import random
from collections import Counter

import numpy as np
import pytest

from athlytics.llm.cube import run_flight_phase
from athlytics.llm.mixing import MixConfig, weights_by_source, mix, plan_mix
from athlytics.llm.queries import TRAINING_MIX, source_mix
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, with_conflicting_columns, split_words


def sized(row):
    return row[0], row[3], len(split_words(row[1]))


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return [
                (source, sizes[source], float(target))
                for source, target in (shares | capped).items()
            ]
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize(
    "sizes", [[900, 80, 75, 40, 40, 12, 3, 0], [50] + [7] * 7, [5] * 8]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    probs = np.array([0.3, 0.5, 0.9, 0.1, 0.0, 0.6, 0.25, 0.45])
    num_cells = 20_000
    random_values = np.random.default_rng(0).random(8 * num_cells)
    is_cell_start = np.arange(8 * num_cells) % 8 == 0
    updated_probs = run_flight_phase(
        np.tile(probs, num_cells),
        np.tile(sizes, num_cells).astype(float),
        is_cell_start,
        random_values,
    ).reshape(num_cells, 8)
    assert np.allclose(updated_probs.sum(axis=1), probs.sum()) and np.allclose(
        updated_probs @ sizes, probs @ sizes
    )
    assert (updated_probs % 1 > 0).sum(axis=1).max() <= 2
    assert updated_probs.mean(axis=0) == pytest.approx(probs, abs=0.015)


def test_multi_cell_source_meets_word_and_document_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["small", None, "unwanted"]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), "xx", rng.choice(sources))
        for doc_id in range(4000)
    ]
    config = MixConfig(
        weights_by_source({"hot": 3, "small": 1.5, "unwanted": 0}, others=0.5),
        total=0.6,
    )
    plan = plan_mix(documents(spark, rows), config).collect()
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(7), config), plan
    )
    for source, share in [("hot", 0.6), ("small", 0.3), (None, 0.1), ("unwanted", 0)]:
        source_rows = [row for row in plan if row.source == source]
        target, epochs = (
            source_rows[0].target,
            source_rows[0].target / source_rows[0].source_size,
        )
        assert target == pytest.approx(share * 0.6 * sum(row.size for row in plan))
        assert abs(sum(row.copies * row.size for row in source_rows) - target) < 50
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows)) < 2
        )
        assert all(abs(row.copies - epochs) < 1 for row in source_rows)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    plan = plan_mix(odd_docs, TRAINING_MIX).collect()
    assert_same_rows(
        {(row.source, row.source_size, row.target) for row in plan},
        reference_targets(odd_rows),
    )
    assert_same_rows([row[:3] for row in plan], map(sized, odd_rows))
    mixed_df = mix(odd_docs, TRAINING_MIX)
    assert mixed_df.columns == odd_docs.columns
    assert set(mixed_rows := mixed_df.collect()) <= set(odd_docs.collect())
    assert_same_rows(
        map(sized, mixed_rows), [row[:3] for row in plan for _ in range(row.copies)]
    )


def test_sources_with_duplicate_rows_or_null_ids_meet_targets(spark, small_slices):
    rows = [(1, "w " * 10, "xx", "repeats")] * 600 + [
        (None, f"{word} " * 10, "xx", "no ids") for word in range(600)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    config = MixConfig(weights_by_source({}, others=1), total=1.25)
    plan = Counter(
        (row.source, row.size, row.copies) for row in plan_mix(docs, config).collect()
    )
    assert plan == {
        ("repeats", 10, 1): 450,
        ("repeats", 10, 2): 150,
        ("no ids", 10, 1): 450,
        ("no ids", 10, 2): 150,
    }
    assert Counter(row.source for row in mix(docs, config).collect()) == {
        "repeats": 750,
        "no ids": 750,
    }


def test_query_meets_targets_within_tolerance(spark, sample_tables, sample_rows):
    plan = source_mix(spark, sample_tables).collect()
    targets = reference_targets(sample_rows)
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(split_words(row[1]))) for row in sample_rows],
    )
    assert_same_rows(
        {(row.source, row.source_size, row.target) for row in plan}, targets
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    for source, _, target in targets:
        assert sum(row.taken for row in plan if row.source == source) == pytest.approx(
            target, rel=0.03
        )
