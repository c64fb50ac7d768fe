import random

import pytest

from athlytics.llm import jaccard_join
from athlytics.llm.jaccard_join import (
    TilingConfig,
    drop_similar,
    cluster_near_duplicates,
)
from athlytics.llm.queries import near_duplicate_groups
from athlytics.llm.shingles import SimilarityConfig
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, split_lowercase_words, generate_text


def brute_force_groups(rows, similarity):
    """Return each row's id, its shingle count, and the indices of the rows in its near-duplicate group."""
    shingle_sets = []
    for words in (split_lowercase_words(row[1]) for row in rows):
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, other_shingles in enumerate(shingle_sets[:i]):
            overlap = len(shingles & other_shingles) if j not in groups[i] else 0
            if overlap and 100 * overlap >= similarity.percent * (
                len(shingles) + len(other_shingles) - overlap
            ):
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    return [
        (row[0], len(shingles), group)
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def brute_force_labels(rows, similarity):
    return [
        (
            doc_id,
            size,
            min(
                (rows[member][0] for member in group if rows[member][0] is not None),
                default=None,
            ),
        )
        for doc_id, size, group in brute_force_groups(rows, similarity)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_threshold_documents():
    """Generate successively edited texts, pairs whose lengths span the size bands, and texts sharing only a prefix."""
    rng, texts = random.Random(0), []
    for seed in range(60):
        variants = [generate_text(seed, rng.choice([2, 6, 12, 25, 50, 110, 240]))]
        for _ in range(7):
            variants.append(
                apply_random_edits(
                    rng.choice(variants),
                    rng.randint(0, 1 + len(variants[0]) // 130),
                    rng,
                )
            )
        texts += variants
    for length in range(4, 140, 3):
        texts += [
            generate_text(1000 + length, round(length * scale))
            for scale in (1, rng.choice([1.1, 1.11, 1.22, 1.25]))
        ]
    texts += [
        f"{generate_text(500, 60)} {generate_text(600 + seed, seed)}"
        for seed in range(40)
    ]
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, tiling",
    [
        (SimilarityConfig(3, 90), TilingConfig()),
        (SimilarityConfig(5, 80), TilingConfig(sets=3)),
        (SimilarityConfig(1, 50), TilingConfig(shingles=500)),
        (SimilarityConfig(2, 100), TilingConfig()),
    ],
)
def test_clusters_match_brute_force(spark, small_slices, similarity, tiling):
    rows = generate_near_threshold_documents()
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), similarity, tiling),
        brute_force_labels(rows, similarity),
    )


def test_verification_cost_is_linear_for_large_cluster(spark, monkeypatch):
    row_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    rows = [(doc_id, f"{generate_text(0, 100)} page{doc_id}") for doc_id in range(3000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), tiling=TilingConfig(sets=50)
    )
    assert clusters_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(row_counts) < 8 * len(rows)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    labels = brute_force_labels(odd_rows, SimilarityConfig())
    assert_same_rows(cluster_near_duplicates(odd_docs), labels)
    deduped_df = drop_similar(odd_docs)
    groups = brute_force_groups(odd_rows, SimilarityConfig())
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [labels[first][2:] for first in {min(group) for *_, group in groups}],
    )


def test_query_matches_brute_force(spark, sample_tables, sample_rows):
    assert_same_rows(
        near_duplicate_groups(spark, sample_tables),
        brute_force_labels(sample_rows, SimilarityConfig(3, 90)),
    )
