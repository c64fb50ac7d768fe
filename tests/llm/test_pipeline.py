from collections import Counter

import corpus_pipeline
from athlytics.llm.queries import read_corpus
from athlytics.llm.shingles import SimilarityConfig
from athlytics.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.test_exact_dedup import labels
from tests.llm.test_jaccard_join import brute_force_labels
from tests.llm.test_packing import assert_valid_packing


def run_stages(spark, docs, tables_dir):
    for _, stage_fn in corpus_pipeline.STAGES:
        yield (docs := materialize(stage_fn(spark, docs, tables_dir)))


def test_each_stage_consumes_previous_stage_output(spark, sample_tables):
    docs = read_corpus(spark, sample_tables)
    *stage_dfs, packed_df = run_stages(spark, docs, sample_tables)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (df.collect() for df in stage_dfs)

    filtered_ids = {row.doc_id for row in filtered}
    label_rows = read_corpus(spark, sample_tables, "labels").collect()
    confusion_matrix = Counter(
        (row.quality, row.doc_id in filtered_ids) for row in label_rows
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, False] < 0.1 * confusion_matrix[1, True]
    )
    assert_same_rows(
        [row[:1] for row in exact_deduped], {row[1:2] for row in labels(filtered)}
    )
    assert_same_rows(
        [row[:1] for row in near_deduped],
        {row[2:] for row in brute_force_labels(exact_deduped, SimilarityConfig())},
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered) and set(
        Counter(mixed).values()
    ) == {1, 2}
    assert_valid_packing(packed_df, mixed)
    assert_valid_packing(corpus_pipeline.run(spark, sample_tables), mixed)


def test_handles_edge_case_rows(spark, sample_tables, odd_docs, odd_rows):
    *stage_dfs, packed_df = run_stages(spark, odd_docs, sample_tables)
    assert all(df.columns == odd_docs.columns for df in stage_dfs)
    assert stage_dfs[-1].isEmpty() == (not odd_rows)
    assert_valid_packing(packed_df, stage_dfs[-1].collect())
