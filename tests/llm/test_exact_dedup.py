import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from athlytics.definitions import sql_definition
from athlytics.llm.exact_dedup import (
    drop_copies,
    aggregate_heavy_hitters,
    label_exact_duplicates,
)
from athlytics.llm.queries import exact_duplicates
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents


def labels(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("heavy_hitters", [1, 4, 4096])
def test_result_is_independent_of_heavy_hitter_count(spark, heavy_hitters):
    texts = [
        "a  b",
        "a\t\r\n\v\fb",
        " a b",
        "a b",
        "A b",
        *(f"text {i % 90}" for i in range(200)),
    ]
    rows = list(enumerate(texts + ["hot"] * 100))[::-1]
    docs = documents(spark, rows)
    assert_same_rows(label_exact_duplicates(docs, heavy_hitters), labels(rows))
    assert_same_rows(
        drop_copies(docs, heavy_hitters).select("doc_id"),
        [row[:1] for row in labels(rows) if row[3]],
    )


def test_finds_heavy_hitters_with_few_counters(spark):
    digest = (
        F.when(F.col("id") % 3 == 1, "third")
        .when(F.col("id") % 6 == 2, "sixth")
        .otherwise(F.hex("id"))
    )
    digests_df = (
        spark.range(30_000)
        .select("id", "id", digest)
        .toDF("doc_id", "row_no", "digest")
    )
    result = aggregate_heavy_hitters(digests_df, heavy_hitters=8).select(
        "digest", "winner.doc_id", "group_size"
    )
    assert_same_rows(result, [("third", 1, 10_000), ("sixth", 2, 5000)])


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_same_rows(label_exact_duplicates(odd_docs), labels(odd_rows))
    deduped_df = drop_copies(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [
        (row[0], *range(len(CONFLICTING_COLUMN_NAMES)))
        for row in labels(odd_rows)
        if row[3]
    ]
    assert_same_rows(deduped_df.drop("text", "lang", "source"), expected)


def test_query_matches_reference_sql_without_python_udfs(spark, sample_tables):
    connection = connect(sample_tables)
    result = exact_duplicates(spark, sample_tables)
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    assert_same_rows(
        result, connection.sql(sql_definition("exact_duplicates")).fetchall()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)
