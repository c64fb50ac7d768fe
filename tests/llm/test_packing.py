import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from athlytics.llm.bpe_vocabulary import default_tokenizer_file
from athlytics.llm.packing import (
    OpenSequences,
    assemble_sequences,
    split_into_pieces,
    pack_sequences,
    build_packing_manifest,
)
from athlytics.llm.queries import packed_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


def split_into_chunks(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            yield doc_id, piece_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_count_sequences(placements, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def assert_valid_packing(manifest_df, rows):
    placements = manifest_df.collect()
    assert_same_rows(
        [row[:5] for row in placements],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in split_into_chunks(rows)],
    )
    assert (
        validate_and_count_sequences(placements)
        <= 1.01 * sum(row.length for row in placements) / 2048 + 2
    )


def test_placement_minimizes_sum_of_squared_gap_counts():
    def sum_squared_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    sequences = OpenSequences(20)
    gaps = {}
    rng = random.Random(0)
    for length in (rng.randint(1, 20) for _ in range(600)):
        costs = [
            sum_squared_counts(gaps | {seq_id: gap - length})
            for seq_id, gap in gaps.items()
            if gap >= length
        ]
        seq_id, offset = sequences.add(length)
        assert offset == 20 - gaps.get(seq_id, 20) and (seq_id in gaps) == bool(costs)
        gaps[seq_id] = 20 - offset - length
        assert not costs or sum_squared_counts(gaps) == min(costs)


@pytest.mark.parametrize("length", [None, 0, -1, 21])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        OpenSequences(20).add(length)


def test_shards_produce_disjoint_sequences_with_low_padding(spark):
    rng = random.Random(1)
    lengths = [min(100, math.ceil(rng.lognormvariate(3, 0.8))) for _ in range(6000)]
    pieces_df = spark.createDataFrame(
        [(length, -1) for length in lengths], "length bigint, offset int"
    )
    placements = pack_sequences(
        pieces_df, capacity=100, pieces_per_shard=1000
    ).collect()
    assert sorted(row.length for row in placements) == sorted(lengths)
    assert validate_and_count_sequences(placements, 100) <= 1.01 * sum(lengths) / 100


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    rows = [(seed, generate_text(seed, seed * 3)) for seed in range(25)]
    expected_ids = {piece[:2]: piece[4] for piece in split_into_chunks(rows, 64)}
    for sequence in assemble_sequences(
        pack_sequences(split_into_pieces(documents(spark, rows), capacity=64), 64)
    ).collect():
        assert sequence.ids == b"".join(
            expected_ids.pop((part.doc_id, part.piece)) for part in sequence.documents
        )
    assert not expected_ids


def test_packs_documents_at_capacity_boundaries(spark):
    rows = [(count, " a" * count) for count in (2046, 2047, 2048, 4095, 4096)]
    assert_valid_packing(build_packing_manifest(documents(spark, rows)), rows)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_valid_packing(build_packing_manifest(odd_docs), odd_rows)


def test_query_matches_reference_tokenizer(spark, sample_tables, sample_rows):
    assert_valid_packing(packed_pieces(spark, sample_tables), sample_rows)
