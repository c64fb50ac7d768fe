"""Score texts with a hierarchical Pitman-Yor model, averaging predictions over sampled seating arrangements.

The model grows with its corpus and is never broadcast. Each block of texts looks up its distinct words and word
pairs in the model's shards, and computes its texts' scores from the responses.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.llm.arrays import lookup_sorted, sanitize_text
from athlytics.llm.frames import materialize_stage
from athlytics.llm.parcels import (
    OUTBOX_TYPE,
    Columns,
    Inbox,
    shuffle_and_apply,
    drain_inbox,
    shard_key_ranges,
    to_single_row,
    serialize_columns,
    deserialize_columns,
)
from athlytics.llm.restaurants import (
    Lexicon,
    RepeatedPairs,
    SamplingConfig,
    Seatings,
    sample_seatings,
)
from athlytics.llm.seating import Occupancy
from athlytics.llm.word_pairs import Block, iter_blocks, hash_pairs, truncate_keys

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
PAIR_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class PitmanYorModel:
    seatings: Seatings
    sampling: SamplingConfig

    @classmethod
    def fit(
        cls, docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> PitmanYorModel:
        """Train on every token of every row, including duplicates. The result is independent of input partitioning."""
        return cls(sample_seatings(docs, sampling), sampling)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score`, `score` and `perplexity`.

        `score` is the log10 probability of the full text. `base_score` is the same under a unigram model with add-one
        smoothing. Both map all out-of-vocabulary words to one extra word. A null or empty text is just the end token. Ids
        may be duplicated or null. A model trained on no rows scores everything 0, and empty input returns no rows.
        """
        *tables, shards, words, tokens, parents = self.seatings
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        encoded = texts.mapInArrow(
            partial(_encode_blocks, self.sampling.block_bytes),
            "state binary, tokens bigint",
        )
        encoded = materialize_stage(
            encoded.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )

        # Replicate each shard to spread the load when the input is much larger than the training corpus.
        tokens_per_shard = max(tokens / shards, self.sampling.block_bytes / 8)
        num_replicas = max(
            1,
            round(
                encoded.agg(F.zeroifnull(F.sum("tokens"))).first()[0]
                / tokens_per_shard
                / shards
            ),
        )
        first_shard = (F.pmod(F.xxhash64("block"), F.lit(num_replicas)) * shards).alias(
            "first_shard"
        )
        replica_shard_ids = F.explode(
            F.sequence("shard", F.lit(num_replicas * shards - 1), F.lit(shards))
        )
        tables = [table.withColumn("shard", replica_shard_ids) for table in tables]

        schema = f"shard bigint, outbox {OUTBOX_TYPE}"
        requests = encoded.select("block", first_shard, "state").mapInArrow(
            partial(_build_lookup_requests, shards), schema
        )
        responses = materialize_stage(
            shuffle_and_apply(
                requests,
                tables,
                partial(_serve_lookup_requests, shards, len(parents)),
                schema,
            ),
            "replies",
        )
        score_block = partial(_score_block, self.sampling, words, tokens, parents)
        scores = shuffle_and_apply(
            responses, [encoded.select("block", "state")], score_block, SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _encode_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, block in iter_blocks(batches, block_bytes):
        state = serialize_columns(
            *block,
            rows["doc_id"].fill_null(0).to_numpy(),
            rows["doc_id"].is_null().to_numpy(),
        )
        yield pa.record_batch(to_single_row(state=state, tokens=len(block.tokens)))


def _build_lookup_requests(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one outbox per block, with its sorted word and pair keys partitioned by shard."""
    for block_id, first_shard, state in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        block = Block(*deserialize_columns(state.as_buffer())[:3])
        word_keys = np.sort(block.vocabulary)
        pair_keys = block.pairs().keys
        empty_slice = slice(0)
        word_ranges = shard_key_ranges(word_keys, shards)
        pair_ranges = shard_key_ranges(pair_keys, shards)
        pair_keys = truncate_keys(pair_keys, shards)
        outbox = {}
        for shard in word_ranges.keys() | pair_ranges.keys():
            request = (
                word_keys[word_ranges.get(shard, empty_slice)],
                pair_keys[pair_ranges.get(shard, empty_slice)],
            )
            outbox[first_shard.as_py() + shard] = serialize_columns(*request)
        yield pa.record_batch(
            {
                "shard": [block_id],
                "outbox": pa.array([outbox], pa.map_(pa.int64(), pa.binary())),
            }
        )


def _serve_lookup_requests(
    shards: int, samples: int, shard: int, own: list[Columns | None], inbox: Inbox
) -> dict:
    """Look up each requested pair's count and extra table count, and each word's count and per-sample statistics."""
    column_counts = 1, len(RepeatedPairs._fields), len(Lexicon._fields)
    [singleton_keys], repeated, lexicon = (
        columns or [np.zeros(0, np.int64)] * num_columns
        for columns, num_columns in zip(own, column_counts)
    )
    pairs, lexicon = RepeatedPairs(*repeated), Lexicon(*lexicon)
    word_stats = lexicon.counts, *np.split(lexicon.samples, 3 * samples)
    keys = truncate_keys(
        hash_pairs(pairs.vocabulary[pairs.contexts], pairs.vocabulary[pairs.words]),
        shards,
    )
    singleton_keys = singleton_keys.astype(np.int64)
    insert_positions = np.searchsorted(singleton_keys, keys)
    keys = np.insert(singleton_keys, insert_positions, keys)
    counts = np.insert(np.ones_like(singleton_keys), insert_positions, pairs.counts)
    further_tables = np.insert(
        np.zeros_like(singleton_keys), insert_positions, pairs.further_tables
    )
    outbox = {
        block_id: serialize_columns(
            *lookup_sorted(keys, requested_pairs, counts, further_tables),
            *lookup_sorted(lexicon.words, requested_words, *word_stats),
        )
        for block_id, (requested_words, requested_pairs) in inbox.items()
    }
    return to_single_row(shard=shard, outbox=outbox)


def _score_block(
    sampling: SamplingConfig,
    words: int,
    tokens: int,
    parents: list[Occupancy],
    _: int,
    own: list[Columns],
    inbox: Inbox,
) -> dict:
    """Score the texts in one block. Lookup responses are in the same order as the block's requests."""
    *block_columns, doc_ids, null_id_mask = own[0]
    block = Block(*block_columns)
    pair_counts, further_tables, *word_stats = drain_inbox(inbox, 3 + 3 * len(parents))
    pairs = block.pairs()
    request_positions = np.argsort(np.argsort(block.vocabulary))
    word_counts, *sample_stats = (column[request_positions] for column in word_stats)

    probability = np.zeros(len(pair_counts))
    for sample, parent in enumerate(parents):
        context_tables, *parent_stats = sample_stats[3 * sample : 3 * sample + 3]
        backoff_probability = sampling.parent.predict(
            Occupancy(*parent_stats), parent, 1 / (words + 1)
        )
        for start in range(0, len(probability), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            # A prediction is linear in its own pair's table count, so the mean count can be used for every sample.
            pair_occupancy = Occupancy(
                pair_counts[batch],
                (pair_counts[batch] > 0) + further_tables[batch] / len(parents),
            )
            context_occupancy = Occupancy(
                word_counts[pairs.contexts[batch]],
                context_tables[pairs.contexts[batch]],
            )
            probability[batch] += sampling.contexts.predict(
                pair_occupancy,
                context_occupancy,
                backoff_probability[pairs.words[batch]],
            )

    token_scores = np.zeros(len(block.tokens))
    token_scores[pairs.places] = np.log10(probability / len(parents)).repeat(
        pairs.counts
    )
    return {
        "doc_id": pa.array(doc_ids, mask=null_id_mask),
        "n_tokens": block.lengths,
        "n_known": block.sum_by_text((word_counts > 0)[block.tokens]),
        "base_score": block.sum_by_text(
            np.log10((word_counts + 1.0) / (tokens + words + 1))[block.tokens]
        ),
        "score": block.sum_by_text(token_scores),
    }
