"""Distributed training of a hierarchical Pitman-Yor model on all word pairs (bigrams) in a corpus.

Pairs are sharded by pair hash to avoid skew from frequent words, and are pre-aggregated per text block before the
shuffle. Words are sharded too. Each Gibbs sweep takes two shuffles: pair shards resample their table counts and send
them to the word shards, which resample the parent restaurant and return updated rates. Singleton pairs always have
exactly one table, so they are excluded from the sweeps.

See `athlytics.llm.seating` for the Chinese restaurant process terminology.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.llm.arrays import sanitize_text
from athlytics.llm.frames import materialize_stage
from athlytics.llm.parcels import (
    OUTBOX_TYPE,
    Columns,
    Handler,
    Inbox,
    build_outbox,
    shuffle_and_apply,
    drain_inbox,
    to_single_row,
    serialize_columns,
)
from athlytics.llm.seating import Occupancy, Prior, draw_dish_weights, draw_tables
from athlytics.llm.word_pairs import iter_blocks, hash_pairs, truncate_keys
from athlytics.scratch import drop_materialized

SHARD_SCHEMA = "shard bigint, state binary"
PAIR_SHARD_SCHEMA = f"{SHARD_SCHEMA}, outbox {OUTBOX_TYPE}"
WORD_SHARD_SCHEMA = f"{PAIR_SHARD_SCHEMA}, words bigint, tokens bigint, customers bigint, tables bigint, weight double"
TOTAL_COLUMNS = ("words", "tokens", "customers", "tables", "weight")


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: priors, burn-in and sample sweep counts, and bytes of text per block and shard."""

    contexts: Prior = Prior(discount=0.75, strength=1.0)
    parent: Prior = Prior(discount=0.6, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    block_bytes: int = 12 * 2**20

    def random(self, *seed_keys: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same values."""
        return np.random.default_rng([self.seed, *seed_keys])


class RepeatedPairs(NamedTuple):
    """A shard's pairs that occur more than once. `further_tables` is each pair's (tables - 1) summed over samples."""

    vocabulary: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    further_tables: np.ndarray


class Lexicon(NamedTuple):
    """A shard's sorted words, with their frequencies and their distinct successor and predecessor counts.

    `samples` stores three flattened rows per Gibbs sample: the table count of each word's context restaurant, and the
    word's customer and table counts in the parent restaurant.
    """

    words: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    predecessors: np.ndarray
    samples: np.ndarray = np.zeros(0, np.int64)


class Seatings(NamedTuple):
    """Materialized model state: shards of singleton pair keys, `RepeatedPairs` and `Lexicon`, plus global totals."""

    single_pairs: DataFrame
    repeated_pairs: DataFrame
    lexicon: DataFrame
    shards: int
    words: int
    tokens: int
    parents: list[Occupancy]


def sample_seatings(docs: DataFrame, sampling: SamplingConfig) -> Seatings:
    texts = docs.select(sanitize_text().alias("text"))
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    shards = max(1, math.ceil(total_bytes / sampling.block_bytes))
    singletons, pairs, lexicon = _build_count_shards(texts, sampling, shards)

    # Initial table counts are heuristic: count ** discount per pair, and about one table per word in the parent.
    n_sweeps = sampling.burn_in + sampling.samples
    parent_rate = sampling.parent.discount
    parent_samples = []
    for sweep in range(n_sweeps):
        lexicon = _step(
            lexicon,
            pairs,
            partial(_reseat_parent, sampling, sweep, parent_rate),
            WORD_SHARD_SCHEMA,
        )
        totals = lexicon.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in TOTAL_COLUMNS)
        ).first()
        parent_samples.append(Occupancy(totals.customers, totals.tables))
        if sweep + 1 < n_sweeps:
            # One extra word represents all out-of-vocabulary words. It has no customers, so its weight is the rate.
            resample = partial(
                _reseat_contexts,
                sampling,
                sweep + 1,
                shards,
                totals.weight + parent_rate,
            )
            pairs = _step(pairs, lexicon, resample, PAIR_SHARD_SCHEMA)
            parent_rate = sampling.parent.opening_rate(
                totals.tables, sampling.random(sweep)
            ) / (totals.words + 1)
    state_dfs = (
        singletons,
        pairs.select("shard", "state"),
        lexicon.select("shard", "state"),
    )
    return Seatings(
        *state_dfs,
        shards,
        totals.words,
        totals.tokens,
        parent_samples[sampling.burn_in :],
    )


def _build_count_shards(
    texts: DataFrame, sampling: SamplingConfig, shards: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the shards of singleton pairs, repeated pairs with their initial table counts, and words."""
    block_counts = texts.mapInArrow(
        partial(_count_pairs, sampling, shards), f"outbox {OUTBOX_TYPE}"
    )
    block_counts = block_counts.select(
        F.monotonically_increasing_id().alias("block"), "outbox"
    )
    merge = partial(_merge_pairs, sampling, shards)
    pairs = materialize_stage(
        shuffle_and_apply(
            block_counts,
            [],
            merge,
            f"{PAIR_SHARD_SCHEMA}, singles binary, census {OUTBOX_TYPE}",
        ),
        "pairs",
    )
    lexicon = materialize_stage(
        shuffle_and_apply(
            pairs.select("shard", "census"), [], _merge_words, SHARD_SCHEMA
        ),
        "words",
    )
    return (
        materialize_stage(pairs.select("shard", "singles"), "single-pairs"),
        pairs,
        lexicon,
    )


def _step(
    shards: DataFrame, senders: DataFrame, handler: Handler, schema: str
) -> DataFrame:
    """Update `shards` with the messages from `senders`, materialize the result and drop the previous state."""
    updated_shards = shuffle_and_apply(
        senders.select("shard", "outbox"),
        [shards.select("shard", "state")],
        handler,
        schema,
    )
    materialized_shards = materialize_stage(updated_shards, "seating")
    drop_materialized(shards)
    return materialized_shards


def _count_pairs(
    sampling: SamplingConfig, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in iter_blocks(batches, sampling.block_bytes):
        keys, contexts, words, counts, _ = block.pairs()
        outbox = build_outbox(
            keys, shards, block.vocabulary[contexts], block.vocabulary[words], counts
        )
        yield pa.record_batch(
            {"outbox": pa.array([outbox], pa.map_(pa.int64(), pa.binary()))}
        )


def _merge_pairs(
    sampling: SamplingConfig, shards: int, shard: int, _: list, inbox: Inbox
) -> dict:
    keys, pair_words, counts = _aggregate_pairs(*drain_inbox(inbox, 3))
    vocabulary, (contexts, words) = _build_vocabulary(pair_words)
    word_counts = _sum_by_group(words, counts, len(vocabulary))
    neighbour_counts = (
        np.bincount(word_ids, minlength=len(vocabulary))
        for word_ids in (contexts, words)
    )
    word_stats_outbox = build_outbox(
        vocabulary, shards, vocabulary, word_counts, *neighbour_counts
    )

    is_repeated = counts > 1
    vocabulary, vocab_indices = _build_vocabulary(pair_words[:, is_repeated])
    pairs = RepeatedPairs(
        vocabulary,
        *vocab_indices,
        counts[is_repeated],
        np.zeros_like(counts[is_repeated]),
    )
    initial_tables = np.ceil(pairs.counts**sampling.contexts.discount).astype(np.int64)
    singletons = serialize_columns(truncate_keys(keys[~is_repeated], shards))
    return _emit_table_counts(
        sampling, 0, shards, shard, pairs, initial_tables
    ) | to_single_row(singles=singletons, census=word_stats_outbox)


def _aggregate_pairs(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by pair and return the sorted keys, a two-row array of contexts and words, and the summed counts."""
    keys, pair_ids = np.unique(hash_pairs(contexts, words), return_inverse=True)
    pair_words = np.zeros((2, len(keys)), np.int64)
    pair_words[0, pair_ids], pair_words[1, pair_ids] = contexts, words
    return keys, pair_words, _sum_by_group(pair_ids, counts, len(keys))


def _merge_words(shard: int, _: list, inbox: Inbox) -> dict:
    words, *count_columns = drain_inbox(inbox, 4)
    vocabulary, word_ids = np.unique(words, return_inverse=True)
    lexicon = Lexicon(
        vocabulary,
        *(_sum_by_group(word_ids, counts, len(vocabulary)) for counts in count_columns),
    )
    return to_single_row(shard=shard, state=serialize_columns(*lexicon))


def _reseat_parent(
    sampling: SamplingConfig,
    sweep: int,
    rate: float,
    shard: int,
    own: list[Columns],
    inbox: Inbox,
) -> dict:
    lexicon, rng, prior = (
        Lexicon(*own[0]),
        sampling.random(sweep, 1, shard),
        sampling.parent,
    )
    # Every distinct pair has at least one table, so the pair shards report only the additional tables.
    context_tables = lexicon.followers.astype(np.int64)
    customers = lexicon.predecessors.astype(np.int64)
    indices_by_sender = {
        sender: np.searchsorted(lexicon.words, words)
        for sender, (words, _, _) in inbox.items()
    }
    for sender, (_, extra_context_tables, extra_dish_tables) in inbox.items():
        context_tables[indices_by_sender[sender]] += extra_context_tables
        customers[indices_by_sender[sender]] += extra_dish_tables
    dishes = Occupancy(
        customers,
        draw_tables(customers, np.full(len(customers), rate), prior.discount, rng),
    )
    weights = draw_dish_weights(dishes, rate, prior.discount, rng).astype(np.float32)
    opening_rates = sampling.contexts.opening_rate(context_tables, rng).astype(
        np.float32
    )
    if sweep >= sampling.burn_in:
        lexicon = lexicon._replace(
            samples=np.concatenate([lexicon.samples, context_tables, *dishes])
        )
    return to_single_row(
        shard=shard,
        state=serialize_columns(*lexicon),
        outbox={
            sender: serialize_columns(opening_rates[indices], weights[indices])
            for sender, indices in indices_by_sender.items()
        },
        words=len(lexicon.words),
        tokens=lexicon.counts.sum(),
        customers=customers.sum(),
        tables=dishes.tables.sum(),
        weight=float(weights.sum()),
    )


def _reseat_contexts(
    sampling: SamplingConfig,
    sweep: int,
    shards: int,
    weight: float,
    shard: int,
    own: list[Columns],
    inbox: Inbox,
) -> dict:
    pairs, (opening_rates, weights) = RepeatedPairs(*own[0]), drain_inbox(inbox, 2)
    rates = opening_rates[pairs.contexts].astype(float) * weights[pairs.words] / weight
    tables = draw_tables(
        pairs.counts,
        rates,
        sampling.contexts.discount,
        sampling.random(sweep, 2, shard),
    )
    return _emit_table_counts(sampling, sweep, shards, shard, pairs, tables)


def _emit_table_counts(
    sampling: SamplingConfig,
    sweep: int,
    shards: int,
    shard: int,
    pairs: RepeatedPairs,
    tables: np.ndarray,
) -> dict:
    if sweep >= sampling.burn_in:
        pairs = pairs._replace(further_tables=tables - 1 + pairs.further_tables)
    extra_tables = (
        _sum_by_group(word_ids, tables - 1, len(pairs.vocabulary))
        for word_ids in (pairs.contexts, pairs.words)
    )
    outbox = build_outbox(pairs.vocabulary, shards, pairs.vocabulary, *extra_tables)
    return to_single_row(shard=shard, state=serialize_columns(*pairs), outbox=outbox)


def _build_vocabulary(pair_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, vocab_indices = np.unique(pair_words, return_inverse=True)
    return vocabulary, vocab_indices.reshape(pair_words.shape)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups).astype(np.int64)
