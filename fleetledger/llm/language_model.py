"""Score texts with a Kneser-Ney n-gram model represented as a weighted backoff automaton.

Each state is an n-gram history, each arc is an n-gram seen in training, and a failure arc leads to
the next shorter history and applies the backoff weight (Allauzen, Mohri and Roark, 2003). A text
is scored in a single left-to-right pass.

The model keeps every n-gram and therefore grows with the corpus, so it is never collected or
broadcast. Instead, the corpus is split into blocks of a few megabytes. One
:mod:`~fleetledger.llm.tally` aggregation per order, highest order first, gives each block the
corpus-wide counts of its own n-grams, from which it builds the part of the automaton that its
texts can reach. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm import tally
from fleetledger.llm.batches import (
    CHUNK_SIZE,
    Words,
    chunk_slices,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
    splitmix64,
)
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.tally import CountStats, KeySums, build_requests, decode_responses
from fleetledger.llm.workspace import bucketed, store_result, workspace

TOKENS_PER_SHARD = 1 << 19

_START, _END = 0, 1
_MARK_HASHES = splitmix64(np.array([1, 2], np.uint64))
_ROOT = 0
_LANE_TOKENS = 64

# Indices of the values aggregated per n-gram: its Kneser-Ney count; the number and total count of
# its outgoing arcs when used as a history; and, for unigrams, the raw occurrence count.
_COUNT, _ARCS, _OUTFLOW, _OCCURRENCES = range(4)

_BLOCKS = (
    "block long, n_tokens long, train_tokens long, doc_ids array<long>, "
    "in_training array<boolean>, lengths array<long>, hashes binary, codes binary"
)
_SCORES = (
    "doc_id long, in_training boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


def score_texts(
    docs: DataFrame, in_training: Column, order: int = 3, block_bytes: int = CHUNK_SIZE
) -> DataFrame:
    """Train a model on the documents that match ``in_training``, then score all documents.

    Each text is split on ASCII whitespace, lowercased (A to Z only) and terminated with an end
    marker. A null or empty text consists of that marker alone. Every input row, including
    duplicates, is counted and produces an output row. A null condition is treated as false.

    Returns ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_score`` (log10 probability under add-one smoothed word frequencies),
    ``score`` (log10 probability under the model) and ``perplexity``. All out-of-vocabulary words
    are treated as one token, so both scores are 0 when there is no training text.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        in_training.eqNullSafe(True).alias("in_training"),
        sanitize_text().alias("text"),
    )
    tokenized = texts.mapInArrow(
        lambda batches: _tokenize_into_blocks(batches, block_bytes), _BLOCKS
    )
    with bucketed(tokenized, "block") as blocks, workspace(
        docs.sparkSession, "ngram-sums"
    ) as store:
        totals = (F.zeroifnull(F.sum(name)) for name in ("n_tokens", "train_tokens"))
        n_tokens, train_tokens = blocks.agg(*totals).first()
        num_shards = max(math.ceil(n_tokens / TOKENS_PER_SHARD), 1)
        responses: dict[int, DataFrame] = {}
        for n in range(order, 0, -1):
            responses[n] = store(
                tally.aggregate_requests(
                    _aggregate_ngram_counts(
                        blocks, responses.get(n + 1), n, order, num_shards
                    )
                )
            )
        scores = store_result(
            _score_blocks(blocks, responses, train_tokens), "text-scores"
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


class _Ngrams(NamedTuple):
    """A block's distinct n-grams, one end position for each, and the n-gram index per position."""

    keys: np.ndarray
    position: np.ndarray
    ending_at: np.ndarray

    def count(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.ending_at[positions], weights, len(self.keys)).astype(
            np.int64
        )


class _TokenBlock:
    """Texts as a flat token array, each padded with ``order - 1`` start markers and an end marker."""

    def __init__(self, stored: pa.Table, order: int) -> None:
        self.number = stored["block"][0].as_py()
        self.doc_ids = stored["doc_ids"][0].values
        self.in_training = stored["in_training"][0].values.to_numpy(
            zero_copy_only=False
        )
        self.offsets = lengths_to_offsets(
            stored["lengths"][0].values.to_numpy() + order
        )
        byte_planes = np.frombuffer(stored["codes"][0].as_buffer(), np.uint8).reshape(
            4, -1
        )
        is_word = segment_positions(self.offsets) >= order - 1
        is_word[self.offsets[1:] - 1] = False
        self.tokens = np.full(self.offsets[-1], _START)
        self.tokens[self.offsets[1:] - 1] = _END
        self.tokens[is_word] = byte_planes.T.ravel().view(np.int32) + len(_MARK_HASHES)
        word_hashes = np.frombuffer(stored["hashes"][0].as_buffer(), np.uint64)
        self.hashes = np.concatenate([_MARK_HASHES, word_hashes])

    def ngrams(self, n: int) -> _Ngrams:
        if n == 1:
            used_tokens = np.flatnonzero(np.bincount(self.tokens))
            keys = np.unique(self.hashes[used_tokens], return_inverse=True)[0]
            ending_at = np.searchsorted(keys, self.hashes)[self.tokens]
        else:
            hashes = token_hashes = self.hashes[self.tokens]
            for _ in range(n - 1):
                hashes = splitmix64(np.roll(hashes, 1)) + token_hashes
            keys, ending_at = np.unique(hashes, return_inverse=True)
        position = np.empty(len(keys), np.int64)
        position[ending_at] = np.arange(len(ending_at))
        return _Ngrams(keys, position, ending_at)

    def is_trained_on(self) -> np.ndarray:
        return np.repeat(self.in_training, np.diff(self.offsets)) & (
            self.tokens != _START
        )


class _Automaton:
    """The states and arcs reachable from one block, with log10 weights."""

    def __init__(
        self,
        block: _TokenBlock,
        levels: list[tuple[_Ngrams, KeySums]],
        count_stats: Mapping[int, CountStats],
    ) -> None:
        self._order = len(levels)
        self._labels = len(block.hashes)
        # State 0 is the empty history. The remaining states are ordered by history length, then key.
        state_offsets = lengths_to_offsets(
            [1, *(len(ngrams.keys) for ngrams, _ in levels)]
        )
        arcs, failure_arcs = [], [([_ROOT], [0.0])]
        lower_order_index = np.zeros(len(block.tokens), np.int64)
        lower_order_prob = np.array([1 / (count_stats[1].kinds + 1)])
        history_totals = np.array([count_stats[1].total])
        backoff = _backoff_weights(
            np.array([count_stats[1].kinds]), history_totals, count_stats[1]
        )
        self._start = _ROOT
        for n, (ngrams, sums) in enumerate(levels, 1):
            history = lower_order_index[ngrams.position - 1]
            suffix = lower_order_index[ngrams.position]
            counts = sums.values[:, _COUNT]
            discounted_prob = np.maximum(
                counts - _estimate_discount(count_stats[n]), 0
            ) / np.maximum(history_totals[history], 1)
            prob = discounted_prob + backoff[history] * lower_order_prob[suffix]
            targets = state_offsets[n - 1] + suffix
            if n < self._order:
                history_totals = sums.values[:, _OUTFLOW]
                backoff = _backoff_weights(
                    sums.values[:, _ARCS], history_totals, count_stats[n + 1]
                )
                failure_arcs.append((targets, np.log10(backoff)))
                targets = np.where(
                    counts > 0, state_offsets[n] + np.arange(len(counts)), _ROOT
                )
                self._start = state_offsets[n] + ngrams.ending_at[self._order - 2]
            # The root also has arcs for unknown words, so every chain of failure arcs terminates.
            is_arc = (counts > 0) | (n == 1)
            keys = (state_offsets[n - 1] + history) * self._labels + block.tokens[
                ngrams.position
            ]
            arcs.append((keys[is_arc], targets[is_arc], np.log10(prob[is_arc])))
            lower_order_index = ngrams.ending_at
            lower_order_prob = prob
        keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token.

        The tokens are split into fixed-length lanes that are processed together, one vectorized
        step at a time. The state depends only on the last ``order - 1`` tokens, so each lane
        recovers its initial state by starting that many tokens early.
        """
        warmup = self._order - 1
        num_lanes = math.ceil(len(tokens) / _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (warmup, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=_START,
        )
        states = np.full(num_lanes, _ROOT)
        log_probs = np.zeros((warmup + _LANE_TOKENS, num_lanes))
        for step, step_log_probs in enumerate(log_probs):
            self._advance(
                states, padded[step::_LANE_TOKENS][:num_lanes], step_log_probs
            )
        return log_probs[warmup:].T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray, log_probs: np.ndarray
    ) -> None:
        states[tokens == _START] = self._start
        pending = np.flatnonzero(tokens != _START)
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._labels + tokens[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]


def _estimate_discount(stats: CountStats) -> float:
    """Estimate the discount as in Ney, Essen and Kneser (1994).

    Falls back to the conventional 0.75 if no n-gram has a count of one, or none has a count of two.
    """
    return (
        stats.once / (stats.once + 2 * stats.twice)
        if stats.once and stats.twice
        else 0.75
    )


def _backoff_weights(
    arc_counts: np.ndarray, history_totals: np.ndarray, stats: CountStats
) -> np.ndarray:
    """Return the probability mass that each history reserves for the next lower order."""
    return np.where(
        history_totals > 0,
        _estimate_discount(stats) * arc_counts / np.maximum(history_totals, 1),
        1.0,
    )


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], block_bytes)
    )
    for block_id, docs in enumerate(chunks, TaskContext.get().partitionId() << 32):
        words = Words.split(pc.ascii_lower(docs["text"]))
        n_tokens = words.lengths() + 1
        list_columns = {
            "doc_ids": docs["doc_id"],
            "in_training": docs["in_training"],
            "lengths": words.lengths(),
        }
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_tokens": [n_tokens.sum()],
                "train_tokens": [
                    n_tokens @ docs["in_training"].to_numpy(zero_copy_only=False)
                ],
                **{
                    name: pa.ListArray.from_arrays([0, len(docs)], list_columns[name])
                    for name in list_columns
                },
                "hashes": [words.hashes().tobytes()],
                # Store the codes as byte planes so that the high bytes compress to almost nothing.
                "codes": [words.codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
            }
        )


def _aggregate_ngram_counts(
    blocks: DataFrame,
    higher_order_responses: DataFrame | None,
    n: int,
    order: int,
    num_shards: int,
) -> DataFrame:
    """Compute each block's partial n-gram counts, given the responses for order ``n + 1``."""

    def build_block_requests(stored: pa.Table, responses: pa.Table | None) -> pa.Table:
        block = _TokenBlock(stored, order)
        ngrams = block.ngrams(n)
        if responses is None:
            counts = [ngrams.count(block.is_trained_on())]
        else:
            extensions = block.ngrams(n + 1)
            sums = decode_responses(responses, len(extensions.keys))
            end_positions = extensions.position[sums.speaks_for]
            history_totals = ngrams.count(
                end_positions - 1, sums.values[sums.speaks_for, _COUNT]
            )
            counts = [
                ngrams.count(end_positions),
                ngrams.count(end_positions - 1),
                history_totals,
            ]
            if n == 1:
                counts.append(ngrams.count(block.is_trained_on()))
        return build_requests(
            block.number, ngrams.keys, np.column_stack(counts), num_shards
        )

    def build_highest_order_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from build_block_requests(
                    pa.table(batch.slice(row, 1)), None
                ).to_batches()

    if higher_order_responses is None:
        return blocks.mapInArrow(build_highest_order_requests, tally.REQUEST_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(higher_order_responses.groupBy("block"))
    return cogrouped.applyInArrow(build_block_requests, tally.REQUEST_SCHEMA)


def _score_blocks(
    blocks: DataFrame, responses: Mapping[int, DataFrame], train_tokens: int
) -> DataFrame:
    order = len(responses)
    count_stats = {n: tally.collect_count_stats(df) for n, df in responses.items()}

    def score_block(stored: pa.Table, block_responses: pa.Table) -> pa.Table:
        block, levels = _TokenBlock(stored, order), []
        for n in range(1, order + 1):
            ngrams = block.ngrams(n)
            order_responses = block_responses.filter(pc.equal(block_responses["n"], n))
            levels.append((ngrams, decode_responses(order_responses, len(ngrams.keys))))
        unigrams, sums = levels[0]
        occurrences = sums.values[:, _OCCURRENCES if order > 1 else _COUNT]
        unigram_log_probs = np.log10(
            (occurrences + 1) / (train_tokens + count_stats[1].kinds + 1)
        )
        is_scored = block.tokens != _START
        log_probs = _Automaton(block, levels, count_stats).walk(block.tokens)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "in_training": block.in_training,
                "n_tokens": segment_sums(is_scored, block.offsets),
                "n_known": segment_sums(
                    (occurrences > 0)[unigrams.ending_at], block.offsets
                ),
                "train_tokens": np.full(len(block.doc_ids), train_tokens),
                "unigram_score": segment_sums(
                    unigram_log_probs[unigrams.ending_at] * is_scored, block.offsets
                ),
                "score": segment_sums(log_probs, block.offsets),
            }
        )

    all_responses = reduce(
        DataFrame.union, (df.withColumn("n", F.lit(n)) for n, df in responses.items())
    )
    return (
        blocks.groupBy("block")
        .cogroup(all_responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES)
    )
