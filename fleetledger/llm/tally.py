"""Aggregate counts by key across the corpus and return the sums to each block that has the key.

Each block of documents pre-aggregates its counts and sends every distinct key once, so even a hot
key covering a third of the corpus costs only one entry per block. Keys are 64-bit hashes,
range-partitioned evenly across shards. All entries from one block to one shard are packed into a
single row with delta-encoded keys, and the response lists the sums in the same order.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import pack_segments, unpack_segments

REQUEST_SCHEMA = "block long, shard long, gaps binary, small binary, large binary"

_RESPONSE_SCHEMA = (
    "block long, shard long, small binary, large binary, "
    "kinds long, total long, once long, twice long"
)
# Nearly all counts fit in a byte. This sentinel marks a count that is stored separately.
_ESCAPE = 255
# Nearly all key deltas fit in six bytes. The remaining high bits are packed with the counts.
_GAP_BYTES = 6


class CountStats(NamedTuple):
    """Statistics of the first sum column: positive keys, total, and keys with a sum of 1 and of 2."""

    kinds: int
    total: int
    once: int
    twice: int


class KeySums(NamedTuple):
    """A row of sums for each key in a block, and whether the block owns the key (``speaks_for``).

    Exactly one block owns each key whose first sum is positive.
    """

    values: np.ndarray
    speaks_for: np.ndarray


def build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Partition a block's sorted, distinct keys and their counts into one request per shard."""
    shard_ids = (((keys >> 32) * np.uint64(num_shards)) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = keys[starts]
    low_bytes = (
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_GAP_BYTES].ravel()
    )
    rows = np.column_stack([(deltas >> 8 * _GAP_BYTES).astype(np.int64), counts])
    routing_columns = {
        "block": np.full(len(starts), block_id),
        "shard": shard_ids[starts],
    }
    payload = {
        "gaps": pack_segments(low_bytes, offsets * _GAP_BYTES),
        **_pack_counts(rows, offsets),
    }
    return pa.table(routing_columns | payload)


def aggregate_requests(requests: DataFrame) -> DataFrame:
    """Sum the counts by key within each shard and return one response per request."""
    return requests.groupBy("shard").applyInArrow(_aggregate_shard, _RESPONSE_SCHEMA)


def collect_count_stats(responses_df: DataFrame) -> CountStats:
    """Sum the count statistics across all shards."""
    return CountStats(
        *responses_df.agg(
            *(F.zeroifnull(F.sum(name)) for name in CountStats._fields)
        ).first()
    )


def decode_responses(responses: pa.Table, num_keys: int) -> KeySums:
    """Decode the responses for one block, in key order."""
    rows = _unpack_counts(responses.sort_by("shard"), num_keys)
    return KeySums(rows[:, :-1], rows[:, -1] > 0)


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode requests into keys, counts and per-request offsets."""
    low_bytes, offsets = unpack_segments(requests["gaps"], np.uint8)
    offsets = offsets // _GAP_BYTES
    rows = _unpack_counts(requests, offsets[-1])
    deltas = (
        np.pad(low_bytes.reshape(-1, _GAP_BYTES), ((0, 0), (0, 8 - _GAP_BYTES)))
        .view("<u8")
        .ravel()
    )
    deltas = deltas + (rows[:, 0].astype(np.uint64) << 8 * _GAP_BYTES)
    prefix_sums = np.cumsum(deltas)
    request_bases = (prefix_sums - deltas)[offsets[:-1]]
    return (
        prefix_sums - np.repeat(request_bases, np.diff(offsets)),
        rows[:, 1:],
        offsets,
    )


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    requests = requests.sort_by("block")
    keys, counts, offsets = _decode_requests(requests)
    sort_order = np.argsort(keys)
    sorted_keys = keys[sort_order]
    is_new_key = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    starts = np.flatnonzero(is_new_key)
    key_indices = np.empty(len(keys), np.int64)
    key_indices[sort_order] = np.cumsum(is_new_key) - 1
    sums = [np.bincount(key_indices, column).astype(np.int64) for column in counts.T]

    is_owner = np.zeros(len(keys), np.int64)
    is_owner[np.minimum.reduceat(sort_order, starts)[sums[0] > 0]] = 1
    rows = np.column_stack([*(column[key_indices] for column in sums), is_owner])
    stats = CountStats(
        *(values.sum() for values in (sums[0] > 0, sums[0], sums[0] == 1, sums[0] == 2))
    )
    is_first_row = np.arange(len(requests)) == 0
    stats_columns = {
        name: is_first_row * value for name, value in stats._asdict().items()
    }
    routing_columns = {"block": requests["block"], "shard": requests["shard"]}
    return pa.table({**routing_columns, **_pack_counts(rows, offsets), **stats_columns})


def _pack_counts(rows: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    values = rows.ravel()
    offsets = offsets * rows.shape[1]
    large_indices = np.flatnonzero(values >= _ESCAPE)
    return {
        "small": pack_segments(np.minimum(values, _ESCAPE).astype(np.uint8), offsets),
        "large": pack_segments(
            values[large_indices].astype(np.int64),
            np.searchsorted(large_indices, offsets),
        ),
    }


def _unpack_counts(messages: pa.Table, num_keys: int) -> np.ndarray:
    small_values, _ = unpack_segments(messages["small"], np.uint8)
    values = small_values.astype(np.int64)
    values[small_values == _ESCAPE], _ = unpack_segments(messages["large"], np.int64)
    return values.reshape(num_keys, -1)
