"""Prune shingle set comparisons with an upper bound on their overlap, without false negatives.

Texts generated from the same template share buckets, but their unique words keep them below the
similarity threshold. Sets of sizes ``a`` and ``b`` reach a similarity ``t`` only if they overlap in
``t / (1 + t) * (a + b)`` shingles, and a shingle absent from the other side of a comparison group
cannot be part of any overlap. A set's shared shingle count therefore determines its ``reach``, the
maximum size of a set it can match. Counting shared shingles takes linear time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm import tally
from fleetledger.llm.batches import (
    CHUNK_SIZE,
    segment_sums,
    splitmix64,
    unpack_segments,
)
from fleetledger.llm.workspace import Store

# Set sizes within one size bucket differ by less than this factor.
_SIZE_BUCKET_RATIO = 1.03

_OVERLAP_COUNT_COLUMNS = ("scope", "node", "size", "with_hosts", "with_guests")


def prune_comparison_groups(
    groups_df: DataFrame,
    sets_df: DataFrame,
    threshold_pct: int,
    store: Store,
    *,
    pooled: bool,
) -> DataFrame:
    """Return smaller comparison groups that preserve every host-guest pair that could match.

    ``groups_df`` has ``meeting`` (the group id), ``node``, ``weight`` and ``is_host`` (the node's
    side of the comparison), and ``sets_df`` has the ``shingles`` of each ``node``. Each group is
    split by the size bucket of its hosts, and each subgroup keeps only the nodes whose size bounds
    allow a match on the other side.

    With ``pooled``, shingles are counted across all groups at once. This reads each set only
    once, but gives a looser bound.
    """
    scoped_df = groups_df.withColumn(
        "scope", F.lit(0).cast("long") if pooled else F.col("meeting")
    )
    roles_df = scoped_df.groupBy("scope", "node").agg(
        F.bool_or("is_host").alias("hosts"),
        F.bool_or(~F.col("is_host")).alias("visits"),
    )
    counts_df = store(
        count_shared_shingles(
            store(roles_df.join(sets_df.select("node", "shingles"), "node")), store
        )
    )
    bounded_df = (
        scoped_df.join(counts_df, ["scope", "node"])
        .withColumn("shared", F.expr("if(is_host, with_guests, with_hosts)"))
        .withColumn(
            "reach",
            F.expr(f"shared * {100 + threshold_pct} DIV {threshold_pct} - size"),
        )
        .where(f"100 * reach >= {threshold_pct} * size")
    )

    min_match_size = F.expr(f"(size * {threshold_pct} + 99) DIV 100")
    size_buckets = F.sequence(
        _size_bucket(min_match_size), _size_bucket(F.col("reach"))
    )
    hosts_df = store(
        bounded_df.where("is_host").withColumn(
            "size_class", _size_bucket(F.col("size"))
        )
    )
    guests_df = bounded_df.where("NOT is_host").withColumn(
        "size_class", F.explode(size_buckets)
    )
    guests_df = store(_filter_by_overlap_bound(guests_df, hosts_df, store))
    candidates_df = guests_df.unionByName(
        _filter_by_overlap_bound(hosts_df, guests_df, store)
    )
    subgroups_df = candidates_df.withColumn(
        "meeting", F.xxhash64("meeting", "size_class")
    )
    return subgroups_df.select(groups_df.columns)


def count_shared_shingles(
    sets_df: DataFrame, store: Store, block_bytes: int = CHUNK_SIZE
) -> DataFrame:
    """Return each set's ``size`` and its shared shingle counts, ``with_hosts`` and ``with_guests``.

    ``sets_df`` has the ``shingles`` for each ``scope`` and ``node``, and flags for whether the node
    is a host (``hosts``) or a guest (``visits``) there. Only other nodes in the same scope count.
    """
    (total_bytes,) = sets_df.agg(
        F.zeroifnull(F.sum(F.octet_length("shingles")))
    ).first()
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)

    def build_block_requests(block: pa.Table) -> pa.Table:
        keys, key_indices, role_masks, _ = _index_shingles(block)
        counts = np.column_stack(
            [np.bincount(key_indices[mask], minlength=len(keys)) for mask in role_masks]
        )
        return tally.build_requests(block["block"][0].as_py(), keys, counts, num_blocks)

    def count_shared(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, key_indices, role_masks, offsets = _index_shingles(block)
        node_counts = tally.decode_responses(responses, len(keys)).values[key_indices].T
        shared_counts = [
            segment_sums(is_shared, offsets) for is_shared in node_counts > role_masks
        ]
        return pa.table(
            [block["scope"], block["node"], np.diff(offsets), *shared_counts],
            _OVERLAP_COUNT_COLUMNS,
        )

    partitioned_df = sets_df.withColumn(
        "block", F.pmod(F.xxhash64("scope", "node"), F.lit(num_blocks))
    )
    blocks = partitioned_df.groupBy("block")
    responses = store(
        tally.aggregate_requests(
            blocks.applyInArrow(build_block_requests, tally.REQUEST_SCHEMA)
        )
    ).groupBy("block")
    return blocks.cogroup(responses).applyInArrow(
        count_shared, ", ".join(f"{name} long" for name in _OVERLAP_COUNT_COLUMNS)
    )


def _index_shingles(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each shingle's key index and role flags, and the set offsets."""
    hashes, offsets = unpack_segments(block["shingles"], np.uint64)
    scopes, *role_masks = (
        np.repeat(block[name].to_numpy(), np.diff(offsets))
        for name in ("scope", "hosts", "visits")
    )
    # A hash collision makes a shingle look shared, which only loosens the bound.
    keys, key_indices = np.unique(
        splitmix64(hashes) + scopes.view(np.uint64), return_inverse=True
    )
    return keys, key_indices, np.array(role_masks), offsets


def _filter_by_overlap_bound(
    nodes_df: DataFrame, other_side_df: DataFrame, store: Store
) -> DataFrame:
    join_keys = ["meeting", "size_class"]
    bounds_df = other_side_df.groupBy(join_keys).agg(
        F.min("size").alias("least"), F.max("reach").alias("most")
    )
    joined_df = nodes_df.join(store(bounds_df), join_keys)
    return joined_df.where("reach >= least AND size <= most").select(nodes_df.columns)


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log(_SIZE_BUCKET_RATIO, size))
